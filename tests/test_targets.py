"""Targets are cut by key; changes write only what they touch, and readers never see half of one."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlift.functions.convert import render_double
from ledgerlift.operators.merge import upsert
from ledgerlift.sinks import publish
from ledgerlift.sinks.publish import sink_append, sink_delete, sink_merge, sink_upsert
from ledgerlift.sinks.store import TableStore

SCHEMA = "k string, v string"


@pytest.fixture
def store(spark):
    """A target of 20,000 rows in several small ranges."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="ledgerlift-target-"), range_bytes=30_000)
    rows = spark.range(20_000).select(F.format_string("k%05d", "id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    # The size of a new target is known from the files that it is made from.
    with store.staging("t", rows) as staged:
        sink_upsert(store, "t", staged.frame, "k")
    assert len(store.parts("t")) > 5
    return store


def frame(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_rewrites_only_the_ranges_it_hits(spark, store):
    before = store.parts("t")
    old = dict(map(tuple, store.read("t").collect()))
    sink_upsert(store, "t", frame(spark, ("k00007", "new"), ("k00007a", "inserted"), ("k00011", None)), "k")
    assert len(set(before) - set(store.parts("t"))) == 1
    assert dict(map(tuple, store.read("t").collect())) == old | {"k00007": "new", "k00007a": "inserted", "k00011": None}
    assert store.read("t").count() == 20_001


def test_small_parts_do_not_pile_up(spark, store):
    before = store.parts("t")
    for i in range(4):
        sink_upsert(store, "t", frame(spark, (f"z{i}", "x"), (None, "y")), "k")
    after = store.parts("t")
    assert set(before) <= set(after) and len(after) == len(before) + 1
    assert store.read("t").where("k IS NULL").count() == 4


def test_failed_upsert_leaves_the_target(spark, store):
    before = store.parts("t")
    bad = frame(spark, ("k00007", "x")).select("k", F.when(F.length("k") > 0, F.raise_error(F.lit("no"))).cast("string").alias("v"))
    with pytest.raises(Exception):
        sink_upsert(store, "t", bad, "k")
    assert store.parts("t") == before and store.read("t").count() == 20_000


def test_a_write_without_its_list_is_not_seen(spark, store, monkeypatch):
    monkeypatch.setattr("ledgerlift.sinks.fs.write_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        sink_append(store, "t", frame(spark, ("a", "b")))
    assert store.read("t").count() == 20_000


def test_delete_returns_what_it_deleted_once(spark, store):
    keys = frame(spark, ("k00003", ""), ("k00004", ""), ("unknown", ""), (None, ""), ("k00004", "")).select("k")
    before = store.parts("t")
    deleted = sink_delete(store, "t", keys, "k")
    assert sorted(r.k for r in deleted.collect()) == ["k00003", "k00004"]
    assert store.read("t").count() == 19_998 and len(set(before) - set(store.parts("t"))) == 1
    after = store.parts("t")
    assert sink_delete(store, "t", keys, "k").count() == 0 and store.parts("t") == after


def test_merge_does_not_depend_on_order_or_repeats(spark):
    batches = [frame(spark, ("a", "2"), ("b", None), (None, "z")), frame(spark, ("a", "1"), ("b", "x")), frame(spark, ("a", "3"), (None, "y"))]
    for order in ([0, 1, 2], [2, 1, 0, 1], [1, 0, 0, 2, 1]):
        store = TableStore(spark, tempfile.mkdtemp(prefix="ledgerlift-merge-"))
        for i in order:
            sink_merge(store, "t", batches[i], "k")
        assert sorted(map(tuple, store.read("t").collect()), key=str) == [("a", "1"), ("b", "x"), (None, "y")]


def test_targets_have_names_in_the_catalog(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ledgerlift-named-"), database="shop_test")
    publish.publish(store, "sales", frame(spark, ("a", "1")), "incremental", "k")
    sink_append(store, "sales", frame(spark, ("b", "2")))
    assert spark.sql("SELECT max(v) FROM shop_test.sales").first()[0] == "2"
    running = spark.table("shop_test.sales")
    publish.publish(store, "sales", spark.createDataFrame([(1,)], "n int"), "full")
    assert running.count() == 2 and spark.table("shop_test.sales").columns == ["n"]


def test_bootstrap_creates_an_empty_target_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ledgerlift-new-"))
    staged = frame(spark, ("a", "1"))
    assert publish.sink_bootstrap(store, "reporting.sales", staged)
    assert store.read("reporting.sales").schema == staged.schema and store.read("reporting.sales").count() == 0
    sink_append(store, "reporting.sales", staged)
    assert not publish.sink_bootstrap(store, "reporting.sales", spark.createDataFrame([(1,)], "n int"))
    assert [tuple(r) for r in store.read("reporting.sales").collect()] == [("a", "1")]


def test_upsert_of_many_rows_joins_once_with_the_same_result(spark):
    target = spark.createDataFrame(
        [("a", "1", "t"), ("b", "2", "t"), ("b", "3", "t"), (None, "4", "t"), ("e", "5", "t")], "k string, v string, only string")
    staged = frame(spark, ("b", None), ("c", "7"), ("c", "6"), (None, "8"), ("e", "9"))
    many = upsert(target, staged, "k", many=True)
    rows = sorted(map(tuple, many.collect()), key=repr)
    assert rows == sorted([("a", "1", "t"), ("b", None, "t"), ("b", None, "t"), (None, "4", "t"), ("e", "9", "t"),
                           ("c", "6", None), (None, "8", None)], key=repr)
    assert rows == sorted(map(tuple, upsert(target, staged, "k").collect()), key=repr)
    assert many._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_number_text_compiles_to_small_methods(spark, capsys):
    # HotSpot only interprets methods of 8,000 bytes or more.
    spark.range(3).select(render_double((F.col("id") / 3).cast("double"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
