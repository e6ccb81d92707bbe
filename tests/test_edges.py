"""Edge cases of the operators on small hand-made frames, including odd rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.functions import expressions as X
from ledgerlift.functions.convert import coerce_double, coerce_timestamp, render_binary, render_string
from ledgerlift.functions.names import base_name, target_kind, unique_column_names
from ledgerlift.operators.conform import conform_schema
from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.operators.filters import filter_lookback
from ledgerlift.operators.merge import SchemaDriftError, upsert, upsert_stats
from ledgerlift.sinks.publish import sink_append, sink_replace, sink_upsert
from ledgerlift.sinks.store import TableStore


def test_unique_names():
    assert unique_column_names(["A", "B", "A", "A", "C"]) == ["A", "B", "A_1", "A_2", "C"]
    assert unique_column_names(["RefZeme", "RefZeme"]) == ["RefZeme", "RefZeme_1"]
    out = unique_column_names(["A", "A", "A_1"])
    assert len({n.lower() for n in out}) == 3
    assert unique_column_names(["A", "a"]) == ["A", "a_1"]


def test_type_by_name():
    assert [target_kind(n) for n in ["ID", "Datum", "Mnozstvi", "Kc", "Firma", "Datum_1", "datum"]] == [
        "string", "timestamp", "double", "double", "string", "timestamp", "string"]
    assert base_name("Kc_12") == "Kc" and base_name("Kc_x") == "Kc_x"


def test_upsert_fixture(spark):
    # Made-up keys and values for the test.
    target = spark.createDataFrame(
        [("a", "t1"), ("b", "t2"), ("b", "t3"), ("c", "t4"), (None, "t5")], "k string, v string")
    source = spark.createDataFrame(
        [("b", "s1"), ("d", "s2"), ("d", "s3"), (None, "s4"), (None, "s5")], "k string, v string")
    got = sorted(upsert(target, source, "k", order=[("v", "desc")]).collect(), key=lambda r: (r.k or "~", r.v))
    want = sorted([("a", "t1"), ("b", "s1"), ("b", "s1"), ("c", "t4"), ("d", "s3"), (None, "t5"), (None, "s5")],
                  key=lambda r: (r[0] or "~", r[1]))
    assert [tuple(r) for r in got] == want


def test_upsert_null_overwrites_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "old", 1.0)], "k string, v string, x double")
    staged = spark.createDataFrame([("a", None, 2.0), ("b", "new", None)], "k string, v string, x double")
    once = upsert(target, staged, "k")
    assert sorted(tuple(r) for r in once.collect()) == [("a", None, 2.0), ("b", "new", None)]
    twice = upsert(once, staged, "k")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_upsert_stats(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("c", 3)], "k string, v int")
    staged = spark.createDataFrame([("a", 9), ("b", 8), ("b", 7)], "k string, v int")
    r = upsert_stats(target, staged, "k").first()
    assert (r.source_rows, r.inserted, r.updated, r.unchanged) == (3, 1, 2, 1)


def test_dedupe_desc_and_nulls(spark):
    df = spark.createDataFrame(
        [("x", 1.0, "b"), ("x", None, "a"), ("x", 3.0, "c"), (None, 1.0, "z"), (None, 2.0, "y"), ("y", 1.0, "q"),
         ("y", 1.0, "q")], "k string, s double, t string")
    got = {r.k: (r.s, r.t) for r in dedupe_by_key(df, "k", [("s", "desc")]).collect()}
    assert got == {"x": (3.0, "c"), None: (2.0, "y"), "y": (1.0, "q")}
    by_window = {r.k: (r.s, r.t) for r in dedupe_by_key(df, "k", [("t", "desc")]).collect()}
    assert by_window == {"x": (3.0, "c"), None: (1.0, "z"), "y": (1.0, "q")}


def test_render_and_coerce(spark):
    schema = "b boolean, d double, m decimal(19,4), ts timestamp_ntz, dt date, i long, s string"
    rows = [(True, 1e7, None, dt.datetime(2020, 1, 10, 10, 0, 0, 999000), dt.date(2020, 1, 10), 5, " 3.0 "),
            (False, 0.5, None, None, None, None, "1e3"), (None, 1e-5, None, None, None, -3, "1,5")]
    df = spark.createDataFrame(rows, schema).withColumn("m", F.lit("10.5000").cast("decimal(19,4)"))
    out = df.select(*[render_string(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).collect()
    assert tuple(out[0]) == ("True", "10000000.0", "10.5000", "2020-01-10 10:00:00", "2020-01-10", "5", " 3.0 ")
    assert out[1].b == "False" and out[1].d == "0.5" and out[2].d == "1e-05" and out[2].b is None
    text = spark.createDataFrame([(v,) for v in [" 3.0 ", "1e3", "1,5", "1d", "nan", "", "1_000", "0x1p3", None]],
                                 "s string")
    vals = [r[0] for r in text.select(coerce_double(F.col("s"), T.StringType())).collect()]
    assert vals == [3.0, 1000.0, None, None, None, None, None, None, None]
    dates = spark.createDataFrame([("2025-02-30",), ("x",), ("2025-01-15",), (" 2025-01-15 10:00:01 ",)], "s string")
    ts = [r[0] for r in dates.select(coerce_timestamp(F.col("s"), T.StringType())).collect()]
    assert ts == [None, None, dt.datetime(2025, 1, 15), dt.datetime(2025, 1, 15, 10, 0, 1)]


def test_render_binary(spark):
    df = spark.createDataFrame([(bytes.fromhex("33221100554477668899aabbccddeeff"),), (bytes.fromhex("0aff"),),
                                (None,)], "b binary")
    assert [r[0] for r in df.select(render_binary(F.col("b"))).collect()] == [
        "00112233-4455-6677-8899-aabbccddeeff", "0aff", None]


def test_conform_repeated_names(spark):
    df = spark.createDataFrame([(1, 2, "2025-01-15", "3.0")], "RefZeme long, x long, Datum string, Kc string")
    df = df.toDF("RefZeme", "RefZeme", "Datum", "Kc")
    out = conform_schema(df)
    assert out.columns == ["RefZeme", "RefZeme_1", "Datum", "Kc"]
    assert tuple(out.first()) == ("1", "2", dt.datetime(2025, 1, 15), 3.0)


def test_fallback_and_company(spark):
    df = spark.createDataFrame([(2, 3), (0, 3), (None, 3), (0, 0), (99, 3)], "line long, head long")
    assert [r[0] for r in df.select(X.inherit_reference("line", "head")).collect()] == [2, 3, 3, None, 99]
    p = spark.createDataFrame([(None, "F", "F2"), ("CZ1", None, "F2"), ("CZ2", " ", "F2")],
                              "dic string, f string, f2 string")
    assert [r[0] for r in p.select(X.company_if_registered("dic", "f", "f2")).collect()] == [None, "F2", " "]
    keys = spark.createDataFrame([(5,), (None,)], "id long")
    assert [r[0] for r in keys.select(X.prefixed_key("FA-", "id")).collect()] == ["FA-5", "FA-"]


def test_lookback_edges(spark):
    as_of = dt.datetime(2026, 12, 31, 12, 0)
    cut = as_of - dt.timedelta(days=7)
    rows = [(1, cut, None), (2, cut - dt.timedelta(seconds=1), as_of), (3, None, None), (4, None, cut),
            (5, as_of + dt.timedelta(days=3), None)]
    df = spark.createDataFrame(rows, "ID long, DatSave timestamp_ntz, DatCreate timestamp_ntz")
    assert sorted(r.ID for r in filter_lookback(df, as_of, 7).collect()) == [1, 4, 5]


def test_sinks_publish_safely(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ledgerlift-sink-"))
    first = spark.createDataFrame([("a", "1"), ("a", "1")], "k string, v string")
    sink_replace(store, "t", first)
    sink_append(store, "t", spark.createDataFrame([("b", "2")], "k string, v string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", "1"), ("a", "1"), ("b", "2")]
    with pytest.raises(SchemaDriftError):
        sink_append(store, "t", spark.createDataFrame([("c", "3", "x")], "k string, v string, extra string"))
    failing = spark.createDataFrame([("c", "0")], "k string, v string").select(
        "k", F.assert_true(F.lit(False)).cast("string").alias("v"))
    before = store.current("t")
    with pytest.raises(Exception):
        sink_replace(store, "t", failing)
    assert store.current("t") == before and store.read("t").count() == 3
    sink_replace(store, "t", spark.createDataFrame([], "k string, v string"))
    assert store.read("t").count() == 0
    sink_upsert(store, "u", spark.createDataFrame([("a", "1"), ("a", "0")], "k string, v string"), "k")
    assert [tuple(r) for r in store.read("u").collect()] == [("a", "0")]
