"""Sync runs see the tables as they are, report failures truthfully and keep targets in order."""

import datetime as dt
import logging
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlift import runbook
from ledgerlift.functions.convert import render_double
from ledgerlift.jobs.sync import SyncConfig, TableJob, sync_dataset, sync_sql_file
from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.plans.runlog import run_log_summary
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import ERP_TABLES, SourceTables

from comparison import rows_of_spark

AS_OF = dt.datetime(2026, 12, 31)
STOCK = tuple(TableJob(t) for t in ("stock_levels", "stock_prices", "stock_lots"))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="ledgerlift-sync-")


def test_appended_rows_are_seen_by_the_next_call(spark, sf0001, folder):
    for name in ERP_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = runbook.stock_levels(spark, folder).count()
    spark.read.parquet(f"{sf0001}/stock_cards.parquet").write.mode("append").parquet(f"{folder}/stock_cards.parquet")
    assert runbook.stock_levels(spark, folder).count() == 2 * before > 0


def test_failing_publish_stops_the_tenant_and_is_reported(spark, sf0001, folder, caplog):
    class Store(TableStore):
        def publish(self, name, df):
            if name == "stock_prices":
                raise OSError("disk is full")
            return super().publish(name, df)

    store = Store(spark, folder)
    with caplog.at_level(logging.INFO, logger="ledger_sync"):
        report = sync_dataset(spark, store, SourceTables.from_parquet(spark, sf0001), SyncConfig(jobs=STOCK), as_of=AS_OF)
    assert [r.status for r in report.orderBy("seq").collect()] == ["ok", "failed", "skipped"]
    assert store.read("stock_levels").count() > 0 and not store.exists("stock_lots")
    text = caplog.text
    assert "Chyba u ledger_2026/stock_prices: disk is full" in text and "✗ Selhalo" in text
    assert "✓ ledger_2026 / stock_levels" in text and "✓ ledger_2026 / stock_prices" not in text


def test_a_pair_that_starts_after_a_later_one_failed_is_still_loaded(spark, sf0001, folder, monkeypatch):
    class Reversed:
        """Runs the last pair first, as workers may do."""
        def __init__(self, max_workers):
            pass

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def map(self, run, items):
            return [run(i) for i in reversed(items)][::-1]

    monkeypatch.setattr("ledgerlift.jobs.sync.ThreadPoolExecutor", Reversed)
    jobs = tuple(map(TableJob, ("stock_levels", "missing_extract", "stock_lots")))
    for backfill, pairs in ((False, 3), (True, 12)):
        store = TableStore(spark, f"{folder}/{backfill}")
        report = sync_dataset(spark, store, SourceTables.from_parquet(spark, sf0001), SyncConfig(jobs=jobs), backfill, as_of=AS_OF)
        rows = report.orderBy("seq").collect()
        assert [r.status for r in rows] == ["ok", "failed", *["skipped"] * (pairs - 2)]
        assert store.read("stock_levels").count() == rows[0].rows and not store.exists("stock_lots")


def test_a_failing_publish_in_a_backfill_skips_all_later_pairs(spark, sf0001, folder):
    class Store(TableStore):
        def publish(self, name, df, *args, **kw):
            if name == "stock_prices" and self.exists(name):
                raise OSError("disk is full")
            return super().publish(name, df, *args, **kw)

    store = Store(spark, folder)
    report = sync_dataset(spark, store, SourceTables.from_parquet(spark, sf0001), SyncConfig(jobs=STOCK), True, as_of=AS_OF)
    rows = report.orderBy("seq").collect()
    assert [r.status for r in rows] == ["ok"] * 4 + ["failed"] + ["skipped"] * 7
    assert store.read("stock_levels").count() == rows[0].rows + rows[3].rows


def test_publish_after_the_clock_went_back_is_current(spark, folder, monkeypatch):
    store = TableStore(spark, folder)
    store.publish("t", spark.range(3))
    monkeypatch.setattr("time.time_ns", lambda: 0)
    store.publish("t", spark.range(5))
    assert store.read("t").count() == 5


def test_log_stream_reads_part_files_in_any_order(spark, sf0001, folder, monkeypatch):
    log = spark.read.parquet(f"{sf0001}/sync_log.parquet")
    log.repartition(5, "line_no").write.parquet(f"{folder}/sync_log.parquet")
    parts = sorted(n for n in os.listdir(f"{folder}/sync_log.parquet") if n.endswith(".parquet"))
    for i, name in enumerate(reversed(parts)):
        os.utime(f"{folder}/sync_log.parquet/{name}", (1_700_000_000 + i,) * 2)
    assert rows_of_spark(runbook.stream_run_status(spark, folder)) == rows_of_spark(run_log_summary(log))


def test_user_sql_needs_its_key(spark, sf0001, folder):
    store = TableStore(spark, folder)
    with pytest.raises(ValueError, match="no column"):
        sync_sql_file(store, SourceTables.from_parquet(spark, sf0001), runbook.EXAMPLE_SYNC, "incremental", "Nothing", as_of=AS_OF)
    assert not store.exists("till_receipts")


def test_doubles_print_their_shortest_digits(spark):
    values = [9.048235434088758e17, 1e16, 1.25e16, 1e-5, 2.5e-7, -3e100, 1.7976931348623157e308, 123456789012345680.0]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(render_double(F.col("v"))).collect()
    assert [r[0] for r in got] == [repr(v) for v in values]


def test_nan_comes_first_in_descending_order(spark):
    rows = spark.createDataFrame([("k", 1.0, "a"), ("k", float("nan"), "b"), ("k", None, "c")], "k string, v double, t string")
    assert dedupe_by_key(rows, "k", [("v", "desc")]).first().t == "b"
    assert dedupe_by_key(rows, "k", [("v", "asc")]).first().t == "a"


def test_counts_and_marks(spark, sf0001):
    counts = {(r[0], r[1]): r[2] for r in runbook.load_row_counts(spark, sf0001).select("database", "table_name", "rows").collect()}
    cards = spark.read.parquet(f"{sf0001}/stock_cards.parquet").groupBy("db").count().collect()
    assert all(counts[r.db, "stock_levels"] == r["count"] for r in cards)
    marks = runbook.sync_watermarks(spark, sf0001).collect()
    assert marks and rows_of_spark(runbook.sync_status(spark, sf0001))


def test_tenants_run_in_turn_and_apart(spark, sf0001):
    rows = runbook.sync_tenants(spark, sf0001).collect()
    assert [(r.table_name, r.status) for r in rows if r.tenant == "east"] == [
        ("stock_levels", "ok"), ("missing_extract", "failed"), ("stock_prices", "skipped")]
    assert [r.status for r in rows if r.tenant != "east"] == ["ok"] * 10
    assert {r.tenant for r in runbook.sync_tenants(spark, sf0001, tenant="south").collect()} == {"south"}
