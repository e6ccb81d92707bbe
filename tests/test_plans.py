"""Plan shape of the main jobs: native expressions only, equi-joins only, filters in the scans."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift import runbook
from ledgerlift.operators.joins import join_header_lines, join_recent_lines
from ledgerlift.plans import reports
from ledgerlift.settings import DEFAULT_AS_OF
from ledgerlift.sources.tables import SourceTables

JOBS = ["invoice_lines", "till_sale_lines", "goods_receipt_lines", "stock_prices", "stock_lots",
        "unified_document_lines", "document_amounts_by_month", "dangling_reference_report",
        "key_collision_report", "run_log_summary", "run_recent_errors", "table_load_history"]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_slow_operators(spark, sf001, name):
    plan = _plan(getattr(runbook, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_header_window_and_database_reach_the_scan(spark, sf001):
    plan = _plan(runbook.invoice_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(db), EqualTo(db,ledger_2026), Or(GreaterThanOrEqual(DatSave" in plan


def test_approx_distinct_items_within_five_percent(spark, sf001):
    tables = SourceTables.from_parquet(spark, sf001)
    approx = {r.month: (r.items, r.lines) for r in
              reports.approx_distinct_items_by_month(tables, "ledger_2026", DEFAULT_AS_OF, 4000).collect()}
    lines = reports.EXTRACTS["till_sale_lines"].build(tables, "ledger_2026", DEFAULT_AS_OF, 4000)
    exact = {r.month: (r.items, r.lines) for r in lines.groupBy(F.trunc("Datum", "month").alias("month")).agg(
        F.count_distinct("Kod").alias("items"), F.count(F.lit(1)).alias("lines")).collect()}
    assert approx.keys() == exact.keys()
    for month, (items, n) in exact.items():
        assert approx[month][1] == n
        assert abs(approx[month][0] - items) <= 0.05 * items


@pytest.mark.parametrize("name, heads, lines", [
    ("invoice_lines", "fa_heads", "fa_rows"), ("till_sale_lines", "ph_heads", "ph_rows"),
    ("goods_receipt_lines", "move_heads", "move_rows"), ("goods_issue_lines", "move_heads", "move_rows"),
])
def test_a_short_window_does_not_shuffle_the_lines(spark, sf001, name, heads, lines):
    small, large = (os.path.getsize(f"{sf001}/{t}.parquet") for t in (heads, lines))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str((small + large) // 2))
    try:
        plan = _plan(getattr(runbook, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the search for invoices without lines sorts, and that works on the headers and their own keys.
    assert all("LeftAnti" in step for step in plan.splitlines() if "SortMergeJoin" in step)
    assert "BroadcastHashJoin [db" in plan and "Inner, BuildLeft" in plan


def test_recent_lines_equal_the_outer_join(spark):
    heads = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("a", None), (None, 2), ("b", 9)], "db string, ID long")
    lines = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 9, None), ("a", None, "y"), (None, 2, "z"), ("c", 1, "w")],
        "db string, RefAg long, Kod string")
    for how in ("left", "inner"):
        for some in (heads, heads.where("ID > 100")):
            expected, got = join_header_lines(some, lines, how), join_recent_lines(some, lines, how)
            assert got.columns == expected.columns
            assert Counter(got.collect()) == Counter(expected.collect())
