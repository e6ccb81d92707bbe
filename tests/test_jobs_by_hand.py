"""Jobs whose results plain Python works out again from the same rows."""

import datetime as dt
import math
import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlift import runbook
from ledgerlift.jobs.sync import purge_deleted_lines, sync_table
from ledgerlift.plans.runlog import run_log_summary, sync_coverage_gaps
from ledgerlift.settings import CURRENT_DB, DEFAULT_AS_OF
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.sql_extract import run_sql_extract
from ledgerlift.sources.tables import SourceTables, namespace_scan
from ledgerlift.streaming import run_status, upsert_stream

from comparison import rows_of_spark


def folder(label):
    return tempfile.mkdtemp(prefix=f"ledgerlift-{label}-")


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-4))


def same(rows, want):
    """Rows by key equal the expected values, numbers up to rounding."""
    assert rows.keys() == want.keys()
    bad = [(k, rows[k], want[k]) for k in want if not all(map(close, rows[k], want[k]))]
    assert not bad, bad[:3]


# ------------------------------------------------------------- coverage --

def gaps_by_hand(lines):
    """Coverage second by second is too fine for real logs, so intervals are merged one by one."""
    seen, started, reads = set(), {}, defaultdict(list)
    active = set()
    for line in sorted(lines, key=lambda r: r.line_no):
        if line.line_no in seen:
            continue
        seen.add(line.line_no)
        m = re.match(r"(?s)^(.{19}) - ledger_sync - [A-Z]+ - \[([^\]]+)\] (.*)$", line.line)
        if not m:
            continue
        at, tenant, body = dt.datetime.fromisoformat(m[1]), m[2], m[3]
        if re.match(r"START \(backfill=", body):
            active.add(tenant)
        if tenant not in active:
            continue
        if s := re.match(r"(\S+) / (\S+) \(mode=([^,)]*),.*days_back=(\d+)\)", body):
            started[tenant, s[1], s[2]] = (at, int(s[4])) if s[3] == "incremental" else None
        elif s := re.match(r"✓ (\S+) / (\S+): \d+ řádků", body) or re.match(r"Chyba u ([^/]+)/([^:]+): ", body):
            begun = started.pop((tenant, s[1], s[2]), None)
            if begun and body.startswith("✓"):
                reads[tenant, s[1], s[2]].append(begun)
    out = {}
    for key, loads in reads.items():
        times = sorted(t for t, _ in loads)
        covered, gaps = times[0], []
        for since, at in sorted((t - dt.timedelta(n), t) for t, n in loads):
            if since > covered:
                gaps.append((covered, since))
            covered = max(covered, at)
        pauses = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        out[key] = (len(loads), times[-1], len(gaps), sum(int((b - a).total_seconds()) for a, b in gaps),
                    max((a for a, _ in gaps), default=None), int(max(pauses, default=0)))
    return out


@pytest.mark.parametrize("block", [1 << 20, 50])
def test_coverage_gaps(spark, source, block):
    log = spark.read.parquet(f"{source}/sync_log.parquet")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sync_coverage_gaps(log, block).collect()}
    assert found
    same(found, gaps_by_hand(log.collect()))


def test_a_backfill_closes_earlier_gaps(spark):
    """Made-up log lines of one tenant."""
    def load(n, day, days, last="✓ a / T: 5 řádků (incremental)"):
        head = f"2026-03-{day:02d} 00:00:00 - ledger_sync - INFO - [x] "
        return [(n, f"{head}a / T (mode=incremental, backfill=False, days_back={days})"), (n + 1, head + last)]

    start = [(1, "2026-03-01 00:00:00 - ledger_sync - INFO - [x] START (backfill=False)")]
    lines = [*start, *load(2, 1, 2), *load(4, 8, 3), *load(6, 9, 9, "Chyba u a/T: no"), *load(8, 20, 2)]
    day = 86400
    gaps = lambda rows: tuple(sync_coverage_gaps(spark.createDataFrame(rows, "line_no long, line string")).first())[3:]
    at = lambda d: dt.datetime(2026, 3, d)
    assert gaps(lines) == (3, at(20), 2, (4 + 10) * day, at(8), 12 * day)
    assert gaps([*lines, *load(10, 21, 15)]) == (4, at(21), 1, 4 * day, at(1), 12 * day)
    assert gaps([*lines, *load(10, 21, 90)]) == (4, at(21), 0, 0, None, 12 * day)


# --------------------------------------------------------------- expiry --

def test_expiring_stock_equals_a_day_by_day_simulation(spark, source):
    t = {n: [r for r in spark.read.parquet(f"{source}/{n}.parquet").collect() if r.db == CURRENT_DB]
         for n in ("stock_cards", "card_lots", "ph_heads", "ph_rows")}
    today = dt.date(2026, 12, 31)
    code = {c.ID: c.IDS.strip(" ").upper() for c in t["stock_cards"]}
    prices, sold, stock = defaultdict(list), defaultdict(float), defaultdict(lambda: defaultdict(float))
    for c in t["stock_cards"]:
        if c.VNakup is not None:
            prices[code[c.ID]].append(float(c.VNakup))
    recent = {h.ID for h in t["ph_heads"] if dt.date(2026, 9, 22) <= h.Datum.date() <= dt.date(2026, 12, 30)}
    for r in t["ph_rows"]:
        if r.RefAg in recent and r.Kod is not None and r.Mnozstvi is not None:
            sold[r.Kod.strip(" ").upper()] += r.Mnozstvi
    for lot in set(t["card_lots"]):
        if (lot.StavVC or 0) > 0 and lot.DatExp is not None and lot.RefAg in code:
            stock[code[lot.RefAg]][lot.DatExp.date()] += lot.StavVC
    want = {}
    for item, lots in stock.items():
        pace, left, day = max(0.0, sold[item] / 100), dict(lots), today
        while pace and day < max(lots):
            need = pace
            for expires in sorted(left):
                if expires > day:
                    used = min(need, left[expires])
                    left[expires], need = left[expires] - used, need - used
            day += dt.timedelta(1)
        price = sum(prices[item]) / len(prices[item]) if prices[item] else None
        for expires, balance in lots.items():
            rest = round(left[expires], 4)
            want[item, expires] = (balance, max(0, (expires - today).days), pace, rest, None if price is None else rest * price)
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in runbook.expiring_stock_forecast(spark, source).collect()}
    assert want
    # The value inherits the rounding of the amount, so it is held against that.
    same({k: v[:4] for k, v in rows.items()}, {k: v[:4] for k, v in want.items()})
    for (item, _), r in rows.items():
        assert (r[4] is None) == (not prices[item]) and (r[4] is None or math.isclose(
            r[4], r[3] * sum(prices[item]) / len(prices[item]), rel_tol=1e-9, abs_tol=1e-9))


# --------------------------------------------------------------- margin --

def test_till_margin_comes_from_the_named_targets(spark, source):
    found = {(r.month, r.kategorie): tuple(r)[2:] for r in runbook.till_margin_by_category(spark, source).collect()}
    cards = defaultdict(list)
    for c in spark.table("reporting.stock_attributes").collect():
        cards[c.IDS.strip(" ").upper()].append(c)
    want = defaultdict(lambda: [0, None, None, None, 0])
    plus = lambda a, b: a if b is None else b if a is None else a + b
    for r in spark.table("reporting.till_sale_lines").collect():
        mine = cards.get(r.Kod.strip(" ").upper(), [])
        prices = [float(c.VNakup) for c in mine if c.VNakup is not None]
        price = sum(prices) / len(prices) if prices else None
        row = want[r.Datum.date().replace(day=1), min((c.kategorie for c in mine if c.kategorie is not None), default=None)]
        cost = None if price is None or r.Mnozstvi is None else price * r.Mnozstvi
        row[:] = [row[0] + 1, plus(row[1], r.Mnozstvi), plus(row[2], r.Kc), plus(row[3], cost), row[4] + (cost is None)]
    assert len(found) > 10
    same(found, {k: tuple(v) for k, v in want.items()})


# ---------------------------------------------------------------- purge --

def test_purge_deletes_lines_and_headers_that_are_gone(spark, source):
    tables = SourceTables.from_parquet(spark, source)
    store = TableStore(spark, folder("purge"))
    sync_table(store, tables, "till_sale_lines", CURRENT_DB, DEFAULT_AS_OF, 4000)
    before = {r.ID: r for r in store.read("till_sale_lines").collect()}
    less = tables.with_override("ph_rows", tables.table("ph_rows").where("ID % 50 != 0"))
    less = less.with_override("ph_heads", tables.table("ph_heads").where("ID % 70 != 0"))
    heads = {r.ID for r in less.table("ph_heads").collect() if r.db == CURRENT_DB}
    live = {f"PH-{r.ID}" for r in less.table("ph_rows").collect() if r.db == CURRENT_DB and r.RefAg in heads}
    deleted = {r.ID: r for r in purge_deleted_lines(store, less).collect()}
    assert deleted == {k: v for k, v in before.items() if k not in live} != {}
    assert {r.ID: r for r in store.read("till_sale_lines").collect()} == {k: v for k, v in before.items() if k in live}
    assert purge_deleted_lines(store, less).count() == 0


# -------------------------------------------------------------- streams --

def in_files(spark, df, path, parts):
    df.repartition(parts).write.option("maxRecordsPerFile", 500).parquet(path)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_streamed_invoices_do_not_depend_on_arrival(spark, source):
    tables = SourceTables.from_parquet(spark, source)
    heads = tables.table("fa_heads")
    batch = [tuple(r) for r in runbook._conformed(spark, source, "invoice_lines", CURRENT_DB, DEFAULT_AS_OF, None).collect()]
    want = {}
    for row in batch:
        order = [(v is None, v) for v in row[1:]]
        if row[0] not in want or order < want[row[0]][0]:
            want[row[0]] = order, row
    for parts in (2, 5):
        # Some invoices arrive again in later files, also in an older version.
        old = heads.where("ID % 5 = 0").withColumn("DatSave", F.lit(None).cast("timestamp_ntz")).withColumn(
            "DatCreate", F.lit(None).cast("timestamp_ntz")).withColumn("Cislo", F.lit("old"))
        known = heads.where("coalesce(DatSave, DatCreate) IS NOT NULL").select("ID", "db").join(
            tables.table("fa_rows").selectExpr("RefAg AS ID", "db").distinct(), ["ID", "db"])
        again = old.join(known, ["ID", "db"], "left_semi").unionByName(heads.where("ID % 3 = 0"))
        stream = in_files(spark, heads.unionByName(again), f"{folder('heads')}/heads", parts)
        store = TableStore(spark, folder("stream"))
        for _ in range(2):
            upsert_stream.stream_upsert(spark, stream, tables, store, f"{store.root}/_checkpoint", "invoice_lines")
        found = store.read("invoice_lines").drop(upsert_stream.SAVED).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str(row) for _, row in want.values())


def test_run_status_summarises_only_blocks_with_new_lines(spark, sf001):
    log = spark.read.parquet(f"{sf001}/sync_log.parquet")
    middle = log.selectExpr("max(line_no) div 2").first()[0]
    path, state, read = folder("log"), folder("state"), []

    class Blocks(run_status.LogBlocks):
        def lines(self, blocks, epoch_id):
            read.append(set(blocks))
            return super().lines(blocks, epoch_id)

    run_status_blocks, run_status.LogBlocks = run_status.LogBlocks, Blocks
    try:
        for part in (log.where(F.col("line_no") <= middle), log.where((F.col("line_no") > middle) | (F.col("line_no") == 3))):
            part.coalesce(1).write.mode("append").parquet(path)
            stream = spark.readStream.schema(log.schema).parquet(path)
            out = run_status.stream_run_status(spark, stream, f"{state}/state", f"{state}/checkpoint", block_size=100)
    finally:
        run_status.LogBlocks = run_status_blocks
    assert rows_of_spark(out) == rows_of_spark(run_log_summary(log))
    assert len(read) == 2 and read[0] & read[1] <= {0, middle // 100}


# -------------------------------------------------------------- sources --

def test_one_namespace_per_database(spark, sf0001):
    spaces = {}
    for db in ("ledger_2025", "ledger_2026"):
        spaces[db] = f"{db}_test"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {spaces[db]}")
        cards = spark.read.parquet(f"{sf0001}/stock_cards.parquet").where(F.col("db") == db).drop("db")
        path = f"{folder(db)}/cards"
        (cards.drop("EAN") if db == "ledger_2025" else cards).write.parquet(path)
        spark.sql(f"CREATE OR REPLACE VIEW {spaces[db]}.stock_cards AS SELECT * FROM parquet.`{path}`")
    tables = SourceTables.from_namespaces(spark, spaces)
    one = namespace_scan(tables, "stock_cards", "ledger_2026")
    assert len(one.inputFiles()) == spark.table(f"{spaces['ledger_2026']}.stock_cards").inputFiles().__len__()
    assert rows_of_spark(one.select(sorted(one.columns))) == rows_of_spark(
        spark.table(f"{spaces['ledger_2026']}.stock_cards").select(sorted(one.columns)))
    assert {r.db for r in tables.table("stock_cards").select("db").distinct().collect()} == set(spaces)


def test_user_sql_leaves_the_callers_views(spark, sf0001):
    spark.range(3).createOrReplaceTempView("partners")
    tables = SourceTables.from_parquet(spark, sf0001)
    text = "WITH few AS (SELECT * FROM stock_cards) SELECT count(*) AS n FROM few -- all\n;"
    old, new = (run_sql_extract(tables, text, db, DEFAULT_AS_OF, 7) for db in ("ledger_2023", "ledger_2026"))
    count = {r.db: r["count"] for r in tables.table("stock_cards").groupBy("db").count().collect()}
    assert (old.first().n, new.first().n) == (count["ledger_2023"], count["ledger_2026"])
    assert spark.table("partners").count() == 3
    spark.catalog.dropTempView("partners")
