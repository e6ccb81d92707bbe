"""Item, partner and receipt reports, and the repair of targets, worked out again in plain Python."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlift import runbook
from ledgerlift.jobs.reconcile import reconcile_targets
from ledgerlift.jobs.sync import sync_table
from ledgerlift.operators.running import ranked
from ledgerlift.plans.partners import partner_tax_history
from ledgerlift.settings import DEFAULT_AS_OF
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import SourceTables
from ledgerlift.streaming import takings

from plain_documents import Ledger, first_of_each_key

DBS = ["ledger_2023", "ledger_2024", "ledger_2025", "ledger_2026"]
NOW = DBS[-1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.fixture(scope="module")
def ledger(spark, source):
    out = Ledger(spark, source)
    out.tables["stock_cards"] = spark.read.parquet(f"{source}/stock_cards.parquet").collect()
    return out


def item(code):
    return code.strip(" ").upper()


def folder():
    return tempfile.mkdtemp(prefix="ledgerlift-items-")


def near(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-4)


def test_stock_by_month_end(spark, source, ledger):
    t = ledger.tables
    moved = defaultdict(float)
    for heads, lines in (("move_heads", "move_rows"), ("ph_heads", "ph_rows")):
        head = {h.ID: h for h in t[heads] if h.db == NOW and h.Datum.year == 2026}
        for r in t[lines]:
            if r.db == NOW and r.RefAg in head and r.Kod is not None:
                h = head[r.RefAg]
                moved[item(r.Kod), h.Datum.month, h.Direction if heads == "move_heads" else "till"] += r.Mnozstvi or 0
    stock = defaultdict(float)
    for c in t["stock_cards"]:
        if c.db == NOW:
            stock[item(c.IDS)] += c.StavZ or 0
    got = {(r.item, r.month.month): tuple(r)[2:] for r in runbook.stock_by_month_end(spark, source).collect()}
    assert len(got) == 12 * len(stock)
    for code, left in stock.items():
        for month in range(12, 0, -1):
            came, went, sold = (moved[code, month, way] for way in ("in", "out", "till"))
            assert all(map(near, got[code, month], (came, went, sold, left))), (code, month)
            left += went + sold - came


def test_item_classes(spark, source, ledger):
    t = ledger.tables
    amount = {item(c.IDS): Decimal(0) for c in t["stock_cards"] if c.db == NOW}
    for heads, lines in (("fa_heads", "fa_rows"), ("ph_heads", "ph_rows")):
        sales = {h.ID for h in t[heads] if h.db == NOW and h.Datum.year == 2026 and (heads == "ph_heads" or h.RelTpFak in (1, 8))}
        for r in t[lines]:
            if r.db == NOW and r.RefAg in sales and r.Kod is not None and r.Kc is not None and item(r.Kod) in amount:
                amount[item(r.Kod)] += r.Kc
    total = sum(a for a in amount.values() if a > 0)
    want, before = [], Decimal(0)
    for place, (code, a) in enumerate(sorted(amount.items(), key=lambda x: (-x[1], x[0])), 1):
        kind = "C" if a <= 0 else "A" if before < total * 4 / 5 else "B" if before < total * 19 / 20 else "C"
        before += max(a, 0)
        want.append((code, a, place, float(before / total), kind))
    got = sorted(map(tuple, runbook.item_abc_classes(spark, source).collect()), key=lambda r: r[2])
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in want]
    assert all(math.isclose(a[3], b[3]) for a, b in zip(got, want))


def test_places_of_equal_rows_in_many_ranges(spark):
    """Most rows share one value, yet the sort deals them over several ranges."""
    rows = spark.range(5000).select("id", F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("n"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = folder() + "/sorted"
        got = ranked(rows, [F.desc("n"), F.asc("id")], "n", path).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(path).groupBy("_range").count().agg(F.max("count")).first()[0] < 2000
    before = 0
    for place, row in enumerate(got, 1):
        assert (row.position, row.n_before) == (place, before)
        before += row.n
    assert [r.id for r in got] == [*range(4999, 3999, -1), *range(4000)]
    empty = rows.limit(0)
    assert ranked(empty, [F.asc("id")], "n", folder() + "/sorted").count() == 0


def test_reorder_proposal(spark, source, ledger):
    t = ledger.tables
    heads = {(h.db, h.ID): h for h in t["move_heads"] if h.Direction == "in"}
    partners = {(p.db, p.ID): p for p in t["partners"]}
    places = {c.ID: c.IDS for c in t["code_lists"] if c.db == NOW and c.list == "warehouse" and c.ID}
    last = {}
    for r in t["move_rows"]:
        h = heads.get((r.db, r.RefAg))
        if h and r.Kod is not None and (r.Mnozstvi or 0) > 0:
            last[item(r.Kod)] = max(last.get(item(r.Kod), ((dt.datetime.min,),)), ((h.Datum, r.db, r.ID), r, h))
    want = {}
    for c in t["stock_cards"]:
        if c.db == NOW and c.StavZ is not None and c.MinLim is not None and c.StavZ < c.MinLim:
            found = (None,) * 4
            if item(c.IDS) in last:
                _, r, h = last[item(c.IDS)]
                p = partners.get((h.db, h.RefAD))
                name = None if p is None or p.DIC is None else p.Firma if p.Firma is not None else p.Firma2
                found = (h.Datum.date(), r.KcJedn, h.RefAD, name)
            want[c.ID] = (c.IDS, c.Nazev, places.get(c.RefSklad), c.MinLim - c.StavZ, *found)
    assert want and {r.card_id: tuple(r)[1:] for r in runbook.reorder_proposal(spark, source).collect()} == want


def latest_receipts(ledger):
    latest = {}
    for h in ledger.tables["ph_heads"]:
        if h.ID not in latest or h.db > latest[h.ID].db:
            latest[h.ID] = h
    return latest


def test_items_bought_together(spark, source, ledger):
    latest, baskets = latest_receipts(ledger), defaultdict(set)
    for r in ledger.tables["ph_rows"]:
        if r.RefAg in latest and latest[r.RefAg].db == r.db and r.Kod is not None and item(r.Kod):
            baskets[r.RefAg].add(item(r.Kod))
    single = Counter(i for b in baskets.values() for i in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    want = {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items() if n >= 10}
    rows = runbook.bought_together(spark, source).collect()
    assert want and {(r.item_a, r.item_b): tuple(r)[2:5] for r in rows} == want and len(rows) == len(want)
    assert all(math.isclose(r.lift, r.receipts * len(baskets) / (r.receipts_a * r.receipts_b)) for r in rows)


def history_by_hand(ledger):
    lands = {(c.db, c.ID): c.IDS for c in ledger.tables["code_lists"] if c.list == "country" and c.ID}
    states = defaultdict(dict)
    for p in ledger.tables["partners"]:
        states[p.ID][DBS.index(p.db)] = (lands.get((p.db, p.RefZeme), "CZ"), p.DIC is not None)
    out = set()
    for partner, years in states.items():
        start = None
        for y in range(4):
            if y in years:
                start = y if start is None or years.get(y - 1) != years[y] else start
                if years.get(y + 1) != years[y]:
                    out.add((partner, DBS[start], DBS[y], y - start + 1, *years[y], y == 3))
    return out


def test_partner_history(spark, source, ledger):
    rows = [tuple(r) for r in runbook.partner_tax_history(spark, source).collect()]
    assert set(rows) == history_by_hand(ledger) and len(rows) == len(set(rows))


def test_partner_history_of_databases_kept_apart(spark, source, ledger):
    spaces = {db: f"apart_{db}_{os.path.basename(source).replace('.', '_')}" for db in DBS}
    for db, space in spaces.items():
        spark.sql(f"CREATE DATABASE {space}")
        for name in ("partners", "code_lists"):
            spark.read.parquet(f"{source}/{name}.parquet").where(F.col("db") == db).drop("db").write.saveAsTable(f"{space}.{name}")
    found = partner_tax_history(SourceTables.from_namespaces(spark, spaces), DBS)
    assert {tuple(r) for r in found.collect()} == history_by_hand(ledger)


def takings_by_hand(ledger):
    codes = {(c.db, c.list, c.ID): c.IDS for c in ledger.tables["code_lists"] if c.ID}
    lines, out = defaultdict(list), {}
    for r in ledger.tables["ph_rows"]:
        if r.Kod is not None:
            lines[r.db, r.RefAg].append(r.Kc)
    for h in latest_receipts(ledger).values():
        if found := lines.get((h.db, h.ID)):
            key = (h.Datum.date(), codes.get((h.db, "till", h.RefKasa)), codes.get((h.db, "payment", h.RelForUh)))
            receipts, n, known = out.get(key, (0, 0, []))
            out[key] = (receipts + 1, n + len(found), known + [x for x in found if x is not None])
    return {k: (a, b, sum(c) if c else None) for k, (a, b, c) in out.items()}


@pytest.mark.parametrize("newest_first", [True, False])
def test_takings_in_any_order_and_after_a_restart(spark, source, ledger, newest_first):
    root, heads = folder(), spark.read.parquet(f"{source}/ph_heads.parquet")
    store, tables = TableStore(spark, f"{root}/store"), SourceTables.from_parquet(spark, source)
    os.mkdir(f"{root}/in")
    stream = spark.readStream.schema(heads.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    order = sorted(DBS, reverse=newest_first)
    # The first database arrives once more at the end.
    for part in (order[:2], [order[2], order[3], order[0]]):
        for db in part:
            heads.where(F.col("db") == db).coalesce(1).write.mode("append").parquet(f"{root}/in")
        found = takings.stream_takings(stream, tables, store, f"{root}/checkpoint")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == takings_by_hand(ledger)


def test_neglected_targets_are_mended(spark, source, ledger):
    store, tables = TableStore(spark, folder()), SourceTables.from_parquet(spark, source)
    names = ("invoice_lines", "goods_issue_lines")
    sync_table(store, tables, names[0], "ledger_2025", DEFAULT_AS_OF, 4000)
    sync_table(store, tables, names[0], NOW, DEFAULT_AS_OF, 300)
    want, kept = {}, {}
    for name in names:
        old = {r.ID: r.asDict() for r in store.read(name).collect()} if store.exists(name) else {}
        columns = store.read(name).columns if old else runbook.goods_issue_lines(spark, source).columns
        truth = first_of_each_key(ledger.documents(name, days=None), columns)
        kept[name] = old | truth
        for key, row in truth.items():
            was = old.get(key)
            lines = want.setdefault((name, row["Datum"].date().replace(day=1)), [0, 0, 0, 0.0])
            lines[0] += 1
            if was != row:
                lines[1 if was is None else 2] += 1
                lines[3] += abs((row["Kc"] or 0) - ((was or {}).get("Kc") or 0))
    first = {(r.table_name, r.month): tuple(r)[2:] for r in reconcile_targets(store, tables, names=names).collect()}
    assert first.keys() == want.keys() and all(all(map(near, first[k], want[k])) for k in want)
    assert any(r[1] for r in want.values()) and any(r[2] for r in want.values())
    for name in names:
        assert {r.ID: r.asDict() for r in store.read(name).collect()} == kept[name]
    again = reconcile_targets(store, tables, names=names).collect()
    assert len(again) == len(want) and not any(r.missing or r.stale or r.amount_off for r in again)
