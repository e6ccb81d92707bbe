"""Document extracts and the targets made of them, against rows worked out in plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlift import runbook
from ledgerlift.plans.extracts import INVOICES, TILL_SALES, GOODS_RECEIPTS, document_lines
from ledgerlift.sources.tables import SourceTables

from plain_documents import FAMILIES, Ledger, conformed, first_of_each_key

DBS = ["ledger_2023", "ledger_2024", "ledger_2025", "ledger_2026"]


@pytest.fixture(scope="module")
def source(odd):
    return odd


@pytest.fixture(scope="module")
def ledger(spark, source):
    return Ledger(spark, source)


def bag(rows):
    """Rows with their columns by name, each as often as it occurs; NaN equals itself."""
    return Counter(tuple(sorted((k, "NaN" if v != v else v) for k, v in row.items())) for row in rows)


def dicts(df):
    return [r.asDict() for r in df.collect()]


# ------------------------------------------------------- made-up ledger --

T = dt.datetime(2026, 12, 30, 15)


def made_up(spark):
    """A few documents that show every rule of the extracts; all names are invented."""
    frame = lambda schema, *rows: spark.createDataFrame([(*r, "x") for r in rows], f"{schema}, db string")
    head = "ID long, Cislo string, Datum timestamp_ntz, DatSave timestamp_ntz, DatCreate timestamp_ntz, RefCin long, RefStr long, RelStorn long, RefAD long"
    line = "ID long, RefAg long, RefCin long, RefStr long, Kod string, SText string, VCislo string, Mnozstvi double, KcJedn decimal(19,4), Sleva double, Kc decimal(19,4)"
    unit = (Decimal("2.5000"), None, Decimal("5.0000"))
    return SourceTables.from_frames(spark, {
        "fa_heads": frame(f"{head}, RelTpFak long",
                          (1, "F1 ", T, T, None, 7, 0, None, 1, 1), (2, "F2", T, None, T, None, None, 1, 9, 99),
                          (3, "old", T, dt.datetime(2026, 1, 1), T, 7, 7, None, 1, 1), (4, "never", T, None, None, 7, 7, None, 1, 1)),
        "fa_rows": frame(f"{line}, Prenes double", (10, 1, 0, 8, None, "text", None, 2.0, *unit, 1.0), (11, 1, 9, None, "A", None, "L", 2.0, *unit, None),
                         (12, 3, 0, 0, "A", None, None, 1.0, *unit, None), (13, 77, 0, 0, "A", None, None, 1.0, *unit, None)),
        "ph_heads": frame(f"{head}, Pozn string, Pozn2 string, Firma string, Jmeno string, SText string, RelForUh long, RefKasa long",
                          (1, "P1", T, T, None, 7, 8, None, 2, "note", None, " typed", "Jan", "receipt", 3, 99), (2, "P2", T, T, None, 7, 8, None, 2, *[None] * 5, 3, 4)),
        "ph_rows": frame(line, (20, 1, None, 0, "", None, None, -1.0, *unit), (21, 2, None, 0, None, "only text", None, None, *unit)),
        "move_heads": frame(f"{head}, Direction string, RefSklad long, AUcet string",
                            (1, "M1", T, T, None, 0, 0, None, None, "in", 5, "head"), (2, "M2", T, T, None, 0, 0, None, None, "out", 5, "head")),
        "move_rows": frame(f"{line}, Prenes double, AUcet string", (30, 1, 0, 0, "A", None, None, 1.0, *unit, None, None),
                           (31, 1, 0, 0, "A", None, None, 1.0, *unit, None, ""), (32, 2, 0, 0, "A", None, None, 1.0, *unit, None, None)),
        "partners": frame("ID long, DIC string, Firma string, Firma2 string, RefZeme long", (1, "CZ1", None, "second", 6), (2, None, "hidden", "hidden", 66)),
        "code_lists": frame("ID long, list string, IDS string, SText string", (7, "activity", "a7", "Seven"), (8, "centre", "c8", "Eight"),
                            (7, "centre", "c7", None), (6, "country", "SK", None), (3, "payment", "cash", None), (4, "till", "t4", "Four"),
                            (5, "warehouse", "w5", "Five"), (0, "activity", "zero", "zero")),
    })


def test_rules_of_the_extracts(spark):
    tables = made_up(spark)

    def rows(family, *columns):
        out = document_lines(tables, family, "x", dt.datetime(2026, 12, 31), 7).collect()
        return sorted(tuple(r[c] for c in columns) for r in out)

    # The bare key is an invoice without lines; the line's references win over the header's, 0 is unset.
    assert rows(INVOICES, "ID", "TypDokladu", "CisloDokladu", "KodCinnost", "RefCin", "KodStredisko", "Firma", "KodZeme", "Kod", "Datum") == [
        ("FA-", "(jiné)", "F2", None, None, None, None, "CZ", None, T.date()),
        ("FA-10", "faktura vydaná", "F1 ", "a7", 7, "c8", "second", "SK", None, T.date()),
        ("FA-11", "faktura vydaná", "F1 ", None, 9, None, "second", "SK", "A", T.date())]
    assert rows(TILL_SALES, "ID", "Kod", "Firma", "Firma_1", "KodZeme", "TypUhrady", "KodKasa", "HlavickaSText", "Mnozstvi") == [
        ("PH-20", "", None, " typed", "CZ", "cash", None, "receipt", -1.0)]
    assert rows(GOODS_RECEIPTS, "ID", "AUcet", "Sklad", "Kc") == [
        ("SKPP-30", "head", "Five", Decimal("5.0000")), ("SKPP-31", "", "Five", Decimal("5.0000"))]


# ----------------------------------------------------------- whole tables --

@pytest.mark.parametrize("days", [7, 400])
@pytest.mark.parametrize("name", FAMILIES)
def test_extracts(spark, source, ledger, name, days):
    assert bag(dicts(getattr(runbook, name)(spark, source, days_back=days))) == bag(ledger.documents(name, days=days))


@pytest.mark.parametrize("name", FAMILIES)
def test_sync_keeps_one_row_per_key(spark, source, ledger, name):
    target = getattr(runbook, f"sync_{name}")(spark, source)
    assert bag(dicts(target)) == bag(first_of_each_key(ledger.documents(name), target.columns).values())


@pytest.mark.parametrize("job, name", [
    ("backfill_invoice_lines", "invoice_lines"), ("backfill_till_sale_lines", "till_sale_lines"), ("backfill_last_wins", "goods_receipt_lines")])
def test_the_latest_database_wins_in_a_backfill(spark, source, ledger, job, name):
    target = getattr(runbook, job)(spark, source)
    want = {}
    for db in DBS:
        want |= first_of_each_key(ledger.documents(name, db, 4000), target.columns)
    assert bag(dicts(target)) == bag(want.values())


def test_full_backfill_appends_every_database(spark, source, ledger):
    rows = [conformed(r) for db in DBS for r in ledger.documents("invoice_lines", db, 4000)]
    assert bag(dicts(runbook.backfill_append(spark, source))) == bag(rows)


def test_upsert_of_another_database(spark, source, ledger):
    target = runbook.sink_upsert(spark, source)
    new = first_of_each_key(ledger.documents("till_sale_lines", days=400), target.columns)
    old = [conformed(r) for r in ledger.documents("till_sale_lines", "ledger_2025", 400)]
    assert bag(dicts(target)) == bag([*new.values(), *(r for r in old if r["ID"] not in new)])


def test_streamed_till_sales(spark, source, ledger):
    target = runbook.stream_upsert_till_sale_lines(spark, source)
    assert bag(dicts(target)) == bag(first_of_each_key(ledger.documents("till_sale_lines", days=None), target.columns).values())


def test_runs_from_a_stored_mark(spark, source, ledger):
    mark = dt.date(2026, 12, 1)
    marked = [r for r in ledger.documents("invoice_lines", days=None) if r["Datum"] >= mark]
    assert bag(dicts(runbook.filter_since_watermark(spark, source, mark=mark))) == bag(marked)
    assert bag(dicts(runbook.filter_since_watermark(spark, source, mark=None))) == bag(ledger.documents("invoice_lines"))
    runs = [dt.datetime(2026, 12, day) for day in (29, 30, 31)]
    for job, by_mark in ((runbook.incremental_watermark_sync, True), (runbook.incremental_runs_sequence, False)):
        target, want, mark = job(spark, source), {}, None
        for as_of in runs:
            rows = ledger.documents("invoice_lines", as_of=as_of)
            if mark:
                rows = [r for r in ledger.documents("invoice_lines", days=None) if r["Datum"] >= mark]
            want |= first_of_each_key(rows, target.columns)
            mark = max((r["Datum"] for r in rows), default=as_of.date()) if by_mark else None
        assert bag(dicts(target)) == bag(want.values())


def test_marks_and_status(spark, source, ledger):
    state = {r.table_name: r for r in runbook.sync_watermarks(spark, source).collect()}
    for name in FAMILIES:
        rows, found = ledger.documents(name), state.pop(name)
        assert found.last_max_date == max((r["Datum"] for r in rows), default=dt.date(2026, 12, 31))
        assert (found.records_synced, found.sync_mode, found.updated_at) == (len(rows), "incremental", dt.datetime(2026, 12, 31))
    assert not state
    status = runbook.sync_status(spark, source).collect()
    assert [(r.position, r.table_name) for r in sorted(status, key=lambda r: r.position)] == list(enumerate(sorted(FAMILIES), 1))


def test_unified_lines_and_amounts(spark, source, ledger):
    unified = runbook.unified_document_lines(spark, source)
    empty = dict.fromkeys(unified.columns)
    assert bag(dicts(unified)) == bag(empty | conformed(r) for name in FAMILIES for r in ledger.documents(name))
    groups = defaultdict(list)
    for name in FAMILIES:
        for r in ledger.documents(name, days=4000):
            groups[r["Agenda"], r["Datum"].replace(day=1)].append(r)
    amounts = {(r.Agenda, r.month): r for r in runbook.document_amounts_by_month(spark, source).collect()}
    assert amounts.keys() == groups.keys()
    for key, rows in groups.items():
        assert (amounts[key].lines, amounts[key].documents) == (len(rows), len({r["CisloDokladu"] for r in rows}))
        for column, total in (("Kc", amounts[key].amount), ("Mnozstvi", amounts[key].quantity)):
            values = [float(r[column]) for r in rows if r[column] is not None and r[column] == r[column]]
            assert total is None if not values else math.isclose(total, math.fsum(values), rel_tol=1e-9, abs_tol=1e-6)


def test_row_counts_of_every_extract(spark, source, ledger):
    counts = {(r.database, r.table_name): r.rows for r in runbook.load_row_counts(spark, source).collect()}
    for db in DBS:
        for name in FAMILIES:
            assert counts[db, name] == len(ledger.documents(name, db))
        for name in ("stock_levels", "stock_prices", "stock_attributes", "stock_lots"):
            assert counts[db, name] == getattr(runbook, name)(spark, source, db=db).count()


def test_colliding_keys(spark, source, ledger):
    found = {(r.table_name, r.ID): (r.databases, r.winner, r.differs) for r in runbook.key_collision_report(spark, source).collect()}
    want = {}
    for name in FAMILIES:
        held = defaultdict(lambda: defaultdict(set))
        for db in DBS:
            for r in ledger.documents(name, db, 4000):
                held[r["ID"]][db].add(tuple(sorted((k, v) for k, v in conformed(r).items())))
        for key, dbs in held.items():
            if len(dbs) > 1:
                want[name, key] = sorted(dbs), max(dbs, key=DBS.index), len(set().union(*dbs.values())) > 1
    assert found == want


def test_dangling_references(spark, source, ledger):
    found = {(r.table_name, r.column_name, r.db): (r.checked, r.dangling) for r in runbook.dangling_reference_report(spark, source).collect()}
    for table, column, kind in (("fa_rows", "RefAg", "fa_heads"), ("ph_heads", "RefAD", "partners"), ("ph_heads", "RefKasa", "till"), ("move_rows", "RefStr", "centre")):
        rows = ledger.tables.get(kind) or [r for r in ledger.tables["code_lists"] if r.list == kind]
        known = {(r.db, r.ID) for r in rows}
        for db in DBS:
            refs = [r[column] for r in ledger.tables[table] if r.db == db and r[column]]
            assert found[table, column, db] == (len(refs), sum((db, ref) not in known for ref in refs))


# ------------------------------------------------------------------ plans --

def test_invoice_columns_and_types(spark, sf001):
    df = runbook.invoice_lines(spark, sf001)
    assert df.columns[:4] == ["ID", "Agenda", "TypDokladu", "CisloDokladu"]
    types = dict(df.dtypes)
    assert types["Datum"] == "date" and types["KcJedn"] == "decimal(19,4)" and types["RefCin"] == "bigint"


def test_a_window_over_years_looks_up_at_header_grain(spark, sf001):
    """Then it has the plan of a run without a window; a short one reads the headers again to find few lines."""
    def scans(days):
        tables = SourceTables.from_parquet(spark, sf001)
        plan = document_lines(tables, INVOICES, DBS, dt.datetime(2026, 12, 31), days)._jdf.queryExecution().sparkPlan().toString()
        return plan.count("FileScan")

    assert scans(4000) == scans(None) < scans(7)


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = runbook.till_sale_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "DatSave" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
