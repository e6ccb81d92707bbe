"""Ready-to-run jobs over a folder of source tables, one function per job.

Each function takes a SparkSession and the folder holding the source
tables (``<folder>/<table>.parquet``), runs the job with its documented
defaults, and returns the result as a DataFrame.  Jobs that publish targets
write them under a fresh folder below ``spark.checkpoint.dir`` and return
the target as read back.  Keyword arguments override the defaults.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions import expressions as X
from ledgerlift.functions.convert import coerce_double as _coerce_double
from ledgerlift.functions.convert import coerce_timestamp as _coerce_timestamp
from ledgerlift.functions.convert import render_string as _render_string
from ledgerlift.operators import filters
from ledgerlift.operators.conform import conform_schema as _conform_schema
from ledgerlift.operators.dedupe import dedupe_by_key as _dedupe_by_key
from ledgerlift.operators.joins import join_header_lines as _join_header_lines
from ledgerlift.operators.joins import join_lookup as _join_lookup
from ledgerlift.operators.joins import join_partners
from ledgerlift.jobs.state import SyncState
from ledgerlift.jobs.sync import SyncConfig, TableJob, backfill_table, conformed_extract, sync_sql_file, sync_table
from ledgerlift.jobs.sync import sync_dataset as _sync_dataset
from ledgerlift.jobs.sync import sync_tenants as _sync_tenants
from ledgerlift.operators.merge import upsert_stats as _upsert_stats
from ledgerlift.plans.extracts import ATTRIBUTE_ROLES, DOCUMENT_FAMILIES, EXTRACTS, extract
from ledgerlift.plans import items as _items
from ledgerlift.plans import partners as _partners
from ledgerlift.plans import reports as _reports
from ledgerlift.plans import runlog as _runlog
from ledgerlift.plans.reports import load_row_counts as _load_row_counts
from ledgerlift.settings import (
    BACKFILL_DAYS_BACK, CURRENT_DB, DAYS_BACK, DEFAULT_AS_OF, all_databases, apply_session_conf, run_folder,
)
from ledgerlift.sinks.publish import sink_append as _sink_append
from ledgerlift.sinks.publish import sink_bootstrap as _sink_bootstrap
from ledgerlift.sinks.publish import sink_replace as _sink_replace
from ledgerlift.sinks.publish import sink_upsert as _sink_upsert
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.sql_extract import run_sql_extract_file
from ledgerlift.sources.tables import SourceTables
from ledgerlift.streaming import run_status as _run_status
from ledgerlift.streaming import takings as _takings
from ledgerlift.streaming import upsert_stream as _upsert_stream
from ledgerlift.streaming.files import table_stream
from ledgerlift.sources.tables import namespace_scan as _namespace_scan


DOCUMENT_TABLES = tuple(f.name for f in DOCUMENT_FAMILIES)


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    """Source tables of a folder as they are now: each call lists their files anew."""
    apply_session_conf(spark)
    return SourceTables.from_parquet(spark, source_dir)


# ------------------------------------------------------------- extracts --

def invoice_lines(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Invoice lines of one database, flattened, for documents saved recently."""
    return extract(_tables(spark, source_dir), "invoice_lines", db, X.as_timestamp_literal(as_of), days_back)


def till_sale_lines(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Coded till sale lines of one database with payment method, till and notes."""
    return extract(_tables(spark, source_dir), "till_sale_lines", db, X.as_timestamp_literal(as_of), days_back)


def goods_receipt_lines(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Coded stock receipt lines of one database with warehouse and inherited account."""
    return extract(_tables(spark, source_dir), "goods_receipt_lines", db, X.as_timestamp_literal(as_of), days_back)


def goods_issue_lines(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Coded stock issue lines of one database, like receipts but outgoing."""
    return extract(_tables(spark, source_dir), "goods_issue_lines", db, X.as_timestamp_literal(as_of), days_back)


def stock_levels(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Every stock card of one database with level, minimum and warehouse."""
    return extract(_tables(spark, source_dir), "stock_levels", db)


def stock_prices(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Reporting-visible stock cards once per price list entry."""
    return extract(_tables(spark, source_dir), "stock_prices", db)


def stock_attributes(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Every stock card with warehouse, five attribute labels, flag and purchase price."""
    return extract(_tables(spark, source_dir), "stock_attributes", db)


def stock_lots(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Stock cards with each live lot (non-zero balance, known expiry)."""
    return extract(_tables(spark, source_dir), "stock_lots", db)


# ------------------------------------------------------- row operators --

def filter_visible(spark, source_dir) -> DataFrame:
    """Stock cards flagged for reporting."""
    return filters.filter_visible(_tables(spark, source_dir).table("stock_cards"))


def filter_live_lots(spark, source_dir) -> DataFrame:
    """Lots with a non-zero balance and a known expiry date."""
    return filters.filter_live_lots(_tables(spark, source_dir).table("card_lots"))


def filter_coded_lines(spark, source_dir) -> DataFrame:
    """Till sale lines that carry an item code."""
    return filters.filter_coded_lines(_tables(spark, source_dir).table("ph_rows"))


def filter_lookback(spark, source_dir, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Stock movement headers saved, or else created, in the look-back window."""
    heads = _tables(spark, source_dir).table("move_heads")
    return filters.filter_lookback(heads, X.as_timestamp_literal(as_of), days_back)


def project_tagged(spark, source_dir) -> DataFrame:
    """Till sale headers renamed for reporting, tagged with their document family."""
    heads = _tables(spark, source_dir).table("ph_heads")
    return heads.select(
        F.lit("prodejky").alias("Agenda"), "db", F.col("ID").alias("HeadID"),
        F.col("Cislo").alias("CisloDokladu"), F.col("SText").alias("HlavickaSText"),
    )


def namespace_scan(spark, source_dir, name="fa_heads", database=CURRENT_DB) -> DataFrame:
    """One logical table resolved against one source database."""
    return _namespace_scan(_tables(spark, source_dir), name, database)


def join_header_lines(spark, source_dir) -> DataFrame:
    """Invoice headers with their lines; headers without lines stay as one row."""
    t = _tables(spark, source_dir)
    joined = _join_header_lines(t.table("fa_heads"), t.table("fa_rows"), how="left")
    return joined.select("db", F.col("ID").alias("HeadID"), "Cislo", F.col("r_ID").alias("LineID"),
                         F.col("r_Kod").alias("Kod"), F.col("r_Kc").alias("Kc"))


def join_required_child(spark, source_dir) -> DataFrame:
    """Till sale headers joined to their coded lines only."""
    t = _tables(spark, source_dir)
    lines = filters.filter_coded_lines(t.table("ph_rows"))
    joined = _join_header_lines(t.table("ph_heads"), lines, how="inner")
    return joined.select("db", F.col("ID").alias("HeadID"), "Cislo", F.col("r_ID").alias("LineID"),
                         F.col("r_Kod").alias("Kod"))


def join_lookup(spark, source_dir) -> DataFrame:
    """Till code and label for each till sale header."""
    t = _tables(spark, source_dir)
    heads = t.table("ph_heads").select("db", "ID", "RefKasa")
    return _join_lookup(heads, t.table("code_lists"), "till", F.col("RefKasa"), KodKasa="IDS", Kasa="SText")


def join_fallback_key(spark, source_dir) -> DataFrame:
    """Cost centre of each till sale line, by the line's reference or else the header's."""
    t = _tables(spark, source_dir)
    heads = t.table("ph_heads").select("db", "ID", "RefStr")
    joined = _join_header_lines(heads, t.table("ph_rows").select("ID", "db", "RefAg", "RefStr"), how="inner")
    joined = joined.withColumn("_ref", X.inherit_reference("r_RefStr", "RefStr"))
    joined = _join_lookup(joined, t.table("code_lists"), "centre", F.col("_ref"),
                          KodStredisko="IDS", Stredisko="SText")
    return joined.select("db", F.col("r_ID").alias("LineID"), F.col("_ref").alias("RefStr"),
                         "KodStredisko", "Stredisko")


def join_snowflake(spark, source_dir) -> DataFrame:
    """Each invoice's partner country, two hops away, defaulting to CZ."""
    t = _tables(spark, source_dir)
    heads = join_partners(t.table("fa_heads").select("db", "ID", "RefAD"), t.table("partners"))
    heads = _join_lookup(heads, t.table("code_lists"), "country", F.col("_p_RefZeme"), KodZeme="IDS")
    return heads.select("db", "ID", "RefAD", F.col("_p_RefZeme").alias("RefZeme"),
                        F.coalesce(F.col("KodZeme"), F.lit("CZ")).alias("KodZeme"))


def join_role_playing(spark, source_dir) -> DataFrame:
    """Five attribute labels on each stock card from one shared list."""
    t = _tables(spark, source_dir)
    cards = t.table("stock_cards")
    for out, ref in ATTRIBUTE_ROLES:
        cards = _join_lookup(cards, t.table("code_lists"), "attribute", F.col(ref), **{out: "SText"})
    return cards.select("db", "ID", *[out for out, _ in ATTRIBUTE_ROLES])


def join_bridge_fanout(spark, source_dir) -> DataFrame:
    """Each stock card once per price list entry; unpriced cards keep one row."""
    t = _tables(spark, source_dir)
    cards = t.table("stock_cards").select("db", "ID", "IDS")
    prices = t.table("card_prices").select(F.col("db").alias("c_db"), F.col("RefAg").alias("c_RefAg"),
                                           "RefSkCeny", "ProdejC")
    joined = cards.join(prices, (F.col("db") == F.col("c_db")) & (F.col("ID") == F.col("c_RefAg")), "left")
    joined = _join_lookup(joined, t.table("code_lists"), "price_list", F.col("RefSkCeny"), typ_ceny="IDS")
    return joined.select("db", "ID", "IDS", "RefSkCeny", "typ_ceny", "ProdejC")


# ---------------------------------------------------- scalar functions --

def prefixed_key(spark, source_dir) -> DataFrame:
    """Invoice line keys: family prefix plus line id, or the bare prefix."""
    t = _tables(spark, source_dir)
    joined = _join_header_lines(t.table("fa_heads").select("db", "ID"), t.table("fa_rows").select("ID", "db", "RefAg"))
    return joined.select("db", F.col("ID").alias("HeadID"), F.col("r_ID").alias("LineID"),
                         X.prefixed_key("FA-", "r_ID").alias("ID"))


def decode_document_type(spark, source_dir) -> DataFrame:
    """Invoice type labels."""
    heads = _tables(spark, source_dir).table("fa_heads")
    return heads.select("db", "ID", "RelTpFak", X.decode_document_type("RelTpFak").alias("TypDokladu"))


def truncate_to_date(spark, source_dir) -> DataFrame:
    """Lot expiry dates without the time of day."""
    lots = _tables(spark, source_dir).table("card_lots")
    return lots.select("RefAg", "db", "VCislo", "DatExp", X.truncate_to_date("DatExp").alias("datum_expirace"))


def inherit_reference(spark, source_dir) -> DataFrame:
    """Invoice lines' activity: the line's reference, or else the header's."""
    t = _tables(spark, source_dir)
    joined = _join_header_lines(t.table("fa_heads").select("db", "ID", "RefCin"),
                                t.table("fa_rows").select("ID", "db", "RefAg", "RefCin"), how="inner")
    return joined.select("db", F.col("r_ID").alias("LineID"), X.inherit_reference("r_RefCin", "RefCin").alias("RefCin"))


def coalesce_default(spark, source_dir) -> DataFrame:
    """Stock movement lines' account: the line's, or else the header's."""
    t = _tables(spark, source_dir)
    joined = _join_header_lines(t.table("move_heads").select("db", "ID", "AUcet"),
                                t.table("move_rows").select("ID", "db", "RefAg", "AUcet"), how="inner")
    return joined.select("db", F.col("r_ID").alias("LineID"), X.coalesce_default("r_AUcet", "AUcet").alias("AUcet"))


def company_if_registered(spark, source_dir) -> DataFrame:
    """Invoice partner's company name, only for VAT-registered partners."""
    t = _tables(spark, source_dir)
    heads = join_partners(t.table("fa_heads").select("db", "ID", "RefAD"), t.table("partners"))
    return heads.select("db", "ID", X.company_if_registered("_p_DIC", "_p_Firma", "_p_Firma2").alias("Firma"))


def coerce_double(spark, source_dir) -> DataFrame:
    """Account texts and unit prices converted to doubles."""
    t = _tables(spark, source_dir)
    heads = t.table("move_heads")
    rows = t.table("ph_rows")
    text = heads.select(F.lit("AUcet").alias("part"), "db", "ID",
                        _coerce_double(F.col("AUcet"), heads.schema["AUcet"].dataType).alias("value"))
    money = rows.select(F.lit("KcJedn").alias("part"), "db", "ID",
                        _coerce_double(F.col("KcJedn"), rows.schema["KcJedn"].dataType).alias("value"))
    return text.unionByName(money)


def coerce_timestamp(spark, source_dir) -> DataFrame:
    """Log line times parsed as date-times and as dates."""
    log = _tables(spark, source_dir).table("sync_log").dropDuplicates(["line_no"])
    ts = F.substring("line", 1, 19)
    day = F.substring("line", 1, 10)
    return log.select(
        "line_no",
        _coerce_timestamp(ts, log.schema["line"].dataType).alias("ts"),
        _coerce_timestamp(day, log.schema["line"].dataType).alias("date10"),
    )


def render_string(spark, source_dir) -> DataFrame:
    """Every stock card column rendered as text in the target format."""
    cards = _tables(spark, source_dir).table("stock_cards")
    return cards.select(*[_render_string(F.col(f.name), f.dataType).alias(f.name) for f in cards.schema.fields])


def conform_schema(spark, source_dir) -> DataFrame:
    """Invoice lines conformed to the target schema."""
    return _conform_schema(_tables(spark, source_dir).table("fa_rows"))


def dedupe_by_key(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """One lot per lot number in one database, the largest balance first."""
    lots = _tables(spark, source_dir).scoped("card_lots", db)
    return _dedupe_by_key(lots, "VCislo", order=[("StavVC", "desc")])


# ------------------------------------------------------------ sync jobs --

def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, run_folder(spark, label))


def _sync_one(spark, source_dir, table, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    store = _store(spark, f"sync_{table}")
    sync_table(store, _tables(spark, source_dir), table, db, X.as_timestamp_literal(as_of), days_back)
    return store.read(table)


def sync_invoice_lines(spark, source_dir, **kw) -> DataFrame:
    """Normal incremental run of the invoice target (upsert by line ID); the target as read back."""
    return _sync_one(spark, source_dir, "invoice_lines", **kw)


def sync_till_sale_lines(spark, source_dir, **kw) -> DataFrame:
    """Normal incremental run of the till sale target; the target as read back."""
    return _sync_one(spark, source_dir, "till_sale_lines", **kw)


def sync_goods_receipt_lines(spark, source_dir, **kw) -> DataFrame:
    """Normal incremental run of the stock receipt target; the target as read back."""
    return _sync_one(spark, source_dir, "goods_receipt_lines", **kw)


def sync_goods_issue_lines(spark, source_dir, **kw) -> DataFrame:
    """Normal incremental run of the stock issue target; the target as read back."""
    return _sync_one(spark, source_dir, "goods_issue_lines", **kw)


def sync_stock_levels(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Full run replacing the stock level target; the target as read back."""
    return _sync_one(spark, source_dir, "stock_levels", db)


def sync_stock_prices(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Full run replacing the stock price target; the target as read back."""
    return _sync_one(spark, source_dir, "stock_prices", db)


def sync_stock_attributes(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Full run replacing the stock attribute target; the target as read back."""
    return _sync_one(spark, source_dir, "stock_attributes", db)


def sync_stock_lots(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Full run replacing the stock lot target; the target as read back."""
    return _sync_one(spark, source_dir, "stock_lots", db)


def sync_dataset(spark, source_dir, backfill=False, database=None, only=None, as_of=DEFAULT_AS_OF,
                 config: SyncConfig = SyncConfig()) -> DataFrame:
    """One tenant's run over the chosen tables and databases; one outcome row per pair."""
    store = _store(spark, "sync_dataset")
    report = _sync_dataset(spark, store, _tables(spark, source_dir), config, backfill, database, only,
                           X.as_timestamp_literal(as_of))
    return report


def _backfill(spark, source_dir, table, mode=None, database=None, as_of=DEFAULT_AS_OF,
              days_back=BACKFILL_DAYS_BACK) -> DataFrame:
    dbs = SyncConfig().databases(True, database)
    store = _store(spark, f"backfill_{table}")
    backfill_table(store, _tables(spark, source_dir), table, dbs, X.as_timestamp_literal(as_of), days_back, mode)
    return store.read(table)


def backfill_invoice_lines(spark, source_dir, **kw) -> DataFrame:
    """Invoice target backfilled from every database, the latest database winning each key."""
    return _backfill(spark, source_dir, "invoice_lines", **kw)


def backfill_till_sale_lines(spark, source_dir, **kw) -> DataFrame:
    """Till sale target backfilled from every database, the latest database winning each key."""
    return _backfill(spark, source_dir, "till_sale_lines", **kw)


def backfill_stock_levels(spark, source_dir, **kw) -> DataFrame:
    """Stock level target backfilled by appending every database's rows."""
    return _backfill(spark, source_dir, "stock_levels", **kw)


def backfill_append(spark, source_dir, **kw) -> DataFrame:
    """Invoice lines backfilled in full mode: every database's rows appended."""
    return _backfill(spark, source_dir, "invoice_lines", mode="full", **kw)


def backfill_last_wins(spark, source_dir, **kw) -> DataFrame:
    """Stock receipt lines backfilled by key, the latest database winning."""
    return _backfill(spark, source_dir, "goods_receipt_lines", mode="incremental", **kw)


# ---------------------------------------------------------------- sinks --

def _conformed(spark, source_dir, table, db, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    return conformed_extract(_tables(spark, source_dir), table, db, X.as_timestamp_literal(as_of), days_back).drop("db")


def sink_replace(spark, source_dir, old_db="ledger_2025", new_db=CURRENT_DB) -> DataFrame:
    """A stock level target of one database replaced by another database's rows."""
    store = _store(spark, "sink_replace")
    store.publish("stock_levels", _conformed(spark, source_dir, "stock_levels", old_db))
    with store.staging("stock_levels", _conformed(spark, source_dir, "stock_levels", new_db)) as staged:
        _sink_replace(store, "stock_levels", staged.frame)
    return store.read("stock_levels")


def sink_append(spark, source_dir, old_db="ledger_2025", new_db=CURRENT_DB) -> DataFrame:
    """A stock level target of one database with another database's rows appended."""
    store = _store(spark, "sink_append")
    store.publish("stock_levels", _conformed(spark, source_dir, "stock_levels", old_db))
    with store.staging("stock_levels", _conformed(spark, source_dir, "stock_levels", new_db)) as staged:
        _sink_append(store, "stock_levels", staged.frame)
    return store.read("stock_levels")


def sink_upsert(spark, source_dir, old_db="ledger_2025", new_db=CURRENT_DB, as_of=DEFAULT_AS_OF,
                days_back=400) -> DataFrame:
    """A till sale target of one database upserted by line ID with another database's rows."""
    store = _store(spark, "sink_upsert")
    store.publish("till_sale_lines", _conformed(spark, source_dir, "till_sale_lines", old_db, as_of, days_back))
    new = _conformed(spark, source_dir, "till_sale_lines", new_db, as_of, days_back)
    with store.staging("till_sale_lines", new) as staged:
        _sink_upsert(store, "till_sale_lines", staged.frame, "ID")
    return store.read("till_sale_lines")


def sink_bootstrap(spark, source_dir, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Schema of a target created from a staging table of invoice lines: one row per column."""
    store = _store(spark, "sink_bootstrap")
    with store.staging("invoice_lines", _conformed(spark, source_dir, "invoice_lines", CURRENT_DB, as_of,
                                                    days_back)) as staged:
        _sink_bootstrap(store, "reporting.invoice_lines", staged.frame)
    schema = store.schema("reporting.invoice_lines")
    rows = [(i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def staged_load(spark, source_dir) -> DataFrame:
    """Till sale lines conformed and written to a staging table, as read back before it is dropped."""
    store = _store(spark, "staged_load")
    rows = _conform_schema(_tables(spark, source_dir).table("ph_rows"))
    with store.staging("ph_rows", rows) as staged:
        return staged.frame.checkpoint(eager=True)


def load_row_counts(spark, source_dir, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Rows each extract returns per database, before any dedup."""
    return _load_row_counts(_tables(spark, source_dir), SyncConfig().databases(True),
                            X.as_timestamp_literal(as_of), days_back)


# ---------------------------------------------------------------- state --

def _stateful_store(spark, label):
    store = _store(spark, label)
    return store, SyncState(spark, store)


def sync_watermarks(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """State table after the four document syncs: one row per target with its watermark."""
    store, state = _stateful_store(spark, "sync_watermarks")
    tables = _tables(spark, source_dir)
    for table in DOCUMENT_TABLES:
        sync_table(store, tables, table, db, X.as_timestamp_literal(as_of), days_back, state=state)
    return state.read()


def sync_status(spark, source_dir, **kw) -> DataFrame:
    """State rows listed most recently updated first, after the four document syncs."""
    store, state = _stateful_store(spark, "sync_status")
    tables = _tables(spark, source_dir)
    db, as_of, days_back = kw.get("db", CURRENT_DB), kw.get("as_of", DEFAULT_AS_OF), kw.get("days_back", DAYS_BACK)
    for table in DOCUMENT_TABLES:
        sync_table(store, tables, table, db, X.as_timestamp_literal(as_of), days_back, state=state)
    return state.status()


def filter_since_watermark(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK,
                           mark: dt.date | None = dt.date(2026, 12, 1)) -> DataFrame:
    """Invoice rows chosen from a stored mark date, or from the look-back window without one."""
    tables = _tables(spark, source_dir)
    if mark is None:
        return extract(tables, "invoice_lines", db, X.as_timestamp_literal(as_of), days_back)
    return EXTRACTS["invoice_lines"].build(tables, db, None, None, mark).drop("db")


def incremental_watermark_sync(spark, source_dir, db=CURRENT_DB, days_back=DAYS_BACK,
                               runs=(dt.datetime(2026, 12, 29), dt.datetime(2026, 12, 30),
                                     dt.datetime(2026, 12, 31))) -> DataFrame:
    """Invoice target after consecutive runs that each read from the previous run's mark."""
    store, state = _stateful_store(spark, "incremental_watermark_sync")
    tables = _tables(spark, source_dir)
    for as_of in runs:
        sync_table(store, tables, "invoice_lines", db, X.as_timestamp_literal(as_of), days_back, state=state,
                   from_mark=True)
    return store.read("invoice_lines")


def incremental_runs_sequence(spark, source_dir, db=CURRENT_DB, first=dt.datetime(2026, 12, 29),
                              last=dt.datetime(2026, 12, 31), days_back=DAYS_BACK) -> DataFrame:
    """Invoice target after one normal run per day from ``first`` to ``last``."""
    store = _store(spark, "incremental_runs_sequence")
    tables = _tables(spark, source_dir)
    day = X.as_timestamp_literal(first)
    while day <= X.as_timestamp_literal(last):
        sync_table(store, tables, "invoice_lines", db, day, days_back)
        day += dt.timedelta(days=1)
    return store.read("invoice_lines")


def upsert_stats(spark, source_dir, db=CURRENT_DB, as_of_1=dt.datetime(2026, 12, 24),
                 as_of_2=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """Rows inserted and updated when a later invoice run is upserted into an earlier run's target."""
    store = _store(spark, "upsert_stats")
    tables = _tables(spark, source_dir)
    sync_table(store, tables, "invoice_lines", db, X.as_timestamp_literal(as_of_1), days_back)
    source = _conformed(spark, source_dir, "invoice_lines", db, as_of_2, days_back)
    return _upsert_stats(store.read("invoice_lines"), source, "ID")


# -------------------------------------------------------------- reports --

def unified_document_lines(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=DAYS_BACK) -> DataFrame:
    """The four conformed document extracts of one database in one line table."""
    return _reports.unified_document_lines(_tables(spark, source_dir), db, X.as_timestamp_literal(as_of),
                                           days_back).drop("db")


def document_amounts_by_month(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF,
                              days_back=BACKFILL_DAYS_BACK) -> DataFrame:
    """Lines, documents, amounts and quantities per document family and month."""
    return _reports.document_amounts_by_month(_tables(spark, source_dir), db, X.as_timestamp_literal(as_of), days_back)


def approx_distinct_items_by_month(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF,
                                   days_back=BACKFILL_DAYS_BACK) -> DataFrame:
    """Estimated distinct items sold at the tills per month."""
    return _reports.approx_distinct_items_by_month(_tables(spark, source_dir), db, X.as_timestamp_literal(as_of),
                                                   days_back)


def dangling_reference_report(spark, source_dir) -> DataFrame:
    """Set references that point at no row, per table, column and database."""
    return _reports.dangling_reference_report(_tables(spark, source_dir))


def key_collision_report(spark, source_dir, as_of=DEFAULT_AS_OF, days_back=BACKFILL_DAYS_BACK) -> DataFrame:
    """Document line keys held by several databases, the winner, and whether the rows differ."""
    return _reports.key_collision_report(_tables(spark, source_dir), SyncConfig().databases(True),
                                         X.as_timestamp_literal(as_of), days_back)


# -------------------------------------------------------------- run log --

def run_log_summary(spark, source_dir) -> DataFrame:
    """Every loader run of every tenant with its outcome and counts."""
    return _runlog.run_log_summary(_tables(spark, source_dir).table("sync_log"))


def run_recent_errors(spark, source_dir) -> DataFrame:
    """Each tenant's latest run: error count and last five error messages."""
    return _runlog.run_recent_errors(_tables(spark, source_dir).table("sync_log"))


def table_load_history(spark, source_dir) -> DataFrame:
    """Per tenant, database and table: loads, rows, failures and the last load."""
    return _runlog.table_load_history(_tables(spark, source_dir).table("sync_log"))


def sync_coverage_gaps(spark, source_dir) -> DataFrame:
    """Stretches of time whose saved documents no incremental load has read, so that a backfill is due."""
    return _runlog.sync_coverage_gaps(_tables(spark, source_dir).table("sync_log"))


def conversion_warning_counts(spark, source_dir) -> DataFrame:
    """Value-conversion warnings per column and offending value."""
    return _runlog.conversion_warning_counts(_tables(spark, source_dir).table("sync_log"))


# ------------------------------------------------------------ streaming --

def stream_upsert_till_sale_lines(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Till sale target kept current from a stream of saved headers; the target after the stream."""
    store = _store(spark, "stream_upsert_till_sale_lines")
    stream = table_stream(spark, source_dir, "ph_heads")
    _upsert_stream.stream_upsert(spark, stream, _tables(spark, source_dir), store, f"{store.root}/_checkpoint",
                                 "till_sale_lines", db)
    return store.read("till_sale_lines")


def stream_upsert_invoice_lines(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Invoice target kept current from a stream of saved headers; the target after the stream."""
    store = _store(spark, "stream_upsert_invoice_lines")
    stream = table_stream(spark, source_dir, "fa_heads")
    _upsert_stream.stream_upsert(spark, stream, _tables(spark, source_dir), store, f"{store.root}/_checkpoint",
                                 "invoice_lines", db)
    return store.read("invoice_lines").drop(_upsert_stream.SAVED)


def stream_daily_takings(spark, source_dir) -> DataFrame:
    """Takings per day, till and payment method, kept current from a stream of saved receipts."""
    store = _store(spark, "stream_daily_takings")
    return _takings.stream_takings(table_stream(spark, source_dir, "ph_heads"), _tables(spark, source_dir), store,
                                   f"{store.root}/_checkpoint")


def stream_run_status(spark, source_dir) -> DataFrame:
    """Run summaries maintained from the loader log read as a stream of lines."""
    apply_session_conf(spark)
    root = run_folder(spark, "stream_run_status")
    stream = table_stream(spark, source_dir, "sync_log")
    return _run_status.stream_run_status(spark, stream, f"{root}/state", f"{root}/_checkpoint")


# ------------------------------------------------------ user SQL extract --

EXAMPLES = resources.files("ledgerlift.sources").joinpath("examples")
EXAMPLE_EXTRACT = str(EXAMPLES.joinpath("till_takings.sql"))
EXAMPLE_SYNC = str(EXAMPLES.joinpath("till_receipts.sql"))


def sql_extract(spark, source_dir, path=EXAMPLE_EXTRACT, db=CURRENT_DB, as_of=DEFAULT_AS_OF,
                days_back=DAYS_BACK) -> DataFrame:
    """A user's SQL extract file run over one database with its look-back window bound."""
    _, rows = run_sql_extract_file(_tables(spark, source_dir), path, db, X.as_timestamp_literal(as_of), days_back)
    return rows


def sync_sql_extract(spark, source_dir, path=EXAMPLE_SYNC, key="ID", db=CURRENT_DB, as_of=DEFAULT_AS_OF,
                     days_back=30) -> DataFrame:
    """A user's SQL file published by key, as a daily run does; the second run changes nothing."""
    store = _store(spark, "sync_sql_extract")
    for _ in range(2):
        name, _rows = sync_sql_file(store, _tables(spark, source_dir), path, "incremental", key, db,
                                    X.as_timestamp_literal(as_of), days_back)
    return store.read(name)


def stock_value_by_warehouse(spark, source_dir) -> DataFrame:
    """Stock on hand at purchase price per database and warehouse."""
    return _reports.stock_value_by_warehouse(_tables(spark, source_dir))


def expiring_stock_forecast(spark, source_dir, db=CURRENT_DB, today=DEFAULT_AS_OF.date()) -> DataFrame:
    """Stock that will expire unsold at the recent pace of the tills, per item and expiry date."""
    return _reports.expiring_stock_forecast(_tables(spark, source_dir), db, today)


def stock_by_month_end(spark, source_dir, db=CURRENT_DB, year=DEFAULT_AS_OF.year) -> DataFrame:
    """Each item's movements and closing stock, month by month, worked back from the stock at the year's end."""
    return _items.stock_by_month_end(_tables(spark, source_dir), db, year)


def item_abc_classes(spark, source_dir, db=CURRENT_DB, year=DEFAULT_AS_OF.year) -> DataFrame:
    """Stock items ranked by the year's sales, in classes A, B and C."""
    return _items.item_abc_classes(_tables(spark, source_dir), db, year, run_folder(spark, "item_abc_classes"))


def reorder_proposal(spark, source_dir, db=CURRENT_DB) -> DataFrame:
    """Stock cards below their minimum, with the supplier and price of the latest receipt."""
    return _items.reorder_proposal(_tables(spark, source_dir), db)


def bought_together(spark, source_dir, min_receipts=10) -> DataFrame:
    """Pairs of items that till receipts often share."""
    return _items.bought_together(_tables(spark, source_dir), run_folder(spark, "bought_together"), min_receipts)


def partner_tax_history(spark, source_dir, dbs=tuple(all_databases())) -> DataFrame:
    """During which yearly databases each partner kept its country and VAT registration."""
    return _partners.partner_tax_history(_tables(spark, source_dir), dbs)


def till_margin_by_category(spark, source_dir, db=CURRENT_DB, as_of=DEFAULT_AS_OF, days_back=BACKFILL_DAYS_BACK,
                            database="reporting") -> DataFrame:
    """Till sales and their cost by month and category, from targets that it publishes in the catalog."""
    store = TableStore(spark, run_folder(spark, "till_margin_by_category"), database)
    for table in ("till_sale_lines", "stock_attributes"):
        sync_table(store, _tables(spark, source_dir), table, db, X.as_timestamp_literal(as_of), days_back)
    return _reports.till_margin_by_category(spark, database)


EXAMPLE_TENANTS = (
    SyncConfig("north", "ledger_2026"),
    # The second table doesn't exist: the tenant stops there and the next one still runs.
    SyncConfig("east", "ledger_2025", jobs=tuple(map(TableJob, ("stock_levels", "missing_extract", "stock_prices")))),
    SyncConfig("south", "ledger_2024", days_back=1000, jobs=tuple(map(TableJob, ("till_sale_lines", "stock_lots")))),
)


def sync_tenants(spark, source_dir, tenants=EXAMPLE_TENANTS, tenant=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Several tenants synced in turn, each into targets of its own; one row per tenant and table."""
    return _sync_tenants(spark, run_folder(spark, "sync_tenants"), _tables(spark, source_dir), tenants,
                         tenant=tenant, as_of=X.as_timestamp_literal(as_of))
