"""Reports over the extracts and the raw tables.

All are aggregations planned to combine map-side before the shuffle, so a
hot key (the cash-customer partner, the carrier-bag item, the shared bare
invoice key) never lands whole in one task:

* ``load_row_counts`` builds each extract once over all databases and
  counts per ``db`` instead of running one job per (database, extract).
* ``dangling_reference_report`` first counts rows per referenced value,
  then joins the distinct values, not the rows, against the referenced keys.
* ``key_collision_report`` finds shared line IDs from two columns, builds rows
  for these alone, and compares the smallest and largest row fingerprint of
  each key instead of collecting the rows of a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.operators.conform import conform_schema
from ledgerlift.plans.extracts import DOCUMENT_FAMILIES, EXTRACTS, INVOICE_COLUMNS, DocumentFamily
from ledgerlift.sources.tables import SourceTables


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def load_row_counts(tables: SourceTables, dbs: Sequence[str], as_of: dt.datetime, days_back: int) -> DataFrame:
    """Rows each extract returns per database, before dedup; zero where a database has none."""
    spark = tables.spark
    counted = []
    for name, spec in EXTRACTS.items():
        rows = spec.build(tables, list(dbs), as_of, days_back if spec.windowed else None)
        counted.append(rows.groupBy("db").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
    counts = _union_all(counted)
    grid = spark.createDataFrame([(db, t) for db in dbs for t in EXTRACTS], "database string, table_name string")
    joined = grid.join(counts, (grid.database == counts.db) & (grid.table_name == counts.table_name), "left")
    return joined.select(grid.database, grid.table_name, F.coalesce(counts.rows, F.lit(0)).cast("long").alias("rows"))


# Column order of the combined document line table: the invoice columns, then
# the columns only other families have.
UNIFIED_COLUMNS = (
    *INVOICE_COLUMNS,
    "RefSklad", "KodSklad", "Sklad", "AUcet", "Pozn", "Pozn2", "TypUhrady", "KodKasa", "Kasa", "Firma_1",
    "Jmeno", "HlavickaSText",
)


def unified_document_lines(
    tables: SourceTables, dbs, as_of: dt.datetime, days_back: int | None, conformed: bool = True
) -> DataFrame:
    """The four document extracts in one table (plus ``db``), columns aligned by name."""
    parts = []
    for family in DOCUMENT_FAMILIES:
        rows = EXTRACTS[family.name].build(tables, dbs, as_of, days_back)
        parts.append(conform_schema(rows, keep=("db",)) if conformed else rows)
    union = _union_all(parts)
    return union.select("db", *UNIFIED_COLUMNS)


def document_amounts_by_month(tables: SourceTables, db: str, as_of: dt.datetime, days_back: int) -> DataFrame:
    """Lines, documents, amount and quantity per document family and month.

    Amounts are summed as exact decimals and converted once at the end, so
    the amount totals do not depend on partitioning.
    """
    lines = unified_document_lines(tables, db, as_of, days_back, conformed=False)
    month = F.trunc("Datum", "month").alias("month")
    return lines.groupBy("Agenda", month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CisloDokladu").alias("documents"),
        F.sum(F.col("Kc").cast("decimal(38,4)")).cast("double").alias("amount"),
        F.sum(F.when(~F.isnan("Mnozstvi"), F.col("Mnozstvi"))).alias("quantity"),
    )


def approx_distinct_items_by_month(
    tables: SourceTables, db: str, as_of: dt.datetime, days_back: int, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct item codes sold at the tills per month (HyperLogLog++), with exact line counts.

    The sketch per month is a fixed few kilobytes however many lines the
    month has, and partial sketches merge map-side.
    """
    lines = EXTRACTS["till_sale_lines"].build(tables, db, as_of, days_back)
    return lines.groupBy(F.trunc("Datum", "month").alias("month")).agg(
        F.approx_count_distinct("Kod", rsd=relative_sd).cast("double").alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )


# ------------------------------------------------------ dangling refs --

# (table, column, referenced table or code list).  Code lists are named
# "list:<name>"; all references stay within one database.
REFERENCES = (
    ("fa_rows", "RefAg", "fa_heads"),
    ("ph_rows", "RefAg", "ph_heads"),
    ("move_rows", "RefAg", "move_heads"),
    ("fa_heads", "RefAD", "partners"),
    ("ph_heads", "RefAD", "partners"),
    ("move_heads", "RefAD", "partners"),
    *[(t, "RefCin", "list:activity") for t in ("fa_heads", "fa_rows", "ph_heads", "ph_rows", "move_heads", "move_rows")],
    *[(t, "RefStr", "list:centre") for t in ("fa_heads", "fa_rows", "ph_heads", "ph_rows", "move_heads", "move_rows")],
    ("ph_heads", "RelForUh", "list:payment"),
    ("ph_heads", "RefKasa", "list:till"),
    ("move_heads", "RefSklad", "list:warehouse"),
    ("stock_cards", "RefSklad", "list:warehouse"),
    ("partners", "RefZeme", "list:country"),
    ("card_prices", "RefSkCeny", "list:price_list"),
    ("card_prices", "RefAg", "stock_cards"),
    ("card_lots", "RefAg", "stock_cards"),
    *[("stock_cards", c, "list:attribute")
      for c in ("RefVPrZasTyp", "RefVPrZasZnacka", "RefVPrZasKategor", "RefVPrZasDruh", "RefVPrDistBal")],
)


def _referenced_keys(tables: SourceTables, targets: set[str]) -> DataFrame:
    parts = []
    for target in sorted(targets):
        if target.startswith("list:"):
            df = tables.table("code_lists").where(F.col("list") == target[5:])
        else:
            df = tables.table(target)
        parts.append(df.select(F.lit(target).alias("target"), "db", F.col("ID").alias("value")).distinct())
    return _union_all(parts)


def dangling_reference_report(tables: SourceTables, references=REFERENCES) -> DataFrame:
    """Per table, reference column and database: set references, and those pointing at nothing."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in references:
        by_table.setdefault(table, []).append((column, target))
    counted = []
    for table, refs in by_table.items():
        # One pass per source table: one (column, target, value) entry per reference column.
        entries = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target"), F.col(c).cast("long").alias("value"))
            for c, t in refs
        ])).alias("e")
        exploded = tables.table(table).select("db", entries).select("db", "e.*")
        counted.append(
            exploded.groupBy("column_name", "target", "db", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("table_name", F.lit(table))
        )
    values = _union_all(counted)
    keys = _referenced_keys(tables, {t for _, _, t in references}).withColumn("found", F.lit(True))
    joined = values.join(keys, ["target", "db", "value"], "left")
    is_set = F.col("value").isNotNull() & (F.col("value") != 0)
    return joined.groupBy("table_name", "column_name", "db").agg(
        F.sum(F.when(is_set, F.col("n")).otherwise(0)).cast("long").alias("checked"),
        F.sum(F.when(is_set & F.col("found").isNull(), F.col("n")).otherwise(0)).cast("long").alias("dangling"),
    )


# ------------------------------------------------------- key collisions --

def _with_shared_lines(tables: SourceTables, family: DocumentFamily, dbs: Sequence[str]) -> SourceTables:
    """The tables without lines whose ID only one database has.

    Documents left without lines by this go too, unlike those that never had
    any: these share the bare key, as do lines without an ID.
    """
    lines = tables.scoped(family.rows, dbs)
    shared = lines.groupBy(F.col("ID").alias("s_ID")).agg(F.min("db").alias("a"), F.max("db").alias("b")).where(
        F.col("s_ID").isNotNull() & (F.col("a") < F.col("b"))).select("s_ID")
    kept = lines.join(shared, F.col("ID") == F.col("s_ID"), "left_semi").unionByName(lines.where(F.col("ID").isNull()))
    narrowed = tables.with_override(family.rows, kept)
    if family.coded_only:
        return narrowed
    marked = lines.select("db", "RefAg", "ID").join(shared, F.col("ID") == F.col("s_ID"), "left")
    emptied = marked.groupBy(F.col("db").alias("e_db"), F.col("RefAg").alias("e_ID")).agg(
        F.bool_or(F.col("ID").isNull() | F.col("s_ID").isNotNull()).alias("left")).where(~F.col("left"))
    heads = tables.scoped(family.heads, dbs)
    heads = heads.join(emptied, (F.col("db") == F.col("e_db")) & (F.col("ID") == F.col("e_ID")), "left_anti")
    return narrowed.with_override(family.heads, heads)


def key_collision_report(
    tables: SourceTables, dbs: Sequence[str], as_of: dt.datetime, days_back: int
) -> DataFrame:
    """Document line keys held by two or more databases, the winning database, and whether rows differ."""
    order = F.array(*[F.lit(d) for d in dbs])
    parts = []
    for family in DOCUMENT_FAMILIES:
        narrowed = _with_shared_lines(tables, family, dbs)
        rows = conform_schema(EXTRACTS[family.name].build(narrowed, list(dbs), as_of, days_back), keep=("db",))
        values = [F.col(c) for c in rows.columns if c not in ("db", "ID")]
        # Two independent 64-bit row fingerprints; the NULL flags keep
        # (NULL, 'a') apart from ('a', NULL).  Fixed-width values keep the
        # aggregation hash-based and combinable map-side.
        flags = [v.isNull() for v in values]
        fp1 = F.xxhash64(*values, *flags)
        fp2 = F.xxhash64(*flags, *values, F.lit("second"))
        per_key = rows.groupBy("ID").agg(
            F.array_sort(F.collect_set("db")).alias("databases"),
            F.max(F.array_position(order, F.col("db"))).alias("_rank"),
            F.min(fp1).alias("_lo1"), F.max(fp1).alias("_hi1"),
            F.min(fp2).alias("_lo2"), F.max(fp2).alias("_hi2"),
        )
        parts.append(
            per_key.where(F.size("databases") >= 2).select(
                F.lit(family.name).alias("table_name"),
                "ID",
                "databases",
                F.element_at(order, F.col("_rank").cast("int")).alias("winner"),
                ((F.col("_lo1") != F.col("_hi1")) | (F.col("_lo2") != F.col("_hi2"))).alias("differs"),
            )
        )
    return _union_all(parts)


def stock_value_by_warehouse(tables: SourceTables) -> DataFrame:
    """Stock on hand at purchase price, one row per database and warehouse that has cards.

    Cards whose warehouse is unset or unknown form one row per database.
    Cards without a balance or a price add no value.
    """
    places = tables.table("code_lists").where("list = 'warehouse'").select(
        "db", F.col("ID").alias("RefSklad"), F.col("IDS").alias("sklad_zkratka"), F.col("SText").alias("sklad_nazev"),
        F.lit(True).alias("known"))
    cards = tables.table("stock_cards").select("db", "RefSklad", "StavZ", "VNakup")
    placed = cards.join(F.broadcast(places), ["db", "RefSklad"], "left").withColumn(
        "RefSklad", F.when(F.col("known") & (F.col("RefSklad") != 0), F.col("RefSklad")))
    named = [F.when(F.col("RefSklad").isNotNull(), F.col(c)).alias(c) for c in ("sklad_zkratka", "sklad_nazev")]
    return placed.select("db", "RefSklad", *named, "StavZ", F.col("VNakup").cast("double").alias("VNakup")).groupBy(
        "db", "RefSklad", "sklad_zkratka", "sklad_nazev"
    ).agg(
        F.count("*").alias("cards"),
        F.sum(F.col("StavZ") * F.col("VNakup")).alias("stock_value"),
        F.count_if((F.col("StavZ") != 0) & F.col("VNakup").isNull()).alias("unpriced_cards"),
    )


def till_margin_by_category(spark: SparkSession, database: str) -> DataFrame:
    """Till sales and their cost at current purchase prices by month and item category.

    Reads the targets ``till_sale_lines`` and ``stock_attributes`` of a catalog
    database.  Item codes match without regard to case and outer spaces.
    Several cards of one code count as one item: the smallest category, the mean
    price.
    """
    item = F.upper(F.trim("IDS")).alias("item")
    items = spark.table(f"`{database}`.stock_attributes").groupBy(item).agg(
        F.min("kategorie").alias("kategorie"), F.avg(F.col("VNakup").cast("double")).alias("price"))
    lines = spark.table(f"`{database}`.till_sale_lines").select(
        F.upper(F.trim("Kod")).alias("item"), F.trunc("Datum", "month").alias("month"), "Mnozstvi", "Kc")
    # A few items make up most sales, so lines are summed up by item before they meet its price.
    known = F.col("Mnozstvi").isNotNull()
    sold = lines.groupBy("month", "item").agg(
        F.count("*").alias("lines"), F.sum("Mnozstvi").alias("quantity"), F.sum("Kc").alias("amount"),
        F.count_if(~known).alias("unmeasured"))
    priced = sold.join(items, "item", "left")
    return priced.groupBy("month", "kategorie").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.sum(F.col("quantity") * F.col("price")).alias("cost"),
        F.sum(F.when(F.col("price").isNull(), F.col("lines")).otherwise(F.col("unmeasured"))).alias("uncosted_lines"),
    )


def expiring_stock_forecast(
    tables: SourceTables, db: str, today: dt.date, days: int = 100,
) -> DataFrame:
    """How much of each item's stock will expire unsold at the recent pace of the tills, and what it cost.

    The pace is the mean of the last ``days`` days.  Stock sells in order of
    expiry and up to the day before it.  Of the stock up to some lot, the sales are
    its sum, or less if a lot among it had too few days: the smallest, over these
    lots, of what sells until the lot expires plus all stock after it.
    """
    def code(column: str) -> Column:
        return F.upper(F.trim(column))

    now = F.lit(today)
    cards = tables.scoped("stock_cards", db).select("ID", code("IDS").alias("item"), F.col("VNakup").cast("double").alias("price"))
    lots = tables.scoped("card_lots", db).where((F.col("StavVC") > 0) & F.col("DatExp").isNotNull()).distinct()
    stock = lots.join(cards.select(F.col("ID").alias("RefAg"), "item"), "RefAg").groupBy(
        "item", F.col("DatExp").cast("date").alias("expires")).agg(F.sum("StavVC").alias("balance"))
    recent = tables.scoped("ph_heads", db).where(
        (F.col("Datum") >= F.lit(today - dt.timedelta(days))) & (F.col("Datum") < now)).select(F.col("ID").alias("RefAg"))
    sales = tables.scoped("ph_rows", db).select("RefAg", code("Kod").alias("item"), "Mnozstvi").join(recent, "RefAg").groupBy(
        "item").agg((F.sum("Mnozstvi") / days).alias("pace"))
    prices = cards.groupBy("item").agg(F.avg("price").alias("price"))
    lots = stock.join(sales, "item", "left").join(prices, "item", "left").select(
        "item", "expires", "balance", F.greatest(F.datediff("expires", now), F.lit(0)).alias("days_left"),
        F.greatest(F.coalesce("pace", F.lit(0.0)), F.lit(0.0)).alias("pace"), "price")
    so_far = Window.partitionBy("item").orderBy("expires").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("item").orderBy("expires")
    sums = lots.withColumn("stock", F.sum("balance").over(so_far))
    short = F.least(F.lit(0.0), F.min(F.col("pace") * F.col("days_left") - F.col("stock")).over(so_far))
    lost = sums.withColumn("lost", -short)
    unsold = F.round(F.col("lost") - F.lag("lost", 1, 0.0).over(before), 4)
    return lost.withColumn("unsold", unsold).select(
        "item", "expires", "balance", "days_left", F.round("pace", 4).alias("daily_sales"), "unsold",
        (F.col("unsold") * F.col("price")).alias("unsold_value"))
