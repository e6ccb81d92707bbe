"""Reports on items: stock over the year, sales classes, reorders and what sells together.

An item is a code in upper case without outer spaces, as codes are typed by
hand on documents.  A few items are on most receipts, so lines are summed up or
reduced to one row per item before anything is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.expressions import company_if_registered
from ledgerlift.operators.joins import join_lookup, join_partners
from ledgerlift.operators.running import ranked
from ledgerlift.sources.tables import SourceTables

MONEY = "decimal(38,4)"
# Invoice types that are sales: issued invoices and their corrections.
SALES_INVOICES = (1, 8)


def item_code(column: str) -> Column:
    return F.upper(F.trim(column))


def _lines_of(tables: SourceTables, heads: DataFrame, rows: str, db: str, *columns: str) -> DataFrame:
    """Lines of one database with an item, and the columns of their headers."""
    lines = tables.scoped(rows, db).where(F.col("Kod").isNotNull()).select("RefAg", item_code("Kod").alias("item"), *columns)
    return lines.join(heads.withColumnRenamed("ID", "RefAg"), "RefAg")


def _in_year(year: int) -> Column:
    return (F.col("Datum") >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & (
        F.col("Datum") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))


def stock_by_month_end(tables: SourceTables, db: str, year: int) -> DataFrame:
    """Each item's movements and closing stock for the twelve months of ``year``.

    The stock cards of ``db`` hold the stock at the end of the year.  A month closes
    with that stock less what came in later and plus what left later.
    """
    month = F.trunc("Datum", "month").alias("month")
    moves = tables.scoped("move_heads", db).where(_in_year(year)).select("ID", month, F.col("Direction").alias("way"))
    sales = tables.scoped("ph_heads", db).where(_in_year(year)).select("ID", month, F.lit("till").alias("way"))
    lines = _lines_of(tables, moves, "move_rows", db, "Mnozstvi").unionByName(
        _lines_of(tables, sales, "ph_rows", db, "Mnozstvi"))
    moved = lines.groupBy("item", "month").agg(*[
        F.sum(F.when(F.col("way") == way, F.col("Mnozstvi"))).alias(name)
        for name, way in (("received", "in"), ("issued", "out"), ("sold", "till"))])
    months = F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date"), F.expr("interval 1 month"))
    stock = tables.scoped("stock_cards", db).groupBy(item_code("IDS").alias("item")).agg(
        F.coalesce(F.sum("StavZ"), F.lit(0.0)).alias("stock"))
    full = stock.withColumn("month", F.explode(months)).join(moved, ["item", "month"], "left").fillna(
        0.0, ["received", "issued", "sold"])
    later = Window.partitionBy("item").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    net = F.coalesce(F.sum(F.col("received") - F.col("issued") - F.col("sold")).over(later), F.lit(0.0))
    return full.withColumn("closing", F.col("stock") - net).select(
        "item", "month", *[F.round(c, 4).alias(c) for c in ("received", "issued", "sold", "closing")])


def item_abc_classes(tables: SourceTables, db: str, year: int, folder: str) -> DataFrame:
    """Items ranked by the year's sales: A makes up the first 80%, B the next 15%, C the rest.

    Every item with a card has a row.  An item belongs to the class in which its
    share begins; items that sold nothing, or were only returned, are C.
    ``folder`` takes the sorted items.
    """
    tills = tables.scoped("ph_heads", db).where(_in_year(year)).select("ID")
    invoices = tables.scoped("fa_heads", db).where(_in_year(year) & F.col("RelTpFak").isin(*SALES_INVOICES)).select("ID")
    lines = _lines_of(tables, tills, "ph_rows", db, "Kc").unionByName(_lines_of(tables, invoices, "fa_rows", db, "Kc"))
    sold = lines.groupBy("item").agg(F.sum(F.col("Kc").cast(MONEY)).alias("amount"))
    items = tables.scoped("stock_cards", db).select(item_code("IDS").alias("item")).distinct().join(sold, "item", "left")
    amounts = items.select("item", F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount")).withColumn(
        "gain", F.greatest("amount", F.lit(0).cast(MONEY)))
    places = ranked(amounts, [F.desc("amount"), F.asc("item")], "gain", folder)
    total = tables.spark.read.parquet(folder).agg(F.sum("gain").cast(MONEY)).scalar()
    before = F.col("gain_before").cast(MONEY)
    so_far = (before + F.col("gain")).cast("double")
    return places.select(
        "item", "amount", F.col("position").cast("long").alias("position"),
        F.when(total > 0, so_far / total.cast("double")).alias("share_so_far"),
        F.when(F.col("amount") <= 0, "C").when(5 * before < 4 * total, "A").when(20 * before < 19 * total, "B")
        .otherwise("C").alias("abc_class"))


def reorder_proposal(tables: SourceTables, db: str) -> DataFrame:
    """Stock cards of ``db`` below their minimum, with supplier and price of the item's latest receipt.

    Receipts of all databases count.  Of receipts of the same time, the one of the later
    database and then the larger line ID is the latest.  Returns don't count as receipts.
    """
    cards = tables.scoped("stock_cards", db).where(F.col("StavZ") < F.col("MinLim"))
    short = join_lookup(cards, tables.table("code_lists"), "warehouse", F.col("RefSklad"), KodSklad="IDS").select(
        F.col("ID").alias("card_id"), "IDS", "Nazev", "KodSklad", (F.col("MinLim") - F.col("StavZ")).alias("shortage"),
        item_code("IDS").alias("item"))
    wanted = cards.select(item_code("IDS").alias("item")).distinct()
    lines = tables.table("move_rows").where(F.col("Mnozstvi") > 0).select(
        "db", "RefAg", "ID", "KcJedn", item_code("Kod").alias("item")).join(wanted, "item", "left_semi")
    heads = tables.table("move_heads").where("Direction = 'in'").select("db", F.col("ID").alias("RefAg"), "Datum", "RefAD")
    latest = lines.join(heads, ["db", "RefAg"]).groupBy("item").agg(
        F.max(F.struct("Datum", "db", "ID", "KcJedn", "RefAD")).alias("last")).select("item", "last.*")
    supplied = join_partners(latest, tables.table("partners")).select(
        "item", F.col("Datum").cast("date").alias("last_received"), F.col("KcJedn").alias("last_price"), "RefAD",
        company_if_registered("_p_DIC", "_p_Firma", "_p_Firma2").alias("Firma"))
    return short.join(supplied, "item", "left").drop("item")


def bought_together(tables: SourceTables, folder: str, min_receipts: int = 10) -> DataFrame:
    """Pairs of items that share at least ``min_receipts`` till receipts, and how much more often than by chance.

    A receipt that several databases hold counts once, with the lines of the latest.
    A pair can't be on more receipts than either of its items, so rarer items go before
    pairs are made; a receipt then makes as many pairs as its frequent items have.
    ``folder`` takes the receipts' items.
    """
    receipts = tables.table("ph_heads").groupBy(F.col("ID").alias("RefAg")).agg(F.max("db").alias("db"))
    lines = tables.table("ph_rows").select("db", "RefAg", item_code("Kod").alias("item")).where("item != ''")
    lines.join(receipts, ["db", "RefAg"]).select("RefAg", "item").distinct().write.parquet(folder)
    baskets = tables.spark.read.parquet(folder)
    everyone = baskets.agg(F.count_distinct("RefAg")).scalar()
    counts = baskets.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_receipts)
    frequent = baskets.join(counts.select("item"), "item", "left_semi")
    first, second = (frequent.withColumnRenamed("item", name) for name in ("item_a", "item_b"))
    pairs = first.join(second, "RefAg").where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count("*").alias("receipts")).where(F.col("receipts") >= min_receipts)
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"receipts_{side}")), f"item_{side}")
    lift = F.col("receipts").cast("double") * everyone / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.select("item_a", "item_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))
