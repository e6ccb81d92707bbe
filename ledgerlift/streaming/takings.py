"""Takings per day, till and payment method from a stream of saved receipts.

The target ``receipts`` has one row for each receipt with its day, till,
payment method and amount.  A receipt that arrives again replaces its row, which
takes its earlier amounts back.  Of two rows the one of the later database
stays, then the one of the later save, so neither the order of arrival nor a
batch that is run again changes the takings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.joins import join_lookup
from ledgerlift.sinks.publish import sink_merge
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import SourceTables

RECEIPTS = "receipts"


def receipt_totals(heads: DataFrame, tables: SourceTables) -> DataFrame:
    """One row per header: its groups, the count of its lines with an item code, and their amount.

    Receipts without such lines are kept, as they may replace one that had some.
    """
    named = heads.select(
        "ID", "db", F.unix_micros(F.coalesce("DatSave", "DatCreate").cast("timestamp")).alias("saved"),
        F.col("Datum").cast("date").alias("day"), "RefKasa", "RelForUh")
    codes = tables.table("code_lists")
    named = join_lookup(named, codes, "till", F.col("RefKasa"), KodKasa="IDS")
    named = join_lookup(named, codes, "payment", F.col("RelForUh"), TypUhrady="IDS").drop("RefKasa", "RelForUh")
    lines = tables.table("ph_rows").where(F.col("Kod").isNotNull()).select("db", F.col("RefAg").alias("ID"), "Kc")
    sums = lines.join(heads.select("db", "ID"), ["db", "ID"], "left_semi").groupBy("db", "ID").agg(
        F.count("*").alias("lines"), F.sum(F.col("Kc").cast("decimal(38,4)")).alias("amount"))
    return named.join(sums, ["db", "ID"], "left").fillna(0, ["lines"])


def stream_takings(stream: DataFrame, tables: SourceTables, store: TableStore, checkpoint: str) -> DataFrame:
    """Take in the receipts that have arrived since the last run, then return all takings."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        with store.staging(RECEIPTS, receipt_totals(batch, tables)) as staged:
            sink_merge(store, RECEIPTS, staged.frame, "ID", [("db", "desc"), ("saved", "desc")])

    stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    return daily_takings(store.read(RECEIPTS))


def daily_takings(receipts: DataFrame) -> DataFrame:
    return receipts.where("lines > 0").groupBy("day", "KodKasa", "TypUhrady").agg(
        F.count("*").alias("receipts"), F.sum("lines").alias("lines"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"))
