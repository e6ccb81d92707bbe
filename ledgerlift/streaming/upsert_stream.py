"""Keep a document target current while saved headers arrive as a stream.

Each micro-batch of headers is expanded to its extract rows by joining the
lines, partners and code lists as ordinary tables, conformed, and upserted
by key into the target.  The upsert is idempotent for non-NULL keys, so a
micro-batch replayed after a failure leaves the same target; Structured
Streaming's checkpoint makes a restart resume after the last committed
batch.  NULL keys are rejected before the upsert.

Invoices without lines all share one key, and of such rows the smallest stays.
Invoices are therefore merged, not upserted: of two rows with the same key the
one of the later save stays, then the smaller one.  So their target doesn't
depend on the order of arrival either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators.conform import conform_schema
from ledgerlift.plans.extracts import DOCUMENT_FAMILIES, INVOICES, document_lines
from ledgerlift.settings import CURRENT_DB
from ledgerlift.sinks.publish import sink_merge, sink_upsert
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import SourceTables


# When the row of an invoice line was saved, in microseconds; the invoice target's last column.
SAVED = "_saved"


def merge_invoices(store: TableStore, tables: SourceTables, db: str):
    """The ``foreachBatch`` function for invoices: expand, conform and merge one micro-batch of headers."""
    saved = F.unix_micros(F.coalesce("DatSave", "DatCreate").cast("timestamp"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        heads = batch.where(F.col("db") == db)
        expanded = document_lines(
            tables.with_override(INVOICES.heads, heads), INVOICES, db, None, None, carry={SAVED: saved})
        # Rows of the shared key belong to different invoices, so the later one isn't the better one.
        age = F.when(F.col("ID") != INVOICES.prefix, F.col(SAVED))
        rows = conform_schema(expanded.drop("db"), keep=(SAVED,)).withColumn(SAVED, age)
        with store.staging(INVOICES.name, rows) as staged:
            sink_merge(store, INVOICES.name, staged.frame, "ID", [(SAVED, "desc")])

    return apply


def upsert_batch(store: TableStore, tables: SourceTables, family_name: str, db: str, key: str = "ID"):
    """The ``foreachBatch`` function: expand, conform and upsert one micro-batch of headers."""
    family = next(f for f in DOCUMENT_FAMILIES if f.name == family_name)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        heads = batch.where(F.col("db") == db)
        expanded = document_lines(tables.with_override(family.heads, heads), family, db, None, None)
        rows = conform_schema(expanded.drop("db")).where(F.col(key).isNotNull())
        # Staged once: the upsert reads its rows more than once.
        with store.staging(family.name, rows) as staged:
            sink_upsert(store, family.name, staged.frame, key)

    return apply


def stream_upsert(
    spark: SparkSession,
    stream: DataFrame,
    tables: SourceTables,
    store: TableStore,
    checkpoint: str,
    family_name: str = "till_sale_lines",
    db: str = CURRENT_DB,
) -> None:
    """Run the stream until the files present now are processed (``availableNow``), then stop."""
    if family_name == INVOICES.name:
        apply = merge_invoices(store, tables, db)
    else:
        apply = upsert_batch(store, tables, family_name, db)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
