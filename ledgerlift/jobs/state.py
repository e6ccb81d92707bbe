"""Sync state: one row per target table with its watermark, row count, mode and times.

The state is itself a target table in the store, upserted by
``table_name`` after each successful table.  A stored ``last_max_date``
lets the next incremental run read from that date instead of a rolling
window; removing a table's row (a reset) falls back to the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.operators.merge import upsert
from ledgerlift.sinks.store import TableStore

STATE_TABLE = "_sync_metadata"
STATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_sync_timestamp", T.TimestampNTZType()),
        T.StructField("last_max_date", T.DateType()),
        T.StructField("records_synced", T.LongType()),
        T.StructField("sync_mode", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)


class SyncState:
    """Read and update the state table of one target store."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str = STATE_TABLE):
        self.spark = spark
        self.store = store
        self.name = name

    def read(self) -> DataFrame:
        self.store.bootstrap(self.name, STATE_SCHEMA)
        return self.store.read(self.name)

    def mark(self, table: str) -> dt.date | None:
        """The stored ``last_max_date`` of one table, or None (first run or after a reset)."""
        row = self.read().where(F.col("table_name") == table).select("last_max_date").first()
        return None if row is None else row[0]

    def record(self, table: str, as_of: dt.datetime, max_date: dt.date | None, rows: int, mode: str) -> None:
        """Upsert the table's row; a later run keeps the original ``created_at``."""
        current = self.read()
        as_of_lit = F.lit(as_of).cast("timestamp_ntz")
        new = self.spark.createDataFrame(
            [(table, max_date or as_of.date(), int(rows), mode)],
            "table_name string, last_max_date date, records_synced bigint, sync_mode string",
        )
        previous = current.select("table_name", F.col("created_at").alias("_prev_created"))
        row = new.join(previous, "table_name", "left").select(
            "table_name",
            as_of_lit.alias("last_sync_timestamp"),
            "last_max_date",
            "records_synced",
            "sync_mode",
            F.coalesce(F.col("_prev_created"), as_of_lit).alias("created_at"),
            as_of_lit.alias("updated_at"),
        )
        self.store.publish(self.name, upsert(current, row, "table_name"))

    def reset(self, table: str) -> None:
        """Forget one table's state so its next run uses the look-back window."""
        current = self.read()
        self.store.publish(self.name, current.where(F.col("table_name") != table))

    def status(self) -> DataFrame:
        """Every state row with its position, most recently updated first (ties by name).

        The state holds one row per target table, so ordering it globally is cheap.
        """
        w = Window.orderBy(F.col("updated_at").desc(), F.col("table_name").asc())
        return self.read().select(F.row_number().over(w).cast("int").alias("position"), *STATE_SCHEMA.names)
