"""Defaults shared by the jobs and the session helpers."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# The current yearly accounting database and the historical ones, oldest first.
CURRENT_DB = "ledger_2026"
HISTORY_DBS = ("ledger_2023", "ledger_2024", "ledger_2025")

# Look-back windows in days: normal runs and backfills.
DAYS_BACK = 7
BACKFILL_DAYS_BACK = 4000

# The reference instant used when a caller gives none: the last document day.
DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0)

# Rows per JDBC fetch.
BATCH_SIZE = 5000

# Session settings the jobs rely on.  ANSI stays on; times carry no zone.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # HotSpot doesn't compile larger methods.  Wide extracts make such ones, and ran many times slower in them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def all_databases(current: str = CURRENT_DB, history=HISTORY_DBS) -> list[str]:
    """History in listed order, then the current database."""
    return [*history, current]


def apply_session_conf(spark: SparkSession) -> None:
    """Set the settings the jobs depend on (time zone, AQE, skew handling)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; start the session with a folder that all executors share")
        # One machine runs everything, so a private folder of it is shared enough.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlift-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's targets."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/ledgerlift/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def source_path(source_dir: str, table: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{table}.parquet") if "://" not in source_dir else f"{source_dir.rstrip('/')}/{table}.parquet"
