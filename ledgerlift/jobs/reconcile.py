"""Find and mend what the published document targets lack.

A normal run reads recently saved documents only.  Lines that a failed or
missing run left out, or that changed without a new save time, stay wrong until
someone compares the target with the whole database.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.jobs.sync import conformed_extract
from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.plans.extracts import DOCUMENT_FAMILIES
from ledgerlift.settings import CURRENT_DB
from ledgerlift.sinks.publish import sink_append, sink_bootstrap, sink_replace, sink_upsert
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import SourceTables

REPORT = "reconciliation"
KEY = "ID"


def compare_with_target(truth: DataFrame, target: DataFrame) -> DataFrame:
    """The rows of ``truth`` with ``_missing``, ``_stale`` and ``_off``, the difference in ``Kc``.

    Both have one row for each key.  Rows that only the target has don't appear.
    """
    old = target.select(F.lit(True).alias("_found"), *[F.col(c).alias(f"_old_{c}") for c in target.columns])
    joined = truth.join(old, F.col(KEY) == F.col(f"_old_{KEY}"), "left")
    missing = F.col("_found").isNull()
    differs = functools.reduce(
        lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in truth.columns if c != KEY])
    zero = F.lit(0.0)
    return joined.select(
        *truth.columns, missing.alias("_missing"), (~missing & differs).alias("_stale"),
        F.abs(F.coalesce("Kc", zero) - F.coalesce("_old_Kc", zero)).alias("_off"))


def reconcile_targets(
    store: TableStore, tables: SourceTables, db: str = CURRENT_DB,
    names: Sequence[str] = tuple(f.name for f in DOCUMENT_FAMILIES),
) -> DataFrame:
    """Upsert the lines of ``db`` that the targets lack or hold differently; returns their counts by month.

    Documents of any age are compared, also those without a save time.  Rows that
    the database lacks stay; ``purge_deleted_lines`` removes them.  The comparison is
    written once, and a target changes in one step, so it can be read throughout.
    The counts are the target ``reconciliation``.
    """
    for i, name in enumerate(names):
        truth = dedupe_by_key(conformed_extract(tables, name, db, None, None).drop("db"), KEY)
        sink_bootstrap(store, name, truth)
        with store.staging(f"{name}_compared", compare_with_target(truth, store.read(name))) as staged:
            counts = staged.frame.groupBy(F.trunc("Datum", "month").alias("month")).agg(
                F.count("*").alias("lines"), F.count_if("_missing").alias("missing"), F.count_if("_stale").alias("stale"),
                F.sum(F.when(F.col("_missing") | F.col("_stale"), F.col("_off")).otherwise(0.0)).alias("amount_off"))
            report = counts.select(F.lit(name).alias("table_name"), "*")
            wrong = staged.frame.where("_missing OR _stale").select(*truth.columns)
            if not wrong.isEmpty():
                sink_upsert(store, name, wrong, KEY, deduplicated=True)
            (sink_append if i else sink_replace)(store, REPORT, report)
    return store.read(REPORT)
