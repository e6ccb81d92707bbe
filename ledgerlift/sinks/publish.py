"""Publish staged rows to a target: replace, append or keyed upsert.

Each function reads the current target (if any), computes its next state
as a DataFrame and hands it to the store, which makes it visible in one
step.  Column matching is by name everywhere; a staged column the target
lacks is rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.operators.merge import check_no_new_columns, schema_drift, upsert
from ledgerlift.sinks.store import Part, TableStore

MODES = ("incremental", "full", "append")


def validate_mode(mode: str, key: str | None) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown publish mode {mode!r}; expected one of {MODES}")
    if mode == "incremental" and not key:
        raise ValueError("mode 'incremental' needs a key column")


def sink_bootstrap(store: TableStore, name: str, staged: DataFrame) -> bool:
    """Create the target's namespace and an empty target with the staging schema if missing."""
    return store.bootstrap(name, staged.schema)


def sink_replace(store: TableStore, name: str, staged: DataFrame) -> str:
    """Replace the target's rows and schema with the staged rows (no dedup)."""
    return store.publish(name, staged)


def sink_append(store: TableStore, name: str, staged: DataFrame) -> str:
    """Append every staged row, matching columns by name; never truncate or dedup.

    A missing target is created from the staged rows, with their schema.
    """
    if not store.exists(name):
        return store.publish(name, staged)
    target = store.read(name)
    check_no_new_columns(staged, target)
    return store.publish_append(name, align_to(staged, target))


def align_to(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staged rows in the target's column order and types; target-only columns NULL."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return staged.select(
        *[(F.col(c) if c in staged.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
    )


def sink_upsert(
    store: TableStore, name: str, staged: DataFrame, key: str, order: Sequence[tuple[str, str]] = (),
    deduplicated: bool = False,
) -> str:
    """Upsert staged rows by ``key``: overwrite matches, insert the rest, never delete.

    A missing target is created with the staging schema.  Only the parts of the
    target that hold a staged key are written anew.  ``deduplicated`` says the
    caller already reduced the staged rows to one per key.
    """
    rows = staged if deduplicated else dedupe_by_key(staged, key, order)
    if not store.exists(name):
        return store.publish(name, rows, key)
    check_no_new_columns(staged, store.read(name, ()))
    old, others = _affected(store, name, rows, key)
    # Next to a target ten times as large, staged rows may fit a broadcast.
    many = 10 * store.files_size(staged) > store.files_size(old)
    return store.publish(name, upsert(old, rows, key, deduplicated=True, many=many), key, others)


def _affected(store: TableStore, name: str, keys: DataFrame, key: str) -> tuple[DataFrame, list[Part]]:
    """The target's rows in the parts that a change of ``keys`` writes anew, and the parts that stay."""
    touched = store.parts_with(name, keys, key)
    return store.read(name, touched), [p for p in store.parts(name) if p not in touched]


def sink_merge(store: TableStore, name: str, staged: DataFrame, key: str, order: Sequence[tuple[str, str]] = ()) -> str:
    """Keep the first row of each key by ``order``, be it the target's or a staged one.

    Ties are broken by the other columns, so the target depends neither on the
    order in which rows are merged nor on merging some of them again.  All rows
    without a key count as one.
    """
    if not store.exists(name):
        return store.publish(name, dedupe_by_key(staged, key, order), key)
    check_no_new_columns(staged, store.read(name, ()))
    old, others = _affected(store, name, staged, key)
    return store.publish(name, dedupe_by_key(old.unionByName(align_to(staged, old)), key, order), key, others)


def sink_delete(store: TableStore, name: str, keys: DataFrame, key: str) -> DataFrame:
    """Delete the target's rows whose key is in ``keys``; returns them as they were.

    Rows without a key stay.  Nothing is written if no row is deleted.
    """
    old, others = _affected(store, name, keys, key)
    deleted = old.join(keys.select(key), key, "left_semi").select(*old.columns)
    if not deleted.isEmpty():
        store.publish(name, old.join(keys.select(key), key, "left_anti").select(*old.columns), key, others)
    return deleted


def publish(
    store: TableStore, name: str, staged: DataFrame, mode: str, key: str | None = None,
    order: Sequence[tuple[str, str]] = (), deduplicated: bool = False,
) -> str:
    """Publish by mode: ``incremental`` upserts by key, ``full`` replaces, ``append`` appends."""
    validate_mode(mode, key)
    if mode == "incremental":
        return sink_upsert(store, name, staged, key, order, deduplicated)
    if mode == "full":
        return sink_replace(store, name, staged)
    return sink_append(store, name, staged)


def schema_drift_report(staged: DataFrame, target: DataFrame) -> DataFrame:
    """One row per column name in either schema: status and whether publishing is accepted.

    ``accepted`` is false on every row when any staged column is missing from
    the target (merge and append match by name and never add columns).
    """
    drift = schema_drift(staged.columns, target.columns)
    accepted = all(status != "staged_only" for _, status in drift)
    rows = [(name, status, accepted) for name, status in drift]
    return staged.sparkSession.createDataFrame(rows, "column_name string, status string, accepted boolean")
