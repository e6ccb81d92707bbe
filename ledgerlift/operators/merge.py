"""Keyed upsert of staged rows into a target, as DataFrame algebra.

Semantics: staged rows are first reduced to one per key.  Every target row
whose key matches takes all the staged row's values, NULLs included (the
side is chosen by a presence marker, never by ``coalesce``); target rows
that share a key are all updated and all kept; unmatched staged rows are
inserted; unmatched target rows stay; nothing is deleted.  A NULL key never
matches, so a NULL-key staged row is always inserted.

Plan: the target is streamed once through a left outer join against the
staged rows (broadcast when the staged side is small, the usual case for a
look-back run; sort-merge otherwise), and the inserts are the staged rows
whose key matched no target key.  No full outer join is needed, so the
target is never shuffled when the staged side fits a broadcast.

When the staged rows are ``many``, both sides are shuffled anyway.  Then one full
outer join gives updates and inserts together, and neither side is read, reduced
or shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.operators.dedupe import dedupe_by_key


class SchemaDriftError(ValueError):
    """Staged columns the target does not have."""


def schema_drift(staged_columns: Sequence[str], target_columns: Sequence[str]) -> list[tuple[str, str]]:
    """``(column, status)`` for every name in either list: ``both``, ``staged_only`` or ``target_only``.

    Names are compared exactly; staged order first, then target-only names.
    """
    target = set(target_columns)
    staged = set(staged_columns)
    out = [(c, "both" if c in target else "staged_only") for c in staged_columns]
    out += [(c, "target_only") for c in target_columns if c not in staged]
    return out


def check_no_new_columns(staged: DataFrame, target: DataFrame) -> None:
    extra = [c for c, s in schema_drift(staged.columns, target.columns) if s == "staged_only"]
    if extra:
        raise SchemaDriftError(f"staged columns missing from the target: {extra}")


def _align(df: DataFrame, target: DataFrame) -> DataFrame:
    """Columns of ``df`` in the target's order and types; target-only columns NULL."""
    types = {f.name: f.dataType for f in target.schema.fields}
    return df.select(
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns]
    )


def upsert_parts(
    target: DataFrame, staged: DataFrame, key: str, order: Sequence[tuple[str, str]] = (),
    deduplicated: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """``(existing, inserted)``: the target rows after the update, and the new rows.

    ``existing`` carries a boolean ``_matched`` marker used for statistics.
    """
    check_no_new_columns(staged, target)
    if not deduplicated:
        staged = dedupe_by_key(staged, key, order)
    s = staged.select(*[F.col(c).alias(f"_s_{c}") for c in staged.columns]).withColumn("_s_hit", F.lit(True))
    joined = target.join(s, target[key] == F.col(f"_s_{key}"), "left")
    hit = F.col("_s_hit").isNotNull()

    def pick(c: str) -> Column:
        if c in staged.columns and c != key:
            return F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    existing = joined.select(*[pick(c) for c in target.columns], hit.alias("_matched"))
    matched_keys = target.select(key).join(staged.select(key), key, "left_semi").distinct()
    inserted = _align(staged.join(matched_keys, key, "left_anti"), target)
    return existing, inserted


def upsert(
    target: DataFrame, staged: DataFrame, key: str, order: Sequence[tuple[str, str]] = (), deduplicated: bool = False,
    many: bool = False,
) -> DataFrame:
    """The target after upserting ``staged`` by ``key``; ``many`` chooses the plan for a large ``staged``."""
    types = dict(target.dtypes)
    if many and all(types.get(c) == t for c, t in staged.dtypes):
        return _upsert_many(target, staged if deduplicated else dedupe_by_key(staged, key, order), key)
    existing, inserted = upsert_parts(target, staged, key, order, deduplicated)
    return existing.drop("_matched").unionByName(inserted)


def _upsert_many(target: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    s = staged.select(F.lit(True).alias("_s_hit"), *[F.col(c).alias(f"_s_{c}") for c in staged.columns])
    joined = target.join(s, target[key] == F.col(f"_s_{key}"), "full")

    def pick(c: str) -> Column:
        if c == key:
            return F.coalesce(c, f"_s_{c}").alias(c)
        return F.when(F.col("_s_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in staged.columns else F.col(c)

    return joined.select(*[pick(c) for c in target.columns])


def upsert_stats(target: DataFrame, staged: DataFrame, key: str, order: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row: staged rows before dedup, rows inserted, target rows updated and unchanged."""
    existing, inserted = upsert_parts(target, staged, key, order)
    tags = (
        staged.select(F.lit("source_rows").alias("t"))
        .unionByName(inserted.select(F.lit("inserted").alias("t")))
        .unionByName(existing.select(F.when(F.col("_matched"), "updated").otherwise("unchanged").alias("t")))
    )
    names = ("source_rows", "inserted", "updated", "unchanged")
    return tags.agg(*[F.count(F.when(F.col("t") == n, 1)).alias(n) for n in names])
