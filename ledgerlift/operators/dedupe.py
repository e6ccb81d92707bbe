"""Keep one row per key, choosing the survivor deterministically.

The survivor is the first row by the caller's ordering, then by every other
column in table order, ascending, NULLs last.  All NULL keys form one group.

The default plan is an aggregation, ``min(struct(sort keys...))`` per
key, because it combines map-side before the shuffle: a key that holds a
third of all rows (all invoices without lines share one key) is reduced
inside each map task instead of landing whole in one reducer.  Only a
descending sort on a non-numeric column, which has no order-reversing
encoding, falls back to ``row_number`` over a key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_ORDERABLE = (*_NUMERIC, T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType,
              T.BinaryType)


def _reversed(c: Column, dtype: T.DataType) -> Column | None:
    """An expression ordering like ``c`` descending, or None when there is none."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.bitwise_not(c.cast("long"))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.BooleanType):
        return ~c
    return None


def dedupe_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """One row per key value.

    ``order`` is a list of ``(column, 'asc'|'desc')``; NULLs sort last either
    way.  Remaining non-key columns break ties ascending, NULLs last, so
    exactly repeated rows collapse and the result never depends on
    partitioning.
    """
    keys = [key] if isinstance(key, str) else list(key)
    types = {f.name: f.dataType for f in df.schema.fields}
    ordered = [(c, d.lower()) for c, d in order]
    named = {c for c, _ in ordered}
    tail = [(c, "asc") for c in df.columns if c not in keys and c not in named]
    sort_spec = ordered + tail

    encoded: list[Column] = []
    feasible = all(isinstance(types[c], _ORDERABLE) for c, _ in sort_spec)
    for i, (c, direction) in enumerate(sort_spec):
        value = F.col(c) if direction == "asc" else _reversed(F.col(c), types[c])
        if value is None:
            feasible = False
            break
        encoded.append(F.col(c).isNull().alias(f"n{i}"))
        if direction == "desc" and isinstance(types[c], (T.FloatType, T.DoubleType)):
            # NaN is the largest value, also in descending order, where it comes first.
            encoded.append((~F.isnan(c)).alias(f"f{i}"))
        encoded.append(value.alias(f"v{i}"))

    if feasible:
        # The sort values are the row itself; only reversed columns are carried along as they were.
        kept = [F.col(c).alias(f"o{i}") for i, (c, d) in enumerate(sort_spec) if d == "desc"]
        agg = df.groupBy(*keys).agg(F.min(F.struct(*encoded, *kept)).alias("_best") if encoded else F.count("*").alias("_best"))
        values = [F.col(f"_best.{'o' if d == 'desc' else 'v'}{i}").alias(c) for i, (c, d) in enumerate(sort_spec)]
        return agg.select(*[F.col(k) for k in keys], *values).select(*df.columns)

    window_order = [
        (F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last()) for c, d in sort_spec
    ]
    w = Window.partitionBy(*keys).orderBy(*window_order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
