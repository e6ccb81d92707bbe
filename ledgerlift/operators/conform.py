"""Conform a frame to the target schema: unique names, a type per name, converted values.

One ``select`` of native expressions chosen from ``df.schema``; no UDF, so
the whole conversion stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.functions.convert import coerce_double, coerce_timestamp, render_string
from ledgerlift.functions.names import target_kind, unique_column_names

TARGET_TYPES = {"timestamp": T.TimestampNTZType(), "double": T.DoubleType(), "string": T.StringType()}


def target_schema(names: list[str]) -> T.StructType:
    """The target schema implied by column names alone (all columns nullable)."""
    unique = unique_column_names(names)
    return T.StructType([T.StructField(n, TARGET_TYPES[target_kind(n)], True) for n in unique])


def conform_schema(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every column a unique name and the type its name implies, converting values.

    Base name ``Datum`` becomes a zone-less timestamp; ``Mnozstvi``, ``KcJedn``,
    ``Kc``, ``Pocet`` and ``Cena`` become doubles; everything else becomes text.
    Columns listed in ``keep`` (for example a ``db`` tag used by later steps)
    pass through untouched.  Repeated input names are allowed: renaming is
    positional.
    """
    unique = iter(unique_column_names([n for n in df.columns if n not in keep]))
    renamed = df.toDF(*[n if n in keep else next(unique) for n in df.columns])
    cols = []
    for f in renamed.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keep:
            cols.append(c)
            continue
        kind = target_kind(f.name)
        if kind == "timestamp":
            expr = coerce_timestamp(c, f.dataType)
        elif kind == "double":
            expr = coerce_double(c, f.dataType)
        else:
            expr = render_string(c, f.dataType)
        cols.append(expr.alias(f.name))
    return renamed.select(*cols)
