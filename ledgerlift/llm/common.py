"""Small helpers that several text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlift.settings import checkpoint_root

# A word is a run of anything but the ASCII space characters.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs only the tasks
    that read it, not the jobs that made it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/text/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def with_fields(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A copy of ``schema`` with further columns."""
    out = StructType(list(schema.fields))
    for name, kind in fields:
        out = out.add(name, kind)
    return out


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
