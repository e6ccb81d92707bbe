"""Join helpers for the flattening extracts.

Every extract join is a left outer equi-join on ``(db, key)``.  The
dimension sides come from ``code_lists``, a fixed-size table (it does not
grow with the data), and from ``partners``, which does grow.  No join here
forces a strategy: Spark broadcasts a side only when its size estimate is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, and
AQE re-plans from the real sizes at run time and splits skewed partitions
(the anonymous cash customer sits on over half of the till sales).

Dimension frames are built once per source and joined without dropping
their key columns afterwards; the caller's final ``select`` prunes them.
That keeps the number of analysed plan steps per extract small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_list(code_lists: DataFrame, name: str, prefix: str, labels: bool = True) -> DataFrame:
    """One code list as ``(<prefix>db, <prefix>ID, <prefix>IDS[, <prefix>SText])``.

    ID 0 means "unset" and is never a target.
    """
    cols = [F.col("db").alias(f"{prefix}db"), F.col("ID").alias(f"{prefix}ID"), F.col("IDS").alias(f"{prefix}IDS")]
    if labels:
        cols.append(F.col("SText").alias(f"{prefix}SText"))
    return code_lists.select(*cols).where((code_lists["list"] == name) & (code_lists["ID"] != 0))


def lookup(df: DataFrame, dim: DataFrame, prefix: str, ref: Column) -> DataFrame:
    """Left join a prefixed dimension on ``(db, ref)``; unknown, NULL and 0 references give NULLs."""
    return df.join(dim, (F.col("db") == F.col(f"{prefix}db")) & (ref == F.col(f"{prefix}ID")), "left")


def join_lookup(df: DataFrame, code_lists: DataFrame, name: str, ref: Column, **columns: str) -> DataFrame:
    """Add columns of code list ``name`` for the reference ``ref``; ``columns`` maps output to IDS/SText.

    Unknown, NULL and 0 references give NULLs.  The frame must carry ``db``.
    """
    prefix = f"_{name}_{next(iter(columns))}_"
    dim = code_list(code_lists, name, prefix, labels="SText" in columns.values())
    joined = lookup(df, dim, prefix, ref)
    return joined.select(*df.columns, *[F.col(f"{prefix}{src}").alias(out) for out, src in columns.items()])


def partner_dim(partners: DataFrame, prefix: str = "_p_") -> DataFrame:
    return partners.select(
        F.col("db").alias(f"{prefix}db"),
        F.col("ID").alias(f"{prefix}ID"),
        *[F.col(c).alias(f"{prefix}{c}") for c in ("DIC", "Firma", "Firma2", "RefZeme")],
    )


def join_partners(df: DataFrame, partners: DataFrame, ref: str = "RefAD", prefix: str = "_p_") -> DataFrame:
    """Attach the partner row (DIC, Firma, Firma2, RefZeme) of ``ref`` in the same db, prefixed."""
    return lookup(df, partner_dim(partners, prefix), prefix, F.col(ref))


def join_header_lines(heads: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """Headers with their lines (``RefAg = ID`` in the same db).

    Line columns are prefixed ``r_``.  ``how='left'`` keeps headers without
    lines as one NULL-padded row; ``how='inner'`` drops them.
    """
    r = lines.select([F.col(c).alias(f"r_{c}") for c in lines.columns])
    cond = (F.col("db") == F.col("r_db")) & (F.col("ID") == F.col("r_RefAg"))
    return heads.join(r, cond, how)


def join_recent_lines(heads: DataFrame, lines: DataFrame, how: str = "left") -> DataFrame:
    """``join_header_lines`` for few headers out of many, such as those of a look-back window.

    Spark can broadcast the headers, also with ``how='left'``: headers without
    lines come from a join of their own instead of an outer join, which would
    have to shuffle the lines.  The smallest and largest header ID reach the
    scan of the lines, so files and row groups outside that range aren't read.
    """
    first, last = heads.select(F.min("ID")).scalar(), heads.select(F.max("ID")).scalar()
    near = lines.where((F.col("RefAg") >= first) & (F.col("RefAg") <= last))
    found = join_header_lines(heads, near, "inner")
    if how == "inner":
        return found
    wanted = heads.select(F.col("db").alias("h_db"), F.col("ID").alias("h_ID"))
    used = near.select(F.col("db").alias("h_db"), F.col("RefAg").alias("h_ID")).join(wanted, ["h_db", "h_ID"], "left_semi")
    bare = heads.join(used.distinct(), (F.col("db") == F.col("h_db")) & (F.col("ID") == F.col("h_ID")), "left_anti")
    return found.unionByName(bare, allowMissingColumns=True)
