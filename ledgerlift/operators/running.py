"""Running maxima and totals over ordered rows, however many."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def largest_before(df: DataFrame, group: Sequence[str], order: Sequence[str], value: Column, block: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` of the rows before each row of its group, or NULL.

    A struct that starts with the order column gives the row just before.
    ``block`` cuts a group into stretches and must rise with ``order``: the
    maximum runs within each stretch and continues from those before it, so that
    a group with most of the rows isn't left to one task.  Group columns aren't
    NULL.
    """
    rows = df.withColumn("_value", value).withColumn("_block", block)
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*group, "_block").agg(F.max("_value").alias("_top"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*group, "_block", F.max("_top").over(earlier).alias("_carried"))
    joined = rows.withColumn("_near", F.max("_value").over(within)).join(carried, [*group, "_block"])
    return joined.withColumn(out, F.greatest("_near", "_carried")).select(*df.columns, out)


def ranked(df: DataFrame, order: Sequence[Column], total: str, folder: str, position: str = "position") -> DataFrame:
    """Add each row's place in the whole table and ``<total>_before``, the sum of ``total`` over the rows before it.

    ``order`` must not leave ties and ``total`` is an exact number, never NULL.  The
    table is sorted into ranges that are written to ``folder``, since places count
    from the start of a range and so the ranges must not move when a task is run
    again.  Only one row for each range meets in one task.
    """
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = df.sparkSession.read.parquet(folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_range").agg(F.count("*").alias("_rows"), F.sum(total).alias("_sum"))
    starts = sums.select(
        "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_sum")])
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = F.sum(total).over(within.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumns({"_place": F.row_number().over(within), "_so_far": F.coalesce(so_far, F.lit(0))}).join(
        starts, "_range"
    ).select(
        *df.columns, (F.col("_rows_before") + F.col("_place")).alias(position),
        (F.col("_sum_before") + F.col("_so_far")).alias(f"{total}_before"))
