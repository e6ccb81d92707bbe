"""Read a relational query result over JDBC, in batches and optionally in parallel.

Column names come from the result's metadata, as the database reports
them.  ``fetchsize`` bounds the rows per round trip (the loader's batch
size); with ``partition_column`` and bounds Spark splits the read into
``num_partitions`` range queries that run on the executors in parallel.
Rows never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.settings import BATCH_SIZE


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str | None = None,
    table: str | None = None,
    fetchsize: int = BATCH_SIZE,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``query`` (or ``table``) from the database at ``url``.

    Give either a query or a table.  Parallel reads need a table (or a
    query wrapped as a derived table) plus ``partition_column`` and bounds;
    the bounds only shape the ranges, no row is filtered by them.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", int(fetchsize))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        source = table if table is not None else f"({query}) AS q"
        reader = (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", int(lower_bound))
            .option("upperBound", int(upper_bound))
            .option("numPartitions", int(num_partitions or spark.sparkContext.defaultParallelism))
        )
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        reader = reader.option("query", query)
    return reader.load()
