"""Run summaries kept current while the loader log arrives as a stream of lines.

Lines are stored by blocks of line numbers.  Every micro-batch adds its lines and
summarises the blocks that it touched anew, from all their lines; the run
summary is merged from the newest summary of each block.  So the work of a start
grows with the new lines, not with the whole log.

Neither the order of the files, nor how lines are split into batches, nor a line
shipped twice changes the result.  An epoch replayed after a failure overwrites
its own folders, and a restart goes on from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.plans.runlog import BLOCK_SIZE, block_summaries, merge_blocks, parse_lines

LINES_SCHEMA = "line_no long, line string"


class LogBlocks:
    """The tenants' log lines received so far and their summaries, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, block_size: int = BLOCK_SIZE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = block_size

    def lines(self, blocks: list[int], epoch_id: int) -> DataFrame:
        """The stored lines of some blocks up to an epoch; other blocks aren't read."""
        stored = self.spark.read.schema(f"{LINES_SCHEMA}, epoch long, block long").parquet(f"{self.root}/lines")
        return stored.where(F.col("block").isin(blocks) & (F.col("epoch") <= epoch_id)).select("line_no", "line")

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        """Store one micro-batch; lines that belong to no tenant can't affect a run."""
        known = parse_lines(batch).where(F.col("tenant").isNotNull()).select("line_no").distinct()
        lines = batch.select("line_no", "line").join(known, "line_no", "left_semi")
        lines = lines.withColumn("block", F.floor(F.col("line_no") / self.block_size))
        added = f"{self.root}/lines/epoch={epoch_id}"
        # The folder as a whole belongs to this epoch, whatever blocks an earlier attempt wrote.
        lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("block").parquet(added)
        blocks = [r[0] for r in lines.select("block").distinct().collect()]
        if blocks:
            summaries = block_summaries(self.lines(blocks, epoch_id), self.block_size)
            summaries.write.mode("overwrite").parquet(f"{self.root}/summaries/epoch={epoch_id}")

    def summary(self) -> DataFrame:
        """The run summary of all lines received so far."""
        summaries = self.spark.read.parquet(f"{self.root}/summaries")
        newest = summaries.groupBy("block").agg(F.max("epoch").alias("epoch"))
        return merge_blocks(summaries.join(newest, ["block", "epoch"]))


def stream_run_status(
    spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str, block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Take in the lines available now, then return the run summaries."""
    blocks = LogBlocks(spark, state_root, block_size)
    query = (
        stream.writeStream.foreachBatch(blocks.add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return blocks.summary()
