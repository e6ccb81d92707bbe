"""Streaming jobs end where the batch jobs end, whatever the batch split, and survive restarts."""

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlift.jobs.sync import conformed_extract
from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.plans.runlog import run_log_summary
from ledgerlift.settings import CURRENT_DB
from ledgerlift.sinks.store import TableStore
from ledgerlift.sources.tables import SourceTables
from ledgerlift.streaming import run_status, upsert_stream
from ledgerlift.streaming.files import table_stream

from comparison import rows_of_spark


def _write_one_file(df, path):
    """Write ``df`` as the single Parquet file ``path`` (the stream lists files, not folders)."""
    scratch = tempfile.mkdtemp(prefix="ledgerlift-part-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/out")
    part = next(n for n in os.listdir(f"{scratch}/out") if n.endswith(".parquet"))
    shutil.copy(f"{scratch}/out/{part}", path)


def _split(spark, src, table, folder, parts, order):
    """Write ``table`` as ``parts`` files in ``order`` so a file stream sees several micro-batches."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    tagged = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        _write_one_file(tagged.where(F.col("_part") == i).drop("_part"), f"{folder}/{table}-{i:03d}.parquet")


def test_stream_upsert_matches_batch_and_restarts(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ledgerlift-stream-")
    _split(spark, sf001, "ph_heads", folder, 4, ["DatSave", "ID"])
    # The expansion reads lines, partners and code lists from the real folder.
    tables = SourceTables.from_parquet(spark, sf001)
    work = tempfile.mkdtemp(prefix="ledgerlift-streamstate-")
    store = TableStore(spark, os.path.join(work, "targets"))
    checkpoint = os.path.join(work, "checkpoint")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        stream = (spark.readStream.schema(tables.table("ph_heads").schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", "ph_heads-*.parquet").parquet(folder))
        upsert_stream.stream_upsert(spark, stream, tables, store, checkpoint, "till_sale_lines", CURRENT_DB)
    # Batch result: every header with a coded line (no window), conformed, one row per ID.
    batch = dedupe_by_key(conformed_extract(tables, "till_sale_lines", CURRENT_DB, None, None).drop("db"), "ID")
    streamed = store.read("till_sale_lines")
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_stream_run_status_matches_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ledgerlift-logstream-")
    _split(spark, sf001, "sync_log", folder, 5, ["line_no"])
    log = spark.read.parquet(f"{sf001}/sync_log.parquet")
    # Lines shipped again in a later file: they must not count twice.
    _write_one_file(log.where(F.col("line_no") % 7 == 0), f"{folder}/sync_log-999.parquet")
    work = tempfile.mkdtemp(prefix="ledgerlift-logstate-")
    state = os.path.join(work, "state")
    checkpoint = os.path.join(work, "checkpoint")
    for _ in range(2):
        stream = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", "sync_log-*.parquet").parquet(folder))
        out = run_status.stream_run_status(spark, stream, state, checkpoint)
    assert rows_of_spark(out) == rows_of_spark(run_log_summary(log))


def test_waiting_files_are_one_batch(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlift-waiting-")
    spark.range(40).repartition(4).write.parquet(f"{folder}/saved.parquet")
    batches = []
    table_stream(spark, folder, "saved").writeStream.foreachBatch(lambda batch, epoch: batches.append(batch.count())).option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert batches == [40]
