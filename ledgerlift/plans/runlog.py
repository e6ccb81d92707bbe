"""Analyses of the loader's own log: runs, errors, table load history, conversion warnings.

A log line is ``<yyyy-MM-dd HH:mm:ss> - <logger> - <LEVEL> - <message>``;
the loader's messages (logger ``ledger_sync``) start with ``[<tenant>]``.
A run starts at a tenant's ``START`` line and holds that tenant's later
lines until its next ``START``.  Lines shipped twice share a ``line_no``
and count once.

Assigning lines to runs is a prefix scan ("latest START at or before this
line, per tenant").  A plain window partitioned by tenant would put a busy
tenant's whole log in one task, so the scan runs in blocks of line numbers:
within each (tenant, block) a running maximum, plus a carry-in from the
small table of each block's last START.  Every task is bounded by the
block size, whatever the skew between tenants.

Run statistics are kept as mergeable partial aggregates (counts, sums and
the latest end line), so the streaming job can fold new lines into
existing runs with the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.jobs.messages import LOADER_LOGGER
from ledgerlift.operators.running import largest_before

BLOCK_SIZE = 1 << 20

_LINE = r"(?s)^(.{19}) - (.+?) - ([A-Z]+) - (.*)$"
_TAGGED = r"(?s)^\[([^\]]+)\] (.*)$"
START_PATTERN = r"^START \(backfill=(\w+)\)"
_ATTEMPT = r"^(\S+) / (\S+) \(mode=([^,)]*)"
_WINDOW = r"^\S+ / \S+ \(mode=[^,)]*,.*days_back=(\d+)\)"
_LOADED = r"^✓ (\S+) / (\S+): (\d+) řádků \(([^)]*)\)"
_TABLE_ERROR = r"^Chyba u ([^/]+)/([^:]+): "
_SUCCESS = r"^✓ Hotovo za ([0-9.]+)s"
_FAILURE = r"^✗ Selhalo po ([0-9.]+)s"
_WARNING = r"(?s)^Nelze převést na float: (.*) v sloupci (.*)$"


def parse_lines(log: DataFrame) -> DataFrame:
    """Distinct lines split into time, logger, level, message, tenant and body."""
    lines = log.dropDuplicates(["line_no"])
    parsed = lines.select(
        "line_no",
        F.substring("line", 1, 19).try_cast("timestamp_ntz").alias("ts"),
        F.regexp_extract("line", _LINE, 2).alias("logger"),
        F.regexp_extract("line", _LINE, 3).alias("level"),
        F.when(F.col("line").rlike(_LINE), F.regexp_extract("line", _LINE, 4)).alias("message"),
    )
    tagged = (F.col("logger") == LOADER_LOGGER) & F.col("message").rlike(_TAGGED)
    return parsed.select(
        "*",
        F.when(tagged, F.regexp_extract("message", _TAGGED, 1)).alias("tenant"),
        F.when(tagged, F.regexp_extract("message", _TAGGED, 2)).alias("body"),
    )


def assign_segments(
    df: DataFrame, group: str, order: str, is_marker: Column, out: str = "segment", block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``out`` = the largest ``order`` of a marker row at or before each row, within ``group``.

    Rows before their group's first marker get NULL.  Work per task is
    bounded by ``block_size`` consecutive ``order`` values.
    """
    marked = df.withColumn("_mark", F.when(is_marker, F.col(order))).withColumn(
        "_block", F.floor(F.col(order) / F.lit(block_size))
    )
    running = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_within", F.max("_mark").over(running))
    last_in_block = marked.groupBy(group, "_block").agg(F.max("_mark").alias("_block_last"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(group, "_block", F.max("_block_last").over(before).alias("_carry"))
    joined = marked.join(carry, [group, "_block"], "left")
    return joined.withColumn(out, F.coalesce("_within", "_carry")).drop("_mark", "_block", "_within", "_carry")


def loader_lines_with_runs(log: DataFrame) -> DataFrame:
    """Tenant-tagged loader lines that belong to a run, with ``run_line_no``."""
    tagged = parse_lines(log).where(F.col("tenant").isNotNull())
    with_runs = assign_segments(tagged, "tenant", "line_no", F.col("body").rlike(START_PATTERN), out="run_line_no")
    return with_runs.where(F.col("run_line_no").isNotNull())


# ------------------------------------------------------------- run stats --

def run_partials(lines: DataFrame, *by: str) -> DataFrame:
    """Mergeable statistics per (tenant, run_line_no), and ``by``, from lines already assigned to runs."""
    body = F.col("body")
    is_start = body.rlike(START_PATTERN) & (F.col("line_no") == F.col("run_line_no"))
    success = body.rlike(_SUCCESS)
    failure = body.rlike(_FAILURE)
    end = F.when(
        success | failure,
        F.struct(
            F.col("line_no").alias("line_no"),
            F.col("ts").alias("ts"),
            F.when(success, F.regexp_extract(body, _SUCCESS, 1))
            .otherwise(F.regexp_extract(body, _FAILURE, 1)).try_cast("double").alias("seconds"),
            F.when(success, F.lit("success")).otherwise(F.lit("failure")).alias("status"),
        ),
    )
    loaded_rows = F.when(body.rlike(_LOADED), F.regexp_extract(body, _LOADED, 3).try_cast("long"))
    return lines.groupBy("tenant", "run_line_no", *by).agg(
        F.max(F.when(is_start, F.col("ts"))).alias("run_start"),
        F.max(F.when(is_start, F.lower(F.regexp_extract(body, START_PATTERN, 1)) == "true")).alias("backfill"),
        F.max(end).alias("end"),
        F.count(F.when(body.rlike(_ATTEMPT), 1)).alias("tables"),
        F.count(F.when(body.rlike(_LOADED), 1)).alias("loaded"),
        F.sum(loaded_rows).alias("rows_loaded"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
    )


def finalize_runs(partials: DataFrame) -> DataFrame:
    """Run summary rows in their published form."""
    return partials.select(
        F.col("run_line_no").cast("long").alias("run_line_no"),
        "tenant",
        "run_start",
        "backfill",
        F.col("end.ts").alias("run_end"),
        F.col("end.seconds").alias("duration_s"),
        F.coalesce(F.col("end.status"), F.lit("unfinished")).alias("status"),
        F.col("tables").cast("int").alias("tables"),
        F.col("loaded").cast("int").alias("loaded"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.col("errors").cast("int").alias("errors"),
    )


def run_log_summary(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per run: start, end, duration, status, tables, loads, rows and errors."""
    tagged = parse_lines(log).where(F.col("tenant").isNotNull())
    lines = assign_segments(tagged, "tenant", "line_no", F.col("body").rlike(START_PATTERN), "run_line_no", block_size)
    return finalize_runs(run_partials(lines.where(F.col("run_line_no").isNotNull())))


def run_recent_errors(log: DataFrame, keep: int = 5, width: int = 100) -> DataFrame:
    """Per tenant, its latest run's error count and last ``keep`` error messages (cut to ``width``)."""
    lines = loader_lines_with_runs(log)
    latest = lines.where(F.col("line_no") == F.col("run_line_no")).groupBy("tenant").agg(
        F.max("run_line_no").alias("run_line_no")
    )
    errors = lines.where(F.col("level") == "ERROR").join(latest, ["tenant", "run_line_no"], "left_semi")
    counts = errors.groupBy("tenant", "run_line_no").agg(F.count(F.lit(1)).alias("error_count"))
    newest_first = Window.partitionBy("tenant", "run_line_no").orderBy(F.col("line_no").desc())
    last = (
        errors.withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") <= keep)
        .groupBy("tenant", "run_line_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", F.substring("message", 1, width).alias("m")))).alias("_e"))
    )
    out = latest.join(counts, ["tenant", "run_line_no"], "left").join(last, ["tenant", "run_line_no"], "left")
    return out.select(
        "tenant",
        F.col("run_line_no").cast("long").alias("run_line_no"),
        F.coalesce(F.col("error_count"), F.lit(0)).cast("int").alias("error_count"),
        F.coalesce(F.transform("_e", lambda e: e["m"]), F.array().cast("array<string>")).alias("last_errors"),
    )


def table_events(log: DataFrame) -> DataFrame:
    """Lines that begin, finish or fail the load of one table, with ``db`` and ``table_name``."""
    body = F.col("body")
    named = [(body.rlike(p), p) for p in (_ATTEMPT, _LOADED, _TABLE_ERROR)]

    def part(i: int) -> Column:
        return F.coalesce(*[F.when(found, F.regexp_extract(body, p, i)) for found, p in named])

    return loader_lines_with_runs(log).select(
        "tenant", "line_no", "ts", "body", part(1).alias("db"), part(2).alias("table_name")).where(F.col("db").isNotNull())


def table_load_history(log: DataFrame) -> DataFrame:
    """Per tenant, database and table: attempts, loads, rows, failures, last load time and mode."""
    events = table_events(log)
    body = F.col("body")
    is_load = body.rlike(_LOADED)
    last = F.max(F.when(is_load, F.struct("line_no", "ts", F.regexp_extract(body, _LOADED, 4).alias("mode"))))
    agg = events.groupBy("tenant", "db", "table_name").agg(
        F.count(F.when(body.rlike(_ATTEMPT), 1)).alias("attempts"),
        F.count(F.when(is_load, 1)).alias("loads"),
        F.sum(F.when(is_load, F.regexp_extract(body, _LOADED, 3).try_cast("long"))).alias("rows_loaded"),
        F.count(F.when(body.rlike(_TABLE_ERROR), 1)).alias("failures"),
        last.alias("_last"),
    )
    return agg.where(F.col("attempts") > 0).select(
        "tenant", "db", "table_name",
        F.col("attempts").cast("long"), F.col("loads").cast("long"),
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.col("failures").cast("long"),
        F.col("_last.ts").alias("last_load"), F.col("_last.mode").alias("last_mode"),
    )


def conversion_warning_counts(log: DataFrame) -> DataFrame:
    """Value-conversion warnings per column and offending value, with first and last times."""
    lines = parse_lines(log).where((F.col("level") == "WARNING") & F.col("message").rlike(_WARNING))
    return lines.groupBy(
        F.regexp_extract("message", _WARNING, 2).alias("column_name"),
        F.regexp_extract("message", _WARNING, 1).alias("value"),
    ).agg(
        F.count(F.lit(1)).alias("warnings"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def sync_coverage_gaps(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Stretches of time whose saved documents no incremental load has read.

    A load that began at time t with a look-back of N days has read what was
    saved from t minus N days to t, if it succeeded.  One row per tenant,
    database and table with such a load; a later load with a longer look-back
    closes earlier gaps.
    """
    key = ["tenant", "db", "table_name"]
    body = F.col("body")
    begin = F.struct(
        "line_no", (body.rlike(_WINDOW) & (F.regexp_extract(body, _ATTEMPT, 3) == "incremental")).alias("reads"), "ts",
        F.regexp_extract(body, _WINDOW, 1).try_cast("int").alias("days"))
    events = table_events(log).where(body.rlike(_WINDOW) | ~body.rlike(_ATTEMPT))
    paired = largest_before(events, key, ["line_no"], begin, F.floor(F.col("line_no") / block_size), "begun")
    reads = paired.where(body.rlike(_LOADED) & F.col("begun.reads") & F.col("begun.ts").isNotNull()).select(
        *key, "line_no", F.col("begun.ts").alias("at"),
        (F.col("begun.ts") - F.make_dt_interval(F.col("begun.days"))).alias("since"))
    # What is covered before a look-back begins ends with the latest load among those that look back further.
    covered = largest_before(reads, key, ["since", "line_no"], F.col("at"), F.date_trunc("month", "since"), "covered")
    paused = largest_before(covered, key, ["at", "line_no"], F.col("at"), F.date_trunc("month", "at"), "previous")
    gap = F.col("since") > F.col("covered")
    return paused.groupBy(*key).agg(
        F.count("*").alias("reads"),
        F.max("at").alias("last_read"),
        F.count_if(gap).alias("gaps"),
        F.coalesce(F.sum(F.when(gap, F.timestamp_diff("SECOND", "covered", "since"))), F.lit(0)).alias("uncovered_s"),
        F.max(F.when(gap, F.col("covered"))).alias("gap_from"),
        F.coalesce(F.max(F.timestamp_diff("SECOND", "previous", "at")), F.lit(0)).alias("longest_pause_s"),
    )


# ------------------------------------------------- summaries by block --

def block_summaries(log: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Run statistics of each block of line numbers by itself.

    Lines before a tenant's first START in a block belong to a run of an
    earlier block; their ``run_line_no`` is NULL until ``merge_blocks``.
    """
    tagged = parse_lines(log).where(F.col("tenant").isNotNull()).withColumn("block", F.floor(F.col("line_no") / block_size))
    within = Window.partitionBy("tenant", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    start = F.when(F.col("body").rlike(START_PATTERN), F.col("line_no"))
    return run_partials(tagged.withColumn("run_line_no", F.max(start).over(within)), "block")


def merge_blocks(summaries: DataFrame) -> DataFrame:
    """The run summary from the statistics of all blocks, each block once."""
    last = summaries.groupBy("tenant", "block").agg(F.max("run_line_no").alias("last"))
    earlier = Window.partitionBy("tenant").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("tenant", "block", F.max("last").over(earlier).alias("carried"))
    runs = summaries.join(carried, ["tenant", "block"]).withColumn("run_line_no", F.coalesce("run_line_no", "carried"))
    return finalize_runs(runs.where(F.col("run_line_no").isNotNull()).groupBy("tenant", "run_line_no").agg(
        *[F.max(c).alias(c) for c in ("run_start", "backfill", "end")],
        *[F.sum(c).alias(c) for c in ("tables", "loaded", "rows_loaded", "errors")]))
