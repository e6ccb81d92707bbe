"""Sync jobs: extract, conform, stage and publish each target table.

``sync_table`` loads one extract of one database.  ``backfill_table``
loads one extract from several databases in one pass: the databases are
read together (one scan per source table, ``db`` carried along), staged
once, and published once, with the same result as loading the databases
one after another (the later database wins each key, or every database's
rows are appended).  ``sync_dataset`` runs the chosen tables for one tenant
and returns one outcome row per (database, table).
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
import threading
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.functions.expressions import prefixed_key
from ledgerlift.jobs import messages as M
from ledgerlift.jobs.state import SyncState
from ledgerlift.operators.conform import conform_schema
from ledgerlift.operators.dedupe import dedupe_by_key
from ledgerlift.plans.extracts import DOCUMENT_FAMILIES, EXTRACTS
from ledgerlift.settings import BACKFILL_DAYS_BACK, CURRENT_DB, DAYS_BACK, HISTORY_DBS
from ledgerlift.sinks.publish import publish, sink_delete, validate_mode
from ledgerlift.sinks.store import Staged, TableStore
from ledgerlift.sources.sql_extract import run_sql_extract_file, target_name
from ledgerlift.sources.tables import SourceTables

log = M.loader_logger()

RANK = "_db_rank"


@dataclass(frozen=True)
class TableJob:
    """One target table of a tenant: the extract, publish mode, key and look-back."""

    table: str
    mode: str | None = None
    key: str | None = None
    days_back: int | None = None

    def resolved(self) -> tuple[str, str | None]:
        # An unknown table fails when it is loaded, not before the other tables had their turn.
        spec = EXTRACTS.get(self.table)
        mode = self.mode or (spec.mode if spec else "incremental")
        key = self.key if self.key is not None else ((spec.key if spec else "ID") if mode == "incremental" else None)
        return mode, key


DEFAULT_JOBS = tuple(TableJob(name) for name in EXTRACTS)


@dataclass(frozen=True)
class SyncConfig:
    """A tenant: its databases, tables and windows."""

    tenant: str = "default"
    current: str = CURRENT_DB
    history: tuple[str, ...] = HISTORY_DBS
    days_back: int = DAYS_BACK
    backfill_days_back: int = BACKFILL_DAYS_BACK
    jobs: tuple[TableJob, ...] = field(default=DEFAULT_JOBS)

    def databases(self, backfill: bool, database: str | None = None) -> list[str]:
        dbs = [*self.history, self.current] if backfill else [self.current]
        if database is not None:
            dbs = [d for d in dbs if d == database]
        return dbs


def _now_if_none(as_of: dt.datetime | None) -> dt.datetime:
    return dt.datetime.now() if as_of is None else as_of


def _reason(error: Exception) -> str:
    """The first line of an error's text, for the log and the report."""
    return str(error).splitlines()[0] if str(error) else type(error).__name__


@contextlib.contextmanager
def _errors_logged(tenant: str, db: str, table: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error(M.TABLE_ERROR.format(tenant=tenant, db=db, table=table, error=_reason(error)))
        raise


def conformed_extract(
    tables: SourceTables, table: str, dbs, as_of: dt.datetime, days_back: int | None,
    since: dt.date | None = None,
) -> DataFrame:
    """The extract's rows for the given databases, conformed, with ``db`` kept as a tag."""
    if table not in EXTRACTS:
        raise ValueError(f"there is no extract {table!r}")
    spec = EXTRACTS[table]
    rows = spec.build(tables, dbs, as_of, days_back if spec.windowed else None, since)
    return conform_schema(rows, keep=("db",))


def last_database_wins(staged: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key from the latest database in ``order``.

    Within a database the survivor is the first row by the other columns
    (as a single-database load keeps it); across databases the later one
    wins, which equals upserting the databases one after another.  NULL keys
    never match, so each database keeps one NULL-key row.
    """
    rank = F.array_position(F.array(*[F.lit(d) for d in order]), F.col("db"))
    ranked = staged.withColumn(RANK, rank)
    keyed = dedupe_by_key(ranked.where(F.col(key).isNotNull()), key, order=[(RANK, "desc")])
    unkeyed = dedupe_by_key(ranked.where(F.col(key).isNull()), [key, "db"])
    return keyed.unionByName(unkeyed).drop(RANK)


def purge_deleted_lines(
    store: TableStore, tables: SourceTables, table: str = "till_sale_lines", db: str = CURRENT_DB,
) -> DataFrame:
    """Delete the target's lines that the database no longer has; returns them as they were.

    A line is also gone when its header is.  Only keys are compared, so the age
    of a document doesn't matter.  Documents without lines stay.  The target
    ``<table>_purged`` keeps the rows of the last purge.
    """
    family = next(f for f in DOCUMENT_FAMILIES if f.name == table)
    heads = tables.scoped(family.heads, db).select(F.col("ID").alias("RefAg"))
    lines = tables.scoped(family.rows, db).select("ID", "RefAg").join(heads, "RefAg", "left_semi")
    live = lines.select(prefixed_key(family.prefix, "ID").alias("ID"))
    published = store.read(table).select("ID").where(F.col("ID") != family.prefix)
    with store.staging(f"{table}_gone", published.join(live, "ID", "left_anti").distinct()) as gone:
        store.publish(f"{table}_purged", sink_delete(store, table, gone.frame, "ID"))
    return store.read(f"{table}_purged")


def _publish_staged(store: TableStore, table: str, staged: DataFrame, mode: str, key: str | None,
                    dbs: Sequence[str]) -> None:
    """Publish rows staged from one or more databases (tagged ``db``), in database order."""
    if mode == "incremental":
        if len(dbs) > 1:
            staged = last_database_wins(staged, key, dbs).drop("db")
            publish(store, table, staged, "incremental", key, deduplicated=True)
        else:
            publish(store, table, staged.drop("db"), "incremental", key)
    elif mode == "full" and len(dbs) == 1:
        publish(store, table, staged.drop("db"), "full")
    else:
        publish(store, table, staged.drop("db"), "append")


def sync_table(
    store: TableStore,
    tables: SourceTables,
    table: str,
    db: str = CURRENT_DB,
    as_of: dt.datetime | None = None,
    days_back: int = DAYS_BACK,
    mode: str | None = None,
    key: str | None = None,
    tenant: str = "default",
    state: SyncState | None = None,
    from_mark: bool = False,
) -> int:
    """Normal run of one table: extract, conform, stage, publish.  Returns the staged row count.

    With ``state``, the table's state row is upserted after publishing.
    With ``from_mark`` as well, a stored watermark replaces the look-back
    window: documents dated on or after the mark are read.
    """
    as_of = _now_if_none(as_of)
    mode, key = TableJob(table, mode, key).resolved()
    validate_mode(mode, key)
    mark = state.mark(table) if (state is not None and from_mark) else None
    log.info(M.ATTEMPT.format(tenant=tenant, db=db, table=table, mode=mode, backfill=False, days_back=days_back))
    if mark is None:
        rows = conformed_extract(tables, table, db, as_of, days_back)
    else:
        rows = conformed_extract(tables, table, db, as_of, None, since=mark)
    metrics = {"max_datum": F.max("Datum")} if "Datum" in rows.columns else {}
    with _errors_logged(tenant, db, table), store.staging(table, rows, metrics=metrics) as staged:
        _publish_staged(store, table, staged.frame, mode, key, [db])
        log.info(M.LOADED.format(tenant=tenant, db=db, table=table, rows=staged.rows, mode=mode))
        if state is not None:
            newest = staged.metrics.get("max_datum")
            state.record(table, as_of, newest.date() if newest is not None else None, staged.rows, mode)
        return staged.rows


def sync_sql_file(
    store: TableStore,
    tables: SourceTables,
    path: str,
    mode: str,
    key: str | None = None,
    db: str = CURRENT_DB,
    as_of: dt.datetime | None = None,
    days_back: int = DAYS_BACK,
    tenant: str = "default",
) -> tuple[str, int]:
    """Run a user's SQL file and publish its rows like a built-in extract's.

    The file name names the target.  A key column that the result lacks is
    rejected before anything is written.  Returns the target and the staged
    row count.
    """
    validate_mode(mode, key)
    table = target_name(path)
    log.info(M.ATTEMPT.format(tenant=tenant, db=db, table=table, mode=mode, backfill=False, days_back=days_back))
    with _errors_logged(tenant, db, table):
        _, rows = run_sql_extract_file(tables, path, db, _now_if_none(as_of), days_back)
        rows = conform_schema(rows)
        if key is not None and key not in rows.columns:
            raise ValueError(f"{table} has no column {key!r} to publish by")
        with store.staging(table, rows) as staged:
            publish(store, table, staged.frame, mode, key)
            log.info(M.LOADED.format(tenant=tenant, db=db, table=table, rows=staged.rows, mode=mode))
            return table, staged.rows


def backfill_table(
    store: TableStore,
    tables: SourceTables,
    table: str,
    dbs: Sequence[str],
    as_of: dt.datetime | None = None,
    days_back: int = BACKFILL_DAYS_BACK,
    mode: str | None = None,
    key: str | None = None,
    tenant: str = "default",
) -> dict[str, int]:
    """Backfill one table from ``dbs`` (oldest first) in one pass; returns staged rows per database.

    ``incremental`` tables end with one row per key from the latest database
    holding it; ``full`` tables get every database's rows appended.
    """
    as_of = _now_if_none(as_of)
    mode, key = TableJob(table, mode, key).resolved()
    validate_mode(mode, key)
    shown = "append" if mode == "full" else mode
    for db in dbs:
        log.info(M.ATTEMPT.format(tenant=tenant, db=db, table=table, mode=mode, backfill=True, days_back=days_back))
    rows = conformed_extract(tables, table, list(dbs), as_of, days_back)
    with _errors_logged(tenant, dbs[-1], table), store.staging(table, rows, count_by="db") as staged:
        counts = {db: int(staged.counts.get(db, 0)) for db in dbs}
        _publish_staged(store, table, staged.frame, "append" if mode == "full" else mode, key, list(dbs))
        for db in dbs:
            log.info(M.LOADED.format(tenant=tenant, db=db, table=table, rows=counts[db], mode=shown))
        return counts


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def sync_dataset(
    spark: SparkSession,
    store: TableStore,
    tables: SourceTables,
    config: SyncConfig = SyncConfig(),
    backfill: bool = False,
    database: str | None = None,
    only: Sequence[str] | None = None,
    as_of: dt.datetime | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Load the chosen tables from the chosen databases for one tenant.

    Databases are the outer loop (history in order, then current, during a
    backfill).  Up to ``parallelism`` pairs are staged as concurrent Spark
    jobs and then published in order.

    The first pair that fails, in staging or in publishing, stops the tenant:
    it is reported ``failed`` and logged, and all pairs after it are
    ``skipped``.  The pairs before it are published.
    """
    as_of = _now_if_none(as_of)
    jobs = [j for j in config.jobs if only is None or j.table in only]
    for job in jobs:
        validate_mode(*job.resolved())
    dbs = config.databases(backfill, database)
    if not dbs or not jobs:
        log.warning(f"[{config.tenant}] nothing selected (database={database}, only={only})")
        return spark.createDataFrame([], REPORT_SCHEMA)

    started = time.monotonic()
    log.info("=" * 70)
    log.info(M.START.format(tenant=config.tenant, backfill=backfill))
    pairs = [(db, job) for db in dbs for job in jobs]

    failing = len(pairs)  # the first pair known to fail; those before it are still staged
    lock = threading.Lock()

    def shown(job: TableJob) -> str:
        mode, _ = job.resolved()
        return "append" if backfill and mode == "full" else mode

    def stage_pair(i: int) -> Staged | Exception | None:
        """The staged rows, the error, or nothing after a pair that failed."""
        nonlocal failing
        if i > failing:
            return None
        db, job = pairs[i]
        days = config.backfill_days_back if backfill else config.days_back if job.days_back is None else job.days_back
        log.info(M.ATTEMPT.format(tenant=config.tenant, db=db, table=job.table, mode=job.resolved()[0],
                                  backfill=backfill, days_back=days))
        try:
            return store.stage(job.table, conformed_extract(tables, job.table, db, as_of, days))
        except Exception as error:
            with lock:
                failing = min(failing, i)
            return error

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pairs)))) as pool:
        outcomes = list(pool.map(stage_pair, range(len(pairs))))
    status = ["skipped"] * len(pairs)
    failure: str | None = None
    try:
        for i, (db, job) in enumerate(pairs):
            try:
                if isinstance(outcomes[i], Exception):
                    raise outcomes[i]
                _publish_staged(store, job.table, outcomes[i].frame, shown(job), job.resolved()[1], [db])
            except Exception as error:
                status[i], failure = "failed", _reason(error)
                log.error(M.TABLE_ERROR.format(tenant=config.tenant, db=db, table=job.table, error=failure))
                break
            status[i] = "ok"
            log.info(M.LOADED.format(tenant=config.tenant, db=db, table=job.table, rows=outcomes[i].rows, mode=shown(job)))
    finally:
        for outcome in outcomes:
            if isinstance(outcome, Staged):
                store.drop_staging(outcome)
    report = [(i + 1, db, job.table, shown(job), outcomes[i].rows if status[i] == "ok" else None, status[i])
              for i, (db, job) in enumerate(pairs)]
    seconds = time.monotonic() - started
    if failure is None:
        log.info(M.SUCCESS.format(tenant=config.tenant, seconds=seconds))
    else:
        log.error(M.FAILURE.format(tenant=config.tenant, seconds=seconds, error=failure))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def sync_tenants(
    spark: SparkSession,
    root: str,
    tables: SourceTables,
    tenants: Sequence[SyncConfig],
    backfill: bool = False,
    tenant: str | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Run tenants in turn, or the one named, and report every outcome.

    Each tenant's targets lie in a folder of its own below ``root``.  A tenant
    that fails doesn't stop the next one.
    """
    reports = [spark.createDataFrame([], T.StructType([T.StructField("tenant", T.StringType()), *REPORT_SCHEMA]))]
    for config in tenants:
        if tenant is None or config.tenant == tenant:
            report = sync_dataset(spark, TableStore(spark, f"{root}/{config.tenant}"), tables, config, backfill, as_of=as_of)
            reports.append(report.select(F.lit(config.tenant).alias("tenant"), "*"))
            if not report.where("status = 'failed'").isEmpty():
                log.error(f"tenant {config.tenant} did not finish")
    return functools.reduce(DataFrame.unionByName, reports)
