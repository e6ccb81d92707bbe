"""Source tables of the ERP and the namespace scan that scopes them to one database.

Every ERP table exists once per yearly accounting database.  Either the raw
tables carry that database's name in a ``db`` column, or every database is a
catalog namespace of its own (``from_namespaces``).  ``SourceTables`` maps a
logical table name to a DataFrame, and ``namespace_scan`` restricts it to
one database so Catalyst pushes ``db = '<name>'`` into the Parquet scan.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.settings import source_path

ERP_TABLES = (
    "fa_heads",
    "fa_rows",
    "ph_heads",
    "ph_rows",
    "move_heads",
    "move_rows",
    "partners",
    "code_lists",
    "stock_cards",
    "card_prices",
    "card_lots",
)
LOG_TABLE = "sync_log"


class SourceTables:
    """Lazy access to the source tables, by logical name.

    ``loader`` turns a logical name into a DataFrame; the default reads
    ``<folder>/<name>.parquet``.  Other loaders can read catalog tables or
    JDBC sources; the jobs only ever see DataFrames.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "SourceTables":
        return cls(spark, lambda name: spark.read.parquet(source_path(folder, name)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "SourceTables":
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def from_namespaces(cls, spark: SparkSession, namespaces: Mapping[str, str]) -> "SourceTables":
        """One catalog namespace per database; ``namespaces`` maps the databases' names to them.

        Each namespace's rows get their database's name as a constant, so a job
        that asks for one database doesn't read the others.  Columns that a
        database lacks are NULL.
        """
        def load(name: str) -> DataFrame:
            frames = [spark.table(f"{space}.{name}").withColumn("db", F.lit(db)) for db, space in namespaces.items()]
            return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

        return cls(spark, load)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "SourceTables":
        return cls(spark, lambda name: frames[name])

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived frame built once per source (dimension frames reused by several joins)."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def scoped(self, name: str, dbs: str | Iterable[str] | None) -> DataFrame:
        """The table restricted to one database, several, or all (``None``)."""
        return restrict_to_databases(self.table(name), dbs)

    def with_override(self, name: str, frame: DataFrame) -> "SourceTables":
        """A copy that serves ``frame`` for ``name`` (used by streaming micro-batches)."""
        outer = self

        def loader(table: str) -> DataFrame:
            return frame if table == name else outer.table(table)

        return SourceTables(self.spark, loader)


def database_predicate(dbs: str | Iterable[str] | None, column: str = "db") -> Column | None:
    if dbs is None:
        return None
    if isinstance(dbs, str):
        return F.col(column) == F.lit(dbs)
    names = list(dbs)
    return F.col(column).isin(names)


def restrict_to_databases(df: DataFrame, dbs: str | Iterable[str] | None) -> DataFrame:
    cond = database_predicate(dbs)
    return df if cond is None else df.where(cond)


def namespace_scan(tables: SourceTables, name: str, database: str) -> DataFrame:
    """Resolve a logical table against one source database.

    Gives that database's rows only, with every column except ``db`` in the
    table's order.  The database name is matched exactly; an unknown name
    gives no rows.
    """
    df = tables.scoped(name, database)
    return df.select([c for c in df.columns if c != "db"])
