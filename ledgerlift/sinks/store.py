"""Target tables as folders of immutable Parquet parts.

A target ``name`` lives in ``<root>/<namespace>/<table>/``.  Every write makes a
new version folder with one or more parts.  Which parts hold the target's rows
is said by its newest list, a small file that is written last.  A reader
therefore sees either the old or the new rows, never a mix, and a failed write
leaves the old target as it was.  No job overwrites a path that it reads.  One
writer per target is assumed.

A target with a key is cut into ranges of keys, one part each, once it is larger
than ``RANGE_BYTES``.  An upsert or a delete writes only the ranges anew that
hold one of its keys; the new list names the other parts as before.  Small parts,
such as those of earlier appends, are always written anew, so they don't
pile up.

With a ``database``, every target is also a view of that name in the catalog,
which each publish switches to the new rows in one step.

Staging tables are written under ``<root>/_staging/`` with a unique name per
run and removed by the run that made them, on success and on failure.
"""

from __future__ import annotations

import contextlib
import json
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.sinks import fs

LISTS = "_lists"
RANGE = "_range"
# Wanted size of a part and of a file in it, and the most parts that a target is cut into.
RANGE_BYTES, FILE_BYTES, MOST_RANGES = 1 << 30, 1 << 28, 1000


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files, relative to its target's folder, and its size in bytes."""

    folder: str
    size: int


@dataclass
class Staged:
    """A staging table: its location, the rows read back, and the staged row count."""

    name: str
    path: str
    frame: DataFrame
    rows: int
    counts: dict
    metrics: dict


class TableStore:
    """Publish and read target tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, range_bytes: int = RANGE_BYTES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.range_bytes = range_bytes

    # ------------------------------------------------------------ layout --
    def table_dir(self, name: str) -> str:
        return f"{self.root}/" + "/".join(name.split("."))

    def _newest(self, name: str) -> str | None:
        """The file name of a target's newest list; names sort by the order of publishing."""
        lists = [n for n in fs.list_files(self.spark, f"{self.table_dir(name)}/{LISTS}") if n.startswith("v")]
        return lists[-1] if lists else None

    def _listed(self, name: str) -> dict:
        newest = self._newest(name)
        if newest is None:
            raise FileNotFoundError(f"target {name!r} does not exist under {self.root}")
        return json.loads(fs.read_text(self.spark, f"{self.table_dir(name)}/{LISTS}/{newest}"))

    def parts(self, name: str) -> list[Part]:
        """The parts that hold the target's rows."""
        return [Part(*p) for p in self._listed(name)["parts"]]

    def current(self, name: str) -> list[str]:
        """Folders that hold the target's rows."""
        return [f"{self.table_dir(name)}/{p.folder}" for p in self.parts(name)]

    def exists(self, name: str) -> bool:
        return self._newest(name) is not None

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self._listed(name)["schema"])

    def read(self, name: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """The target's rows, or those of some of its parts."""
        listed = self._listed(name)
        schema = T.StructType.fromJson(listed["schema"])
        folders = [p[0] for p in listed["parts"]] if parts is None else [p.folder for p in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.table_dir(name)}/{f}" for f in folders])

    def parts_with(self, name: str, keys: DataFrame, key: str) -> list[Part]:
        """The parts to write anew for a change of ``keys``: those that hold one, and small ones.

        Only the key column is read, and only where it lies between the smallest
        and the largest of ``keys``.
        """
        parts = self.parts(name)
        small = self._wanted(sum(p.size for p in parts)) // 4
        large = [p for p in parts if p.size >= small]
        if not large:
            return parts
        low, high = keys.agg(F.min(key), F.max(key)).first()
        held = self.read(name, large).where(F.col(key).between(low, high)).select(
            key, F.regexp_extract("_metadata.file_path", rf"([^/]+/{RANGE}=\d+)/[^/]+$", 1).alias("_folder"))
        hit = {r[0] for r in held.join(keys.select(key), key, "left_semi").select("_folder").distinct().collect()}
        return [p for p in parts if p.size < small or p.folder in hit]

    def files_size(self, df: DataFrame) -> int:
        """Bytes of the files that ``df`` is made from."""
        return sum(fs.size(self.spark, f) for f in df.inputFiles())

    # ----------------------------------------------------------- publish --
    def _wanted(self, total: int) -> int:
        """Bytes that a part of a target of this size should have."""
        return max(self.range_bytes, total // MOST_RANGES)

    def _write(self, path: str, df: DataFrame, key: str | None) -> list[str]:
        """Write rows below ``path``, cut by ranges of ``key`` if they are many; returns the parts' names."""
        ranges = 1
        if key is not None:
            # The rows are about as large as the files they are made from.
            total = self.files_size(df)
            ranges = -(-total // self._wanted(total))
        if ranges < 2:
            df.write.mode("errorifexists").parquet(f"{path}/{RANGE}=0")
            return [f"{RANGE}=0"]
        files = max(1, total // ranges // FILE_BYTES)
        cut = df.repartitionByRange(ranges * files, key).withColumn(RANGE, F.floor(F.spark_partition_id() / files))
        cut.sortWithinPartitions(RANGE, key).write.mode("errorifexists").partitionBy(RANGE).parquet(path)
        return [n for n in fs.list_dirs(self.spark, path) if n.startswith(f"{RANGE}=")]

    def publish(self, name: str, df: DataFrame, key: str | None = None, keep: Sequence[Part] = ()) -> str:
        """Write ``df`` and make it the target, together with the parts to ``keep``.

        The target's schema becomes exactly ``df``'s.  ``key`` names the column
        that later changes will come by.
        """
        folder = self.table_dir(name)
        newest = self._newest(name)
        version = f"v{int(newest[1:].split('-')[0]) + 1 if newest else 1:020d}-{uuid.uuid4().hex[:8]}"
        new = [f"{version}/{n}" for n in self._write(f"{folder}/{version}", df, key)]
        parts = [*keep, *(Part(p, fs.size(self.spark, f"{folder}/{p}")) for p in new)]
        listed = {"schema": df.schema.jsonValue(), "parts": [[p.folder, p.size] for p in parts]}
        fs.write_text(self.spark, f"{folder}/{LISTS}/{version}", json.dumps(listed))
        self._name(name, parts)
        return f"{folder}/{version}"

    def publish_append(self, name: str, df: DataFrame) -> str:
        """Add ``df``'s rows to the target without rewriting the existing ones."""
        return self.publish(name, df, keep=self.parts(name))

    def _name(self, name: str, parts: Sequence[Part]) -> None:
        """Point the target's view at its parts."""
        if self.database is None:
            return
        folders = ",".join(p.folder for p in parts)
        where = f"{self.table_dir(name)}/" + (folders if len(parts) == 1 else f"{{{folders}}}")
        view = ".".join(f"`{n}`" for n in (name if "." in name else f"{self.database}.{name}").rsplit(".", 1))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{where}`")

    def ensure_namespace(self, namespace: str) -> None:
        fs.mkdirs(self.spark, f"{self.root}/" + "/".join(namespace.split(".")))

    def bootstrap(self, name: str, schema: T.StructType) -> bool:
        """Create a missing target, empty, with ``schema``; leave an existing one alone.

        Returns True when the target was created.
        """
        if "." in name:
            self.ensure_namespace(name.rsplit(".", 1)[0])
        if self.exists(name):
            return False
        self.publish(name, self.spark.createDataFrame([], schema))
        return True

    # ----------------------------------------------------------- staging --
    def stage(
        self, name: str, df: DataFrame, count_by: str | None = None, metrics: dict | None = None
    ) -> Staged:
        """Write ``df`` to a fresh staging table; the caller drops it with ``drop_staging``.

        The row count is observed during the write itself (no second pass);
        ``count_by`` adds per-value counts of one low-cardinality column (the
        source database), aggregated from the staged files; ``metrics`` adds
        named aggregate columns observed during the same write.  A failed
        write removes its partial folder before raising.
        """
        stage_name = f"{name.replace('.', '_')}_temp_{int(time.time())}_{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/_staging/{stage_name}"
        obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        try:
            extra = [c.alias(n) for n, c in (metrics or {}).items()]
            df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).write.mode("errorifexists").parquet(path)
            observed = obs.get
            frame = self.spark.read.parquet(path)
            counts = {}
            if count_by is not None:
                counts = {r[0]: r[1] for r in frame.groupBy(count_by).count().collect()}
            return Staged(stage_name, path, frame, int(observed["rows"]), counts,
                          {n: observed[n] for n in (metrics or {})})
        except BaseException:
            fs.delete(self.spark, path)
            raise

    def drop_staging(self, staged: Staged) -> None:
        fs.delete(self.spark, staged.path)

    @contextlib.contextmanager
    def staging(
        self, name: str, df: DataFrame, count_by: str | None = None, metrics: dict | None = None
    ) -> Iterator[Staged]:
        """``stage`` as a context manager: the staging table is always dropped afterwards."""
        staged = self.stage(name, df, count_by, metrics)
        try:
            yield staged
        finally:
            self.drop_staging(staged)
