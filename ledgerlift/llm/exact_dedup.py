"""Exact deduplication against immutable snapshots.

A snapshot is the set of texts already taken in, as one row per distinct text
with its SHA-256 digest.  It never changes, so each shard of it has a static
binary fuse filter: about nine bits per digest that answer "surely new" or
"perhaps known".  Incoming texts are grouped by digest first, which settles
copies within the batch; the filters then screen the groups, and only
positives are joined with the snapshot, where the bytes of both texts are
compared.

Digests are spread evenly by their first bytes and a shard holds a bounded
number of them, however large a group of copies is, because copies are
counted before the shuffle.  A null text counts as an empty one.  Of equal
texts the row with the largest id stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored

PER_SHARD = 500_000
# Pairs whose ids are small enough to send to every task: two numbers each.
FEW_PAIRS = 2_000_000


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit keys (the finalizer of MurmurHash3)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return x ^ (x >> np.uint64(33))


class FuseFilter:
    """A static 3-wise binary fuse filter with 8-bit fingerprints.

    Every key has one slot in each of three consecutive segments, and the XOR
    of the slots is its fingerprint.  No key of the set is ever denied; about
    one foreign key in 256 is let through.
    """

    def __init__(self, slots: np.ndarray, seed: int, segment: int):
        self.slots, self.seed, self.segment = slots, seed, segment

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
        h = _mix(keys, seed)
        first = ((h >> np.uint64(32)) * np.uint64(segments - 2)) >> np.uint64(32)
        inner = _mix(h, seed + 1)
        places = np.stack([
            (first + np.uint64(i)) * np.uint64(segment) + ((inner >> np.uint64(18 * i)) & np.uint64(segment - 1))
            for i in range(3)
        ], 1).astype(np.int64)
        return places, (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel the keys round by round: a slot with one key left is that key's own."""
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment = min(1 << 18, 1 << int(np.log(n) / np.log(3.33) + 2.25))
        space = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)))
        segments = -(-space // segment) + 2
        for seed in range(1, 100):
            places, prints = cls._places(keys, seed, segment, segments)
            size = segment * segments
            count = np.bincount(places.ravel(), minlength=size)
            owner = np.zeros(size, np.int64)  # XOR of the keys in each slot
            np.bitwise_xor.at(owner, places.ravel(), np.repeat(np.arange(len(keys)), 3))
            rounds, left = [], len(keys)
            ready = np.flatnonzero(count == 1)
            while len(ready):
                mine, at = np.unique(owner[ready], return_index=True)
                rounds.append((mine, ready[at]))
                left -= len(mine)
                touched = places[mine].ravel()
                np.subtract.at(count, touched, 1)
                np.bitwise_xor.at(owner, touched, np.repeat(mine, 3))
                ready = np.unique(touched[count[touched] == 1])
            if not left:
                slots = np.zeros(size, np.uint8)
                for mine, own in reversed(rounds):
                    slots[own] = 0
                    slots[own] = prints[mine] ^ np.bitwise_xor.reduce(slots[places[mine]], 1)
                return cls(slots, seed, segment)
        raise RuntimeError("no seed gave a filter")

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots) // self.segment)
        return np.bitwise_xor.reduce(self.slots[places], 1) == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], "<i8").tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data, "<i8", 2)
        return cls(np.frombuffer(data, np.uint8, offset=16), int(seed), int(segment))


def _keys(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Bytes 8 to 16 of each digest as a number; the first ones choose the shard."""
    return np.array([int.from_bytes(d[8:16], "little") for d in digests.to_pylist()], np.uint64)


def digest_groups(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per distinct digest: the largest id and the number of copies."""
    return docs.groupBy("digest").agg(F.max(id_col).alias("newest"), F.count("*").alias("copies"))


def digest_of(text: str) -> F.Column:
    """The SHA-256 of a text column's UTF-8 bytes; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``digest`` for every row."""
    return docs.withColumn("digest", digest_of(text))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def build_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """One serialized filter for each shard of a snapshot's digests."""
    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(table["digest"])).to_bytes()
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()), "filter": pa.array([made], pa.binary())})

    return snapshot.select(_shard(shards).alias("shard"), "digest").groupBy("shard").applyInArrow(
        build, "shard int, filter binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The incoming groups whose digest the snapshot's filters let through."""
    def probe(known: pa.Table, incoming: pa.Table) -> pa.Table:
        if not known.num_rows or not incoming.num_rows:
            return incoming.slice(0, 0).drop_columns(["shard"])
        held = FuseFilter.from_bytes(known["filter"][0].as_py())
        return incoming.filter(pa.array(held.holds(_keys(incoming["digest"])))).drop_columns(["shard"])

    sharded = groups.withColumn("shard", _shard(shards)).select("shard", *groups.columns)
    return filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(probe, groups.schema)


def same_bytes(pairs: DataFrame, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The pairs (digest, known, newest) whose two documents have equal bytes.

    Both texts are fetched in one join.  Up to ``FEW_PAIRS``, the ids of the pairs
    are sent to all tasks first, so that only the texts of pairs are shuffled.
    """
    wanted = pairs.select("digest", F.explode(F.array("known", "newest")).alias("_id"))
    texts = docs.select(F.col(id_col).alias("_other"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if pairs.count() <= FEW_PAIRS:
        keys = wanted.select(F.xxhash64("_id").alias("_key")).distinct()
        texts = texts.join(F.broadcast(keys), F.xxhash64("_other") == F.col("_key"), "left_semi")
    texts = wanted.join(texts, F.col("_id").eqNullSafe(F.col("_other")))
    # An id may have further rows with other texts.
    texts = texts.where(digest_of("_text") == F.col("digest"))
    equal = texts.groupBy("digest").agg(F.min("_text").alias("a"), F.max("_text").alias("b")).where("a = b")
    return pairs.join(equal.select("digest"), "digest")


def mark_copies(docs: DataFrame, is_new: F.Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Deduplicate a table that consists of a snapshot and a new batch.

    ``is_new`` tells the batch's rows from the snapshot's.  Returns every row
    with ``digest``, ``keep_id`` (the row that stays), ``group_size`` and
    ``kept``.  Rows for which ``is_new`` is null belong to the snapshot.  A null
    id is smaller than any other; rows that agree in id and text are kept
    together.
    """
    rows = with_digest(docs.select("*", F.coalesce(is_new, F.lit(False)).alias("_new")), text)
    rows = stored(rows.select(id_col, "digest", F.col("_new").alias("is_new")), "digests")
    snapshot = stored(digest_groups(rows.where("not is_new"), id_col), "snapshot")
    batch = stored(digest_groups(rows.where("is_new"), id_col), "batch")
    shards = max(1, -(-max(snapshot.count(), batch.count()) // PER_SHARD))
    hits = screen(batch, build_filters(snapshot, shards), shards)
    pairs = stored(hits.select("digest", "newest").join(
        snapshot.select("digest", F.col("newest").alias("known")), "digest"), "pairs")
    met = same_bytes(pairs, docs, id_col, text).select("digest", F.lit(True).alias("met"))

    # Groups of both sides, made one where the bytes agree.
    sides = snapshot.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
    sides = sides.join(met, "digest", "left").withColumn("side", F.when(F.col("met"), None).otherwise(F.col("is_new")))
    # Stored, so that the join below stands alone and Spark can split the rows of a large group.
    groups = stored(sides.groupBy("digest", "side").agg(
        F.max("newest").alias("keep_id"), F.sum("copies").alias("group_size")), "groups")
    found = rows.join(groups, (rows["digest"] == groups["digest"]) & F.coalesce(
        groups["side"] == rows["is_new"], F.lit(True))).drop(groups["digest"]).drop("side", "is_new")
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
