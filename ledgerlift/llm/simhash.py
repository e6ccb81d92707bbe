"""Near-duplicates by SimHash and the pigeonhole principle.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's word shingles.  Two texts are linked when their
fingerprints differ in few bits.

Fingerprints are cut into more blocks than bits may differ.  Two close ones
then agree on all blocks but ``distance``, so they share one of the keys made
of the other blocks, and equality of a key finds every close pair.  The
Hamming distance is verified among those that share a key.

Equal fingerprints are one before any key is made.  Among the holders of a
key no pair is written: from one fingerprint after another the ones within
reach are taken out of those not yet reached, and each is linked to the
smallest of its group.  That keeps exactly the same components with fewer
links than holders, also for a key that very many near copies share.  Groups
that outgrow ``PER_GROUP`` are dealt in parts and every two parts are compared
in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored, with_fields
from ledgerlift.llm.components import connected_components

SEED = 42
PER_GROUP = 20_000


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """SimHash of one text as an unsigned number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), "<u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little")
        bits += part.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed 64-bit number."""
    docs = docs.drop(into)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint_of(t, shingle) for t in batch.column(at).to_pylist()], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, into])

    return docs.mapInArrow(run, with_fields(docs.schema, (into, "long")))


def links_among(prints: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (id, smallest id of its group) that connect all prints within ``distance``."""
    order = np.argsort(ids, kind="stable")
    prints, ids = prints[order], ids[order]
    left = np.arange(len(prints))
    out: list[tuple[int, int]] = []
    while len(left) > 1:
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= distance
            if near.any():
                out += [(int(ids[i]), int(ids[root])) for i in left[near]]
                reached += left[near].tolist()
                left = left[~near]
    return out


def keys_of(prints: np.ndarray, blocks: int, distance: int) -> list[tuple[int, np.ndarray]]:
    """For each choice of ``blocks - distance`` blocks: its number and the bits of the prints there."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(x, y)) for x, y in zip(edges, edges[1:])]
    return [(i, prints & np.uint64(sum(c))) for i, c in enumerate(combinations(masks, blocks - distance))]


def link_near(prints: DataFrame, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Links between distinct fingerprints that connect all close ones.

    ``prints`` has ``fingerprint`` and ``id``, one row each; returns ``a``, ``b``.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i, key in keys_of(values, blocks, distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), i, np.int16)), pa.array(key.view(np.int64)), *batch.columns],
                    ["choice", "key", "fingerprint", "id"])

    keyed = prints.select("fingerprint", "id").mapInArrow(keys, "choice short, key long, fingerprint long, id long")
    # Only keys with company go on; large groups get parts, and a task for every two parts.
    sizes = keyed.groupBy("choice", "key").count().where("count > 1")
    # The keys are many times larger than the fingerprints that their size is guessed from, so they aren't broadcast.
    shared = keyed.hint("merge").join(sizes, ["choice", "key"])
    parts = F.ceil(F.col("count") / PER_GROUP).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(part, other).alias("x"), F.greatest(part, other).alias("y")))
    dealt = shared.select("choice", "key", "fingerprint", "id", F.explode(tasks).alias("task"))
    dealt = dealt.select("choice", "key", "task.x", "task.y", "fingerprint", "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []

        def groups(rows: np.ndarray, last: bool) -> Iterator[np.ndarray]:
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            found = np.split(rows, cuts)
            rest[:] = [] if last else [found.pop()]
            yield from found

        def linked(rows: np.ndarray, last: bool) -> pa.RecordBatch:
            out = [x for g in groups(rows, last) if len(g) > 1
                   for x in links_among(g[:, 4].copy().view(np.uint64), g[:, 5], distance)]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)
                yield linked(np.concatenate([*rest, rows]), False)
        if rest:
            yield linked(rest[0], True)

    order = ["choice", "key", "x", "y"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``id_col``, ``carry``, ``fingerprint`` (16 hex digits), ``component_id`` and ``component`` for every row.

    The component is the smallest id reachable over links, the row's own
    included.  Null and wordless texts have fingerprint zero and are linked
    like any other.  ``component`` is a number of the group that also tells
    groups apart in which no row has an id; their ``component_id`` is null.
    """
    rows = stored(add_fingerprints(docs.select(id_col, text, *carry), text, shingle).drop(text), "fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("first")), "distinct")
    found = connected_components(link_near(firsts.select("fingerprint", F.col("fingerprint").alias("id")), distance))
    named = firsts.join(found, firsts["fingerprint"] == found["node"], "left")
    # Only fingerprints with links need the smallest id of their group.
    linked = named.where("node is not null")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(named, "fingerprint").select(
        id_col, *carry, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component")
