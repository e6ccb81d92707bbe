"""Removal of repeated passages with fixed-block anchors.

A passage counts as repeated when ``window`` words in a row also start
earlier: in a document with a smaller id, or earlier in the same document.
Every word of such a later window goes; the first occurrence stays.

Each document is cut into non-overlapping blocks of half a window.  Whatever
its offset, a window holds one whole block of its own document, so two equal
windows always meet when all blocks are indexed and every rolling half window
is looked up among them.  Hits are then extended: the full windows around
them are compared across documents, which finds maximal repeats exactly.

Documents travel in packs of bounded size.  A pack sends each distinct value
once, as sorted numbers, so a passage shared by very many documents costs no
more than the number of packs, and no pair of documents is ever made.

* Anchors: packs send their half-window values, cut to 32 bits within a
  bucket.  A bucket answers with the values that some block has and that two
  packs share.  A false answer only costs work later.
* Windows: for full windows around a hit, packs send a 64-bit value and the
  smallest document id.  A bucket, itself chosen by other bits, answers each
  pack with the values that start earlier elsewhere.
* The packs then remove those windows and their own later repeats.

Buckets and packs grow in number with the data, not in size.  A null text has
no words.  Rows that share an id are taken in table order, and rows without one
come before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored

PACK_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20
# Stands for a null id inside packs.
NO_ID = -1 << 63
PACK = "pack long, ids binary, ends binary, texts binary"
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SCRAMBLE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_values(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit value of every word of a byte string.

    A word's value is a polynomial in its bytes, taken from running sums over
    the whole string, so that no word is handled alone.
    """
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ~SPACE[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    values = np.empty(len(starts), np.uint64)
    at, step = 0, 1 << 17  # words at a time, to hold little more than the text
    while at < len(starts):
        to = min(len(starts), at + step)
        a, b = starts[at], ends[to - 1]
        powers = np.cumprod(np.full(b - a + 1, BASE, np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(SCRAMBLE[raw[a:b]] * powers[:-1])])
        inverse = np.cumprod(np.full(b - a + 1, INVERSE, np.uint64))
        values[at:to] = (sums[ends[at:to] - a] - sums[starts[at:to] - a]) * inverse[starts[at:to] - a]
        at = to
    return starts, ends, _mix(values + (ends - starts).astype(np.uint64))


def window_values(words: np.ndarray, size: int) -> np.ndarray:
    """A value for every run of ``size`` words, in order of its start."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * BASE + words[i:i + n]
    return _mix(total)


class Pack:
    """Some documents with the values of their words."""

    def __init__(self, ids: bytes, ends: bytes, texts: bytes):
        self.ids, self.ends = np.frombuffer(ids, "<i8"), np.frombuffer(ends, "<i8")
        self.data = zstandard.ZstdDecompressor().decompress(texts)
        self.starts, self.stops, self.words = word_values(self.data)
        # The document of each word; documents are parted by a line feed.
        self.doc = np.searchsorted(self.ends, self.starts, "right")

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Values of all windows inside one document, and their first words."""
        values = window_values(self.words, size)
        whole = np.flatnonzero(self.doc[:len(values)] == self.doc[size - 1:size - 1 + len(values)])
        return values[whole], whole

    def blocks(self, size: int) -> np.ndarray:
        """First words of the non-overlapping blocks of every document."""
        first = np.searchsorted(self.doc, np.arange(len(self.ids)))
        place = np.arange(len(self.doc)) - first[self.doc]
        at = np.flatnonzero(place % size == 0)
        at = at[at + size <= len(self.doc)]
        return at[self.doc[at] == self.doc[at + size - 1]]


def pack_documents(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Documents in packs of about ``PACK_BYTES``, written once so that later steps see the same packs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def full() -> pa.RecordBatch:
            ends = np.cumsum([len(t) + 1 for t in texts], dtype="<i8").tobytes()
            data = zstandard.compress(b"".join(t + b"\n" for t in texts), 3)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *(pa.array([x], pa.binary()) for x in (np.array(ids, "<i8").tobytes(), ends, data))],
                ["pack", "ids", "ends", "texts"])

        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(NO_ID if i is None else i)
                texts.append((t or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= PACK_BYTES:
                    yield full()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield full()

    return stored(docs.select(F.col(id_col).cast("long"), text).mapInArrow(run, PACK), "packs")


def _by_bucket(values: np.ndarray, buckets: int, shift: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the values of each bucket, which some bits of the value choose."""
    bucket = ((_mix(values + np.uint64(shift)) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def _planes(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, one plane for each byte, so that they compress."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), 1)


def _numbers(data: bytes, kind: str) -> np.ndarray:
    """What ``_planes`` was given."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.cumsum(np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel(), dtype=kind)


def _rows(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.values())], list(schema))


ASKED = {"bucket": pa.int32(), "pack": pa.int64(), "values": pa.binary(), "more": pa.binary()}
ANSWER = {"pack": pa.int64(), "bucket": pa.int32(), "values": pa.binary()}
ASKED_SQL, ANSWER_SQL = "bucket int, pack long, values binary, more binary", "pack long, bucket int, values binary"


def _short(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def ask_anchors(packs: DataFrame, half: int, buckets: int) -> DataFrame:
    """For each pack and bucket: its rolling half windows, and those that are blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row["ids"], row["ends"], row["texts"])
                values, at = pack.windows(half)
                is_block = np.isin(at, pack.blocks(half), assume_unique=True)
                for bucket, places in _by_bucket(values, buckets, 1):
                    probes = np.unique(_short(values[places]))
                    blocks = np.isin(probes, _short(values[places[is_block[places]]]))
                    yield _rows(ASKED, [(bucket, row["pack"], _planes(probes), np.packbits(blocks).tobytes())])

    return packs.mapInArrow(run, ASKED_SQL)


def _answer_anchors(table: pa.Table) -> pa.Table:
    """Values that a block has and that two packs share, for each pack that has them."""
    packs = table["pack"].to_pylist()
    probes = [_numbers(v, "<u4") for v in table["values"].to_pylist()]
    blocks = np.unique(np.concatenate([
        p[np.unpackbits(np.frombuffer(b, np.uint8), count=len(p)).astype(bool)] for p, b in zip(probes, table["more"].to_pylist())]))
    every = np.sort(np.concatenate(probes))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    hits = np.intersect1d(shared, blocks, assume_unique=True)
    bucket = table["bucket"][0].as_py()
    found = [(k, bucket, np.intersect1d(p, hits, assume_unique=True)) for k, p in zip(packs, probes)]
    return pa.Table.from_batches([_rows(ANSWER, [(k, b, _planes(v)) for k, b, v in found if len(v)])])


def _hits(answers: list[dict] | None, kind: str) -> dict[int, np.ndarray]:
    return {a["bucket"]: _numbers(a["values"], kind) for a in answers or ()}


def _selected(values: np.ndarray, answers: dict[int, np.ndarray], buckets: int, shift: int, kind: str) -> np.ndarray:
    """Which values are among the answers of their buckets."""
    out = np.zeros(len(values), bool)
    if answers:
        for bucket, places in _by_bucket(values, buckets, shift):
            if bucket in answers:
                out[places] = np.isin(_short(values[places]) if kind == "<u4" else values[places], answers[bucket])
    return out


def _candidates(pack: Pack, window: int, half: int, hits: dict[int, np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Full windows that hold a hit, or an own block that the pack itself repeats."""
    values, at = pack.windows(half)
    order = np.sort(values)
    own = np.isin(values, order[1:][order[1:] == order[:-1]])
    hit = np.zeros(len(pack.words) + 1, np.int64)
    hit[at[own | _selected(values, hits, buckets, 1, "<u4")]] = 1
    before = np.concatenate([[0], np.cumsum(hit)])
    full, first = pack.windows(window)
    near = before[first + window - half + 1] > before[first]
    return full[near], first[near]


def _with_answers(packs: DataFrame, answers: DataFrame) -> DataFrame:
    gathered = answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "values")).alias("answers"))
    return packs.join(gathered, "pack", "left")


def ask_windows(packs: DataFrame, window: int, half: int, buckets: int) -> DataFrame:
    """For each pack and bucket: candidate windows with the smallest id that has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row["ids"], row["ends"], row["texts"])
                values, first = _candidates(pack, window, half, _hits(row["answers"], "<u4"), buckets)
                ids = pack.ids[pack.doc[first]]
                order = np.lexsort((ids, values))
                values, ids = values[order], ids[order]
                new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
                values, ids = values[new], ids[new]
                for bucket, places in _by_bucket(values, buckets, 2):
                    yield _rows(ASKED, [(bucket, row["pack"], _planes(values[places]), zstandard.compress(ids[places].tobytes(), 1))])

    return packs.mapInArrow(run, ASKED_SQL)


def _answer_windows(table: pa.Table) -> pa.Table:
    """For each pack, the values whose first occurrence lies in another pack."""
    packs = np.array(table["pack"].to_pylist())
    values = [_numbers(v, "<u8") for v in table["values"].to_pylist()]
    ids = np.concatenate([np.frombuffer(zstandard.decompress(m), "<i8") for m in table["more"].to_pylist()])
    pack = np.repeat(packs, [len(v) for v in values])
    every = np.concatenate(values)
    order = np.lexsort((pack, ids, every))
    later = order[1:][every[order][1:] == every[order][:-1]]
    later = later[np.lexsort((every[later], pack[later]))]
    cuts = np.flatnonzero(np.diff(pack[later], prepend=-1))
    bucket = table["bucket"][0].as_py()
    rows = [(int(pack[later[a]]), bucket, _planes(every[later[a:b]])) for a, b in zip(cuts, [*cuts[1:], len(later)])]
    return pa.Table.from_batches([_rows(ANSWER, rows)])


def _removed(pack: Pack, window: int, later: dict[int, np.ndarray], buckets: int) -> np.ndarray:
    """Which words lie in a window that starts earlier somewhere."""
    values, first = pack.windows(window)
    gone = _selected(values, later, buckets, 2, "<u8")
    order = np.lexsort((first, pack.ids[pack.doc[first]], values))
    gone[order[1:][values[order][1:] == values[order][:-1]]] = True
    change = np.zeros(len(pack.words) + 1, np.int64)
    np.add.at(change, first[gone], 1)
    np.add.at(change, first[gone] + window, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and the words left, joined by one space.

    With ``digest`` the column ``kept_sha256`` takes the place of the text.
    """
    half = window // 2
    packs = pack_documents(docs, id_col, text)
    size = packs.agg(F.sum(F.length("texts"))).first()[0] or 0
    buckets = max(8, size // (BUCKET_BYTES // 4))
    asked = ask_anchors(packs, half, buckets)
    hits = stored(asked.groupBy("bucket").applyInArrow(_answer_anchors, ANSWER_SQL), "anchors")
    asked = ask_windows(_with_answers(packs, hits), window, half, buckets)
    later = stored(asked.groupBy("bucket").applyInArrow(_answer_windows, ANSWER_SQL), "repeats")
    column = "kept_sha256" if digest else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row["ids"], row["ends"], row["texts"])
                gone = _removed(pack, window, _hits(row["answers"], "<u8"), buckets)
                cuts = np.searchsorted(pack.doc, np.arange(len(pack.ids) + 1))
                out = []
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = pack.data[pack.ends[i - 1] if i else 0:pack.ends[i]].split()
                    left = b" ".join(data if not gone[a:b].any() else [w for w, g in zip(data, gone[a:b].tolist()) if not g])
                    number = int(pack.ids[i])
                    out.append((None if number == NO_ID else number, int(b - a), int(gone[a:b].sum()), hashlib.sha256(left).hexdigest() if digest else left.decode()))
                yield _rows({id_col: pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), column: pa.string()}, out)

    return _with_answers(packs, later).mapInArrow(run, f"`{id_col}` long, n_words long, n_removed long, `{column}` string")
