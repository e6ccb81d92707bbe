"""Packing of documents into training sequences by lexical retrieval.

Documents that share rare words follow each other in a sequence, so that a
model finds related text in its window.  Words are token ids, and how rare
they are is counted over all documents.

Related documents first have to meet, wherever they lie in the table.  The
weighted terms of a document make a short vector.  A tree of cluster
centres, grown from a bounded sample of these vectors, leads every document to
a shard of about ``SHARD_TOKENS`` tokens.  A cluster that is too large is split
into smaller ones; only documents that no centre can tell apart, such as
copies of one text, are dealt out evenly.

Each shard has an inverted index with BM25 weights.  A document is the seed of
a window: what its own last tokens leave free is filled with its best
neighbours that are still unused, in order of their score.  The neighbour that
no longer fits is cut and seeds the next window.

So every window is full.  What the last window of a shard holds is cut into
sequences of power-of-two lengths, which need no padding either.  A null text
is an empty text: a single separator.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.byte_bpe import SPLIT, parse_ranks
from ledgerlift.llm.common import stored

SHARD_TOKENS = 2_000_000
QUERY_TERMS = 24
K1, B = 1.2, 0.75
# Length of a document's vector, children of a tree node, and documents sampled for each shard and in all.
DIMENSIONS, BRANCHES, PER_SHARD, SAMPLE = 1024, 16, 400, 50_000
# Bytes of text encoded at once.
SLICE = 8_000_000
# What a document adds to the size of its shard besides its tokens.
PER_DOCUMENT = 50
PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(),
}


class Encoder:
    """Token ids of whole columns of texts.

    Texts are cut at single spaces between visible characters, where no token
    crosses.  Each different word of a column is encoded once, by tiktoken, and
    its ids are then copied to all its places.
    """

    def __init__(self, ranks: bytes, separator: int, kind: str):
        ranks = parse_ranks(ranks)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.bytes[list(ranks.values())] = list(map(len, ranks))
        self.separator, self.kind = separator, kind

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        """Places of spaces between characters that surely aren't white space.

        White space beyond ASCII begins with the bytes C2 and E1 to E3 in UTF-8.
        """
        at = np.flatnonzero(data[3:-1] == 32) + 3
        last, second, third, then = data[at - 1], data[at - 2], data[at - 3], data[at + 1]
        short = second >= 0xC3
        long = (second >= 0x80) & (second < 0xC0) & ((third == 0xE0) | (third >= 0xE4))
        before = np.where(last < 0x80, (last > 32) & (last < 127), short | long)
        after = np.where(then < 0x80, (then > 32) & (then < 127), (then == 0xE0) | (then >= 0xE4) | ((then >= 0xC3) & (then < 0xE0)))
        return at[before & after]

    def _ids(self, words: pa.Array, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and their number for each word.

        ``inner`` words begin with a space and end visibly, so that a text made
        of them has the same tokens.
        """
        joined = words.filter(pa.array(inner))
        ends = np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)
        text = str(joined.buffers()[2] or b"", "utf-8") if len(joined) else ""
        ids = np.array(self.encoding.encode_ordinary(text), self.kind)
        upto = np.searchsorted(np.cumsum(self.bytes[ids], dtype=np.int64), ends) + 1
        others = [self.encoding.encode_ordinary(w) for w in words.filter(pa.array(~inner)).to_pylist()]
        count = np.zeros(len(words), np.int64)
        count[inner], count[~inner] = np.diff(upto, prepend=0), list(map(len, others))
        start = np.zeros(len(words), np.int64)
        start[inner] = upto - count[inner]
        start[~inner] = len(ids) + np.cumsum(count[~inner]) - count[~inner]
        return np.concatenate([ids, *(np.array(o, self.kind) for o in others)]), np.stack([start, count])

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text and the separator, as bytes."""
        texts = pa.concat_arrays([texts.fill_null("")])
        borders = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
        borders = borders - borders[0]
        full = borders[1:] > borders[:-1]
        starts = np.sort(np.concatenate([self._cuts(data), borders[:-1][full]]), kind="stable").astype(np.int32)
        starts = starts[np.diff(starts, prepend=-1) > 0]
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, np.int32(len(data)))), pa.py_buffer(data)).dictionary_encode()
        word = words.indices.to_numpy()
        first = np.searchsorted(starts, borders)  # of each text
        edge = np.zeros(len(starts), bool)
        edge[first[:-1][full]] = edge[first[1:][full] - 1] = True
        inner = np.zeros(len(words.dictionary), bool)
        inner[word[~edge]] = True
        ids, (start, count) = self._ids(words.dictionary, inner)
        # The separator is one more word at the end of each text.
        ids = np.append(ids, np.array([self.separator], self.kind))
        start, count = np.append(start, len(ids) - 1).astype(np.int32), np.append(count, 1)
        word = np.insert(word, first[1:], len(start) - 1)
        count = count[word]
        ends = np.cumsum(count)
        at = np.repeat((start[word] - (ends - count)).astype(np.int32), count)
        at += np.arange(len(at), dtype=np.int32)
        upto = np.append(0, ends[first[1:] + np.arange(len(texts))]) * ids.itemsize
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(ids[at])])


def slices(texts: pa.Array) -> Iterator[slice]:
    """Stretches of a column with about ``SLICE`` bytes of text each, or a single longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE, "right")))
        yield slice(start, stop)
        start = stop


class Terms:
    """BM25 weights of token ids, from their document frequencies in the whole table."""

    def __init__(self, having: np.ndarray, docs: int, tokens: int):
        self.rarity = np.log1p((docs - having + 0.5) / (having + 0.5)).astype(np.float32)
        self.rarity[having < 2] = 0  # leads to no other document
        self.mean = tokens / max(1, docs)

    def weigh(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term, document and weight of every entry, in order of the documents."""
        found = [np.unique(d, return_counts=True) for d in docs]
        term = np.concatenate([t for t, _ in found]).astype(np.int64)
        count = np.concatenate([c for _, c in found]).astype(np.float32)
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t, _ in found])
        lengths = np.array([len(d) for d in docs], np.float32)
        return term, doc, self.rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / self.mean))

    def vectors(self, docs: list[np.ndarray]) -> np.ndarray:
        """One vector of length 1 for each document; documents that share telling terms have close ones.

        Every term adds its weight, with a sign of its own, to one of the places.
        """
        rng = np.random.default_rng(1)
        place, sign = rng.integers(0, DIMENSIONS, len(self.rarity)), rng.choice([-1.0, 1.0], len(self.rarity))
        term, doc, weight = self.weigh(docs)
        out = np.bincount(doc.astype(np.int64) * DIMENSIONS + place[term], weight * sign[term], len(docs) * DIMENSIONS)
        out = out.reshape(-1, DIMENSIONS).astype(np.float32)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _centres(vectors: np.ndarray) -> np.ndarray:
    """Up to ``BRANCHES`` cluster centres by spherical k-means."""
    rng = np.random.default_rng(2)
    centres = vectors[:1]
    while len(centres) < BRANCHES:
        far = np.maximum(1 - (vectors @ centres.T).max(1), 0).astype(float)
        far[far < 1e-4] = 0
        if not far.any():
            break
        centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=far / far.sum())]])
    for _ in range(8):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centres)
    return centres


class Tree:
    """Leads vectors to shards; ``sizes`` are the tokens that each sampled vector stands for."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, limit: int):
        self.nodes: list[tuple] = []  # centres and children, or None and the first shard and number of shards
        self.limit, self.shards, self.filled = limit, 0, 0.0
        self._grow(vectors, sizes, np.arange(len(vectors)))

    def _grow(self, vectors: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> int:
        at, total = len(self.nodes), float(sizes[rows].sum())
        self.nodes.append(())
        if total > self.limit and len(rows) > 1:
            mine = vectors[rows].astype(np.float32)
            centres = _centres(mine)
            nearest = (mine @ centres.T).argmax(1)
            del mine  # only one node's vectors are held at full length
            if (nearest != nearest[0]).any():
                self.nodes[at] = centres, [self._grow(vectors, sizes, rows[nearest == i]) for i in range(len(centres))]
                return at
        # Small neighbouring clusters share a shard.
        parts = max(1, round(total / self.limit))
        if self.filled + total > self.limit and self.filled:
            self.shards, self.filled = self.shards + 1, 0.0
        self.nodes[at] = None, (self.shards, parts)
        self.filled += total
        if parts > 1:
            self.shards, self.filled = self.shards + parts, 0.0
        return at

    def shards_of(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The shard of each vector; ``spread`` deals out what the tree can't tell apart."""
        out = np.zeros(len(vectors), np.int64)
        open_ = [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            centres, then = self.nodes[node]
            if centres is None:
                out[rows] = then[0] + spread[rows] % then[1]
                continue
            nearest = (vectors[rows] @ centres.T).argmax(1)
            open_ += [(then[i], rows[nearest == i]) for i in np.unique(nearest).tolist()]
        return out


class Index:
    """Inverted index of some documents by token id."""

    def __init__(self, docs: list[np.ndarray], terms: Terms):
        term, doc, weight = terms.weigh(docs)
        # The terms that tell most about each document make its query.
        best = np.lexsort((-weight, doc))
        first = np.searchsorted(doc, np.arange(len(docs) + 1))
        self.queries = [term[best[a:min(b, a + QUERY_TERMS)]] for a, b in zip(first, first[1:])]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.at = np.concatenate([[0], np.cumsum(np.bincount(term))])
        self.size = len(docs)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """All unused documents, the most similar to the seed first."""
        runs = [slice(self.at[t], self.at[t + 1]) for t in self.queries[seed].tolist()]
        score = np.bincount(
            np.concatenate([self.doc[r] for r in runs]), np.concatenate([self.weight[r] for r in runs]), self.size)
        left = np.flatnonzero(unused)
        return left[np.argsort(-score[left], kind="stable")]


class Packer:
    """Fills the windows of a shard."""

    def __init__(self, window: int, number: int):
        self.window, self.number, self.held = window, number, 0
        self.open: list[tuple[int, int, int, np.ndarray]] = []  # pieces of the open window: doc_id, start, doc_tokens, ids

    def _close(self) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, total, ids in self.open:
            yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.number, offset
            offset += len(ids)
        self.open, self.held, self.number = [], 0, self.number + 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Put a document into the open window and as many new ones as it needs."""
        at, total = 0, len(ids)
        while at < total:
            n = min(self.window - self.held, total - at)
            self.open.append((doc_id, at, total, ids[at:at + n]))
            self.held, at = self.held + n, at + n
            if self.held == self.window:
                yield from self._close()

    def shard(self, docs: list[tuple[int, np.ndarray]], terms: Terms) -> Iterator[tuple]:
        """Pack all documents of a shard."""
        index = Index([ids for _, ids in docs], terms)
        unused = np.ones(len(docs), bool)
        seed = 0
        while unused.any():
            if unused[seed]:
                unused[seed] = False
                yield from self.add(*docs[seed])
            # Fill what the seed leaves open with the documents most like it.
            number = self.number
            for other in index.neighbours(seed, unused).tolist() if self.held else ():
                unused[other] = False
                yield from self.add(*docs[other])
                if self.number != number:
                    # The neighbour that was cut is the seed of the window it opened.
                    seed = other
                    break
            if not self.held:
                seed = int(np.argmax(unused))

    def finish(self) -> Iterator[tuple]:
        """Cut the open window into sequences of power-of-two lengths."""
        rest, self.open, left = self.open, [], self.held
        self.held = 0
        while left:
            size = room = 1 << (left.bit_length() - 1)
            while room:
                doc_id, start, total, ids = rest.pop(0)
                n = min(room, len(ids))
                self.open.append((doc_id, start, total, ids[:n]))
                if n < len(ids):
                    rest.insert(0, (doc_id, start + n, total, ids[n:]))
                room -= n
            yield from self._close()
            left -= size


def encoded(docs: DataFrame, ranks: bytes, separator: int, kind: str, id_col: str, text: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every document and the separator as numbers of ``kind``."""
    held = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = held.value  # kept by the worker from task to task
        if "encode" not in state:
            state["encode"] = Encoder(state["ranks"], separator, kind)
        for batch in batches:
            for part in slices(batch.column(1)):
                mine = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([mine.column(0), state["encode"](mine.column(1))], ["doc_id", "ids"])

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"`{text}` text").mapInArrow(run, "doc_id long, ids binary")


def count_terms(tokens: DataFrame, kind: str) -> tuple[Terms, int, int]:
    """Document frequencies over all documents, their number and their tokens.

    At most one row for each token id comes to the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, docs, size = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                ids = np.frombuffer(ids, kind)
                term = np.sort(ids)
                term = term[np.append(True, term[1:] != term[:-1])]
                if term[-1] >= len(having):
                    having = np.concatenate([having, np.zeros(int(term[-1]) + 1, np.int64)])
                having[term] += 1
                docs, size = docs + 1, size + len(ids)
        seen = np.flatnonzero(having)
        # Numbers below zero stand for the documents and their tokens.
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, -2, *seen.tolist()], pa.int64()), pa.array([docs, size, *having[seen].tolist()], pa.int64())],
            ["term", "n"])

    found = tokens.select("ids").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in found.collect()}
    docs, size = counts.pop(-1, 0), counts.pop(-2, 0)
    having = np.zeros(max(counts, default=0) + 1, np.int64)
    having[list(counts)] = list(counts.values())
    return Terms(having, docs, size), docs, size


def grow_tree(tokens: DataFrame, kind: str, terms: Terms, docs: int, size: int) -> Tree:
    """The tree for all documents, from a sample that is chosen by a hash of their content.

    A task grows it, so that only the finished tree comes to the driver.
    """
    size += PER_DOCUMENT * docs
    tree = Tree(np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), SHARD_TOKENS)
    if size <= SHARD_TOKENS:
        return tree
    share = min(1.0, min(SAMPLE, PER_SHARD * (1 + size // SHARD_TOKENS)) / docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = [np.frombuffer(x, kind) for x in batch.column(0).to_pylist()]
                vectors = [v.tobytes() for v in terms.vectors(ids).astype("<f2")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(vectors, pa.binary()), pa.array([len(x) for x in ids], pa.int64())], ["vector", "size"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sizes = [np.zeros((0, DIMENSIONS), "<f2")], [np.zeros(0)]
        for batch in batches:
            vectors.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<f2").reshape(-1, DIMENSIONS))
            sizes.append(batch.column(1).to_numpy() + float(PER_DOCUMENT))
        sizes, vectors = np.concatenate(sizes), np.concatenate(vectors)
        grown = Tree(vectors, sizes * (size / max(1.0, sizes.sum())), SHARD_TOKENS)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(grown))], pa.binary())], ["tree"])

    unit = F.pmod(F.xxhash64(F.lit("packing"), "doc_id", "ids"), F.lit(1 << 30)) / (1 << 30)
    sample = tokens.where(unit < share).select("ids").mapInArrow(run, "vector binary, size long")
    for row in sample.repartition(1).sortWithinPartitions("vector", "size").mapInArrow(grow, "tree binary").collect():
        vars(tree).update(pickle.loads(row["tree"]))
    return tree


def with_shard(tokens: DataFrame, kind: str, terms: Terms, tree: Tree) -> DataFrame:
    """Add the ``shard`` in which a document meets those like it."""
    held = tokens.sparkSession.sparkContext.broadcast((terms, tree))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, tree = held.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = batch.column(1).to_pylist()
                # Rows without an id are told apart by their place.
                spread = np.array([
                    zlib.crc32(str(start + i if d is None else d).encode()) for i, d in enumerate(batch.column(0).to_pylist())])
                shard = tree.shards_of(terms.vectors([np.frombuffer(x, kind) for x in ids]), spread)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int64())], ["doc_id", "ids", "shard"])

    return tokens.mapInArrow(run, "doc_id long, ids binary, shard long")


def pack(
    docs: DataFrame, ranks: bytes, window: int = 1024, separator: int = 0, id_col: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row for each piece of a document: where it starts and in which sequence it lies.

    ``ranks`` is the content of a rank file.  A document is its token ids and
    the separator.  ``sequence_id`` is unique over the table; pieces of a
    sequence follow each other without gaps.
    """
    # Most vocabularies fit 16 bits, which halves what is stored and shuffled.
    kind = "<u2" if max(separator, *parse_ranks(ranks).values()) < 1 << 16 else "<u4"
    tokens = stored(encoded(docs, ranks, separator, kind, id_col, text), "tokens")
    terms, n, size = count_terms(tokens, kind)
    held = docs.sparkSession.sparkContext.broadcast(terms)

    def run(shard: pa.Table) -> pa.Table:
        rows = sorted(
            zip(shard["doc_id"].to_pylist(), shard["ids"].to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        packer = Packer(window, shard["shard"][0].as_py() << 33)
        found = [*packer.shard([(i, np.frombuffer(ids, kind)) for i, ids in rows], held.value), *packer.finish()]
        return pa.table({name: pa.array(c, t) for (name, t), c in zip(PIECES.items(), zip(*found))})

    return with_shard(tokens, kind, terms, grow_tree(tokens, kind, terms, n, size)).groupBy("shard").applyInArrow(
        run, ", ".join(f"{name} long" for name in PIECES))
