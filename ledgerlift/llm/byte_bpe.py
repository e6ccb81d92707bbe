"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Merging is deterministic, so every prefix of a byte string has exactly one
encoding, and the last token of that encoding says it all: the rest is the
encoding of the prefix before it.  ``PrefixTable`` stores that last token for
each prefix.  The token that ends a prefix is the one whose bytes end it and
that may follow the last token of what is left, where "may follow" means that
the merges of both tokens' bytes give back just these two tokens.

With the table, appending bytes only adds entries, and after an edit only the
entries near it change: once as many entries in a row as the longest token
has bytes agree with the old ones, all later ones do.

A text is cut into pieces by a split pattern first and each piece is encoded
alone.  Pieces repeat a lot, so encodings are remembered in a bounded table.
A null text is an empty text and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A coarser cut on white space alone; every border of it is a border of SPLIT too.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Entries held in each table of a worker.
REMEMBERED = 400_000
# Bytes after an edit that are encoded before looking whether old entries fit again.
BLOCK = 64


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id on each line."""
    return {base64.b64decode(t): int(i) for t, i in (line.split() for line in data.splitlines() if line)}


class Vocabulary:
    """Tokens of a byte-level BPE; an id is also the rank of its merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        # Finds the tokens that end at each byte, longest first; it reads text, so each byte is one character.
        self.endings = ahocorasick.Automaton()
        for t in ranks:
            self.endings.add_word(t.decode("latin-1"), (t, len(t)))
        self.endings.make_automaton()
        self.longest = max(map(len, ranks))
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        if token not in self._halves:
            self._halves[token] = next((
                (token[:i], token[i:]) for i in range(1, len(token))
                if token[:i] in self.ranks and token[i:] in self.ranks
                and self.follows(token[:i], token[i:], self.ranks[token])), None)
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that lie at one end of a token while it is merged, and the rank at which each goes into the next."""
        if (token, side) not in self._edges:
            parts, part = [], token
            while pair := self.halves(part):
                parts.append((pair[side], self.ranks[part]))
                part = pair[side]
            self._edges[token, side] = parts
        return self._edges[token, side]

    def follows(self, left: bytes, right: bytes, until: float = float("inf")) -> bool:
        """Whether the merges of both tokens' bytes, up to a rank, give back just these two.

        They don't if a part at the end of ``left`` and one at the start of
        ``right`` merge before either goes into its own token; of equal merges
        the leftmost comes first.
        """
        ranks = self.ranks
        firsts = [(right, until), *self._edge(right, 0)]
        for a, a_until in [(left, until), *self._edge(left, 1)]:
            for b, b_until in firsts:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_until and (rank <= b_until if b is not right else rank < b_until):
                    return False
        return True

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTable:
    """The last token of every prefix of ``data``; entry 0 stands for the empty prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Compute the entries that are missing up to the prefix of ``stop`` bytes."""
        last, pairs, follows = self.last, self.vocabulary.pairs, self.vocabulary.follows
        next_end = len(last)
        start = max(0, next_end - self.vocabulary.longest)
        for at, (token, n) in self.vocabulary.endings.iter(self.data[start:stop].decode("latin-1")):
            end = start + at + 1
            # Later finds at an end that has its token, and those of known prefixes, are passed over.
            if end != next_end or n > end:
                continue
            if n < end:
                pair = last[end - n], token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = follows(*pair)
                if not fits:
                    continue
            last.append(token)
            next_end += 1

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries of earlier prefixes stay as they are."""
        self.data += more
        self._extend(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from start to end; returns how many entries were computed."""
        rest = self.last[end + 1:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1:]
        same, size = 0, len(self.data)
        for stop in range(start + BLOCK, size + BLOCK, BLOCK):
            first = len(self.last)
            self._extend(min(stop, size))
            for at in range(first, len(self.last)):
                old = at - start - len(new) - 1
                same = same + 1 if old >= 0 and rest[old] == self.last[at] else 0
                if same >= self.vocabulary.longest:
                    computed = len(self.last) - 1 - start
                    self.last[at + 1:] = rest[old + 1:]
                    return computed
        return size - start

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.vocabulary.ranks[self.last[at]])
            at -= len(self.last[at])
        return out[::-1]


class Remembered(dict):
    """A table that computes the entries it lacks and holds a bounded number of them.

    When it is full, its entries become the old ones and those in use come back from there.
    """

    def __init__(self, make: Callable[[str], bytes], most: int = REMEMBERED // 2):
        super().__init__()
        self.make, self.most, self.old = make, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes whole texts, remembering the ids of pieces seen before."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self._known = Remembered(self._encode)

    def _encode(self, chunk: str) -> bytes:
        pieces = self.pattern.findall(chunk)
        if len(pieces) > 1:
            return b"".join([self._known[piece] for piece in pieces])
        ids = PrefixTable(self.vocabulary, chunk.encode("utf-8", "replace")).ids()
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._known.__getitem__, CHUNKS.findall(text))), "<u4")


def _built(held: Broadcast, make: Callable[[Vocabulary], object]):
    """``make`` of the broadcast ranks, done once per Python worker.

    A worker keeps the value of a broadcast from task to task, so what an
    encoder remembers is kept with it.
    """
    state = held.value
    if "built" not in state:
        state["built"] = make(Vocabulary(parse_ranks(state["ranks"])))
    return state["built"]


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of each whole text, one row per row.

    ``ranks`` is the content of a rank file.
    """
    held = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _built(held, Encoder)
        for batch in batches:
            ids = [encoder(t or "") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate([*ids, np.empty(0, "<u4")]).astype("int32"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], [id_col, "ids"])

    return docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``id_col`` and ``bytes``, what the token ids stand for."""
    held = tokens.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _built(held, lambda v: v)
        for batch in batches:
            texts = [vocabulary.decode(row or ()) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], [id_col, "bytes"])

    return tokens.select(id_col, ids).mapInArrow(run, f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}, bytes binary")


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column one by one; a null one is empty."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for a, b, there in zip(ends[:-1], ends[1:], column.is_valid().to_pylist()):
        yield values[a:b].tolist() if there else []


def digests(tokens: DataFrame, ranks: bytes, id_col: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``n_tokens`` and the SHA-256 of the ids (decimal, one space between) and of the decoded bytes."""
    held = tokens.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _built(held, lambda v: v)
        numbers = [str(i) for i in range(max(vocabulary.tokens) + 1)]
        for batch in batches:
            rows = [[], [], []]
            for found in _lists(batch.column(1)):
                rows[0].append(len(found))
                rows[1].append(hashlib.sha256(" ".join(map(numbers.__getitem__, found)).encode()).hexdigest())
                rows[2].append(hashlib.sha256(vocabulary.decode(found)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select(id_col, ids).mapInArrow(
        run, f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
