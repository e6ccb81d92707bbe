"""Benchmark passages in training documents.

The test items of a benchmark form one suffix automaton over their words: every
run of words that occurs in any item is a path in it.  A document is read through
it word by word, which gives at each word the longest run ending there that also
occurs in an item.  Runs of at least ``window`` words are passages of the
benchmark; items that are shorter count as a whole.

Documents are only read, never shuffled.  The automaton is built by each worker
from the items' words.  A benchmark that is too large for one automaton is cut
into parts, and documents are read once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored

# Words in one automaton; long items are cut into overlapping pieces of at most PIECE words.
PART, PIECE = 250_000, 50_000
# Words are ASCII letters and digits and everything beyond ASCII; A-Z count as a-z.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[^\x20]+")
FOUND = "n_words long, n_hit long, spans array<struct<start:int,end:int,longest:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """The folded words of a text in UTF-8; a null text has none."""
    return (text or b"").translate(FOLD).split()


class Automaton:
    """Suffix automaton of several word sequences.

    A state stands for runs of words that occur at the same places: the longest
    has ``size`` words, and ``link`` leads to the state of the longest shorter
    ones.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.size, self.window = [0], [0], window
        for _, words in items:
            last = 0
            for word in words:
                last = self._append(last, word)
        order = sorted(range(len(self.go)), key=self.size.__getitem__)
        # The state of the last ``window`` words of each longer run, 0 for shorter runs.
        self.tail = [0] * len(order)
        for state in order:
            if self.size[state] >= window:
                above = self.link[state]
                self.tail[state] = self.tail[above] if self.size[above] >= window else state
        # Items by the state of each of their windows, or by state and length if they are shorter.
        self.at: dict[int, set[str | None]] = {}
        self.short: dict[int, dict[int, set[str | None]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.go[state][word]
                if i >= window:
                    self.at.setdefault(self.tail[state], set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(name)
        # The next state with short items among those of ever shorter runs.
        self.below = [0] * len(order)
        for state in order[1:]:
            above = self.link[state]
            self.below[state] = above if above in self.short else self.below[above]
        self.telling = [bool(self.tail[s] or self.below[s] or s in self.short) for s in range(len(order))]

    def _state(self, size: int, link: int, go: dict[bytes, int]) -> int:
        self.go.append(go)
        self.size.append(size)
        self.link.append(link)
        return len(self.go) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs of ``state`` followed by ``word``."""
        old = self.go[state][word]
        if self.size[old] == self.size[state] + 1:
            return old
        new = self._state(self.size[state] + 1, self.link[old], dict(self.go[old]))
        self.link[old] = new
        while self.go[state].get(word) == old:
            self.go[state][word] = new
            if not state:
                break
            state = self.link[state]
        return new

    def _append(self, last: int, word: bytes) -> int:
        if word in self.go[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while word not in self.go[last]:
            self.go[last][word] = new
            if not last:
                return new
            last = self.link[last]
        self.link[new] = self._split(last, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], set[str | None]]:
        """Separate spans (start, end, longest run) that items cover, and these items."""
        go, link, size, telling, window = self.go, self.link, self.size, self.telling, self.window
        spans: list[tuple[int, int, int]] = []
        seen: set[int] = set()
        items: set[str | None] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            then = go[state].get(word)
            while then is None and state:
                state = link[state]
                length = size[state]
                then = go[state].get(word)
            if then is None:
                continue
            state, length = then, length + 1
            if not telling[state]:
                continue
            run = 0
            if length >= window:
                run = length
                seen.add(self.tail[state])
            at = state
            while at:
                for n, names in self.short.get(at, {}).items():
                    if n <= length:
                        run = max(run, n)
                        items |= names
                at = self.below[at]
            if run:
                start, longest = end - run, run
                while spans and spans[-1][1] >= start:
                    before = spans.pop()
                    start, longest = min(start, before[0]), max(longest, before[2])
                spans.append((start, end, longest))
        for at in seen:
            items |= self.at[at]
        return spans, items


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    out: list[tuple[int, int, int]] = []
    for start, end, longest in sorted(spans):
        if out and out[-1][1] >= start:
            start, end, longest = out[-1][0], max(end, out[-1][1]), max(longest, out.pop()[2])
        out.append((start, end, longest))
    return out


def _pieces(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item``, ``words`` and ``n`` of every item, long items in pieces that share ``window`` - 1 words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, data in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(data)
                for start in range(0, max(1, len(words) - window + 1), PIECE):
                    piece = words[start:start + PIECE + window - 1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item], pa.string()), pa.array([b" ".join(piece)]), pa.array([len(piece)])],
                        ["item", "words", "n"])

    return items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, "item string, words binary, n long")


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The words of each document that belong to a passage of a test item.

    Returns one row for each document: its id, ``n_words``, ``n_hit`` (words in
    passages), ``spans`` (from word ``start`` to before ``end``, with the
    length of the longest run shared with an item) and ``items`` (ids of the items
    that passages come from, sorted as text).  Items without an id mark words but
    aren't listed; those that share an id count as one.  Null and empty texts have
    no words.  Repeated documents are judged alike.
    """
    pieces = stored(_pieces(items, item_id, item_text, window), "items")
    parts = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // PART))
    found = docs.select(
        F.col(id_col).alias("id"), F.col(text).cast("binary").alias("text"),
        F.lit(None).cast("array<struct<start:int,end:int,longest:int>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"))
    kind = found.schema["id"].dataType.simpleString()

    def reader(part: int, last: bool):
        mine = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words").collect()
        held = docs.sparkSession.sparkContext.broadcast({"items": sorted(
            {(r["item"], bytes(r["words"])) for r in mine}, key=lambda r: (r[0] is None, r))})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = held.value  # kept by the worker from task to task
            if "automaton" not in state:
                state["automaton"] = Automaton([(name, words.split()) for name, words in state["items"]], window)
            find = state["automaton"].find
            for batch in batches:
                out = []
                for data, spans, names in zip(*(c.to_pylist() for c in batch.columns[1:])):
                    words = words_of(data)
                    now, new = find(words)
                    if spans:
                        now = _merged([*now, *((s["start"], s["end"], s["longest"]) for s in spans)])
                    out.append((len(words), sum(b - a for a, b, _ in now),
                                [{"start": a, "end": b, "longest": n} for a, b, n in now],
                                sorted({*(names or ()), *(n for n in new if n is not None)})))
                columns = list(zip(*out)) or [()] * 4
                count = [pa.array(columns[i], pa.int64()) for i in (0, 1)]
                place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("longest", pa.int32())])
                marks = [pa.array(columns[2], pa.list_(place)), pa.array(columns[3], pa.list_(pa.string()))]
                if last:
                    yield pa.RecordBatch.from_arrays([batch.column(0), *count, *marks], ["id", "n_words", "n_hit", "spans", "items"])
                else:
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], *marks], ["id", "text", "spans", "items"])

        return run

    for part in range(parts - 1):
        found = stored(found.mapInArrow(reader(part, False), found.schema), "passages")
    return found.mapInArrow(reader(parts - 1, True), f"id {kind}, {FOUND}").withColumnRenamed("id", id_col)


def without_passages(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans``; what stands between removed words goes with them."""
    @F.pandas_udf("string")
    def cut(texts, found):
        def one(text, spans):
            if text is None or spans is None or not len(spans):
                return text
            data = text.encode()
            places = [m.span() for m in WORD.finditer(data.translate(FOLD))]
            kept, at = [], 0
            for span in spans:
                kept.append(data[at:places[span["start"]][0]])
                at = places[span["end"] - 1][1]
            return b"".join([*kept, data[at:]]).decode()
        return texts.combine(found, one)

    return cut(text, spans)


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5, id_col: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The documents without the passages of test items.

    Passages of ``window`` words or more are cut out of the texts; a document
    loses its place if they make up more than ``max_share`` of its words.
    Other columns stay as they are.  Of rows that agree in id and text one is
    judged for all; all of them stay.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"), F.col(text).alias("text"))
    found = find_passages(rows, items, window, "digest").where("n_hit > 0")
    bad = stored(found.select("digest", "n_words", "n_hit", "spans"), "contaminated").dropDuplicates(["digest"])
    kept = rows.join(bad, "digest", "left").where(F.col("n_hit").isNull() | (F.col("n_hit") <= max_share * F.col("n_words")))
    clean = F.when(F.col("n_hit") > 0, without_passages(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return kept.select(*[clean.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
