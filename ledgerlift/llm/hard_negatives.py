"""Hard negatives for contrastive training, from exact integer scores.

An anchor's positives are its closest rows of the same label.  A hard negative
is a row of another label that is almost as close as a positive, but not so
close that its label is probably wrong.

Scores are inner products of whole numbers.  The components of several
candidates are shifted to zero or more and laid side by side in one wide number
(``packed_scores``), so one multiplication by an anchor's component serves
them all, and the fields of the sum are their exact scores.  The wide numbers
stay below 2**53, where doubles hold every whole number, so that the products
are ordinary matrix products.

All rows are searched for every anchor.  Anchors are taken in blocks of a fixed
size; tasks keep the best few partners of each anchor and only those are
shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.llm.common import stored
from ledgerlift.llm.vectors import is_finite, matrix

# Anchors searched for in one pass over the table, and those scored at once.
ANCHORS, TOGETHER = 50_000, 1024
# Candidates scored at once: few at first, when most of them are still among the best.
FIRST, MOST = 64, 2048
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every row; all components are whole numbers."""
    lift = int(np.abs(rows).max(initial=0))
    # No anchor's product with a lifted row is further from zero than this.
    reach = max(1, int(np.abs(anchors).sum(1).max(initial=0)) * 2 * lift)
    bits = (2 * reach).bit_length()
    if bits > 53:
        raise ValueError("components are too large for exact scores")
    fields = 53 // bits
    each = -(-len(rows) // fields)
    lifted = np.zeros((fields * each, rows.shape[1]))
    lifted[:len(rows)] = rows + lift
    wide = sum(lifted[i * each:(i + 1) * each] * 2.0 ** (bits * i) for i in range(fields))
    sums = (anchors @ wide.T).astype(np.int64) + reach * sum(1 << bits * i for i in range(fields))
    found = np.concatenate([(sums >> bits * i) & ((1 << bits) - 1) for i in range(fields)], 1)[:, :len(rows)]
    return found - reach - (lift * anchors.sum(1)).astype(np.int64)[:, None]


class Best:
    """The ``k`` best partners of each slot: the highest scores, then the smallest ids."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor.copy(), k  # the score that a partner needs
        self.found = np.zeros((3, 0), np.int64)  # slot, score, id
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.new.append(np.stack([slot, score, ids]))
        self.waiting += len(slot)
        if self.waiting > max(50_000, self.found.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        slot, score, ids = rows = np.concatenate([self.found, *self.new], 1)
        slot, score, ids = rows = rows[:, np.lexsort((ids, -score, slot))]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = place == self.k - 1
        self.floor[slot[last]] = score[last]
        self.found, self.new, self.waiting = rows[:, place < self.k], [], 0
        return self.found


def _search(table: DataFrame, anchors: dict, low: np.ndarray, high: np.ndarray, k: int, same_label: bool, scale: int) -> DataFrame:
    """The best ``k`` rows with a score from ``low`` to ``high`` for each slot.

    ``low`` and ``high`` have a row for each anchor and a column for each of
    its slots.  Returns ``slot``, ``score``, ``id`` and ``rank``.
    """
    held = table.sparkSession.sparkContext.broadcast((anchors, low, high))
    slots = low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = held.value
        best = Best(low.ravel(), k)

        def compare(mine: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
            score = packed_scores(anchors["rows"][mine], rows)
            fits = anchors["id"][mine][:, None] != ids if same_label else anchors["label"][mine][:, None] != labels
            floor = best.floor.reshape(-1, slots)
            for j in range(slots):
                a, c = np.nonzero(fits & (score >= floor[mine, j][:, None]) & (score <= high[mine, j][:, None]))
                best.add(mine[a] * slots + j, score[a, c], ids[c])

        size = FIRST
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = np.floor(scale * matrix(batch.column(2), anchors["rows"].shape[1]))
            # Rows of one label are only compared with anchors of that label.
            groups = [np.flatnonzero(labels == x) for x in np.unique(labels)] if same_label else [np.arange(len(ids))]
            for group in groups:
                mine = np.flatnonzero(anchors["label"] == labels[group[0]]) if same_label and len(group) else np.arange(len(low))
                start = 0
                while start < len(group):
                    part = group[start:start + size]
                    for i in range(0, len(mine), TOGETHER):
                        compare(mine[i:i + TOGETHER], ids[part], labels[part], rows[part])
                    start, size = start + size, min(MOST, 2 * size)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.settle()], ["slot", "score", "id"])

    found = table.mapInArrow(run, "slot long, score long, id long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and each of its positives, the closest first.

    A component x counts as the whole number floor(``scale`` * x).  A negative's
    score is ``low`` to ``high`` percent of the positive's; scores tie by the
    smaller id.  Ids and labels are whole numbers.

    Rows without an id or label, or with a missing or non-finite component, take
    no part.  A shorter vector ends in zeros.  An anchor's own id is never its
    partner.  Of anchors that share an id the smallest label and vector count;
    other repeated rows are partners of their own.  Without anchors the result
    is empty.
    """
    spark = rows.sparkSession
    table = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        is_anchor.alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    chosen = table.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    blocks = -(-table.where("anchor").count() // ANCHORS)
    table = table.drop("anchor")
    parts = [spark.createDataFrame([], RESULT)]
    for block in range(blocks):
        mine = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        anchors = {"id": mine["id"].to_numpy(), "label": mine["label"].to_numpy(),
                   "rows": np.floor(scale * matrix(mine["vector"].combine_chunks()))}
        every = np.full((mine.num_rows, 1), np.iinfo(np.int64).max)
        near = _search(table, anchors, -every, every, positives, True, scale).toArrow()
        slot, place = near["slot"].to_numpy(), near["rank"].to_numpy() - 1
        partner, score = np.zeros((2, mine.num_rows, positives), np.int64)
        partner[slot, place], score[slot, place] = near["id"].to_numpy(), near["score"].to_numpy()
        # Nothing lies between 1 and 0: slots without a positive find nothing.
        least, most = np.ones_like(score), np.zeros_like(score)
        least[slot, place] = -(-low * score[slot, place] // 100)
        most[slot, place] = high * score[slot, place] // 100
        names = spark.createDataFrame(pa.table({
            "slot": np.arange(score.size), "anchor_id": np.repeat(anchors["id"], positives),
            "positive_id": partner.ravel(), "positive_score": score.ravel()}))
        found = _search(table, anchors, least, most, negatives, False, scale).join(names, "slot")
        parts.append(stored(found.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return functools.reduce(DataFrame.unionByName, parts)
