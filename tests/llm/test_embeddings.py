"""Hard negatives and whitening, against plain numpy over all pairs or rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import hard_negatives
from ledgerlift.llm.hard_negatives import mine_negatives, packed_scores
from ledgerlift.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("size", [1, 7, 300, 5_000_000])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 9)).astype(float) for n in (5, 13))
    assert (packed_scores(a, b) == a.astype(np.int64) @ b.astype(np.int64).T).all()
    assert packed_scores(a, b[:0]).shape == (5, 0)


def test_scores_beyond_doubles_are_refused():
    with pytest.raises(ValueError, match="too large"):
        packed_scores(np.full((1, 4), 1e8), np.full((1, 4), 1e8))


def expected(rows, is_anchor, positives, negatives):
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), x) for i, v, x in rows
            if i is not None and x is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for i, v, label in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, x) for j, w, x in rows if j != i)
        for s, j, x in [r for r in scored if r[2] == label][:positives]:
            fit = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:negatives]
            out += [(i, j, k, r[1], -s, -r[0]) for k, r in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50_000, 4])
def test_equals_a_ranking_of_all_rows(spark, monkeypatch, block):
    """Coarse vectors, so that many scores tie; rows that are broken in any way take no part."""
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-1, 3, 4) / 8).tolist(), int(rng.integers(0, 3))) for i in range(200)]
    rows += [(200, None, 1), (210, [0.1, None, 0.1, 0.1], 1), (220, [0.1, float("nan"), 0.1, 0.1], 1),
             (230, [0.1, float("inf"), 0.1, 0.1], 1), (240, [0.1] * 4, None), (None, [0.1] * 4, 1), (250, [0.0] * 4, 9)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("mine"))
    found = mine_negatives(docs, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = expected(rows, lambda i: i % 10 == 0, 3, 4)
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_rows_have_no_negatives(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_negatives(spark.createDataFrame([(1, [1.0], 1)], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("high", [2, 77, 1 << 33])
def test_scatter_is_exact(high):
    rng = np.random.default_rng(1)
    rows = rng.integers(0, high, (131, 5))
    rows[0] = high - 1
    sums, products = scatter(rows, np.full(5, (high - 1).bit_length()))
    exact = rows.astype(object)
    assert (sums == exact.sum(0)).all() and (products == exact.T @ exact).all()


def test_whitened_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 6)) @ np.diag([9, 7, 5, 3, 2, 1]) / 8
    points[:, 5] = 0.25  # without variance
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(1000 + i, points[0].tolist(), 0) for i in range(200)]  # one vector holds many rows
    rows += [(None, points[1].tolist(), 0), (1, None, 0), (2, [None] * 6, 0), (3, [float("nan")] * 6, 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=8).collect()
    x = np.floor(64 * points.astype(np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, axes = e[::-1][:5], axes[:, ::-1][:, :5]
    assert len(found) == 501 * 5 and {r.n for r in found} == {n}
    assert found[0].identity_error < 1e-9
    for r in found:
        at = 0 if r.id is not None and r.id >= 1000 else 1 if r.id is None else r.id
        k = r.component - 1
        assert r.deviation == ((n * x[at] - fit.sum(0)) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((x[at] - mean) @ axes[:, k]) / np.sqrt(e[k]), abs=1e-9)
        assert r.explained == pytest.approx(e[k] / e.sum())


def test_equal_or_missing_vectors_have_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.1], 1), (2, [0.5, 0.1], 1), (3, None, 1)], SCHEMA)).count() == 0
