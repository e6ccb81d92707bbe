"""Benchmark passages in documents, against a search of every window."""

import random
import re

import pytest

from ledgerlift.llm import decontamination
from ledgerlift.llm.decontamination import decontaminate, find_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows_of(items, window):
    """Every window of the items with the ids of the items that hold it."""
    out = {}
    for name, text in items:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for start in range(max(1, len(words) - window + 1)) if words else ():
            out.setdefault(tuple(words[start:start + window]), set()).update([] if name is None else [str(name)])
    return out


def searched(text, windows):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, names = set(), set()
    for run, ids in windows.items():
        for start in range(len(words) - len(run) + 1):
            if tuple(words[start:start + len(run)]) == run:
                hit.update(range(start, start + len(run)))
                names |= ids
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("part", [250_000, 40])
def test_equals_a_search_of_all_windows(spark, monkeypatch, part):
    """Few different words, so that runs repeat, overlap and end inside each other; also with several automata."""
    monkeypatch.setattr(decontamination, "PART", part)
    monkeypatch.setattr(decontamination, "PIECE", 12)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "ř1", "d"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 5, 9, 30]))) for i in range(3, 12)] + [(3, text(6)), (None, text(8)), (50, None), (51, ".,;")]
    docs = [(i, text(rng.choice([0, 2, 20, 60]))) for i in range(60)] + [(100, None), (101, "!?"), (None, "a a-B/d a")]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), window=5).collect()
    windows = windows_of(items, 5)
    want = sorted([repr((i, *searched(t, windows))) for i, t in docs])
    assert sorted(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found) == want
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in found)


def test_long_runs_are_measured_whole(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"x {item} y W5 w6 w7")], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert [tuple(s) for s in found.spans] == [(1, 41, 40)]


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).first().n_hit == 0
    assert find_passages(docs.limit(0), none).count() == 0


def test_passages_are_cut_and_leaked_documents_go(spark):
    leak = "One two three four five, six seven eight nine ten"
    clean = "here is a text of its own that has nothing to do with any test item"
    rows = [(1, f"{clean}. {leak}! The end.", "kept"), (1, f"{clean}. {leak}! The end.", "kept"), (2, f"({leak})", "gone"),
            (3, clean, None), (4, None, None), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    items = spark.createDataFrame([(1, leak.upper())], "item_id long, text string")
    out = decontaminate(docs, items)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(i, f"{clean}. ! The end." if i == 1 else t, d) for i, t, d in rows if i != 2], key=repr)
