"""Pipeline steps and operators on rows without ids, repeated rows and shared ids.

All texts and credentials are made up for these tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlift.llm import exact_dedup, repeated_passages, simhash, stages

FIRST = "the stone bridge over the river was closed all morning for a market of copper letters. " * 3
SECOND = "seven paper gardens wait behind a quiet window where nobody ever answers the evening post. " * 3
ROWS = [
    (1, FIRST), (1, FIRST), (3, FIRST), (2, None), (None, None), (None, "a row without an id has a text too"),
    (4, ""), (5, SECOND), (5, "another text under the same number"), (6, "another text under the same number"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Further columns are named like some that the operators add.
    made = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("lang", F.lit("en"))
    return made.select("*", F.length("text").alias("n_chars"), *(F.lit("mine").alias(c) for c in ("digest", "kept", "component", "spans")))


def pairs(df):
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_exact_copies_leave_one_row_each(spark, odd_docs):
    left = stages.drop_exact_copies(spark, odd_docs, "")
    assert left.columns == odd_docs.columns
    assert pairs(left) == Counter([ROWS[2], ROWS[5], ROWS[6], ROWS[7], ROWS[9]])


def test_near_copies_leave_one_row_each(spark, odd_docs):
    left = stages.drop_near_copies(spark, odd_docs, "")
    assert left.columns == odd_docs.columns
    assert pairs(left) == Counter([ROWS[0], ROWS[3], ROWS[5], ROWS[7], ROWS[8]])


def test_steps_that_keep_rows(spark, odd_docs):
    known = stages.keep_known_languages(spark, odd_docs, "")
    assert known.columns == odd_docs.columns and pairs(known) == Counter(r for r in ROWS if r[1])
    secret = spark.createDataFrame([(1, 'set password = "abcdef123456" now', "en", 9), (None, None, None, None)], "doc_id long, text string, lang string, n_chars long")
    clean = {r.doc_id: r for r in stages.redact_secrets(spark, secret, "").collect()}
    assert "abcdef123456" not in clean[1].text and clean[1].n_chars == len(clean[1].text) and clean[None].text is None


def test_steps_on_an_empty_table(spark, odd_docs):
    none = odd_docs.where("false")
    for step in (stages.keep_known_languages, stages.drop_exact_copies, stages.drop_near_copies, stages.redact_secrets, stages.pack_sequences):
        assert step(spark, none, "").count() == 0


def test_rows_without_ids_are_answered(odd_docs):
    marked = exact_dedup.mark_copies(odd_docs, F.col("doc_id") > 3).collect()
    assert len(marked) == len(ROWS)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in marked if r.doc_id is None) == Counter(
        [(None, None, 1, True), (None, 4, 3, False)])
    groups = simhash.near_duplicates(odd_docs).collect()
    assert Counter(r.component_id for r in groups if r.doc_id is None) == Counter([None, 2])
    left = repeated_passages.remove_repeats(odd_docs).collect()
    assert Counter(r.doc_id for r in left) == Counter(i for i, _ in ROWS)
    # The second and third row with the first text lose all of it.
    assert sum(r.n_removed == r.n_words for r in left if r.n_words > 20) == 2
