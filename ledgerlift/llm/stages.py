"""Steps of a corpus pipeline: documents in, documents out.

Each step takes the session, the documents that the step before kept, and the
folder of source tables.  All but packing return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm import exact_dedup, language_id, packing, secret_scan, simhash


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised with a clear lead."""
    dictionaries = language_id.train(docs)
    return language_id.identify(docs, dictionaries).where("accepted").select(*docs.columns)


def _row_key(digest) -> F.Column:
    """Tells rows apart that share an id or lack one; rows with equal keys are repeats of each other."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.hex(digest))


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key in ``keys``, with the columns of ``docs``."""
    keyed = docs.withColumn("_key", _row_key(exact_dedup.digest_of("text")))
    return keyed.join(keys.select("_key"), "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every distinct text, the one with the largest id."""
    ids = docs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    middle = ((ids["a"] or 0) + (ids["b"] or 0)) // 2
    marked = exact_dedup.mark_copies(docs, F.col("doc_id") > middle)
    return _only(docs, marked.where("kept").select(_row_key("digest").alias("_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id."""
    keyed = docs.select("doc_id", "text", _row_key(exact_dedup.digest_of("text")).alias("_key"))
    groups = simhash.near_duplicates(keyed, carry=("_key",))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_key"))
    return _only(docs, groups.groupBy("component").agg(first.alias("first")).select("first._key"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced."""
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    clean = secret_scan.redact(secret_scan.scan_secrets(docs, model))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return packing.pack(docs, f.read())
