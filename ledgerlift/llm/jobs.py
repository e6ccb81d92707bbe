"""The text operators applied to whole tables of a folder.

Each function takes a SparkSession and the folder that holds
its tables as Parquet and returns one row per document, page, piece or component
with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm import (
    byte_bpe, decontamination, exact_dedup, host_reputation, html_text, language_id, line_cleaning, packing,
    repeated_passages, secret_scan, simhash, whitening,
)
from ledgerlift.settings import source_path

URL_RULES = (
    host_reputation.Rule("net/", "block"),
    host_reputation.Rule("example.net/en/", "allow"),
    host_reputation.Rule("example.com/de/", "block"),
    host_reputation.Rule("org/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, name))


def _ranks(path: str | None = None) -> bytes:
    """A rank file from the driver's disk; the default lies in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict of line-first cleaning for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_cleaning.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed",
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's URL.

    A page's path ends in the id of the document it shows, so the labels of
    documents are the outcomes of their pages.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels")
    shown = F.regexp_extract(host_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    outcomes = pages.select(
        host_reputation.host_of(F.col("url")).alias("host"), shown.try_cast("long").alias("doc_id"),
    ).join(labels, "doc_id").select("host", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "good_bound")


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_strings(docs))
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(secret_scan.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def encode_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digest of every document's token ids and of what they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ranks = _ranks(ranks_path)
    encoded = byte_bpe.encode(docs, ranks)
    return byte_bpe.digests(encoded, ranks)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents; the newer half of the ids is the incoming batch."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = docs.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).first()
    middle = ((ids["a"] or 0) + (ids["b"] or 0)) // 2
    return exact_dedup.mark_copies(docs, F.col("doc_id") > middle).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that start earlier."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs, digest=True)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def pack_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _ranks(ranks_path))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
