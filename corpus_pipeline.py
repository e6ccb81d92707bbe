"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  ``run`` applies them to the table
``documents`` of a folder; each step's result is written as Parquet below the
shared checkpoint folder and read back, so a failure costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.llm import stages
from ledgerlift.llm.common import stored
from ledgerlift.settings import source_path

STAGES = [
    ("language", stages.keep_known_languages),
    ("exact_copies", stages.drop_exact_copies),
    ("near_copies", stages.drop_near_copies),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every step."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
