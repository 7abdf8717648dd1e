"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents its predecessor kept.
``run`` stores every stage's result in the shared folder and reads it back, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, packing, quality_rules, simhash, substring_dedup
from reelrank.llm.common import read_documents, stored
from reelrank.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too out of the later ones."""
    cut = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def packing_plan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in a training sequence."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_duplicates),
    ("near dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("packing", packing_plan),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
