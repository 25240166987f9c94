"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode it.

Each stage takes the documents that its predecessor kept. Its result is
written as Parquet under the session's checkpoint folder and read again, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import bpe, decontamination, jaccard_join, repeated_passages, toxicity
from plantflow.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that don't score as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep every document, without the passages that an earlier one has."""
    cleaned = repeated_passages.remove_repeated_passages(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that don't hold benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of what is left, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.encode_texts(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark text", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
