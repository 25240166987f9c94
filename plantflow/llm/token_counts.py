"""Token counts of texts under a SentencePiece model, without shuffling words.

Pieces never reach across the start of a run of spaces, so a text's count is
the sum over its pre-tokens: each run of spaces with the word behind it. The
lengths of the most frequent pre-tokens are worked out once and broadcast;
the rest are encoded where they occur and kept in each Python worker's cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pre-tokens in the broadcast table at most, and counters that find them.
FREQUENT = 8192
COUNTERS = 16384
# Pre-tokens a worker remembers before it starts afresh, and the longest one it remembers, in characters.
CACHED = 500_000
CACHED_CHARS = 40

# SentencePiece writes a space as this character and treats both alike.
SPACE = "▁"
_PRE_TOKEN = re.compile(" ( *[^ ]*)")


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without its first space; the model puts one before the text."""
    return _PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


class Lengths(dict):
    """Token counts by pre-token; a missing one is encoded and remembered."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        import sentencepiece

        super().__init__(frequent)
        self.frequent = frequent
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        # The encoder adds the first space itself, but not to an empty text: a lone space is one token.
        n = len(self.encode(word)) if word else 1
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The most frequent words of all texts, found by mergeable sketches of fixed size.

    Each task keeps COUNTERS counters; only these cross the network, first
    within groups of tasks. At most FREQUENT words reach the driver.
    """
    words = docs.select(F.pmod(F.spark_partition_id(), F.lit(64)).alias("group"), F.explode(F.split("text", " ")).alias("word"))
    words = words.where(F.length("word") <= CACHED_CHARS)
    sketches = words.groupBy("group").agg(F.expr(f"approx_top_k_accumulate(word, {COUNTERS})").alias("sketch"))
    # Grouped, though into one group: without a key, tasks that got no sketch would fail to send an empty one.
    merged = sketches.groupBy(F.pmod("group", F.lit(1))).agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).first()
    return [row["item"] for row in found["top"]] if found else []


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of each text under a SentencePiece model, as its library counts them.

    ``docs`` needs ``doc_id`` and ``text``; repeated ids are kept as rows and
    other columns are ignored. No begin or end tokens are counted. A null or
    empty text has none. ``over_limit`` marks texts of more than ``limit``
    tokens. The model file is read on the driver and sent to the workers.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with open(model_file, "rb") as f:
        model = f.read()
    lengths = Lengths(model, {})
    frequent = {word: lengths[word] for word in frequent_pre_tokens(docs) if SPACE not in word}
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of = Lengths(*shared.value).__getitem__
        for batch in batches:
            n = [sum(map(length_of, pre_tokens(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("text").columns, pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def piece_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under ``piece_bpe_32k.model`` in the folder ``tokenizers``.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
