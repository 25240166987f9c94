"""Quality rules for documents, and a likelihood ratio against trusted text.

Fixed rules reject very short and very repetitive texts. The others are
scored by how much likelier their n-grams are in trusted documents than in the
whole corpus: words and word pairs are hashed into buckets, each bucket gets
the logarithm of the ratio of its two smoothed shares, and a text's score is
the mean over its n-grams. Every text at or above one threshold is kept.

Everything is built-in column functions. Words stay in arrays beside their
document, so no text or word is shuffled; only bucket counts are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.session import materialize

BUCKETS = 1 << 13
SYMBOLS = "#*$%&|<>"
# Trusted documents the target distribution is counted on, at most; their ids are broadcast.
TRUSTED_DOCUMENTS = 20_000
# Mean log-likelihood ratio from which a text is kept.
THRESHOLD = -0.1

_SPACES = "\t\n\x0b\x0c\r"


def _without(text: Column, characters: str, by: str = "") -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _pairs(hashes: str) -> Column:
    """Hashes of neighbouring words, from an array of word hashes."""
    return F.expr(f"transform(slice({hashes}, 1, greatest(size({hashes}) - 1, 0)), (h, i) -> xxhash64(h, get({hashes}, i + 1)))")


def _measured(docs: DataFrame) -> DataFrame:
    """Counts that the fixed rules need, and the hash of every word."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" " + _SPACES))) > 0)
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(_without(text, _SPACES, " "), " "), "").alias("words"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    hashed = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Windows of three words: a window's hash with its position in the lowest bits sorts equal windows side by side.
    windows = hashed.withColumn(
        "windows", F.expr("transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)), (h, i) -> xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)))")
    ).withColumn("bits", F.expr("cast(ceil(log2(size(windows) + 2)) as int)"))
    placed = windows.withColumn("sorted", F.expr("sort_array(transform(windows, (w, i) -> shiftleft(w, bits) | i))"))
    # The shift drops some bits of the hash; windows that agree in the others are compared in full.
    alike = placed.withColumn(
        "alike",
        F.expr(
            """transform(filter(sorted, (w, i) -> shiftright(w, bits) = shiftright(get(sorted, i - 1), bits)
                 or shiftright(w, bits) = shiftright(get(sorted, i + 1), bits)),
               w -> cast(w & (shiftleft(1L, bits) - 1) as int))"""
        ),
    ).withColumn("alike", F.expr("array_sort(transform(alike, p -> struct(get(windows, p) as window, p as place)))"))
    repeated = alike.withColumn(
        "repeated",
        F.expr(
            """array_sort(transform(filter(alike, (w, i) -> w.window = get(alike, i - 1).window or w.window = get(alike, i + 1).window),
               w -> w.place))"""
        ),
    )
    # Each repeated window covers three words, less where the next one starts within it.
    covered = F.expr("aggregate(transform(repeated, (p, i) -> least(3, coalesce(get(repeated, i + 1) - p, 3))), 0L, (sum, n) -> sum + n)")
    return repeated.withColumn("n_repeat_words", covered).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "hashes"
    )


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, log of its share in trusted documents over its share in all.

    Words have the first BUCKETS buckets and word pairs the others. Every
    text is counted for the corpus; ``trusted`` holds the ``doc_id`` of
    trusted documents, of which TRUSTED_DOCUMENTS at most, the least by hash,
    are counted for the target.
    """
    some = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    words = F.array_remove(F.split(_without(F.coalesce("text", F.lit("")), _SPACES, " "), " "), "")
    hashed = docs.join(F.broadcast(some.withColumn("trusted", F.lit(1))), "doc_id", "left").select(
        F.coalesce("trusted", F.lit(0)).alias("trusted"), F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")
    )
    grams = hashed.select("trusted", F.col("hashes"), _pairs("hashes").alias("pairs"))
    # The outer form keeps Spark from testing each array's size first, for which it would build the arrays twice.
    singles = grams.select("trusted", F.explode_outer("hashes").alias("h")).select("trusted", F.pmod("h", F.lit(BUCKETS)).alias("bucket"))
    pairs = grams.select("trusted", F.explode_outer("pairs").alias("h")).select("trusted", (F.pmod("h", F.lit(BUCKETS)) + BUCKETS).alias("bucket"))
    counted = singles.unionByName(pairs).groupBy("bucket").agg(F.sum("trusted").alias("target"), F.count("*").alias("corpus")).where("bucket is not null").collect()
    ratios = [0.0] * (2 * BUCKETS)
    for first in (0, BUCKETS):
        rows = [row for row in counted if first <= row["bucket"] < first + BUCKETS]
        target, corpus = (sum(row[c] for row in rows) + BUCKETS for c in ("target", "corpus"))
        for row in rows:
            ratios[row["bucket"]] = math.log((row["target"] + 1) / target) - math.log((row["corpus"] + 1) / corpus)
    return ratios


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Apply the fixed rules and the likelihood ratio to every text.

    ``docs`` needs ``doc_id`` and ``text``, ``trusted`` the ``doc_id`` of
    documents known to be good; other columns are ignored and repeated rows
    are judged alike. A null text has no words and fails the fixed rules.
    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score and kept. Without trusted documents
    all ratios come out alike and the fixed rules alone decide.
    """
    ratios = F.lit(np.array(bucket_ratios(docs, trusted)))  # an array constant, read by position
    measured = _measured(docs).withColumn("pairs", _pairs("hashes"))

    def total(grams: str, first: int) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda sum, h: sum + F.get(ratios, (F.pmod(h, F.lit(BUCKETS)) + first).cast("int")))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = measured.withColumn("score", (total("hashes", 0) + total("pairs", BUCKETS)) / F.greatest(F.size("hashes") + F.size("pairs"), F.lit(1)))
    judged = scored.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score",
        (~failed & (F.col("score") >= threshold)).alias("kept"),
    )
    # Written out, so that a later filter on the result isn't moved into the array functions above.
    return materialize(judged, "quality")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` judged by the quality rules, with the documents that ``labels`` call good as trusted text."""
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1")
    return judge(spark.read.parquet(f"{tables}/documents.parquet"), trusted)
