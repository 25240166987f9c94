"""Remove every long byte string that occurs more than once in a corpus.

An index of all suffixes would be many times the corpus, so strings meet
through fingerprints, in three steps that narrow down what is compared:

1. A string is filed under the least fingerprint of the shorter strings in it.
   Neighbouring strings mostly share that entry and form a run, so the index
   has about one row for sixty bytes.
2. Where an entry has several runs and all are equal, every string in them is
   repeated. This settles copies and the inside of long matches.
3. Where runs under one entry differ, as around an edit, their strings are
   compared one by one.

Texts meet these findings in a shuffle, which they cross compressed: Huffman
codes save much that the fast codecs of shuffle files leave in natural text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm import textarrays as ta
from plantflow.llm.repeated_passages import join_lists, listed

LENGTH = 200
# Length of the strings whose fingerprints choose the entry.
PART = 80


class _Strings:
    """All strings of ``length`` bytes in one chunk's texts, by their start."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.data, self.length = data, length
        ends = np.repeat(offsets[1:], np.diff(offsets))
        self.at = np.flatnonzero(np.arange(len(data)) + length <= ends)
        self.document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[self.at]
        starts = np.arange(max(0, len(data) - PART + 1))
        self.parts = ta.fingerprints(data, starts, starts + PART)
        self.entries = ta.sliding_least(self.parts, length - PART + 1)[self.at]

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """For each run of neighbours under one entry, its first string's number and a fingerprint of all its bytes."""
        change = (self.entries[1:] != self.entries[:-1]) | (self.document[1:] != self.document[:-1])
        first = np.flatnonzero(np.append(True, change)[: len(self.at)])
        last = np.append(first[1:], len(self.at))[: len(first)] - 1
        content = ta.fingerprints(self.data, self.at[first], self.at[last] + self.length)
        # In periodic text two neighbouring strings hold the same part at two places, and strings of one run may be equal.
        # Such a run is filed a second time with another content, so that it counts as differing.
        order = np.argsort(self.parts, kind="stable")
        close = (self.parts[order][1:] == self.parts[order][:-1]) & (np.diff(order) <= self.length - PART + 1)
        periodic = np.isin(self.entries[first], self.parts[order[1:][close]])
        return np.append(first, first[periodic]), np.append(content, ~content[periodic])

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        return ta.fingerprints(self.data, self.at[chosen], self.at[chosen] + self.length)


def _runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(batch.column("text")):
                s = _Strings(data, offsets, length)
                first, content = s.runs()
                ids = batch.column("doc_id")[row:end].take(pa.array(s.document[first]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(s.entries[first].view(np.int64)), pa.array(content.view(np.int64))], ["doc_id", "entry", "content"])

    return runs


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        packed = pa.array([zlib.compress(x.as_buffer(), 6) if x.is_valid else None for x in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "packed"])


def _texts(batch: pa.RecordBatch) -> pa.Array:
    texts = [zlib.decompress(x.as_buffer()) if x.is_valid else None for x in batch.column("packed")]
    return pa.array(texts, pa.large_binary()).cast(pa.large_string())


def _differing(length: int):
    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(_texts(batch)):
                s = _Strings(data, offsets, length)
                chosen = np.flatnonzero(listed(batch.column("differing")[row:end], s.document, s.entries))
                ids = batch.column("doc_id")[row:end].take(pa.array(s.document[chosen]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(s.windows(chosen).view(np.int64))], ["doc_id", "string"])

    return differing


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(_texts(batch)):
                s = _Strings(data, offsets, length)
                repeated = listed(batch.column("equal")[row:end], s.document, s.entries)
                unsure = np.flatnonzero(listed(batch.column("differing")[row:end], s.document, s.entries))
                repeated[unsure] |= listed(batch.column("strings")[row:end], s.document[unsure], s.windows(unsure))
                change = np.zeros(len(data) + 1, int)
                np.add.at(change, s.at[repeated], 1)
                np.add.at(change, s.at[repeated] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
                opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
                removed, spans = (np.append(0, np.cumsum(x))[offsets] for x in (gone, opens))
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                columns = [np.diff(offsets), np.diff(removed), np.diff(spans)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:end], *(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return remove


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts elsewhere.

    ``docs`` needs ``doc_id`` (a unique long, not null) and ``text``; other
    columns are ignored. Elsewhere is any other place in any text, the same
    one included; strings may overlap, don't cross texts, and are judged on
    the texts as given. ``length`` must exceed PART.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    bytes left, which may begin or end within a character. A null text is
    empty; texts shorter than ``length`` lose nothing.
    """
    docs = docs.select("doc_id", "text")
    runs = docs.mapInArrow(_runs(length), "doc_id long, entry long, content long")
    # Runs are many, so they are shuffled once and not joined with their counts.
    entry = Window.partitionBy("entry")
    shared = runs.select(
        "doc_id", "entry", F.count("*").over(entry).alias("runs"), (F.min("content").over(entry) == F.max("content").over(entry)).alias("alike")
    ).where("runs > 1")
    lists = shared.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("alike"), F.col("entry"))).alias("equal"),
        F.collect_set(F.when(~F.col("alike"), F.col("entry"))).alias("differing"),
    )
    packed = docs.mapInArrow(_pack, "doc_id long, packed binary")
    strings = join_lists(packed, lists).mapInArrow(_differing(length), "doc_id long, string long")
    repeated = strings.withColumn("places", F.count("*").over(Window.partitionBy("string"))).where("places > 1")
    found = repeated.groupBy("doc_id").agg(F.collect_set("string").alias("strings"))
    marked = join_lists(join_lists(packed, lists), found)
    return marked.mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` without any 200-byte string that occurs twice; what is left comes as a digest."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
