"""Remove passages that an earlier document already holds.

Each document is parsed against the documents before it, as relative
Lempel-Ziv coding does: words that continue a passage known from a reference
form a factor, and factors of at least a window's length are duplicate spans.
References are too many to hold beside a document, so the parse works on an
index of fingerprints:

1. A window of words is filed under the least fingerprint of the short word
   groups in it. Neighbouring windows mostly share that entry, so the index
   has about one entry for five words. Entries that two documents share are
   where factors can be.
2. Only windows filed under such entries are compared in full. This settles
   every factor's borders, and finds windows that lie across two factors.
3. Windows that start in a document with a lesser id are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plantflow.llm import textarrays as ta

WINDOW = 13
# Words of a group; a window of 13 words holds nine groups of five.
GROUP = 5


class _Parsed:
    """The words and windows of the texts in one chunk."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.starts, self.ends, self.first = ta.words(data, offsets, ta.SPACED)
        hashes = ta.fingerprints(data, self.starts, self.ends)
        at = np.arange(max(0, len(hashes) - window + 1))
        self.document = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.at = at[self.document[at] == self.document[at + window - 1]] if len(at) else at
        self.windows = ta.fingerprints(hashes, self.at, self.at + window)
        groups = np.arange(max(0, len(hashes) - GROUP + 1))
        self.entries = ta.sliding_least(ta.fingerprints(hashes, groups, groups + GROUP), window - GROUP + 1)[self.at]


def _rows(ids: pa.Array, document: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(document)), pa.array(values.view(np.int64))], ["doc_id", name])


def _entries(window: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(batch.column("text")):
                p = _Parsed(data, offsets, window)
                document = p.document[p.at]
                new = np.append(True, (p.entries[1:] != p.entries[:-1]) | (document[1:] != document[:-1]))[: len(document)]
                yield _rows(batch.column("doc_id")[row:end], document[new], p.entries[new], "entry")

    return entries


def _candidates(window: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(batch.column("text")):
                p = _Parsed(data, offsets, window)
                keep = listed(batch.column("entries")[row:end], p.document[p.at], p.entries)
                yield _rows(batch.column("doc_id")[row:end], p.document[p.at][keep], p.windows[keep], "window")

    return candidates


def listed(lists: pa.Array, document: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in its document's list; a null list is empty."""
    out = np.zeros(len(values), bool)
    borders = np.searchsorted(document, np.arange(len(lists) + 1))
    for i in np.flatnonzero(np.diff(borders)):
        if lists[i].is_valid:
            a, b = borders[i], borders[i + 1]
            out[a:b] = np.isin(values[a:b], lists[i].values.to_numpy().view(np.uint64))
    return out


def _remove(window: int, column: str):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in ta.chunks(batch.column("text")):
                p = _Parsed(data, offsets, window)
                known = p.at[listed(batch.column(column)[row:end], p.document[p.at], p.windows)]
                change = np.zeros(len(p.starts) + 1, int)
                np.add.at(change, known, 1)
                np.add.at(change, known + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                texts, removed, raw = [], [], data.tobytes()
                for i, (a, b) in enumerate(zip(p.first[:-1], p.first[1:])):
                    removed.append(int(gone[a:b].sum()))
                    if removed[-1]:
                        kept = np.flatnonzero(~gone[a:b]) + a
                        texts.append(b" ".join([raw[s:e] for s, e in zip(p.starts[kept].tolist(), p.ends[kept].tolist())]))
                    else:
                        texts.append(raw[offsets[i] : offsets[i + 1]])
                part = batch.slice(row, end - row).drop_columns(column)
                part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
                part = part.append_column("n_words", pa.array(np.diff(p.first), pa.int64()))
                yield part.append_column("n_removed", pa.array(removed, pa.int64()))

    return remove


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key two documents have, with the least of these documents as ``first``."""
    spread = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(spread.select(key, "first"), key)


def join_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """``docs`` with each document's lists, or nulls; the first column of ``lists`` is its id."""
    of, *names = lists.columns
    return docs.join(lists.withColumnRenamed(of, "_of"), F.col("doc_id") == F.col("_of"), "left").select(*docs.columns, *names)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text the words of every ``window``-word run that a document with a lesser id also has.

    ``docs`` needs ``doc_id`` (a unique long, not null) and ``text``. Words are what white space separates, compared as they are.
    Runs are judged on the texts as given. A text shorter than the window, an
    empty and a null one lose nothing.

    Returns all columns of ``docs``. ``text`` has the words left, joined by
    single spaces, or is as it was (null: empty) if nothing was removed.
    ``n_words`` and ``n_removed`` are added, in place of columns so named.
    """
    docs = docs.drop("n_words", "n_removed")
    column = max(docs.columns, key=len) + "_known"  # a new name
    texts = docs.select("doc_id", "text")
    entries = _shared(texts.mapInArrow(_entries(window), "doc_id long, entry long"), "entry")
    listed = entries.groupBy("doc_id").agg(F.collect_set("entry").alias("entries"))
    # A left join, as the last one is: Spark then shuffles the texts once for both.
    windows = join_lists(texts, listed).mapInArrow(_candidates(window), "doc_id long, window long")
    # Windows are many, so they are shuffled once and not joined with their counts.
    first = F.min("doc_id").over(Window.partitionBy("window"))
    known = windows.withColumn("first", first).where("first < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias(column))
    marked = join_lists(docs, known)
    return marked.mapInArrow(_remove(window, column), StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """``documents`` without the 13-word runs that an earlier document has; what is left comes as a digest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    words = F.array_remove(F.split(F.translate("text", "\t\n\x0b\x0c\r", "     "), " "), "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
