"""Find benchmark texts in training documents with suffix arrays.

Training documents are handled in shards of about a megabyte. A shard's words
become one sequence, and its suffixes are sorted by as many leading words as a
match must have. Every benchmark suffix is then found by binary search among
them, which gives the places of all verbatim matches; matches that overlap or
touch join into the longest one. Suffixes that start with a word run foreign
to the benchmark can't match and are left out of the sort.

Words are compared as numbers from one dictionary, so matches are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import textarrays as ta

# Benchmark text sent to the workers at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 4 << 20

_FOUND = "doc_id long, n_words long, hits array<int>, items array<string>"


def _word_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts' words as an Arrow array, and for each text its first word's index."""
    data = ta.LOWER[data]
    starts, ends, first = ta.words(data, offsets, ta.ALPHANUMERIC)
    lengths = np.append(0, np.cumsum(ends - starts))
    inside = ta.ALPHANUMERIC[data]
    buffers = [None, pa.py_buffer(lengths.astype(np.int32)), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), first


def suffix_ranks(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The place of each suffix ``words[at:]`` in their order by the first ``depth`` words; ties share one."""
    base, ranks = int(words.max()) + 1, words[at].astype(np.int64)
    for i in range(1, depth):
        ranks = np.unique(ranks * base + words[at + i], return_inverse=True)[1]
    return ranks


class Benchmark:
    """Benchmark texts as word sequences, ready to be searched for in shards."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        parts = [_word_strings(data, offsets) for _, _, data, offsets in ta.chunks(pa.array(texts, pa.string()))]
        words = pa.concat_arrays([words for words, _ in parts]) if parts else pa.array([], pa.binary())
        lengths = np.concatenate([np.diff(first) for _, first in parts]) if parts else np.zeros(0, int)
        self.ids = ids
        self.known = pc.unique(words)
        self.codes = pc.index_in(words, value_set=self.known).to_numpy()
        # By match length: the suffixes that have so many words left, and their items.
        self.suffixes = []
        starts, depths = np.cumsum(lengths) - lengths, np.minimum(lengths, window)
        for depth in np.unique(depths[depths > 0]).tolist():
            items = np.flatnonzero(depths == depth)
            item = np.repeat(items, lengths[items] - depth + 1)
            self.suffixes.append((depth, item, np.arange(len(item)) - np.searchsorted(item, item) + starts[item]))

    def search(self, words: pa.Array, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of a shard's words lie in a match, and the (document, item) pairs that match.

        ``owner`` numbers each word's document; no match crosses documents.
        """
        hit, pairs = np.zeros(len(words), bool), [np.zeros((0, 2), int)]
        codes = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False)
        foreign = np.append(0, np.cumsum(codes < 0))
        both = np.concatenate([codes, self.codes])
        for depth, item, place in self.suffixes:
            at = np.flatnonzero(foreign[depth:] == foreign[:-depth])
            at = at[owner[at] == owner[at + depth - 1]]
            if not len(at):
                continue
            ranks = suffix_ranks(both, np.concatenate([at, place + len(codes)]), depth)
            order = np.argsort(ranks[: len(at)], kind="stable")
            array, wanted = ranks[order], ranks[len(at) :]
            low, high = np.searchsorted(array, wanted), np.searchsorted(array, wanted, "right")
            count = high - low
            found = at[order[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]]
            pairs.append(np.stack([owner[found], np.repeat(item, count)], axis=1))
            for i in range(depth):
                hit[found + i] = True
        return hit, np.unique(np.concatenate(pairs), axis=0)


def _searcher(shared, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(*shared.value, window)
        for batch in batches:
            for row, end, data, offsets in ta.chunks(batch.column("text")):
                words, first = _word_strings(data, offsets)
                lengths = np.diff(first)
                hit, pairs = benchmark.search(words, np.repeat(np.arange(end - row), lengths))
                places = np.flatnonzero(hit)
                hits = [(places[a:b] - f).astype(np.int32) for a, b, f in zip(*np.searchsorted(places, [first[:-1], first[1:]]), first)]
                items: list[list[str]] = [[] for _ in lengths]
                for document, item in pairs.tolist():
                    items[document].append(benchmark.ids[item])
                columns = [batch.column("doc_id")[row:end], pa.array(lengths, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hits", "items"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Verbatim matches of benchmark texts in every document.

    Words are runs of letters and digits, A-Z lower-cased. A match is
    ``window`` words of a benchmark text in a row, or all of a shorter one.
    ``docs`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Null texts have no
    words. An item without an id counts as matched but isn't named.

    Returns doc_id, n_words, hits (numbers of the words within matches) and
    items (distinct ids, sorted). The benchmark goes to the workers in blocks
    of about BLOCK_BYTES, so its size isn't bounded; each block is one pass.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    passes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
        passes.append(docs.mapInArrow(_searcher(shared, window), _FOUND))
    found = passes[0]
    if blocks > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.flatten(F.collect_list("items")).alias("items"),
        )
    return found.select(
        "doc_id", "n_words", F.array_distinct("hits").alias("hits"), F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items")
    )


def _contaminated() -> Column:
    hits = F.size("hits")
    return (hits > 0) & (20 * hits >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` of whose words less than a twentieth lie in benchmark matches, all columns kept."""
    found = benchmark_matches(docs, benchmark).where(_contaminated()).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each of ``documents`` is text of ``benchmark``, and whether that is a twentieth or more."""
    found = benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
    )
