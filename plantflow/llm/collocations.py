"""Phrases whose words occur together far more often than apart, per language.

Nearly all word n-grams of a corpus are rare, so shuffling the words of each
one would move more than the corpus itself. Words stay behind until it is known
which n-grams are frequent:

1. Words are counted.
2. Pairs of frequent words are counted by their fingerprints, then the longer
   phrases made of frequent pairs. The counts are Misra-Gries summaries: each
   holds a bounded number of counters for one range of fingerprints, and cutting
   back to that number lowers every count alike. Where that happens, the
   summaries are made again with more counters, so the counts are exact.
3. A last pass looks up the words of the frequent phrases. The summaries name
   one task for each phrase that has met it, and only this task hands it on. So
   a phrase is shuffled once, not once for each task whose texts contain it.

What the first steps found reaches the workers as a bit table of fixed size.
In a larger corpus it lets more rare phrases pass, which costs work but
changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm import textarrays as ta
from plantflow.session import materialize

# Bytes of text handled together, n-grams a task collects before it merges them into its summaries, and the
# counters all of these may hold before they are handed on. With these, a worker needs about 300 MB.
BATCH_BYTES = 1 << 20
PENDING = 1 << 20
HELD = 1 << 22
# Counted words that a task holds to add up the counts of its batches.
PHRASES_HELD = 1 << 19
# Occurrences that one summary counts, and the fewest counters it may hold. SPARE times as many counters as
# occurrences in an even share leave room for uneven ones.
COUNTERS = 1 << 21
LEAST_COUNTERS = 1 << 10
SPARE = 2
# Bits of the table of n-grams that may be frequent, and of one block of it.
TABLE_BITS = 1 << 26
BLOCK_BITS = 1 << 15

_BREAKS = ".,;:!?\n\v\f\r"
WORDS = ta.byte_classes(" \t" + _BREAKS)
BREAKS = ~ta.byte_classes(_BREAKS)

Grams = tuple[int, np.ndarray, np.ndarray]  # words in each, first word of each, fingerprint of each


class TextBatch:
    """The words of some texts and the n-grams that lie within one piece of text."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        _, _, data, offsets = next(ta.chunks(texts, 1 << 62))
        self.data = np.append(ta.LOWER[data], np.uint8(32))
        self.starts, self.ends, first = ta.words(self.data[:-1], offsets, WORDS)
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.piece = np.cumsum(BREAKS[self.data])[self.starts] + self.text
        self.langs = langs
        codes = langs.dictionary_encode()
        _, _, names, at = next(ta.chunks(codes.dictionary, 1 << 62))
        self.lang_keys = ta.fingerprints(names, at[:-1], at[1:])[codes.indices.to_numpy()]
        self.words = ta.fingerprints(self.data, self.starts, self.ends)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each ``size`` words in a row within a piece."""
        i = np.arange(max(0, len(self.words) - size + 1))
        i = i[self.piece[i] == self.piece[i + size - 1]]
        return i, ta.mix(ta.fingerprints(self.words, i, i + size) ^ self.lang_keys[self.text[i]])

    def possible(self, sizes: range, part: int, table: np.ndarray) -> Iterator[Grams]:
        """N-grams of the given sizes all of whose parts of ``part`` words are in the table."""
        known = np.zeros(len(self.words) + 1, bool)
        i, keys = self.grams(part)
        known[i] = in_table(table, keys)
        missing = np.append(0, np.cumsum(~known))
        for size in sizes:
            i, keys = self.grams(size)
            whole = missing[i + size - part + 1] == missing[i]
            yield size, i[whole], keys[whole]

    def phrases(self, size: int, first: np.ndarray) -> pa.Array:
        """The texts of n-grams, with one space between words."""
        words = (first[:, None] + np.arange(size)).ravel()
        text, at = ta.gather(self.data, self.starts[words], self.ends[words] - self.starts[words] + 1)
        text[at[1:] - 1] = 32
        joined = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(at[::size].copy()), pa.py_buffer(text)])
        return pc.utf8_slice_codeunits(joined, 0, -1).cast(pa.string())


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys % np.uint64(TABLE_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TextBatch]:
    for batch in batches:
        for row, end, data, _ in ta.chunks(batch.column("text"), BATCH_BYTES):
            if len(data):
                part = batch.slice(row, end - row)
                yield TextBatch(part.column("text"), part.column("lang"))


def _counts(batch: TextBatch, grams: Iterator[Grams]) -> Iterator[pa.RecordBatch]:
    """Language, phrase, number of words and occurrences of the batch's n-grams."""
    for size, first, keys in grams:
        _, at, n = np.unique(keys, return_index=True, return_counts=True)
        langs = batch.langs.take(pa.array(batch.text[first[at]]))
        columns = [langs, batch.phrases(size, first[at]), pa.array(np.full(len(at), size, np.int32)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])


_COUNTED = "lang string, phrase string, size int, n long"


def add_up(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of several batches of texts, summed for each phrase before they leave the task.

    Frequent words recur in every batch. No more than about PHRASES_HELD
    rows are held; beyond that, sums are handed on in parts.
    """
    held, rows = [], 0

    def summed() -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase", "size"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "size", "n_sum"]).rename_columns(["lang", "phrase", "size", "n"])

    for batch in counted:
        held.append(batch)
        rows += batch.num_rows
        if rows > PHRASES_HELD:
            sums = summed()
            held, rows = sums.to_batches(), sums.num_rows
            if rows > PHRASES_HELD // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from summed().to_batches()


def combine(keys: np.ndarray, counts: np.ndarray, tasks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order with their summed counts and one of their tasks."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts, tasks[order[first]]


def add_counts(keys: np.ndarray, counts: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts, after adding further keys that count once each.

    Only the further keys are sorted, so that little memory is needed besides the result. ``counts`` is changed in place.
    """
    more, n = np.unique(more, return_counts=True)
    at = np.searchsorted(keys, more)
    known = np.zeros(len(more), bool)
    inside = at < len(keys)
    known[inside] = keys[at[inside]] == more[inside]
    counts[at[known]] += n[known]
    at, more, n = at[~known], more[~known], n[~known]
    return np.insert(keys, at, more), np.insert(counts, at, n)


def cut_back(keys: np.ndarray, counts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray, int]:
    """At most ``counters`` of a summary's counts, all lowered by the returned amount."""
    if len(keys) <= counters:
        return keys, counts, 0
    lowered = int(np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1])
    return keys[counts > lowered], counts[counts > lowered] - lowered, lowered


def _summarise(bits: int, counters: int, sizes: range, part: int, table: Broadcast):
    """One summary per range of fingerprints for each task."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowered = np.zeros(1 << bits, np.int64)
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        new, pending = [], 0

        def ranges() -> np.ndarray:
            return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))

        def merge() -> None:
            nonlocal keys, counts, new, pending
            keys, counts = add_counts(keys, counts, np.concatenate([keys[:0], *new]))
            cuts = ranges()
            if np.diff(cuts).max() > counters:
                parts = [cut_back(keys[a:b], counts[a:b], counters) for a, b in zip(cuts[:-1], cuts[1:])]
                keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
                lowered[:] += [p[2] for p in parts]
            new, pending = [], 0

        def hand_on() -> Iterator[pa.RecordBatch]:
            nonlocal keys, counts
            merge()
            cuts = ranges()
            for i in np.flatnonzero((np.diff(cuts) > 0) | (lowered > 0)):
                columns = {
                    "summary": pa.array([i], pa.int32()),
                    "lowered": pa.array([lowered[i]], pa.int64()),
                    "keys": pa.array([keys[cuts[i] : cuts[i + 1]].view(np.int64)], pa.list_(pa.int64())),
                    "counts": pa.array([counts[cuts[i] : cuts[i + 1]]], pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(columns)
            keys, counts = keys[:0], counts[:0]
            lowered[:] = 0

        for batch in _text_batches(batches):
            for _, _, found in batch.possible(sizes, part, table.value):
                new.append(found)
                pending += len(found)
            if pending > PENDING:
                merge()
                if len(keys) > HELD:
                    yield from hand_on()
        yield from hand_on()

    return summarise


def _merge_summaries(counters: int, threshold: int):
    """Keys of each summary that reach the threshold, with the amount by which counts were lowered."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, lowered = None, 0
        keys, counts, tasks = nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        new, pending = [], 0

        def add() -> None:
            nonlocal keys, counts, tasks, lowered, new, pending
            met, counts, tasks = combine(*(np.concatenate(parts) for parts in zip((keys, counts, tasks), *new)))
            keys, counts, cut = cut_back(met, counts, counters)
            tasks = tasks[np.searchsorted(met, keys)]
            lowered += cut
            new, pending = [], 0

        def frequent() -> pa.RecordBatch:
            add()
            # The first row has no key, so that the amount is known even if nothing is frequent.
            kept = counts >= threshold
            columns = [pa.concat_arrays([pa.nulls(1, c.type), c]) for c in map(pa.array, (keys[kept].view(np.int64), counts[kept], tasks[kept]))]
            return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(columns[0]), lowered))], ["key", "n", "task", "lowered"])

        for batch in batches:
            for row in range(batch.num_rows):  # a row is one task's summary
                summary = batch.column("summary")[row].as_py()
                if summary != current:
                    if current is not None:
                        yield frequent()
                    current, lowered = summary, 0
                    keys, counts, tasks = nothing
                more = batch.column("keys")[row].values.to_numpy().view(np.uint64)
                new.append((more, batch.column("counts")[row].values.to_numpy(), np.full(len(more), batch.column("task")[row].as_py(), np.int32)))
                lowered += batch.column("lowered")[row].as_py()
                pending += len(more)
                if pending > len(keys):
                    add()
        if current is not None:
            yield frequent()

    return merge


def frequent_keys(docs: DataFrame, sizes: range, part: int, table: Broadcast, mass: int, threshold: int) -> DataFrame:
    """Fingerprints (``key``) of the n-grams with ``threshold`` occurrences (``n``) or more, and a ``task`` that met each.

    ``mass`` bounds the number of occurrences, and so that of different n-grams.
    Fingerprints are dealt evenly over the summaries; should counts have been
    lowered all the same, the summaries are made again with more counters.
    """
    bits = max(6, (mass // COUNTERS).bit_length())
    counters = max(LEAST_COUNTERS, (SPARE * mass >> bits) + 1)
    while True:
        summaries = docs.mapInArrow(_summarise(bits, counters, sizes, part, table), "summary int, lowered long, keys array<long>, counts array<long>")
        merged = summaries.withColumn("task", F.spark_partition_id()).repartition("summary").sortWithinPartitions("summary")
        found = materialize(merged.mapInArrow(_merge_summaries(counters, threshold), "key long, n long, task int, lowered long"), "frequent-phrases")
        if not found.agg(F.max("lowered")).first()[0]:
            return found.where("key is not null").drop("lowered")
        counters *= 4


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits with one set for each ``key``, for ``in_table``; built in blocks by the workers."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = None, np.zeros(0, np.uint8)
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            for block in np.unique(slots // BLOCK_BITS).tolist():
                if block != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pydict({"block": [current], "bits": [np.packbits(bits, bitorder="little").tobytes()]})
                    current, bits = block, np.zeros(BLOCK_BITS, np.uint8)
                bits[slots[slots // BLOCK_BITS == block] % BLOCK_BITS] = 1
        if current is not None:
            yield pa.RecordBatch.from_pydict({"block": [current], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    slots = keys.select(F.pmod("key", F.lit(TABLE_BITS)).alias("slot")).distinct()
    slots = slots.repartition(F.floor(F.col("slot") / BLOCK_BITS)).sortWithinPartitions("slot")
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in slots.mapInArrow(blocks, "block long, bits binary").toLocalIterator():
        table[row["block"] * BLOCK_BITS // 8 :][: BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def phrase_texts(docs: DataFrame, found: DataFrame, longest: int, pairs: Broadcast) -> DataFrame:
    """Language, phrase and number of words of each ``key`` in ``found``, looked up by its ``task``.

    Spark may divide ``docs`` otherwise than when they were counted, for instance
    after executors have joined. Phrases that their task no longer meets are then
    handed on by every task that does.
    """

    def look_up(wanted: DataFrame, anywhere: bool) -> DataFrame:
        table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted))

        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = np.uint64(0 if anywhere else TaskContext.get().partitionId())
            known = np.zeros(0, np.uint64)
            for batch in _text_batches(batches):
                for size, first, keys in batch.possible(range(2, longest + 1), 2, pairs.value):
                    kept = in_table(table.value, keys ^ task)
                    new, at = np.unique(keys[kept], return_index=True)
                    at = first[kept][at[~np.isin(new, known)]]
                    new = np.setdiff1d(new, known, assume_unique=True)
                    known = np.append(known, new)
                    columns = [pa.array(new.view(np.int64)), batch.langs.take(pa.array(batch.text[at])), batch.phrases(size, at)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(at), size, np.int32))], ["key", "lang", "phrase", "size"])

        return materialize(docs.mapInArrow(texts, "key long, lang string, phrase string, size int"), "phrase-texts")

    # A task finds its own phrases in the table, as their keys were changed by its number.
    texts = look_up(found.select(F.col("key").bitwiseXOR(F.col("task").cast("long")).alias("key")), False)
    missing = found.select("key").join(texts, "key", "left_anti")
    if not missing.isEmpty():
        texts = texts.unionByName(look_up(missing, True))
    return texts.groupBy("key").agg(F.min(F.struct("lang", "phrase", "size")).alias("text")).select("key", "text.*")


def phrase_counts(docs: DataFrame, threshold: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, phrase, size, n) of the n-grams that reach the threshold, and the number of words per language."""
    share = docs.sparkSession.sparkContext.broadcast

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_up(counted for batch in _text_batches(batches) for counted in _counts(batch, [(1, *batch.grams(1))]))

    words = docs.mapInArrow(count_words, _COUNTED).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n_words"))
    mass = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") >= threshold)

    def word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, _ in ta.chunks(batch.column("phrase")):
                part = batch.slice(row, end - row)
                keys = TextBatch(part.column("phrase"), part.column("lang")).grams(1)[1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    known = share(bit_table(frequent.mapInArrow(word_keys, "key long")))
    pairs = frequent_keys(docs, range(2, 3), 1, known, mass, threshold)
    known = share(bit_table(pairs))
    found = pairs.unionByName(frequent_keys(docs, range(3, longest + 1), 2, known, mass * (longest - 2), threshold))
    phrases = found.join(phrase_texts(docs, found, longest, known), "key").select("lang", "phrase", "size", "n")
    return materialize(frequent.unionByName(phrases), "phrase-counts"), sizes


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, per_language: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, ranked per language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored and repeated
    rows count each time. A null text counts as empty and a null language as
    ``und``. A-Z are lower-cased, and phrases don't reach across punctuation
    or line ends. A phrase's score is 1000 times its number of occurrences
    ``a`` over the number expected if its two parts, seen ``l`` and ``r`` times
    among ``n`` words, were independent, rounded down; of all ways to part it,
    the one with the lowest score counts, then the one with the shortest first
    part. Phrases that only ever occur within a longer one are left out. Ties
    in score go to the more frequent phrase, then to byte order.

    Returns lang, rank, phrase, a, l, r, n, score. An empty table gives no rows.
    Phrases are counted by 64-bit fingerprints of their words and language.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts, sizes = phrase_counts(docs, threshold, longest)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))

    lengths = F.sequence(F.lit(2), F.col("size") - 1)
    inner = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(lengths).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"), "a").distinct()
    # A longer phrase is never more frequent, so one that covers all occurrences has the same count.
    free = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(16, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr("1000 * {a} * {n} div ({l} * {r})".format(**exact))
    scored = cuts.join(sizes.withColumnRenamed("n_words", "n"), "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best 2,000 collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
