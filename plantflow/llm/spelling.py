"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such an edit changes the words' letter counts by two at most, so
near words lie close together in the space of letter counts. K-d trees over
these counts find them, one for the words of each length: a search skips every
box of counts that is too far away, and the few words in the boxes that remain
are compared letter by letter.

The upper levels of the trees are built from a sample of the words and split
the work: every word goes to the box that holds it, and as a query to all boxes
in reach. Each box's words then form their own tree in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.session import materialize

# Words of the sample that shapes the upper levels, words per box to aim at, and the most in one task.
SAMPLE_WORDS = 50_000
BOX_WORDS = 8_192
TASK_WORDS = 32_768
# Words per box within a task, and pairs of words compared at once.
LEAF_WORDS = 32
COMPARED = 1 << 24

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "[A-Za-zÀ-ÿ]+"
_FIRST_ACCENTED, _N_LETTERS = 0xC0, 26 + 64


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter numbers."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where(points < _FIRST_ACCENTED, points - ord("a"), points - _FIRST_ACCENTED + 26).astype(np.uint8)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of letter numbers."""
    at = np.arange(len(rows))[:, None] * _N_LETTERS + rows
    return np.bincount(at.ravel(), minlength=len(rows) * _N_LETTERS).reshape(len(rows), _N_LETTERS).astype(np.int32)


class CountTree:
    """A k-d tree over letter counts; its leaves are numbered from the left."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.leaves = 0
        self.root = self._split(counts, leaf_words)

    def _split(self, counts: np.ndarray, leaf_words: int):
        if len(counts) > leaf_words:
            middle = counts.sum(axis=0) // len(counts)
            above = (counts > middle).sum(axis=0)
            letter = int(np.argmin(np.abs(2 * above - len(counts))))
            if above[letter]:  # else all words have the same counts
                left = counts[:, letter] <= middle[letter]
                return letter, int(middle[letter]), self._split(counts[left], leaf_words), self._split(counts[~left], leaf_words)
        self.leaves += 1
        return self.leaves - 1

    def within(self, counts: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf in reach of any of the counts: its number, and the rows that reach it."""
        stack = [(self.root, np.arange(len(counts)), np.zeros(len(counts), np.int32), {})]
        while stack:
            node, rows, away, box = stack.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, middle, left, right = node
            low, high = box.get(letter, (0, 1 << 30))
            values = counts[rows, letter]
            before = np.maximum(0, np.maximum(low - values, values - high))
            for child, side in ((left, (low, middle)), (right, (middle + 1, high))):
                now = away - before + np.maximum(0, np.maximum(side[0] - values, values - side[1]))
                near = now <= distance
                stack.append((child, rows[near], now[near], box | {letter: side}))


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def one_edit(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``short`` and ``long`` that one edit apart; ``long`` has as many letters or one more."""
    size, found = short.shape[1], []
    step = max(1, COMPARED // max(1, len(long)))
    theirs = long.T.copy()
    for start in range(0, len(short), step):
        mine = short[start : start + step].T[:, :, None].copy()
        # Letter by letter, so that each operation runs over all pairs at once.
        if len(theirs) == size:
            differ = np.zeros((mine.shape[1], len(long)), np.uint8 if size < 256 else np.int32)
            for i in range(size):
                differ += mine[i] != theirs[i]
            a, b = np.nonzero(differ == 1)
        else:
            # Every letter must stay or move by one; then the equal start and end must cover the shorter word.
            fits = np.ones((mine.shape[1], len(long)), bool)
            for i in range(size):
                fits &= (mine[i] == theirs[i]) | (mine[i] == theirs[i + 1])
            a, b = np.nonzero(fits)
            head = np.cumprod(short[start + a] == long[b, :-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
            tail = np.cumprod((short[start + a] == long[b, 1:])[:, ::-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
            whole = head + tail >= size
            a, b = a[whole], b[whole]
        found.append(np.stack([a + start, b]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, int), np.zeros(0, int))


def _near_in_box(box: pa.Table) -> pa.Table:
    """For each word of a box, how many near words this box shows, and the most frequent of them."""
    box = box.sort_by("word")  # ties go to the first word
    words, n = np.array(box["word"].to_pylist(), object), box["n"].to_numpy()
    inside = np.flatnonzero(box["inside"].to_numpy())
    if not len(inside):
        return _FOUND.empty_table()
    points = letters(words[inside].tolist())
    tree = CountTree(letter_counts(points), LEAF_WORDS)
    members = {leaf: rows for leaf, rows in tree.within(letter_counts(points), 0)}
    size = pc.utf8_length(box["word"]).to_numpy()
    pairs = []
    for length, distance in ((points.shape[1], 2), (points.shape[1] - 1, 1)):
        queries = np.flatnonzero(size == length)
        rows = letters(words[queries].tolist()) if len(queries) else points[:0]
        for leaf, reached in tree.within(letter_counts(rows), distance) if len(queries) else ():
            a, b = one_edit(rows[reached], points[members[leaf]])
            found = np.stack([queries[reached[a]], inside[members[leaf][b]]])
            # Words of equal length are queries in each other's box; a shorter one meets the longer one only here.
            pairs.append(found if distance == 2 else np.concatenate([found, found[::-1]], axis=1))
    of, near = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    order = np.lexsort((near, -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: len(of)])
    count = np.diff(np.append(first, len(of)))
    return pa.Table.from_arrays([pa.array(column) for column in (words[of[first]], count, n[near[first]], words[near[first]])], schema=_FOUND)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the rows of its words, and their letter counts."""
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, letter_counts(letters([words[i] for i in rows]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Near words of each word: ``word``, ``n_near``, and the most frequent one with its count.

    ``vocabulary`` has distinct ``word`` and their counts ``n``. Words without
    a near word are left out.
    """
    total = vocabulary.count()
    sample = [row["word"] for row in vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).select("word").collect()]
    leaf = max(1, BOX_WORDS * len(sample) // max(1, total))
    trees = {size: CountTree(counts, leaf) for size, _, counts in _by_length(sample)}
    whole = CountTree(np.zeros((0, _N_LETTERS), np.int32), 1)  # lengths that the sample lacks

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word's own box."""
        for batch in batches:
            for size, rows, counts in _by_length(batch.column("word").to_pylist()):
                for box, inside in trees.get(size, whole).within(counts, 0):
                    yield pa.RecordBatch.from_pydict({"size": [size], "box": [box], "n": [len(inside)]})

    sizes = vocabulary.select("word").mapInArrow(boxes, "size long, box long, n long").groupBy("size", "box").agg(F.sum("n").alias("n"))
    # Boxes that no split by letter counts makes small enough are dealt over several tasks.
    crowded = {(r["size"], r["box"]): r["n"] // TASK_WORDS + 1 for r in sizes.where(F.col("n") > TASK_WORDS).collect()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word for every box in reach, by length of the box's words."""
        for batch in batches:
            words, keys = batch.column("word").to_pylist(), batch.column("key").to_numpy()
            for size, rows, counts in _by_length(words):
                for target, distance in ((size, 2), (size + 1, 1)):
                    tree = trees.get(target, whole)
                    home = {box: own for box, own in tree.within(counts, 0)} if target == size else {}
                    for box, reached in tree.within(counts, distance):
                        parts = crowded.get((target, box), 1)
                        own = np.isin(reached, home.get(box, reached[:0]))
                        for part in range(parts):
                            inside = own & (keys[rows[reached]] % parts == part)
                            yield pa.RecordBatch.from_arrays(
                                [
                                    *(pa.array(np.full(len(reached), value)) for value in (target, box, part)),
                                    *(batch.column(name).take(pa.array(rows[reached])) for name in ("word", "n")),
                                    pa.array(inside),
                                ],
                                ["size", "box", "part", "word", "n", "inside"],
                            )

    keyed = vocabulary.select("word", "n", F.pmod(F.xxhash64("word"), F.lit(1 << 30)).alias("key"))
    routed = keyed.mapInArrow(route, "size long, box long, part long, word string, n long, inside boolean")

    found = routed.groupBy("size", "box", "part").applyInArrow(_near_in_box, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def corpus_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of a corpus with their counts: ``word``, ``n``.

    Words are runs of Latin letters with A-Z lower-cased. In one of 31 pairs of
    document and word, chosen by checksum, the word loses a letter, as if
    mistyped; so variants of every common word exist to be found.
    """
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("run"))
    words = words.where(F.length("run") >= least_letters)
    mark = F.crc32(F.concat("id", F.lit(":"), "run"))
    cut = F.pmod(mark, F.length("run")).cast("int")
    shortened = F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, F.length("run")))
    word = F.when(F.pmod(mark, F.lit(31)) == 0, shortened).otherwise(F.col("run"))
    counted = words.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    return counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def spelling_variants(docs: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word of a corpus with the more frequent spelling that it seems to vary.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text has no words, and a null id counts as empty. Words are those of
    ``corpus_words``. A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least ``ratio`` times as frequent;
    ``root`` is where following forms ends, the word itself if it has none.

    Returns word, form, root, n, n_near, form_n. An empty table gives no rows.
    """
    vocabulary = materialize(corpus_words(docs), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    formed = F.col("near_n") >= ratio * F.col("n")
    named = materialize(
        near.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")
        ),
        "spelling-forms",
    )
    # Counts grow by the ratio with each form, which bounds the steps to a root; each pass doubles those taken.
    steps, most = 0, named.agg(F.max("n")).first()[0] or 0
    while most >= ratio:
        steps, most = steps + 1, most // ratio
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    named = named.join(roots, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(spark.read.parquet(f"{tables}/documents.parquet"))
