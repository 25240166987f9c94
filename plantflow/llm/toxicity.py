"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel counts the three-letter subsequences that two strings share and
discounts those with letters in between, so a spelling with inserted or
stretched letters still resembles the insult it hides. Comparing texts with
all training texts would be slow; Nyström's method compares them with a few
landmarks instead, here words that mark toxic documents, and projects these
values with the landmarks' own kernel matrix.

Labels are given for whole texts, while one insult makes a text toxic. So a
sentence is as toxic as its worst word and a text as its worst sentence. The
machine is fitted in turns: each clean text is represented by the words that
looked worst to the machine so far, the toxic ones by the landmarks they hold.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plantflow.llm.samples import held_out, labelled_texts

# Labelled texts of each class that the machine is fitted on, at most.
TEXTS_PER_CLASS = 1500
LANDMARKS = 200
# Letters that a subsequence may span.
SPAN = 5
GAP_WEIGHT = 0.6
# The kernel's power: close matches count much more than distant ones.
POWER = 2
# Weight of words unlike all landmarks, of which every clean text has some; less makes the machine more alert.
UNLIKE = 0.35
TURNS = 3
# Spellings with one and with two inserted letters that are learned for each insult.
DISGUISES = 10
# How strongly large weights are held down.
DECAY = 1e-4
TOXIC = 0.7
# Turns the machine's margins into scores: a text on the margin gets 0.95.
SLOPE = 3.0
# Words whose margins a worker remembers before it starts afresh, and letters compared at once.
CACHED = 400_000
LETTERS = 4096
# Longer words are read in pieces of so many letters that overlap by half.
PIECE = 64

# Single letters with one sign or space between them are one word; signs within words are dropped.
_SPELLED = re.compile(r"(?<![^\W\d_])(?:[^\W\d_][ .*_-]){3,}[^\W\d_](?![^\W\d_])")
_WORD = re.compile(r"[^\s.,;:!?|]+")
_SIGNS = re.compile(r"[\W\d_]+")
# The same letter between all letters.
_PARTED = re.compile(r".(.).(?:\1.){2,}")

_OFFSETS = [(j, k, GAP_WEIGHT ** (k - 2)) for j, k in combinations(range(1, SPAN), 2)]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' three-letter subsequences, by word: the word's number, a code, and a weight.

    Both ends of a word count as letters. The squares of a word's weights sum to 1.
    """
    letters = np.frombuffer("".join([f"^{word}$" for word in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), np.array([len(word) + 2 for word in words], int))
    found = []
    for j, k, weight in _OFFSETS:
        at = np.flatnonzero(owner[:-k] == owner[k:])
        found.append((owner[at], letters[at] << 42 | letters[at + j] << 21 | letters[at + k], np.full(len(at), weight)))
    owner, codes, weights = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1]))[: len(owner)])
    weights = np.add.reduceat(weights[order], first) if len(first) else weights
    owner, codes = owner[first], codes[first]
    return owner, codes, weights / np.sqrt(np.bincount(owner, weights**2, len(words)))[owner]


class Machine:
    """Margins of words, from their resemblance to the landmarks."""

    def __init__(self, landmarks: list[str], weights: np.ndarray, offset: float):
        self.landmarks, self.weights, self.offset = landmarks, weights.astype(np.float32), offset
        owner, codes, values = subsequences(landmarks)
        self.codes = np.unique(codes)
        self.table = np.zeros((len(self.codes), len(landmarks)), np.float32)
        self.table[np.searchsorted(self.codes, codes), owner] = values
        self.known: dict[str, float] = {}

    def kernel(self, words: list[str]) -> np.ndarray:
        """The kernel between each word and each landmark, 1 for equal words."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        owner, codes, values = subsequences(words)
        if len(self.codes) and len(codes):
            rows = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            shared = np.flatnonzero(self.codes[rows] == codes)
            owner, rows, values = owner[shared], rows[shared], values[shared].astype(np.float32)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
            if len(first):
                out[owner[first]] = np.add.reduceat(self.table[rows] * values[:, None], first)
        return out**POWER

    def margins(self, words: Iterable[str]) -> dict[str, float]:
        """The margin of each word, that of its worst reading; worked out once and remembered."""
        if len(self.known) > CACHED:
            self.known = {}
        new, readings, letters = [word for word in words if word not in self.known], [], 0
        for n, word in enumerate(new):
            for reading in read(word):
                readings.append((n, reading))
                letters += len(reading)
            if letters >= LETTERS or n == len(new) - 1:
                values = self.kernel([reading for _, reading in readings]) @ self.weights + self.offset
                for (i, _), value in zip(readings, values.tolist()):
                    self.known[new[i]] = max(value, self.known.get(new[i], value))
                readings, letters = [], 0
        return self.known

    def worst(self, texts: list[set[str]]) -> list[tuple[float, str]]:
        """Each text's largest margin and its word; the offset and no word for a text without words."""
        known = self.margins(set().union(*texts))
        return [max(((known[word], word) for word in text), default=(self.offset, "")) for text in texts]


def read(word: str) -> list[str]:
    """Readings of a word: its letters, also without one that parts all others, and in pieces if it is long."""
    letters = word if word.isalpha() else _SIGNS.sub("", word)
    if len(letters) > PIECE:
        return [letters[i : i + PIECE] for i in range(0, len(letters) - PIECE // 2, PIECE // 2)]
    return [letters, letters[::2]] if _PARTED.fullmatch(letters) else [letters]


def words_of(text: str | None) -> set[str]:
    """The text's distinct words in small letters, with spelled-out words joined."""
    return set(_WORD.findall(_SPELLED.sub(lambda m: m[0][::2], (text or "").lower())))


def disguise(word: str, letters: int, draw: random.Random) -> str:
    """The word with so many letters inserted, if it has four letters or more."""
    for _ in range(letters if len(word) > 3 else 0):
        at = draw.randrange(1, len(word))
        word = word[:at] + draw.choice(ascii_lowercase) + word[at:]
    return word


def choose_landmarks(texts: list[tuple[str, int]]) -> dict[str, int]:
    """Words that tell toxic texts from others, the most frequent first, and how many toxic texts have each."""
    found: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for text, toxic in set(texts):
        found[toxic].update({word for word in words_of(text) if len(word) > 2 and word.isalpha()})
    # Of very many rare words some mark toxic texts by chance, so support grows with the sample.
    least = max(3, sum(toxic for _, toxic in texts) // 100)
    useful = [(n, word) for word, n in found[1].items() if n >= least and n > 20 * found[0][word]]
    return {word: n for n, word in sorted(useful, reverse=True)[:LANDMARKS]}


def fit(texts: list[tuple[str, int]]) -> tuple[list[str], np.ndarray, float]:
    """Landmarks, their weights, and the offset."""
    marked = choose_landmarks(texts)
    if not marked:
        return [], np.zeros(0), -1.0
    clean = [words_of(text) for text, toxic in texts if not toxic]
    draw, insults, harmless = random.Random(0), Counter(), Counter({"": max(1, len(clean)) * UNLIKE})
    for word, n in marked.items():
        # An insult stays one when it is disguised.
        for spelling in [word] * DISGUISES + [disguise(word, letters, draw) for letters in (1, 2) for _ in range(DISGUISES)]:
            insults[spelling] += n / DISGUISES
    machine = Machine(list(marked), np.ones(len(marked)), 0.0)
    for _ in range(TURNS):
        harmless.update(word for _, word in machine.worst(clean))
        # Harmless words that resemble insults are landmarks too, so that the machine can tell them apart.
        alike = [word for word, _ in harmless.most_common() if word and word not in marked]
        landmarks = [*marked, *alike[: max(0, LANDMARKS - len(marked))]]
        kernel = Machine(landmarks, np.zeros(len(landmarks)), 0.0).kernel
        values, vectors = np.linalg.eigh(kernel(landmarks).astype(np.float64))
        strong = values > 1e-3
        project = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)

        words = [*insults, *harmless]
        x = np.concatenate([kernel(words[i : i + 500]) for i in range(0, len(words), 500)]) @ project
        x = np.append(x, np.ones((len(words), 1), np.float32), axis=1)
        y = np.repeat(np.array([1, -1], np.float32), [len(insults), len(harmless)])
        share = np.array([*insults.values(), *harmless.values()], np.float32)
        share *= np.where(y > 0, 0.5 / insults.total(), 0.5 / max(1, len(clean)))
        weights, squares = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-12, np.float32)
        for _ in range(500):  # subgradient descent on the hinge loss, with a step size for each weight
            slope = DECAY * weights - (share * y * (y * (x @ weights) < 1)) @ x
            squares += slope * slope
            weights = weights - 0.2 * slope / np.sqrt(squares)
        machine = Machine(landmarks, project @ weights[:-1], float(weights[-1]))
    return landmarks, machine.weights, machine.offset


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """A toxicity score from 0 to 1 for every whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1) for some of them. TEXTS_PER_CLASS labelled texts of
    each class at most are learned from, none of them held out. Returns all
    columns of ``docs`` and the score as ``column``, in place of one of that name.
    Null and empty texts, and texts without words, get the score of a text
    without any insult; without toxic labels every text does.
    """
    docs = docs.drop(column)
    usable = labels.where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_texts(docs, usable, TEXTS_PER_CLASS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine(*model.value)
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                margins = np.array([margin for margin, _ in machine.worst([words_of(text) for text in part.column("text").to_pylist()])])
                yield part.append_column(column, pa.array(1 / (1 + np.exp(-SLOPE * margins.clip(-20, 20))), pa.float64()))

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(column, DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below TOXIC."""
    column = max(docs.columns, key=len) + "_toxicity"  # a new name
    return score_toxicity(docs, labels, column).where(F.col(column) < TOXIC).drop(column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted")
    )
