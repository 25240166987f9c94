"""Language of texts that may switch between languages, by a conditional random field.

Every word gets a label. A word's scores come from its beginnings and ends,
the letter groups in it, and the word itself if the lexicon has it; learned
transitions between neighbouring words' labels carry the context over words
that several languages share. Forward-backward passes give each word's label
probabilities, and a text's language is the one with the largest sum of them.

Chains are at most CHAIN words long, so that all chains of a batch run
through the passes together.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.samples import held_out, labelled_texts

# Labelled texts of each language that the field is fitted on, and words taken from each, at most.
TEXTS_PER_LANGUAGE = 400
WORDS_PER_TEXT = 200
LEXICON = 4000
BUCKETS = 1 << 15
CHAIN = 32
# Words whose scores a worker remembers before it starts afresh.
CACHED = 300_000

_WORD = regex.compile(r"\p{L}+")


def features(word: str, lexicon: frozenset[str] | set[str]) -> list[int]:
    """Buckets of the word's affixes, letter groups and, if known, the word itself."""
    marked = f"<{word[:40]}>"
    parts = {marked[:n] for n in (2, 3, 4)} | {marked[-n:] for n in (2, 3, 4)} | {marked[i : i + 2] for i in range(len(marked) - 1)}
    if word in lexicon:
        parts.add("=" + word)
    return [zlib.crc32(part.encode()) % BUCKETS for part in sorted(parts)]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of chains, and summed probabilities of neighbouring label pairs.

    ``scores`` is (chains, places, labels); places from a chain's length on are padding.
    """
    chains, places, labels = scores.shape
    inside = np.arange(places) < length[:, None]
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, places):
        ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        back = (behind[:, t + 1] * local[:, t + 1]) @ step.T
        behind[:, t] = np.where(inside[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1.0)
    both = ahead * behind
    both /= both.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both * inside[:, :, None], (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))


def fit(texts: list[tuple[str, str]]) -> tuple[list[str], set[str], np.ndarray, np.ndarray]:
    """Labels, lexicon, feature weights and transitions, by gradient ascent on the chains' likelihood."""
    labels = sorted({label for _, label in texts})
    pieces = []
    for text, label in texts:
        words = _WORD.findall(text.lower())[:WORDS_PER_TEXT]
        pieces += [(words[i : i + CHAIN // 2], labels.index(label)) for i in range(0, len(words), CHAIN // 2)]
    lexicon = {word for word, _ in Counter(word for words, _ in pieces for word in words).most_common(LEXICON)}
    # A chain joins pieces of two texts, so that switches of language are seen and priced.
    order = np.random.default_rng(0).permutation(len(pieces))
    chains = [(pieces[a], pieces[b]) for a, b in zip(order[::2], order[1::2])]
    known: dict[str, int] = {}
    ids = np.zeros((len(chains), CHAIN), int)
    truth = np.zeros((len(chains), CHAIN), int)
    length = np.array([len(a[0]) + len(b[0]) for a, b in chains], int)
    for row, chain in enumerate(chains):
        for at, (word, label) in enumerate((word, label) for words, label in chain for word in words):
            ids[row, at], truth[row, at] = known.setdefault(word, len(known)), label
    lists = [features(word, lexicon) for word in known]
    owner, bucket = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([b for x in lists for b in x], int)
    inside = np.arange(CHAIN) < length[:, None]
    target = np.eye(len(labels))[truth] * inside[:, :, None]
    follow = np.einsum("cti,ctj->ij", target[:, :-1], target[:, 1:])
    weights, transitions = np.zeros((BUCKETS, len(labels))), np.zeros((len(labels),) * 2)
    squares, squared = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(25):
        scores = np.zeros((len(known), len(labels)))
        for label in range(len(labels)):
            scores[:, label] = np.bincount(owner, weights[bucket, label], len(known))
        marginals, pairs = forward_backward(scores[ids], transitions, length)
        missing = (target - marginals)[inside]
        slope = np.empty_like(weights)
        for label in range(len(labels)):
            word = np.bincount(ids[inside], missing[:, label], len(known))
            slope[:, label] = np.bincount(bucket, word[owner], BUCKETS)
        slope, turn = slope - 0.1 * weights, follow - pairs - 0.1 * transitions
        squares, squared = squares + slope**2, squared + turn**2
        weights, transitions = weights + 0.3 * slope / np.sqrt(squares), transitions + 0.3 * turn / np.sqrt(squared)
    return labels, lexicon, weights.astype(np.float32), transitions


class Labeller:
    """A fitted field with a cache of word scores."""

    def __init__(self, labels: list[str], lexicon: set[str], weights: np.ndarray, transitions: np.ndarray):
        self.labels, self.lexicon, self.weights, self.transitions = labels, lexicon, weights, transitions
        self.ids: dict[str, int] = {}
        self.scores = np.zeros((0, len(labels)), np.float32)

    def _score(self, words: set[str]) -> None:
        if len(self.ids) > CACHED:
            self.ids, self.scores = {}, self.scores[:0]
        new = [word for word in words if word not in self.ids]
        lists = [features(word, self.lexicon) for word in new]
        starts = np.cumsum([0, *map(len, lists)])[:-1]
        if new:
            sums = np.add.reduceat(self.weights[np.array([b for x in lists for b in x])], starts, axis=0)
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
            self.scores = np.concatenate([self.scores, sums])

    def label(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its share of the words' label probabilities; ``und`` and 0 without letters."""
        words = [_WORD.findall(text.lower()) for text in texts]
        self._score(set().union(*words))
        counts = np.array([len(w) for w in words], int)
        chains = -(-counts // CHAIN)
        owner = np.repeat(np.arange(len(texts)), chains)
        if not len(owner):
            return [("und", 0.0)] * len(texts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
        length = np.minimum(counts[owner] - number * CHAIN, CHAIN)
        ids = np.zeros((len(owner), CHAIN), int)
        ids[np.arange(CHAIN) < length[:, None]] = [self.ids[word] for w in words for word in w]
        marginals, _ = forward_backward(self.scores[ids].astype(np.float64), self.transitions, length)
        sums = np.zeros((len(texts), len(self.labels)))
        np.add.at(sums, owner, marginals.sum(axis=1))
        best = sums.argmax(axis=1)
        return [(self.labels[b], min(1.0, float(s[b] / n))) if n else ("und", 0.0) for b, s, n in zip(best, sums, counts)]


def identify_languages(docs: DataFrame) -> DataFrame:
    """The main language of every whole text: ``doc_id, lang_pred, score``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, which is null where
    unknown; other columns are ignored. Languages are those of ``lang`` in
    documents that aren't held out, of which TEXTS_PER_LANGUAGE each are
    learned from. A null text and one without letters get ``und`` and 0, as do
    all texts if no language is known.
    """
    known = docs.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    texts = labelled_texts(docs, known, TEXTS_PER_LANGUAGE)
    model = docs.sparkSession.sparkContext.broadcast(fit(texts) if texts else None)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(*model.value) if model.value else None
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                strings = [text or "" for text in part.column("text").to_pylist()]
                found = labeller.label(strings) if labeller else [("und", 0.0)] * len(strings)
                names, scores = zip(*found)
                columns = [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all ``documents``, learned from two thirds of them."""
    found = identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
