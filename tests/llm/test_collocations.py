"""Collocations against a count of every n-gram."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantflow.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_count(rows, threshold, longest, per_language):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        ranked = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:per_language], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def mixed(spark, texts):
    """The test corpus in two languages and without one, with repeated rows, tabs and punctuation."""
    rows = [(text, ("en", "fr", None)[i % 3], i) for i, text in texts.items()]
    rows += [("Not once, NOT ONCE\tmore: not  once more!", "en", 1)] * 9 + [("a b c d e f", "fr", 1), ("a b.c d;e f", "fr", 2)] * 5
    return rows, spark.createDataFrame(rows, "text string, lang string, size int").repartition(5)


@pytest.mark.parametrize("threshold, longest, per_language", [(2, 5, 2000), (4, 3, 5), (200, 5, 2000)])
def test_every_frequent_phrase_is_found(mixed, threshold, longest, per_language):
    rows, frame = mixed
    found = collocations.collocations(frame, threshold, longest, per_language).collect()
    assert sorted(map(tuple, found)) == every_count([r[:2] for r in rows], threshold, longest, per_language)


def test_few_counters_lose_nothing(mixed, monkeypatch):
    """Summaries that must drop counts, and start again with more counters, find the same phrases."""
    rows, frame = mixed
    for name, value in {"LEAST_COUNTERS": 4, "COUNTERS": 4, "SPARE": 1, "PENDING": 100, "HELD": 300, "BATCH_BYTES": 2000}.items():
        monkeypatch.setattr(collocations, name, value)
    found = collocations.collocations(frame, 3, 4, 2000).collect()
    assert sorted(map(tuple, found)) == every_count([r[:2] for r in rows], 3, 4, 2000)


@pytest.mark.parametrize(("held", "rows"), [(1000, 30), (40, 150), (5, 300)])
def test_counts_of_batches_are_added_up(monkeypatch, held, rows):
    """A phrase leaves a task once, or as often as the rows held demand."""
    monkeypatch.setattr(collocations, "PHRASES_HELD", held)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 30, "phrase": [f"a {i}" for i in range(30)], "size": [2] * 30, "n": [*range(30)]})
    found = [row for b in collocations.add_up(iter([batch] * 10)) for row in b.to_pylist()]
    total = Counter()
    for row in found:
        total[row["phrase"]] += row["n"]
    assert len(found) == rows and total == {f"a {i}": 10 * i for i in range(30)}


def test_a_phrase_is_handed_on_once(spark, monkeypatch):
    """Phrases that every task meets leave one task each, not all of them."""
    words = [f"w{i}" for i in range(60)]
    frame = spark.createDataFrame([(" ".join(words), "en")] * 80, "text string, lang string").repartition(8)
    rows, keep = Counter(), collocations.materialize

    def counted(df, label):
        table = keep(df, label)
        rows[label] += table.count()
        return table

    monkeypatch.setattr(collocations, "materialize", counted)
    counts, _ = collocations.phrase_counts(frame, 80, 5)
    found = {row["phrase"]: row["n"] for row in counts.collect()}
    assert found == {" ".join(words[i : i + size]): 80 for size in range(1, 6) for i in range(61 - size)}
    assert rows["phrase-texts"] == len(found) - len(words)


def test_phrases_are_found_when_texts_have_moved(spark, monkeypatch):
    """Phrases that the named task does not meet are looked up by the others."""
    frame = spark.createDataFrame([("a b c", "en"), ("b c", "fr")] * 20, "text string, lang string").repartition(4)
    look_up = collocations.phrase_texts
    monkeypatch.setattr(collocations, "phrase_texts", lambda docs, found, *rest: look_up(docs, found.withColumn("task", F.col("task") + 1000), *rest))
    counts, _ = collocations.phrase_counts(frame, 20, 5)
    found = {(row["lang"], row["phrase"], row["n"]) for row in counts.where("size > 1").collect()}
    assert found == {("en", "a b", 20), ("en", "b c", 20), ("en", "a b c", 20), ("fr", "b c", 20)}


def test_cut_back_bounds_the_loss():
    draw = np.random.default_rng(1)
    counts = draw.zipf(1.5, 5000) % 1000 + 1
    keys, left, lowered = collocations.cut_back(np.arange(5000), counts, 100)
    assert len(keys) <= 100 and lowered * 101 <= counts.sum()
    assert (counts[keys] - left == lowered).all() and set(np.flatnonzero(counts > lowered)) == set(keys)


def test_further_keys_are_added_to_counts():
    draw = np.random.default_rng(2)
    keys, counts, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), Counter()
    for size in (0, 50, 0, 300, 1000):
        more = draw.integers(0, 400, size).astype(np.uint64)
        keys, counts = collocations.add_counts(keys, counts, more)
        total.update(more.tolist())
        assert list(zip(keys.tolist(), counts.tolist())) == sorted(total.items())


def test_a_task_needs_little_memory():
    """Two million words, nearly all of whose n-grams differ, are summarised in 250 MB."""
    words = np.random.default_rng(3).integers(1000, 9999, (2000, 1000)).astype(str)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(row) for row in words], "lang": ["en"] * len(words)})
    table = SimpleNamespace(value=np.full(collocations.TABLE_BITS // 8, 255, np.uint8))
    tracemalloc.start()
    found = sum(len(c) for batch in collocations._summarise(6, 1 << 18, range(2, 6), 1, table)(iter([texts])) for c in batch["counts"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 7_000_000 and peak < 250e6, (found, peak)


def test_no_rows(no_docs):
    assert collocations.collocations(no_docs).count() == 0
