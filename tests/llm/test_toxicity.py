"""The string kernel against a brute-force version, and odd input of the toxicity scores."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from plantflow.llm import toxicity


def weights(word: str) -> Counter:
    marked, found = f"^{word}$", Counter()
    for places in combinations(range(len(marked)), 3):
        if places[2] - places[0] < toxicity.SPAN:
            found["".join(marked[i] for i in places)] += toxicity.GAP_WEIGHT ** (places[2] - places[0] - 2)
    return found


def test_kernel_equals_brute_force():
    landmarks = ["idiot", "aaaa", "über", "x"]
    words = ["idiot", "idxiot", "", "aaaaaa", "x", "übxer", "\U0001f600b", "unlike" * 10]
    found = toxicity.Machine(landmarks, np.zeros(4), 0.0).kernel(words)
    for i, word in enumerate(words):
        for j, landmark in enumerate(landmarks):
            a, b = weights(word), weights(landmark)
            size = math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))
            expected = sum(w * b[s] for s, w in a.items()) / size if size else 0.0
            assert found[i, j] == pytest.approx(expected**toxicity.POWER, abs=1e-5)


def test_long_words_are_read_to_their_end():
    readings = toxicity.read("ab" * 1000 + "idiot")
    assert readings[-1].endswith("idiot") and all(len(reading) <= toxicity.PIECE for reading in readings)


def test_texts_without_words_score_as_harmless(spark):
    # Made-up sentences.
    rows = [(i, f"you idiot {i}" if i % 2 else f"good bread {i}", i % 2) for i in range(60)]
    odd = [(100, None), (101, ""), (102, " \n.!"), (103, "12 $$"), (104, "you idiot"), (104, "you idiot"), (105, "z" * 100_000)]
    docs = spark.createDataFrame([row[:2] for row in rows] + odd, "doc_id long, text string")
    docs = docs.selectExpr("*", "'kept' as toxic", "0.5 as toxicity")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    kept = [row["doc_id"] for row in toxicity.drop_toxic(docs, labels).where("doc_id >= 100").collect()]
    assert sorted(kept) == [100, 101, 102, 103, 105]
    unlabelled = toxicity.score_toxicity(docs, labels.where("toxic = 0")).select("toxicity").distinct().collect()
    assert len(unlabelled) == 1 and unlabelled[0][0] < toxicity.TOXIC
