"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from plantflow.llm import spelling

LOWER = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def every_pair(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = mark % len(run)
            counts[run[:at] + run[at + 1 :] if mark % 31 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    partners = {w: [x for x in words if near(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x)) for w, xs in partners.items() if xs}
    form = {w: x for w, x in best.items() if words[x] >= 10 * words[w]}
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(partners[w]), words.get(form.get(w))))
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented words with chains of ever rarer variants, anagrams, accents, capitals and a very long word."""
    draw = random.Random(8)
    rows = []
    for _ in range(40):
        word = "".join(draw.choices("aeinrstéÀ", k=draw.randint(7, 12)))
        for n in (250, 24, 2):
            rows += [word] * n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "x", word[at] + "y"]) + word[at + 1 :]
    rows += ["listens", "silents", "enlists", "tinsels", "STRASSE", "straße", "a" * 3000, "a" * 3001] * 3
    draw.shuffle(rows)
    texts = [(i, " ".join(rows[i::200])) for i in range(200)]
    return [*texts, (None, "nowhere nowhere"), (7, None), (8, ""), (9, "short 123 _"), (1, texts[1][1])]


def test_variants_equal_a_comparison_of_every_pair(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int").repartition(3)
    expected = every_pair(rows)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    # Many boxes, a sample that lacks some lengths, and boxes dealt over several tasks.
    for name, value in {"SAMPLE_WORDS": 40, "BOX_WORDS": 10, "TASK_WORDS": 12, "LEAF_WORDS": 3, "COMPARED": 64}.items():
        monkeypatch.setattr(spelling, name, value)
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_rows(no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
