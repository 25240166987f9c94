"""Small corpora for the text jobs; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, first long"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages, periodic text, and null, empty and very long texts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdéü", k=draw.randint(1, 6))) for _ in range(400)]
    rows = {i: " ".join(draw.choices(words, k=draw.randint(1, 160))) for i in range(60)}
    for i in range(60, 80):
        source = rows[i - 60].split(" ")
        source[draw.randrange(len(source))] = "changed"
        rows[i] = " ".join(source)
    for i in range(80, 90):
        rows[i] = rows[80 - i + 20] if i % 2 else f"{i}\n{rows[3]}\t{rows[i - 70]}"
    return rows | {90: None, 91: "", 92: " \n ", 93: "x y " * 200, 94: "ab" * 300, 95: " ".join(draw.choices(words, k=30000)), 96: "Ab!", 97: "ab!"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with further columns, some of whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
