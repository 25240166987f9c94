"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from plantflow.llm.pieces import PieceModel, encode_pieces


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_ids_and_texts_equal_the_library(spark, docs, texts, no_docs, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {row["doc_id"]: (row["ids"], row["decoded"]) for row in encode_pieces(docs, model_file, decode=True).collect()}
    assert found == {i: (ids := library.encode(text or ""), library.decode(ids)) for i, text in texts.items()}
    assert encode_pieces(no_docs, model_file).count() == 0


def test_odd_strings(model_file):
    """Random strings made up of entries, spaces, repeated letters and characters that the vocabulary lacks."""
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as f:
        model = PieceModel(f.read())
    draw = random.Random(3)
    entries = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    odd = [" ", "▁", "a▁b", "<s> <0x0A>", "\n\n a", "a\x00b", " " * 100 + "x" + " " * 17, "a" * 999, "ab" * 5000, "①é世😀", " " * 20000]
    odd += ["".join(draw.choices(entries, k=draw.randint(1, 30))) for _ in range(2000)]
    odd += ["".join(draw.choices("ab aeiou\n thés 1 <>▁  ①", k=draw.randint(1, 60))) for _ in range(2000)]
    ids, offsets = model.encode(pa.array(odd))
    found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert found == library.encode(odd)
    assert model.decode(ids, offsets).to_pylist() == [library.decode(x) for x in found]
