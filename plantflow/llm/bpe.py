"""Exact BPE encoding by backtracking over longest matches, and decoding.

BPE joins the best-ranked pair of neighbouring tokens again and again. The
result has a property that allows a direct search: a sequence of tokens is
the encoding exactly if each neighbouring pair is, by itself, what BPE makes
of the pair's text. So an Aho-Corasick automaton finds the longest token at
every position, the encoder takes the longest that is compatible with the
token before it, and steps back if none is. Each position is given up at most
once, which makes the time linear in the word's length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words whose encoding a worker remembers before it starts afresh, the longest remembered, and compatible pairs likewise.
CACHED_WORDS = 300_000
CACHED_CHARS = 40
CACHED_PAIRS = 300_000
# Texts encoded between two handovers to Spark.
ROWS = 500

# Unicode's white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """A tokenizer that lower-cases, drops white space and marks word ends.

    ``spec`` is the content of a tokenizers-library JSON file with a BPE model
    over byte symbols, an end-of-word suffix, and a pattern that picks words.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self._word = regex.compile(splits[0]["pattern"]["Regex"].replace(r"[^\s", f"[^{_SPACE}"))
        self._symbols = dict(enumerate(byte_symbols()))

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(pairs)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(pairs)}
        self.made = {vocabulary[a + b]: i for i, (a, b) in reversed([*enumerate(pairs)])}

        # A word's last symbol and the suffix are one unit, written here as the symbol's upper twin.
        self.automaton = ahocorasick.Automaton()
        self.length, by_text = {}, {}
        for token, i in model["vocab"].items():
            plain = token.removesuffix(self.suffix)
            text = plain if plain == token or not plain else plain[:-1] + self._last(plain[-1])
            by_text[text], self.length[i] = i, len(text)
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        # The next shorter token with which a token's text starts.
        self.shorter = {i: next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), None) for t, i in by_text.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

        # Decoding: token i's text is text[offsets[i]:offsets[i + 1]].
        tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token + " "
        self.text = "".join(tokens)
        self.offsets = np.cumsum([0, *map(len, tokens)]).tolist()

    @staticmethod
    def _last(symbol: str) -> str:
        return chr(ord(symbol) + 0x1000)

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE keeps this border when it encodes the two tokens' joined text.

        Undoes the two tokens' merges, latest first. The border is crossed if
        the tokens that touch it could merge before the next merge that took place.
        """
        before = len(self.rank)  # ranks below this one had their turn while these two tokens touched
        while True:
            crossing = self.rank.get((left, right))
            if crossing is not None and crossing < before:
                return False
            of_left, of_right = self.made.get(left, -1), self.made.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            # Equal ranks are merged from left to right, so the right token's merge came later.
            if of_left > of_right:
                before, left = of_left, self.parts[left][1]
            else:
                before, right = of_right + 1, self.parts[right][0]

    def fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) >= CACHED_PAIRS:
                self.compatible.clear()
            known = self.compatible[pair] = self._fits(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given in byte symbols."""
        word = word[:-1] + self._last(word[-1])
        longest = [-1] * len(word)
        for end, token in self.automaton.iter(word):
            longest[end + 1 - self.length[token]] = token  # later ends are longer
        tokens, at, failed, token = [], 0, set(), longest[0]
        while at < len(word):
            while token is not None and (at + self.length[token] in failed or tokens and not self.fits(tokens[-1], token)):
                token = self.shorter[token]
            if token is None:
                failed.add(at)
                token = tokens.pop()
                at -= self.length[token]
                token = self.shorter[token]
            else:
                tokens.append(token)
                at += self.length[token]
                token = longest[at] if at < len(word) else None
        return tokens

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.words
        for part in self._special.split(text):
            if part in self.specials:
                ids.append(self.specials[part])
                continue
            # Letters are lowered one by one: a capital sigma gets the same form everywhere.
            for word in self._word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()):
                found = known.get(word)
                if found is None:
                    found = self.encode_word(word.encode().decode("latin-1").translate(self._symbols))
                    if len(word) <= CACHED_CHARS:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        known[word] = found
                ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """Vocabulary entries joined by one space, word-end marks included."""
        text, offsets = self.text, self.offsets
        return "".join([text[offsets[i] : offsets[i + 1]] for i in ids])[:-1]


def encode_texts(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Token ids of each text: ``doc_id, ids``, and with ``decode`` the text they stand for.

    ``docs`` needs ``doc_id`` and ``text``; repeated ids are kept as rows and
    other columns are ignored. A null or empty text has no tokens and decodes
    to an empty text. A special token written out in a text counts as that
    token. The file is read on the driver and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                ids = [bpe.encode(text.as_py() or "") for text in part.column("text")]
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if decode:
                    columns["decoded"] = pa.array(map(bpe.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def word_bpe_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """``documents`` encoded with ``word_bpe_49k.json`` and decoded again, as digests.

    The folder ``tokenizers`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), file, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
