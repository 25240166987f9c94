"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

BPE joins the best-ranked pair of neighbouring symbols until none is left. A
Python loop over a priority queue does that for one text; here all distinct
words of a batch are merged together as flat NumPy arrays. In each round every
word's best rank is found by a segmented minimum, the pairs of that rank merge
from left to right, and the arrays are compacted. Words without a pair leave.

A word is a run of spaces with what follows it: no vocabulary entry reaches
across its start. Within a word, characters that no entry holds side by side
part it further, so that even a text without spaces takes few rounds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import textarrays as ta

# Bytes of text whose words are merged together; a longer text comes alone and whole.
BATCH_BYTES = 1 << 22

# SentencePiece writes a space as this character and treats both alike.
SPACE = "▁"
_NO_PAIR = np.int32(2**31 - 1)


class PieceModel:
    """Vocabulary tables of a SentencePiece BPE model with byte fallback and a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        special = {i for i in range(size) if library.is_control(i) or library.is_byte(i) or library.is_unknown(i)}
        ids = {library.id_to_piece(i): i for i in range(size) if i not in special}
        scores = -np.array([library.get_score(i) for i in range(size)])
        levels, self.rank = np.unique(scores, return_inverse=True)
        # Different entries may share a score; then only the leftmost pair of a word merges in a round.
        merged = np.array([i for piece, i in ids.items() if len(piece) > 1])
        self.shared = np.bincount(self.rank[merged], minlength=len(levels)) > 1

        self.bytes = np.zeros(256, np.int32)
        self.character = np.full(0x110000, -1, np.int32)
        decoded = [b""] * size
        for i in range(size):
            if library.is_byte(i):
                value = int(library.id_to_piece(i)[3:-1], 16)
                self.bytes[value], decoded[i] = i, bytes([value])
        pairs, side_by_side = {}, set()
        for piece, i in ids.items():
            decoded[i] = piece.replace(SPACE, " ").encode()
            if len(piece) == 1:
                self.character[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = i
                side_by_side.add(ids[piece[cut - 1]] * size + ids[piece[cut]])
        self.character[ord(" ")] = self.character[ord(SPACE)]
        self.size = size
        self.pair_keys = np.array(sorted(pairs))
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.side_by_side = np.array(sorted(side_by_side))
        self.spaces = max(len(piece) for piece in ids if not piece.strip(SPACE))
        self.decoded = np.frombuffer(b"".join(decoded), np.uint8)
        self.decoded_at = np.cumsum([0, *map(len, decoded)])

    def _merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair merges to, and its rank; _NO_PAIR where the vocabulary has no such entry."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        into = self.pair_ids[at]
        return into, np.where(found, self.rank[into], _NO_PAIR).astype(np.int32)

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's characters as ids, unknown ones as their bytes, and the words' offsets."""
        starts = (data & 0xC0) != 0x80
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ids = self.character[points][np.cumsum(starts) - 1]
        keep = starts | (ids < 0)
        at = np.concatenate([[0], np.cumsum(keep)])
        return np.where(ids < 0, self.bytes[data], ids)[keep], at[offsets]

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words ``data[offsets[i]:offsets[i + 1]]`` in a row, and the words' offsets in them."""
        symbols, words = self._symbols(data, offsets)
        if not len(symbols):
            return symbols, words
        # Parts: stretches that merges can't leave.
        key = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.side_by_side, key), len(self.side_by_side) - 1)
        border = np.append(True, self.side_by_side[at] != key)
        border[words[:-1][words[:-1] < len(symbols)]] = True
        starts = np.flatnonzero(border)
        word_parts = np.searchsorted(starts, words)

        part = np.arange(len(starts))
        lengths = np.diff(np.append(starts, len(symbols)))
        into, rank = self._merged(symbols, np.append(symbols[1:], 0))
        rank[np.append(starts[1:], len(symbols)) - 1] = _NO_PAIR
        final_lengths, done = np.zeros(len(starts), np.int64), []
        while len(part):
            best = np.minimum.reduceat(rank, starts)
            going = best != _NO_PAIR
            if not going.all():
                final_lengths[part[~going]] = lengths[~going]
                stay = np.repeat(going, lengths)
                done.append((part[~going], lengths[~going], symbols[~stay]))
                symbols, into, rank = symbols[stay], into[stay], rank[stay]
                part, lengths, best = part[going], lengths[going], best[going]
                if not len(part):
                    break
                starts = np.cumsum(lengths) - lengths
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            of = np.searchsorted(starts, hit, "right") - 1
            # Of pairs that overlap, every second one merges; of pairs with a shared score, the first in the part.
            new_run = np.append(True, (hit[1:] != hit[:-1] + 1) | (of[1:] != of[:-1]))
            run = np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            first = np.append(True, of[1:] != of[:-1])
            merge = np.where(self.shared[best[of]], first, (np.arange(len(hit)) - run) % 2 == 0)
            hit, of = hit[merge], of[merge]

            symbols[hit] = into[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            shift = np.arange(1, len(hit) + 1)
            symbols, into, rank = symbols[keep], into[keep], rank[keep]
            lengths = lengths - np.bincount(of, minlength=len(part))
            starts = np.cumsum(lengths) - lengths
            # Only pairs that touch a merged symbol have changed.
            now = hit - shift + 1
            changed = np.concatenate([now, now[now > 0] - 1])
            into[changed], rank[changed] = self._merged(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            rank[starts + lengths - 1] = _NO_PAIR

        ends = np.cumsum(final_lengths)
        ids = np.zeros(ends[-1], np.int32)
        for parts, sizes, values in done:
            ids[ta.gather(np.arange(len(ids)), ends[parts] - final_lengths[parts], sizes)[0]] = values
        return ids, np.append(0, ends)[word_parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and each text's offset in them; a null text counts as empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        _, _, data, offsets = next(ta.chunks(texts, 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = data == 32
        opens = space & ~np.append(False, space[:-1])
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        # A longer run of spaces than the longest such entry is filled from the left.
        at = np.arange(len(data))
        opens |= space & ((at - np.maximum.accumulate(np.where(opens, at, 0))) % self.spaces == 0)
        starts = np.append(np.flatnonzero(opens), len(data))
        buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers).dictionary_encode()
        _, _, distinct, distinct_at = next(ta.chunks(words.dictionary, 1 << 62))
        ids, ids_at = self.encode_words(distinct, distinct_at)
        which = words.indices.to_numpy()
        tokens, tokens_at = ta.gather(ids, ids_at[which], np.diff(ids_at)[which])
        return tokens, tokens_at[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the token rows ``ids[offsets[i]:offsets[i + 1]]``, without the space put before each.

        A token's bytes are found by its offset in one table. Bytes that form
        no UTF-8 text, which encoding never yields, raise an error.
        """
        data, at = ta.gather(self.decoded, self.decoded_at[ids], np.diff(self.decoded_at)[ids])
        at = at[offsets]
        first = at[:-1][np.diff(at) > 0]
        spaces = np.zeros(len(data) + 1, np.int64)
        spaces[first + 1] = data[first] == 32
        data = np.delete(data, first[data[first] == 32])
        at = at - np.cumsum(spaces)[at]
        texts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
        texts.validate(full=True)
        return texts


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Token ids of each text as the SentencePiece library gives them: ``doc_id, ids``, and with ``decode`` their text.

    ``docs`` needs ``doc_id`` and ``text``; repeated ids are kept as rows and
    other columns are ignored. No begin or end ids are added. A null or empty
    text has no tokens and decodes to an empty text; the character that the
    model writes for a space decodes to a space. The names of control tokens
    in a text are plain text. The file is read on the driver and sent to the
    workers.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(shared.value)
        for batch in batches:
            for row, end, _, _ in ta.chunks(batch.column("text"), BATCH_BYTES):
                part = batch.slice(row, end - row)
                ids, offsets = model.encode(part.column("text"))
                columns = {"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids)}
                if decode:
                    columns["decoded"] = model.decode(ids, offsets).cast(pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def piece_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """``documents`` encoded with ``piece_bpe_32k.model`` and decoded again, as digests.

    The folder ``tokenizers`` defaults to the environment variable TOKENIZER_DIR.
    """
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = encode_pieces(spark.read.parquet(f"{tables}/documents.parquet"), file, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
