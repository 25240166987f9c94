"""Texts of an Arrow batch as flat NumPy arrays of words and fingerprints.

The operators that compare passages look at every word of every text. Doing
that in a Python loop is slow, so a batch's UTF-8 bytes are handled as one
array: word boundaries come from a 256-entry table of byte classes (every
separator is ASCII, so a multi-byte character is never cut), and the
fingerprint of any run of bytes or words comes from prefix sums of a
polynomial over the integers modulo 2**64.

Fingerprints have 64 bits. Two different runs share one with a chance of
about one in 2**60 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; the working arrays need about 60 times as much.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


def byte_classes(separators: str) -> np.ndarray:
    """A table that is true for every byte outside the ASCII ``separators``."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


# Words between white space, and words of letters and digits (non-ASCII characters count as letters).
SPACED = byte_classes(" \t\n\v\f\r")
ALPHANUMERIC = byte_classes("".join(chr(b) for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power(step: np.uint64, n: int) -> np.ndarray:
    if len(_powers[step]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), step)
        steps[0] = 1
        _powers[step] = np.cumprod(steps, dtype=np.uint64)
    return _powers[step]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of ``values[start:end]`` for each start and end; bytes or 64-bit values."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_STEP, len(values) + 1)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_STEP_INVERSE, len(values) + 1)[starts])


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``size`` bytes of text: first row, end row, bytes, offsets.

    A null text counts as empty. A longer text comes alone and whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text (and the end) its first word's index."""
    inside = classes[data]
    border = np.zeros(len(data) + 1, bool)  # between one byte and the next
    border[offsets] = True
    border[1:-1] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside & border[:-1])
    ends = np.flatnonzero(inside & border[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, by their first position."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:start + length]`` for each start, one after the other, and their offsets in the result."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return values[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)], offsets
