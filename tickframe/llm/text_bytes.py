"""Words of Arrow text columns as NumPy arrays.

Per-word Python objects cost more than the work done on them, so these
helpers find and hash all words of a block of texts at once, straight from
the column's UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time (one longer text makes a longer block).
BLOCK_BYTES = 2 << 20
#: Bytes hashed at a time.
SEGMENT_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(b"!#$%&()*+,-./:;=?@[]_{}~")] = True

_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII letters."""
    return _LETTER[data]


def is_mark(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII punctuation that no tokenizer here joins with
    letters or uses in special tokens."""
    return _MARK[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        factors = np.full(n, _MULTIPLIER, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = pow(_MULTIPLIER, -1, 1 << 64)
        _inverses = np.cumprod(factors)
    return _powers, _inverses


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap.

    Each span's hash is the difference of two running sums, scaled back to
    position 0, so its cost doesn't depend on how long single words are."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES, "right")))
        part = data[base : ends[j - 1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        a = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[a]) * inverses[a]
        i = j
    return mix(out)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, UTF-8 bytes, row offsets into them) for runs of
    texts; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray, marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the white-space separated words of a block, and for
    each text how many words lie before it (one more entry than texts).

    With ``marks_apart``, words are also cut between an ASCII letter and an
    ASCII punctuation mark."""
    word = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=word[:-1])
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    if marks_apart:
        letter, mark = is_letter(data), is_mark(data)
        begins[1:-1] |= (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
    cut = offsets[offsets < len(data)]
    begins[cut] = word[cut]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(word[:-1] & (~word[1:] | begins[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)
