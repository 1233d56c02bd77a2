"""Words of a text as 64-bit hashes, computed with numpy on the UTF-8 bytes.

A text is one ``bytes`` value. Hashes of words and of word sequences are
polynomial sums taken from running totals, so a sequence of any length costs
the same, and they are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C1B  # odd, and 3 modulo 8: its powers repeat as late as possible
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

IS_WORD_BYTE = np.ones(256, bool)
IS_WORD_BYTE[list(WHITE_SPACE)] = False

# Letters, digits and all that is not ASCII, as bytes of lower-cased text.
IS_PLAIN_BYTE = np.zeros(256, bool)
IS_PLAIN_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        factors = np.full((2, size), [[_BASE], [_INVERSE]], np.uint64)
        factors[:, 0] = 1
        _powers = tuple(np.cumprod(factors, axis=1))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds."""
    power, inverse = _powers_up_to(len(values) + 1)
    totals = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=totals[1:])
    sums = (totals[ends] - totals[starts]) * inverse[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return sequence_hashes(values, starts, starts + length)


def word_bounds(data: np.ndarray, is_word_byte: np.ndarray = IS_WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and the byte after the last, of each word; by default, words lie
    between white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word_byte[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower_case: bool = False) -> np.ndarray:
    """A hash of each word of a text, in order; A-Z may count as a-z."""
    data = np.frombuffer(text, np.uint8)
    if lower_case:
        data = LOWER_CASE[data]
    return sequence_hashes(_BYTE_VALUES[data], *word_bounds(data))


def plain_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each lower-cased (A-Z) run of letters, digits and
    non-ASCII characters."""
    data = LOWER_CASE[np.frombuffer(text, np.uint8)]
    starts, ends = word_bounds(data, IS_PLAIN_BYTE)
    return starts, sequence_hashes(_BYTE_VALUES[data], starts, ends)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of each row's text; a missing text is an empty one."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for steps that need much memory for each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
