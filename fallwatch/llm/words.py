"""Words and word shingles of Arrow text columns, hashed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Whole column buffers are hashed at once, so no
Python object is made per word, and long texts are read in blocks that end
between words, so memory follows the block size and not the text length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to length of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) <= length:
        size = max(length, BLOCK_BYTES) + 1
        _powers[:] = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0], _powers[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's start in them (one more at the end).

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, kind, len(column) + 1 + column.offset)[column.offset:].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def row_blocks(offsets: np.ndarray, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_bytes`` and at most ``BLOCK_ROWS`` rows; a longer text is alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_ROWS, rows)
        yield first, last
        first = last


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every word."""
    inside = ~_is_space(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    return np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, in text order, and each row's first word (one more at the end).

    ``lower`` folds A-Z to a-z first.
    """
    found, starts_at = [], []
    at, size = 0, len(data)
    while at < size:
        end = min(at + BLOCK_BYTES, size)
        while end < size and not _is_space(data[end - 1:end])[0]:
            step = data[end:end + BLOCK_BYTES]
            space = np.flatnonzero(_is_space(step))
            end += int(space[0]) + 1 if len(space) else len(step)
        part = data[at:end]
        inside = ~_is_space(part)
        cut = offsets[np.searchsorted(offsets, at, "left"):np.searchsorted(offsets, end, "left")] - at
        follows = np.zeros(len(part), bool)
        follows[1:] = inside[:-1]
        follows[cut] = False
        first = np.flatnonzero(inside & ~follows)
        goes_on = np.zeros(len(part), bool)
        goes_on[:-1] = follows[1:] & inside[1:]
        last = np.flatnonzero(inside & ~goes_on) + 1
        if lower:
            part = part + (((part - np.uint8(65)) < 26) * np.uint8(32)).astype(np.uint8)
        power, inverse = _base_powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[:len(part)], out=total[1:])
        found.append(mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
        starts_at.append(first + at)
        at = end
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets, "left")


def shingle_hashes(words: np.ndarray, starts: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and each row's first run (one more at the end).

    A row with fewer words gives its whole sequence as one run; a row without words gives none.
    """
    count = len(words)
    if not count:
        return words, np.zeros(len(starts), np.int64)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(count)
    out = np.zeros(count, np.uint64)
    for k in range(min(size, count)):
        factor = mix(np.array([k + 1], np.uint64))[0] | np.uint64(1)
        term = words[k:] * factor
        if k:
            term[left[:count - k] <= k] = 0
        out[:count - k] += term
    keep = left >= size
    nonempty = starts[:-1][np.diff(starts) > 0]
    keep[nonempty] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return mix(out[keep]), kept_before[starts]


def text_shingles(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the lower-cased words of every row, and each row's first one."""
    return shingle_hashes(*word_hashes(*text_buffer(column)), size)
