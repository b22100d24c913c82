"""One-permutation MinHash: bin minima, optimal densification, low-bit packing.

Every shingle hash is computed once.  Its top bits choose a bin and each bin
keeps its least hash.  An empty bin borrows the minimum of a filled bin found
by a random probe order that depends on the bin alone, so two texts borrow
from the same place whenever they can and bins still agree with probability
equal to the Jaccard similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from fallwatch.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache
def _probe_order(bins: int) -> np.ndarray:
    """For every bin, all bins in the random order in which it looks for a filled one."""
    return np.argsort(mix(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0)


def bin_minima(shingles: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """Least shingle hash of every (row, bin), densified; rows without shingles stay all-ones.

    ``bins`` is a power of two.
    """
    rows = len(starts) - 1
    out = np.full(rows * bins, _EMPTY)
    row = np.repeat(np.arange(rows), np.diff(starts))
    shift = np.uint64(64 - (bins.bit_length() - 1))
    np.minimum.at(out, row * bins + (shingles >> shift).astype(np.int64), shingles)
    out = out.reshape(rows, bins)
    filled = out != _EMPTY
    row, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for sources in _probe_order(bins):
        if not len(row):
            break
        source = sources[empty]
        hit = filled[row, source]
        out[row[hit], empty[hit]] = out[row[hit], source[hit]]
        row, empty = row[~hit], empty[~hit]
    return out


def pack_low_bits(minima: np.ndarray, bits: int) -> np.ndarray:
    """Keep ``bits`` (1, 2, 4 or 8) low-order bits of every minimum, as one uint8 row per text.

    Each bin scrambles its minimum in its own way first.  Short texts hold the same minimum in
    many bins, and would else agree by chance in all of these bins at once.
    """
    low = mix(minima ^ mix(np.arange(minima.shape[1], dtype=np.uint64))).astype(np.uint8) & np.uint8((1 << bits) - 1)
    each = 8 // bits
    out = low[:, ::each].copy()
    for k in range(1, each):
        out = (out << np.uint8(bits)) | low[:, k::each]
    return out


def similarity(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, row by row.

    Unequal minima still agree in all kept bits with chance 2**-bits, which is subtracted.
    """
    differ = np.unpackbits(a ^ b, axis=1).reshape(len(a), a.shape[1] * 8 // bits, bits).any(axis=2)
    chance = 0.5 ** bits
    return np.clip((1 - differ.mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)
