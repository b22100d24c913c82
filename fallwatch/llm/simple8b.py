"""Simple-8b coding of integers: as many equally wide ones as fit into each 64-bit word.

The top four bits of a word, its selector, say how many integers share the other 60 bits.  Integers of more than
60 bits are escaped: a word with selector 0 holds the high half and the next word the low half.  Every ``BLOCK``
integers start a new word, so blocks are packed and unpacked side by side, and any of them can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
# Selector 0 is the escape; the others pack (count, bits).
LAYOUT = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
_COUNTS = np.array([0, *[c for c, _ in LAYOUT]])
_LIMITS = np.array([1 << bits for _, bits in reversed(LAYOUT)], np.uint64)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all ``values`` (uint64), and each block's first word (one more at the end)."""
    blocks = -(-len(values) // BLOCK)
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    grid[:, :BLOCK].flat[:len(values)] = values
    best = np.zeros((blocks, BLOCK), np.int8)
    place = np.arange(BLOCK + 60, dtype=np.int16)
    # The last selector that leaves enough bits; 0 if even 60 are too few.
    widest = (len(LAYOUT) - np.searchsorted(_LIMITS, grid, "right")).astype(np.int8)
    for selector, (count, _) in enumerate(LAYOUT, 1):
        # Place of the next integer that is too wide.
        wide = np.where(widest < selector, place, np.int16(2 * BLOCK))
        wide = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        best[(wide - place)[:, :BLOCK] >= count] = selector
    sizes = np.full(blocks, BLOCK)
    sizes[-1:] = len(values) - BLOCK * (blocks - 1)
    block, at, found = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(block):
        selector = best[block, at]
        found.append((block, at, selector))
        at = at + np.maximum(_COUNTS[selector], 1)
        more = at < sizes[block]
        block, at = block[more], at[more]
    if not found:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    block, at, selector = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((at, block))
    block, at, selector = block[order], at[order], selector[order]
    # An escaped integer takes two words.
    ends = np.cumsum(1 + (selector == 0))
    words = np.zeros(int(ends[-1]), np.uint64)
    for k, (count, bits) in enumerate(LAYOUT, 1):
        chosen = np.flatnonzero(selector == k)
        shifted = grid[block[chosen, None], at[chosen, None] + np.arange(count)] << (np.arange(count) * bits).astype(np.uint64)
        words[ends[chosen] - 1] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(k << 60)
    escaped = np.flatnonzero(selector == 0)
    value = grid[block[escaped], at[escaped]]
    words[ends[escaped] - 2] = value >> np.uint64(32)
    words[ends[escaped] - 1] = value & np.uint64(0xFFFFFFFF) | np.uint64(1 << 60)
    return words, np.concatenate([[0], ends[np.searchsorted(block, np.arange(blocks), "right") - 1]])


def unpack(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` integers of the blocks whose words begin at ``starts`` (one more at the end)."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(_COUNTS[selector])])
    block = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place = before[:-1] - before[starts[block]] + BLOCK * block
    # The last word of a block may have room for more than is left.
    end = np.minimum(BLOCK * (block + 1), size)
    out = np.zeros(size, np.uint64)
    for k, (count, bits) in enumerate(LAYOUT, 1):
        chosen = np.flatnonzero(selector == k)
        to = place[chosen, None] + np.arange(count)
        found = words[chosen, None] >> (np.arange(count) * bits).astype(np.uint64) & np.uint64((1 << bits) - 1)
        used = to < end[chosen, None]
        out[to[used]] = found[used]
    escaped = np.flatnonzero(selector == 0)
    out[place[escaped]] |= words[escaped] << np.uint64(32)
    return out
