"""Exact pair merging, the defining procedure of byte-pair encoding, for many words at once."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

LONG_WORD = 64


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenation of the slices ``flat[start:start + size]``."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class PairMerger:
    """Merges neighbouring symbols until no pair can merge: least rank first, the leftmost of equals.

    ``left[k]`` and ``right[k]`` merge to ``merged[k]`` with rank ``ranks[k]``; symbols are below ``size``.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, ranks: np.ndarray, size: int) -> None:
        order = np.argsort(left * size + right)
        self.size, self.keys = size, (left * size + right)[order]
        self.never = int(ranks.max()) + 1
        # One more entry stands for pairs that do not merge.
        self.merged, self.rank_of = np.append(merged[order], -1), np.append(ranks[order], self.never)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Entry of each pair; the last entry if it does not merge."""
        keys = a * self.size + b
        at = np.searchsorted(self.keys, keys)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != keys] = len(self.keys)
        return at

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, ``never`` if it does not merge."""
        return self.rank_of[self.find(a, b)]

    @cached_property
    def _pairs(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.rank_of.tolist(), self.merged.tolist())))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one sequence with a queue, in n log n time."""
        symbols = list(symbols)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < size:
                a, b = symbols[left], symbols[right]
                if found := self._pairs.get(a * self.size + b):
                    heapq.heappush(queue, (found[0], left, found[1], a, b))

        for k in range(size - 1):
            offer(k, k + 1)
        while queue:
            _, left, merged, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right >= size or symbols[right] != b:
                continue
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s >= 0]

    def merge(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word of ``tokens`` (``sizes`` symbols each); returns the same form.

        Each round does the first least-ranked merge of every word that still has one.
        Words over ``LONG_WORD`` symbols would need many rounds and are merged one by one.
        """
        owner = np.repeat(np.arange(len(sizes)), sizes)
        done_tokens, done_owners = [tokens[:0]], [owner[:0]]
        first = np.cumsum(sizes) - sizes
        for k in np.flatnonzero(sizes > LONG_WORD).tolist():
            done_tokens.append(np.array(self.merge_long(tokens[first[k]:first[k] + sizes[k]].tolist()), tokens.dtype))
            done_owners.append(np.full(len(done_tokens[-1]), k))
        short = sizes[owner] <= LONG_WORD
        tokens, owner = tokens[short], owner[short]
        entry = np.full(len(tokens), len(self.keys))
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        entry[inner] = self.find(tokens[inner], tokens[inner + 1])
        while len(tokens):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.append(starts, len(tokens)))
            ranks = self.rank_of[entry]
            least = np.minimum.reduceat(ranks, starts)
            over = np.repeat(least == self.never, lengths)
            done_tokens.append(tokens[over])
            done_owners.append(owner[over])
            at = np.flatnonzero((ranks == np.repeat(least, lengths)) & ~over)
            if not len(at):
                break
            at = at[np.concatenate([[True], owner[at][1:] != owner[at][:-1]])]
            tokens[at] = self.merged[entry[at]]
            keep = ~over
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            tokens, owner, entry = tokens[keep], owner[keep], entry[keep]
            for changed in (at, at[at > 0] - 1):
                following = np.minimum(changed + 1, len(tokens) - 1)
                same = (owner[changed] == owner[following]) & (following > changed)
                entry[changed] = np.where(same, self.find(tokens[changed], tokens[following]), len(self.keys))
        owners = np.concatenate(done_owners)
        return (np.concatenate(done_tokens)[np.argsort(owners, kind="stable")],
                np.bincount(owners, minlength=len(sizes)))
