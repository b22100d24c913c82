"""Periodic runs: stretches in which a text repeats the same few words again and again.

A run is a stretch of words whose smallest period p fits into it at least ``LEAST_REPEATS`` times, which has at least
``LEAST_WORDS`` words, and which no neighbouring word extends.  Runs are found with a dictionary of basic factors:

1. Every factor (stretch) of 1, 2, 4, 8 ... words gets a number that equal factors share.  A factor of twice the
   length is a pair of numbers; only factors that occur again are carried on, so ordinary prose ends after a few levels.
2. At each length, the distance to a factor's next occurrence, up to twice that length, is a possible period.
   Three occurrences at equal distances, an arithmetic progression, propose it.
3. Proposals side by side with one period are joined and extended word by word, and repeated ones are dropped.

A run of period p is proposed at the least length that is not below p.  There, no occurrence can be nearer than p, and
four periods hold three occurrences of the factor at the run's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fallwatch.llm import words

LEAST_REPEATS = 4
LEAST_WORDS = 6

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same number for equal pairs."""
    order = np.lexsort((second, first))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _proposals(hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each factor length, proposed periods by place: words ``first`` to ``last`` (exclusive) recur a period later."""
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end, place = starts[row + 1], np.arange(len(hashes))
    number, length = _pair_numbers(row, hashes.view(np.int64)), 1
    while len(place):
        # Occurrences of a factor in order; those of different texts differ in number.
        order = np.lexsort((place, number))
        again = np.diff(number[order]) == 0
        distance = np.zeros(len(place), np.int64)
        distance[order[:-1][again]] = np.diff(place[order])[again]
        following = np.zeros(len(place), np.int64)
        following[order[:-1]] = distance[order[1:]]
        at = np.flatnonzero((distance > 0) & (distance <= 2 * length) & (following == distance))
        if len(at):
            first, period = place[at], distance[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(first) != 1) | (np.diff(period) != 0)
            last = first[np.append(new[1:], True)] + length
            yield first[new], last, period[new]
        # Factors of twice the length: both halves must occur again, and the second one be in the same text.
        repeated = np.zeros(len(place), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        place, number, end = place[repeated], number[repeated], end[repeated]
        half = np.searchsorted(place, place + length)
        known = half < len(place)
        known[known] = place[half[known]] == place[known] + length
        known &= place + 2 * length <= end
        number = _pair_numbers(number[known], number[half[known]])
        place, end, length = place[known], end[known], 2 * length


def _equal_words(hashes: np.ndarray, at: int, period: int, step: int, limit: int) -> int:
    """Number of words from ``at`` in the direction ``step``, up to ``limit``, that equal those a period further on."""
    done, size = 0, 16
    while done < limit:
        size = min(2 * size, limit - done)
        part = at + step * (done + np.arange(size))
        differ = np.flatnonzero(hashes[part] != hashes[part + period])
        if len(differ):
            return done + int(differ[0])
        done += size
    return done


def find_runs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of the texts that begin at the words ``starts`` (one more at the end), as rows of start, length and period.

    Words are given by hashes and numbered through all texts; runs come by start, then period.
    """
    found: set[tuple[int, int, int]] = set()
    for firsts, lasts, periods in _proposals(hashes, starts):
        reached: dict[int, int] = {}
        text = np.searchsorted(starts, firsts, "right")
        for first, last, period, low, high in zip(
                firsts.tolist(), lasts.tolist(), periods.tolist(), starts[text - 1].tolist(), starts[text].tolist()):
            if last <= reached.get(period, 0):
                continue
            first -= _equal_words(hashes, first - 1, period, -1, first - low)
            last += _equal_words(hashes, last, period, 1, high - period - last)
            reached[period] = last
            if (size := last + period - first) >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((first, size, period))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words and each run cut after its first period."""
    first, last = words.word_bounds(data, offsets)
    change = np.zeros(len(first) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    stays = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[first[stays]] = 1
    # A word that ends where the next one begins is the last of its text.
    edge[last[stays]] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    text = np.searchsorted(starts, stays, "right")
    kept[last[stays[:-1]][text[:-1] == text[1:]]] = True
    out = np.where(kept & ((data - np.uint8(9)) < 5), np.uint8(32), data)[kept]
    ends = np.concatenate([[0], np.cumsum([np.count_nonzero(kept[a:b]) for a, b in zip(offsets, offsets[1:])])])
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = words.text_buffer(batch["text"])
        for low, high in words.row_blocks(offsets):
            part = offsets[low:high + 1] - offsets[low]
            texts = data[offsets[low]:offsets[high]]
            hashes, starts = words.word_hashes(texts, part, lower=False)
            runs = find_runs(hashes, starts)
            text = np.searchsorted(starts, runs[:, 0], "right") - 1
            columns = [pa.array(x) for x in (runs[:, 0] - starts[text], runs[:, 1], runs[:, 2])]
            bounds = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(low, high - low), pa.array(np.diff(starts)),
                 pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                 _collapsed(texts, part, starts, runs)], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut after its first period.

    Columns: ``doc_id``, ``n_words``, ``runs`` (``start`` word, ``length`` in words, ``period``; by start, then period)
    and ``collapsed``.  Words are separated by ASCII white space, and only equal spellings are the same word.  A null
    text counts as empty and has no runs.  Each row is treated by itself, so repeated ids stay; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_search, SCHEMA)
