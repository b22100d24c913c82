"""Exhaustive search for the cheapest repair of a short dialogue."""

from __future__ import annotations

from heapq import heappop, heappush


def cheapest_edits(rows):
    """Best first search over (cost, edits); rows are (initial, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, out
        due = "a" if last == "u" else "u"
        heappush(heap, (cost + 3, edits + "I", at, due, (*out, (due, None))))
        if at < len(rows):
            role, fault = rows[at]
            heappush(heap, (cost + 4, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role == due or (role == "s" and not last):
                    heappush(heap, (cost + extra, edits + "K", at + 1, role, (*out, (role, at))))
                heappush(heap, (cost + 3 + extra, edits + "R", at + 1, due, (*out, (due, at))))
