"""Suffix arrays of byte texts by induced sorting, and their common prefixes, as whole-array steps.

Suffixes are smaller (S) or larger (L) than the next one. The leftmost-smaller
positions (an S after an L) cut the text into short substrings. Those are
named in sorted order, then runs of one, two, four ... neighbouring names are
sorted recursively until all differ. From the sorted leftmost-smaller suffixes
all others follow in two linear passes over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np


def _classify(text: np.ndarray) -> np.ndarray:
    """True for S suffixes; the last suffix is the smallest and counts as S."""
    step = np.diff(text.astype(np.int32))
    differs = np.flatnonzero(step)
    after = differs[np.minimum(np.searchsorted(differs, np.arange(len(step))), len(differs) - 1)]
    return np.append(step[after] > 0, True)


def _refine(ranks: np.ndarray, live: np.ndarray, keys: np.ndarray, limit: int) -> np.ndarray:
    """Order the members of each group of equal ranks by their keys (below ``limit``); return those still equal.

    A rank is the number of smaller members in all, so a group leaves room for its own members.
    """
    old = ranks[live]
    order = np.argsort(old * limit + keys) if len(ranks) * limit < 2**63 else np.lexsort((keys, old))
    old, keys = old[order], keys[order]
    opens = np.concatenate([[True], old[1:] != old[:-1]])
    parts = opens | np.concatenate([[True], keys[1:] != keys[:-1]])
    index = np.arange(len(order))
    begin = np.maximum.accumulate(np.where(opens, index, 0))
    part = np.maximum.accumulate(np.where(parts, index, 0))
    live = live[order]
    ranks[live] = old + part - begin
    return live[~(parts & np.append(parts[1:], True))]


def _names(text: np.ndarray, smaller: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the substrings from each cut to the next one, both ends included, and which are equal to others.

    Bytes count with their type, so no substring is the beginning of another.
    Four of them are compared at once.
    """
    ends = np.append(cuts[1:], cuts[-1])
    symbols = np.append(text.astype(np.int64) * 2 + smaller + 1, 0)
    ranks = np.zeros(len(cuts), np.int64)
    live, equal, at = np.arange(len(cuts)), [], 0
    while len(live):
        words = np.zeros(len(live), np.int64)
        for k in range(4):
            place = cuts[live] + (at + k)
            words = words * 1024 + np.where(place <= ends[live], symbols[np.minimum(place, len(text))], 0)
        live = _refine(ranks, live, words, 1 << 40)
        at += 4
        over = cuts[live] + at > ends[live]
        equal.append(live[over])
        live = live[~over]
    return ranks, np.concatenate(equal) if equal else live


def _sorted_neighbours(ranks: np.ndarray, live: np.ndarray, span: int = 1) -> np.ndarray:
    """Ranks of all suffixes of a sequence of names, given ranks by their first ``span`` names and the equal ones."""
    if not len(live):
        return ranks
    after = live + span
    following = np.where(after < len(ranks), ranks[np.minimum(after, len(ranks) - 1)] + 1, 0)
    return _sorted_neighbours(ranks, _refine(ranks, live, following, len(ranks) + 1), 2 * span)


def _spread(found: np.ndarray, chars: np.ndarray, heads: np.ndarray, sign: int, array: np.ndarray) -> None:
    """Append positions to the buckets of their first bytes, in the given order."""
    order = np.argsort(chars, kind="stable")
    ordered = chars[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(first, len(ordered)))
    within = np.arange(len(ordered)) - np.repeat(first, sizes)
    array[heads[ordered] + sign * within] = found[order]
    heads[ordered[first]] += sign * sizes


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    ``text`` holds small non-negative numbers; its last one must be 0 and occur nowhere else.
    """
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1].copy()
    smaller = _classify(text)
    cuts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ranks = _sorted_neighbours(*_names(text, smaller, cuts))
    seeds = np.empty(len(cuts), np.int64)
    seeds[ranks] = cuts

    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    larger = np.bincount(text[~smaller], minlength=len(counts))
    array = np.zeros(n, np.int64)

    def induce(found: np.ndarray, heads: np.ndarray, sign: int, kind: bool) -> None:
        found = found[found > 0] - 1
        found = found[smaller[found] == kind]
        if len(found):
            _spread(found, text[found], heads, sign, array)

    by_char = np.searchsorted(text[seeds], np.arange(len(counts) + 1))
    heads = starts.copy()
    for c in np.flatnonzero(counts):
        done = starts[c]
        while done < heads[c]:  # larger suffixes may bring further ones of the same byte
            now, done = done, heads[c]
            induce(array[now:done], heads, 1, False)
        induce(seeds[by_char[c]:by_char[c + 1]], heads, 1, False)
    tails = ends - 1
    array[0] = n - 1
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            now, done = done, tails[c]
            induce(array[done + 1:now + 1][::-1], tails, -1, True)
        induce(array[starts[c]:starts[c] + larger[c]][::-1] if c else array[:1], tails, -1, True)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the suffix before it in sorted order (-1: none) and the length of their common prefix.

    A position whose suffix continues the match of the position before it has
    a prefix one shorter; only the others are compared byte by byte.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    has = before >= 0
    opens = np.ones(n, bool)
    opens[1:] = ~(has[1:] & has[:-1] & (before[1:] > 0) & (text[:-1] == text[before[1:] - 1]))
    at = np.flatnonzero(opens & has)
    length = np.zeros(n, np.int64)
    padded = np.append(text.astype(np.int64), [-1] * 8)
    live = at
    reach = np.zeros(n, np.int64)
    while len(live):
        a, b = live + reach[live], before[live] + reach[live]
        same = np.ones(len(live), bool)
        more = np.zeros(len(live), np.int64)
        for k in range(8):
            same &= (padded[np.minimum(a + k, n + 7)] == padded[np.minimum(b + k, n + 7)]) & (a + k < n) & (b + k < n)
            more += same
        reach[live] += more
        live = live[same]
    last = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    length = np.maximum(reach[last] - (np.arange(n) - last), 0)
    length[~has] = 0
    return before, length
