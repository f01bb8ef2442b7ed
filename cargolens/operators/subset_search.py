"""Package-subset searches for one invoice code (numpy helpers).

Spark groups the candidate cases of each invoice code into one row; these
helpers run on executors inside ``mapInPandas`` and see one code at a time.
Units are indexed by position (cases by ``row_id``, then unit number).
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import itertools

import numpy as np

EPS = 1e-6


def within(sum_gw: float, sum_cbm: float, gw_t: float, cbm_t: float, gw_tol: float, cbm_tol: float,
           allowance: float) -> bool:
    return abs(sum_gw - gw_t) <= gw_tol + allowance and abs(sum_cbm - cbm_t) <= cbm_tol + allowance


def exact_first(gw: np.ndarray, cbm: np.ndarray, k: int, gw_t: float, cbm_t: float,
                gw_tol: float, cbm_tol: float, allowance: float, chunk: int = 8192):
    """First k-subset, in lexicographic order of ascending positions, within tolerance.

    Returns (positions, sum_gw, sum_cbm) or None. Not the best subset: the first.
    """
    n = len(gw)
    if k < 1 or k > n:
        return None
    combos = itertools.combinations(range(n), k)
    while True:
        block = np.fromiter(itertools.chain.from_iterable(itertools.islice(combos, chunk)), dtype=np.int64)
        if block.size == 0:
            return None
        block = block.reshape(-1, k)
        sg = gw[block].sum(axis=1)
        sc = cbm[block].sum(axis=1)
        ok = (np.abs(sg - gw_t) <= gw_tol + allowance) & (np.abs(sc - cbm_t) <= cbm_tol + allowance)
        if ok.any():
            i = int(np.argmax(ok))
            return block[i].tolist(), float(sg[i]), float(sc[i])


def greedy_swap(gw: np.ndarray, cbm: np.ndarray, k: int, gw_t: float, cbm_t: float,
                gw_tol: float, cbm_tol: float, allowance: float, max_passes: int = 300, counts: np.ndarray | None = None):
    """Seeded swap search; returns (positions in slot order, sum_gw, sum_cbm) or None when n < k.

    Entry i of ``gw`` and ``cbm`` stands for ``counts[i]`` equal units (one by
    default), which follow each other in position. Memory and time per step
    grow with the entries and with k, not with the number of units.

    Seed: the k lowest scores (ties by position), where a unit's score mixes
    how far its weight/volume ratio is from the target ratio (0.6) with how
    far its normalised weight and volume are from the mean unit (0.4). Each
    pass visits the slots in order and swaps in the unpicked unit giving the
    strictly smallest combined error, lowest position first on ties. The
    search stops as soon as both sums are within tolerance, after a pass
    without change, or after ``max_passes`` passes.
    """
    counts = np.ones(len(gw), dtype=np.int64) if counts is None else counts
    if counts.sum() < k or k <= 0:
        return None
    starts = np.cumsum(counts) - counts
    ratio = np.abs(gw / np.maximum(cbm, EPS) - gw_t / max(cbm_t, EPS))
    gn = gw / max(gw_t, EPS)
    cn = cbm / max(cbm_t, EPS)
    spread = np.abs(gn - np.repeat(gn, counts).mean()) + np.abs(cn - np.repeat(cn, counts).mean())
    order = np.argsort(0.6 * ratio + 0.4 * spread, kind="stable")
    taken = np.diff(np.minimum(np.cumsum(counts[order]), k), prepend=0)
    entry = np.repeat(order, taken)  # of each slot
    picks = np.concatenate([np.arange(starts[i], starts[i] + t) for i, t in zip(order[taken > 0], taken[taken > 0])])
    # Free units of an entry: those given back, and all from the next one on. The first free one is looked up often.
    following, back = starts.copy(), {}
    following[order] += taken
    # Of entries that weigh and measure the same, only the first free unit can win.
    kind = np.unique(np.column_stack([gw, cbm]), axis=0, return_inverse=True)[1].reshape(-1)
    none = int(starts[-1] + counts[-1])
    ends = starts + counts
    free = np.where(following < ends, following, none)
    # More than running sums can be off by; sums this close are added up in full.
    slack = 1e-13 * ((np.abs(gw) * counts).sum() + (np.abs(cbm) * counts).sum() + abs(gw_t) + abs(cbm_t))

    def done():
        return within(g, c, gw_t, cbm_t, gw_tol, cbm_tol, allowance)

    def first_free(i):
        rest = following[i] if following[i] < ends[i] else none
        return min(back[i][0], rest) if back.get(i) else rest

    g, c = float(gw[entry].sum()), float(cbm[entry].sum())
    if done():
        return picks.tolist(), g, c
    best_err = abs(g - gw_t) + abs(c - cbm_t)
    for _ in range(max_passes):
        improved = False
        for slot in range(k):
            old = entry[slot]
            err = np.abs(gw + (g - gw[old] - gw_t)) + np.abs(cbm + (c - cbm[old] - cbm_t))
            err[free == none] = np.inf
            low = err.min()
            if low >= best_err + slack:
                continue
            near = np.nonzero(err <= low + 2 * slack)[0]
            if near.size > 1:
                near = near[np.argsort(free[near])]
                near = near[np.sort(np.unique(kind[near], return_index=True)[1])]
            trial = np.tile(entry, (near.size, 1))
            trial[:, slot] = near
            err = np.abs(gw[trial].sum(axis=1) - gw_t) + np.abs(cbm[trial].sum(axis=1) - cbm_t)
            j = int(np.argmin(err))
            if err[j] < best_err:
                new = near[j]
                given, picks[slot], entry[slot] = int(picks[slot]), free[new], new
                if back.get(new) and back[new][0] == free[new]:
                    heapq.heappop(back[new])
                else:
                    following[new] += 1
                heapq.heappush(back.setdefault(old, []), given)
                free[new], free[old] = first_free(new), first_free(old)
                best_err = float(err[j])
                improved = True
                g, c = float(gw[entry].sum()), float(cbm[entry].sum())
                if done():
                    return picks.tolist(), g, c
        if not improved:
            break
    return picks.tolist(), g, c


def _by_size(gw: np.ndarray, cbm: np.ndarray) -> list[tuple]:
    """Subsets of a few units by size: (masks, weights, volumes), each size sorted by weight."""
    sg, sc, cnt = np.zeros(1), np.zeros(1), np.zeros(1, dtype=np.int64)
    for g, c in zip(gw, cbm):
        sg, sc, cnt = np.append(sg, sg + g), np.append(sc, sc + c), np.append(cnt, cnt + 1)
    order = np.lexsort((sg, cnt))
    return [(m, sg[m], sc[m]) for m in np.split(order, np.cumsum(np.bincount(cnt))[:-1])]


def top_alternatives(gw: np.ndarray, cbm: np.ndarray, k: int, gw_t: float, cbm_t: float,
                     max_units: int = 22, spread: int = 2, keep: int = 3):
    """The ``keep`` subsets of the first ``max_units`` units closest to the targets.

    Sizes run from max(1, k - spread) to k + spread; error is the summed
    absolute weight and volume error; ties go to the smaller subset, then the
    lexicographically first position list. Each sum adds positions in ascending order.
    Returns a list of (positions, sum_gw, sum_cbm, error).

    Subsets are pairs of a subset of the first half and one of the second. For
    each of the latter, first-half subsets of a size are sorted by weight: those
    next to the missing weight give a bound on the error, and only those within
    that bound of the missing weight are looked at. No subset that counts is lost.
    """
    n = min(len(gw), max_units)
    if n == 0:
        return []
    lo, hi = max(1, k - spread), k + spread
    h = n // 2
    left, right = _by_size(gw[:h], cbm[:h]), _by_size(gw[h:n], cbm[h:n])
    pairs = [(a, b) for i, a in enumerate(left) for j, b in enumerate(right) if lo <= i + j <= hi]
    if not pairs:
        return []
    near = []
    for (_, ag, ac), (_, bg, bc) in pairs:
        at = np.searchsorted(ag, gw_t - bg)
        for place in (at - 1, at):
            ok = (place >= 0) & (place < len(ag))
            near.append(np.abs(ag[place[ok]] + bg[ok] - gw_t) + np.abs(ac[place[ok]] + bc[ok] - cbm_t))
    near = np.concatenate(near)
    # Sums of halves may differ from sums in order by rounding.
    slack = 1e-12 * (np.abs(gw[:n]).sum() + np.abs(cbm[:n]).sum() + abs(gw_t) + abs(cbm_t))
    bound = np.partition(near, keep - 1)[keep - 1] + slack if near.size >= keep else np.inf
    found = []
    for (am, ag, ac), (bm, bg, bc) in pairs:
        first = np.searchsorted(ag, gw_t - bg - bound)
        size = np.searchsorted(ag, gw_t - bg + bound, side="right") - first
        b = np.repeat(np.arange(len(bg)), size)
        a = np.arange(b.size) + np.repeat(first - np.cumsum(size) + size, size)
        ok = np.abs(ag[a] + bg[b] - gw_t) + np.abs(ac[a] + bc[b] - cbm_t) <= bound + slack
        found.append(am[a[ok]] | (bm[b[ok]] << h))
    masks = np.concatenate(found)
    sg, sc, cnt = np.zeros(masks.size), np.zeros(masks.size), np.zeros(masks.size, dtype=np.int16)
    for i in range(n):
        has = (masks >> i) & 1 == 1
        sg[has] += gw[i]
        sc[has] += cbm[i]
        cnt += has
    err = np.abs(sg - gw_t) + np.abs(sc - cbm_t)
    take = min(keep, masks.size)
    cand = np.nonzero(err <= np.partition(err, take - 1)[take - 1])[0]
    # Lexicographic order of ascending positions (same size) is descending bit-reversed mask.
    rev = np.zeros(cand.size, dtype=np.int64)
    for i in range(n):
        rev |= ((masks[cand] >> i) & 1) << (n - 1 - i)
    order = np.lexsort((-rev, cnt[cand], err[cand]))[:keep]
    out = []
    for m in cand[order]:
        pos = [i for i in range(n) if (int(masks[m]) >> i) & 1]
        out.append((pos, float(sg[m]), float(sc[m]), float(err[m])))
    return out


class Units(NamedTuple):
    """Packages of candidate cases: entry i stands for ``count[i]`` equal shares of case ``case[i]``."""

    gw: np.ndarray
    cbm: np.ndarray
    count: np.ndarray
    case: np.ndarray

    def locate(self, positions: list) -> tuple[list, list]:
        """Case index and unit number within the case (from 1) of units by position."""
        ends = np.cumsum(self.count)
        at = np.searchsorted(ends, positions, side="right")
        return self.case[at].tolist(), (np.asarray(positions, dtype=np.int64) - ends[at] + self.count[at] + 1).tolist()


def case_units(cases) -> Units:
    """Units of candidate cases (already ordered by row_id): equal shares per package.

    ``cases`` is a sequence of mappings with pkg, gw, cbm, sku, row_id. Null
    measures count as 0; cases without packages have no units.
    """
    rows = []
    for idx, c in enumerate(cases):
        p = _num(c["pkg"])
        if p is not None and p >= 1:
            rows.append(((_num(c["gw"]) or 0.0) / int(p), (_num(c["cbm"]) or 0.0) / int(p), int(p), idx))
    gw, cbm, count, case = zip(*rows) if rows else ((), (), (), ())
    return Units(np.asarray(gw, dtype=float), np.asarray(cbm, dtype=float), np.asarray(count, dtype=np.int64), np.asarray(case, dtype=np.int64))


def expand_units(cases) -> tuple:
    """The units one by one, for small pools: (gw, cbm, case index, unit number)."""
    u = case_units(cases)
    owner, unit = u.locate(range(int(u.count.sum())))
    return np.repeat(u.gw, u.count), np.repeat(u.cbm, u.count), owner, unit


def _num(x):
    """A measure from an Arrow-converted struct: None and NaN are missing."""
    if x is None:
        return None
    x = float(x)
    return None if x != x else x
