"""Runs of a sequence from its suffix automaton, by link-cut access to last occurrences.

The suffix links of the automaton form a tree; the path from the root to the
state of a prefix holds all suffixes of that prefix. Every appended word
recolours this path with its position. Before that, the path consists of
segments of one colour each: the colour is the last place where these suffixes
ended, and the deepest state of the segment tells how far both places agree
backwards. If they agree over at least their distance, a square ends here, and
the agreement also gives the start of the run that it belongs to.

The paths are kept as in a link-cut tree: each is a splay tree ordered by
depth, so recolouring costs a logarithmic number of steps on average, even for
sequences of one repeated word, whose tree is a single long path.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Lengths and suffix links of all states; state 1 is the root, 0 means none."""

    def __init__(self, words: Sequence[Hashable]):
        self.length, self.link = [0, 0], [0, 0]
        # Nearly all states have one way on. It is kept in two lists; further ones in a dictionary.
        self._word, self._to, self._more = [None, None], [0, 0], {}
        self.ends = [1]  # state of each prefix
        for word in words:
            self._append(word)
        del self._word, self._to, self._more

    def _target(self, state: int, word: Hashable) -> int:
        if self._to[state] and self._word[state] == word:
            return self._to[state]
        return self._more[state].get(word, 0) if state in self._more else 0

    def _lead(self, state: int, word: Hashable, to: int) -> None:
        if not self._to[state] or self._word[state] == word:
            self._word[state], self._to[state] = word, to
        else:
            self._more.setdefault(state, {})[word] = to

    def _new(self, length: int, link: int, word: Hashable, to: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self._word.append(word)
        self._to.append(to)
        return len(self.length) - 1

    def _append(self, word: Hashable) -> None:
        state = self.ends[-1]
        new = self._new(self.length[state] + 1, 1, None, 0)
        self.ends.append(new)
        while state and not (to := self._target(state, word)):
            self._lead(state, word, new)
            state = self.link[state]
        if not state:
            return
        if self.length[to] != self.length[state] + 1:
            # The shorter suffixes of this state now also end here: they get a state of their own.
            short = self._new(self.length[state] + 1, self.link[to], self._word[to], self._to[to])
            if to in self._more:
                self._more[short] = dict(self._more[to])
            self.link[to], old, to = short, to, short
            while state and self._target(state, word) == old:
                self._lead(state, word, short)
                state = self.link[state]
        self.link[new] = to


class LastOccurrences:
    """Colours of the suffix-link tree: for every state, the last prefix that ended with it."""

    def __init__(self, automaton: SuffixAutomaton):
        self._length = automaton.length
        self._up = list(automaton.link)
        self._left, self._right, self._colour = ([0] * len(self._up) for _ in range(3))

    def recolour(self, state: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from the root to ``state`` a new colour.

        Returns the old colours from the deepest segment to the root, each with
        the length of the longest suffix in its segment.
        """
        up, right, colours, length = self._up, self._right, self._colour, self._length
        found, below = [], 0
        while state:
            self._to_top(state)
            old = colours[state]
            if old:
                found.append((old, length[state]))
            # What hangs below leaves the path and keeps its colour.
            colours[right[state]] = old
            right[state] = below
            below, state = state, up[state]
        colours[below] = colour
        return found

    def _to_top(self, x: int) -> None:
        """Splay ``x`` to the top of its path's tree, where the colour is kept."""
        up, left, right, colours = self._up, self._left, self._right, self._colour
        while True:
            p = up[x]
            if left[p] == x:
                on_left = True
            elif right[p] == x:
                on_left = False
            else:
                return
            g = up[p]
            if left[g] == p or right[g] == p:
                top = up[g]
                if (left[g] == p) == on_left:  # same side twice: turn the upper edge first
                    if on_left:
                        left[g] = b = right[p]
                        right[p] = g
                    else:
                        right[g] = b = left[p]
                        left[p] = g
                    up[b], up[g] = g, p
                    if on_left:
                        left[p] = b = right[x]
                        right[x] = p
                    else:
                        right[p] = b = left[x]
                        left[x] = p
                    up[b], up[p] = p, x
                else:
                    if on_left:
                        left[p], right[g] = right[x], left[x]
                        up[right[x]], up[left[x]] = p, g
                        right[x], left[x] = p, g
                    else:
                        right[p], left[g] = left[x], right[x]
                        up[left[x]], up[right[x]] = p, g
                        left[x], right[x] = p, g
                    up[p] = up[g] = x
                up[x] = top
                if left[top] == g:
                    left[top] = x
                elif right[top] == g:
                    right[top] = x
                else:
                    colours[x] = colours[g]
                    return
            else:
                if on_left:
                    left[p] = b = right[x]
                    right[x] = p
                else:
                    right[p] = b = left[x]
                    left[x] = p
                up[b], up[p], up[x] = p, x, g
                colours[x] = colours[p]
                return


def runs(words: Sequence[Hashable], repeats: int = 2, least: int = 2) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by start and period.

    Only runs of at least ``repeats`` periods (2 or more) and ``least`` words.
    """
    automaton = SuffixAutomaton(words)
    last = LastOccurrences(automaton)
    out = []
    for end, state in enumerate(automaton.ends[1:], 1):
        for before, agree in last.recolour(state, end):
            period = end - before
            length = agree + period
            if (length >= repeats * period and length >= least
                    and (end == len(words) or words[end] != words[end - period])):
                out.append((end - length, length, period))
    return sorted(out, key=lambda r: (r[0], r[2]))
