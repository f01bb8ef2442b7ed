import hashlib
import random

import pytest

from cargolens.llm.suffix_automaton import runs
from cargolens.llm.word_runs import find_word_runs, summarize_runs

from .data import documents, odd_texts, words


def all_runs(w, repeats=4, least=6):
    """Every run by comparing words at every distance."""
    found = []
    for period in range(1, len(w) // 2 + 1):
        i = 0
        while i + period < len(w):
            j = i
            while j + period < len(w) and w[j] == w[j + period]:
                j += 1
            n = j - i + period
            smaller = any(all(w[k] == w[k + p] for k in range(i, i + n - p)) for p in range(1, period))
            if j > i and n >= max(least, repeats * period) and not smaller:
                found.append((i, n, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_comparison_at_every_distance():
    rng = random.Random(3)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 2, 3, 5])
        w = [rng.randrange(kinds) for _ in range(rng.randrange(40))]
        w = (w[:7] * 9)[:rng.randrange(50)] if rng.random() < 0.3 else w
        repeats, least = rng.choice([2, 3, 4]), rng.choice([2, 6])
        assert runs(w, repeats, least) == all_runs(w, repeats, least)


def test_one_repeated_word_takes_linear_work():
    assert runs(["="] * 200_000, 4, 6) == [(0, 200_000, 1)]


def looping_text(rng):
    """Prose with passages that repeat, as broken text generators write it (made up)."""
    out = []
    for _ in range(rng.randint(1, 5)):
        out += words(rng, rng.randint(0, 30)).split()
        out += words(rng, rng.randint(1, 9)).split() * rng.randint(1, 8)
    return rng.choice([" ", "\n", " \t"]).join(out[:len(out) - rng.randint(0, 3)])


def test_documents_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [looping_text(rng) for _ in range(150)] + odd_texts() + ["a b " * 5, "x\x1cy\xa0z " * 7, "no " * 6]
    ids = [*range(len(texts) - 1), None]
    found = find_word_runs(documents(spark, texts, ids).repartition(4))
    rows = {r.doc_id: r for r in found.collect()}
    brief = {r.doc_id: r for r in summarize_runs(found).collect()}
    assert set(rows) == set(brief) == set(ids)
    for i, text in zip(ids, texts):
        w = [x.decode() for x in (text or "").encode().split()]
        spans = all_runs(w) if len(w) < 2000 else []
        dropped = {k for s, n, p in spans for k in range(s + p, s + n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in dropped)
        assert rows[i].n_words == len(w)
        assert [tuple(r) for r in rows[i].runs] == spans
        assert rows[i].kept == kept
        best = min(spans, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (brief[i].n_runs, brief[i].start, brief[i].length, brief[i].period) == (len(spans), *(best or (None,) * 3))
        assert brief[i].exponent_milli == (best and 1000 * best[1] // best[2])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in spans)
        assert brief[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert brief[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_no_documents(spark):
    assert find_word_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        find_word_runs(documents(spark, ["a"]), repeats=2)
