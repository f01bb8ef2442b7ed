"""Passages that repeat the same words over and over: where they are, and the text with one period of each kept.

A run is a stretch of consecutive words in which words a fixed period apart are
equal, and that no neighbouring word extends. Such stretches come from broken
generation, menus and copied tables. Runs are read off a suffix automaton with
link-cut access to last occurrences (see ``suffix_automaton``).

Every five neighbouring words inside a run of at least four periods and six
words occur again one period away. Words that no such group of five covers lie
in no run; the automaton is built over each stretch between them. This leaves out
nothing that it would find. A stretch needs about 600 bytes of memory a word.

Nulls count as empty texts. Rows are handled one by one, so repeated or null ids
keep their rows. White space is that of ASCII; the kept words are joined by one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_list, text_slices, texts_of
from .shingles import mixed
from .suffix_automaton import runs

# A run repeats its first period at least three more times, over six words or more.
REPEATS, LEAST_WORDS = 4, 6
_GROUP = 5

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"


def _stretches(words: list[bytes], offsets: np.ndarray) -> list[tuple[int, int]]:
    """First word and end of all stretches that may hold runs; ``offsets`` are those of the texts."""
    count = len(words) - _GROUP + 1
    if count < 2:
        return []
    # Equal words have equal hashes within one process. A clash of hashes only adds a stretch.
    hashes = mixed(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    groups = np.zeros(count, np.uint64)
    for k in range(_GROUP):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(text[:count] == text[_GROUP - 1:])
    part = text[at]
    # First look for groups that repeat within a text, then within a stretch of such groups.
    for _ in range(3):
        keys = mixed(groups[at] + mixed(part.astype(np.uint64)))
        order = np.sort(keys)
        repeated = np.unique(order[1:][order[1:] == order[:-1]])
        if not len(repeated):
            return []
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        stays = repeated[place] == keys
        at, part = at[stays], part[stays]
        part = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(part) > 0)]))
    cuts = np.flatnonzero(np.diff(part)) + 1
    begins, ends = at[np.concatenate([[0], cuts])], at[np.concatenate([cuts - 1, [len(at) - 1]])] + _GROUP
    return [(a, b) for a, b in zip(begins.tolist(), ends.tolist()) if b - a >= LEAST_WORDS]


def _found(texts: list[str], repeats: int, least: int) -> tuple[list[int], list[list[dict]], list[str]]:
    """Number of words, runs and kept text of each text."""
    each = [t.encode().split() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in each])]).astype(np.int64)
    every = [w for words in each for w in words]
    own: list[list[tuple]] = [[] for _ in texts]
    stretches = _stretches(every, offsets)
    rows = np.searchsorted(offsets, [a for a, _ in stretches], side="right") - 1
    for row, (a, b) in zip(rows.tolist(), stretches):
        first = a - int(offsets[row])
        own[row] += [(first + start, length, period) for start, length, period in runs(every[a:b], repeats, least)]
    kept = []
    for words, spans in zip(each, own):
        if spans:
            stays = np.ones(len(words), bool)
            for start, length, period in spans:
                stays[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(stays).tolist()]
        kept.append(b" ".join(words).decode())
    return ([len(w) for w in each],
            [[{"start": s, "length": n, "period": p} for s, n, p in spans] for spans in own], kept)


def find_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (by start, then period) and the ``kept`` text of every document.

    Runs of at least ``repeats`` periods (4 or more) and ``least`` words (6 or
    more) count. A word is dropped from the text if it lies in any run after
    that run's first period. Needs no shuffle.
    """
    if repeats < REPEATS or least < LEAST_WORDS:
        raise ValueError("runs need at least four periods and six words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part in text_slices(batch):
                counts, spans, kept = _found(text_list(part.column("text")), repeats, least)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "runs", "kept"])

    return texts_of(docs, id_col, text_col).mapInArrow(run, FOUND)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs per document, its most repeated one, and digests of all runs and of the kept text.

    The most repeated run has the greatest length in periods; ties go to the
    smallest start, then the smallest period. ``exponent_milli`` is that number
    times 1000, rounded down. Without runs its columns are null.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    return (found.withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.col("_best.start").alias("start"), F.col("_best.length").alias("length"),
                    F.col("_best.period").alias("period"),
                    F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(line, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("kept", 256).alias("collapsed_sha256")))
