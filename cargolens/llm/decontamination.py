"""Benchmark decontamination by templates: finds questions in a corpus even when their numbers and names were changed.

Numbers, names and units become typed placeholders ("Anna buys 12 kg" and
"Omar buys 7 lb" share a template). Windows of eight template words are joined
by hash with those of the benchmark. A benchmark item is found in a document
if enough of its windows are there and the slots agree: where the item repeats
a value, the document must repeat its own. A document may hold several versions
of an item, so each place where it occurs is judged on its own.

Whether the capitalised word that opens a sentence is a name cannot be seen, so
every text is read twice: once names are the capitalised words inside sentences,
once all capitalised words but common ones. Either may find an item. Runs like
"1,250.5" are one number. Windows need four plain words.

Items that are shorter than a window, or hold too few plain words for it, are
searched word for word with their own numbers and names. Items of one or two
words say too little to be found inside a text: they match only as a whole.
Null and empty texts match nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table, text_slices, texts_of, written
from .shingles import mixed, utf8_view, window_hashes, words_of

WINDOW_WORDS, PLAIN_WORDS = 8, 4
# Items with a smaller share of windows that have enough plain words are searched word for word.
MIN_SEARCHABLE = 0.25
# Fewest words of an item that are looked for inside longer texts.
SHORTEST = 3
# Share of an item's windows that must be found, and share of its slots that must agree.
MIN_COVERAGE, MIN_AGREEMENT = 0.5, 0.75
# Words added to or missing from one occurrence, as a share of the item's windows; copies of an item lie further apart.
SHIFT = 0.25
# Bits of the filter that document windows pass before the join; its size does not grow with the benchmark.
FILTER_BITS = 24
# A text of more than twice this size is read in blocks, which overlap by more than a window of usual words.
BLOCK_BYTES, OVERLAP_BYTES = 1_000_000, 4096

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs hours minutes seconds days weeks months "
         "years percent pct usd eur gbp dollars euros cents km2 m2 m3 kmh mph kw kwh w v mb gb tb").split()
COMMON = ("a an the this that these those he she it we you they his her its our your their there here what which who whose whom "
          "when where why how if in on at by for from of to with without after before during between as and or but so then than "
          "is are was were do does did has have had can could should would not no each every all some any both one two three "
          "find compute calculate given suppose let solve show prove explain").split()


def _hashes_of(words: list[str]) -> np.ndarray:
    text = " ".join(words).encode()
    return np.sort(words_of(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])


_UNITS, _COMMON = _hashes_of(UNITS), _hashes_of(COMMON)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 13, 17))
# Kinds of windows: 0 and 1 are those of the two readings with placeholders, n + 1 those of n words as written.
# Windows of different kinds never match.
_SALTS = mixed(np.arange(WINDOW_WORDS + 2, dtype=np.uint64))
_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_UPPER = np.array([65 <= b < 91 for b in range(256)])
_LOWER = np.array([97 <= b < 123 or b >= 128 for b in range(256)])
_SENTENCE_END = np.array([chr(b) in ".!?:;\n\"|" for b in range(256)])
_SPACE = np.array([b <= 32 and b != 10 for b in range(256)])
_BORDER = re.compile(rb"[\x00-/:-@\[-`{-\x7f]")  # a byte between words


def _previous(values: np.ndarray, fill: bool) -> np.ndarray:
    return np.concatenate([[fill], values[:-1]]) if len(values) else values


class Reading(NamedTuple):
    """Words of a column of texts with placeholders for slots."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    slot: np.ndarray
    lone: np.ndarray  # names that open a sentence and occur once in their text: nothing to agree with
    rows: np.ndarray  # each text's offset into the words


def readings(texts: pa.Array) -> list[Reading]:
    """The texts with names inside sentences only, with all capitalised words but common ones as names, and as written."""
    data, rows = utf8_view(texts)
    lower, _ = utf8_view(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, starts, at = words_of(lower, rows)
    if not len(hashes):
        return [Reading(hashes, starts, np.zeros(0, bool), np.zeros(0, bool), at)] * 3
    opens = np.zeros(len(hashes) + 1, bool)
    opens[at[:-1]] = True
    opens = opens[:-1]
    padded = np.append(data, np.uint8(32))
    number = _DIGIT[data[starts]]
    # The last byte before a word that is no space tells whether a sentence begins.
    solid = np.maximum.accumulate(np.where(_SPACE[data], 0, np.arange(len(data))))
    begins = opens | _SENTENCE_END[data[solid[np.maximum(starts - 1, 0)]]]
    capital = _UPPER[data[starts]] & _LOWER[padded[starts + 1]]
    rare = capital.copy()
    rare[capital] = ~np.isin(hashes[capital], _COMMON)
    unit = _previous(number, False) & ~opens & np.isin(hashes, _UNITS)
    # "1,250.5" is one number: later groups of digits right behind a dot or comma are left out.
    joined = number & _previous(number, False) & ~opens & np.isin(data[np.maximum(starts - 1, 0)], [44, 46]) & _DIGIT[data[np.maximum(starts - 2, 0)]]
    keep = ~joined
    kept = np.concatenate([[0], np.cumsum(keep)])[at]
    names = np.flatnonzero(rare)
    text = np.searchsorted(at, names, "right").astype(np.uint64)
    _, which, uses = np.unique(hashes[names] ^ mixed(text), return_inverse=True, return_counts=True)
    lone = np.zeros(len(hashes), bool)
    lone[names] = begins[names] & (uses[which] == 1)
    out = []
    for name, free in ((capital & ~begins, np.zeros(len(hashes), bool)), (rare, lone)):
        words = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, hashes)))
        out.append(Reading(words[keep], starts[keep], (number | name | unit)[keep], free[keep], kept))
    none = np.zeros(len(hashes), bool)
    return [*out, Reading(hashes, starts, none, none, at)]


# "version" tells apart texts that share an id or have none.
WINDOWS = "id long, version long, kind int, window long, at int, in_all int, slots array<string>"


class Windows(NamedTuple):
    """Windows of one kind of a column of texts."""

    kind: int
    reading: Reading
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray
    first: np.ndarray  # first word of each window, and the word behind its last one
    last: np.ndarray
    searchable: np.ndarray


def _windows_of(by_reading: list[Reading], kind: int) -> Windows:
    reading, words = by_reading[min(kind, 2)], WINDOW_WORDS if kind < 2 else kind - 1
    hashes, at = window_hashes(reading.hashes, reading.rows, words)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(hashes)) - at[text]
    first = reading.rows[text] + place
    last = np.minimum(first + words, reading.rows[text + 1])
    slots = np.concatenate([[0], np.cumsum(reading.slot)])
    plain = (last - first) - (slots[last] - slots[first])
    return Windows(kind, reading, hashes ^ _SALTS[kind], text, place, first, last, plain >= np.minimum(PLAIN_WORDS, last - first))


def _rows(ids: pa.Array, versions: np.ndarray, texts: pa.Array, w: Windows, found: np.ndarray, place: np.ndarray,
          lone: np.ndarray, in_all: np.ndarray) -> pa.RecordBatch:
    """The windows numbered ``found``; values of ``lone`` slots are null."""
    data, _ = utf8_view(texts)
    _, starts, slot, _, _ = w.reading
    values = [[None if lone[k] else _value(data, int(starts[k])) for k in range(w.first[i], w.last[i]) if slot[k]] for i in found]
    text = w.text[found]
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(text, pa.int64())), pa.array(versions[text]),
        pa.array(np.full(len(found), w.kind, np.int32)), pa.array(w.hashes[found].view(np.int64)),
        pa.array(place[found].astype(np.int32)), pa.array(in_all[text].astype(np.int32)), pa.array(values, pa.list_(pa.string()))],
        names=["id", "version", "kind", "window", "at", "in_all", "slots"])


def _versions(texts: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)


def _blocks(texts: pa.Array) -> Iterator[tuple[pa.Array, int, int]]:
    """The texts, or overlapping blocks of a single long one; then where in its bytes a block's own words begin and end."""
    if len(texts) > 1 or not texts[0].is_valid or len(texts[0].as_buffer()) <= 2 * BLOCK_BYTES:
        yield texts, 0, 2**62
        return
    text = texts[0].as_buffer().to_pybytes()
    begin = 0
    while begin < len(text):
        border = _BORDER.search(text, begin + BLOCK_BYTES)
        end = border.start() if border else len(text)
        # Some words before and after belong to the block's first and last windows.
        a = max(0, begin - OVERLAP_BYTES)
        yield pa.array([text[a:end + OVERLAP_BYTES].decode("utf-8", "replace")]), begin - a, end - a
        begin = end


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows by which each item is searched, each once, with their number in the item."""
    for part in (part for batch in batches for part in text_slices(batch)):
        texts = part.column("text")
        versions, by_reading = _versions(texts), readings(texts)
        n = part.num_rows
        words = np.diff(by_reading[2].rows)
        as_written = np.diff(by_reading[0].rows) < WINDOW_WORDS
        for kind in (0, 1, *range(SHORTEST + 1, WINDOW_WORDS + 2)):
            w = _windows_of(by_reading, kind)
            order = np.lexsort((w.place, w.hashes, w.text))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(w.text[order]) != 0) | (w.hashes[order][1:] != w.hashes[order][:-1])
            distinct = order[new]
            found = distinct[w.searchable[distinct]]
            in_all = np.bincount(w.text[found], minlength=n)
            if kind < 2:
                wanted = in_all >= MIN_SEARCHABLE * np.bincount(w.text[distinct], minlength=n)
                if kind == 0:
                    as_written |= ~wanted
            else:
                wanted = as_written & (np.minimum(words, WINDOW_WORDS) == kind - 1)
            yield _rows(part.column("doc_id"), versions, texts, w, found[wanted[w.text[found]]], w.place, w.reading.lone, in_all)


def _document_windows(batches: Iterator[pa.RecordBatch], kinds: list[int], passing: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows of documents that may be among those of the items."""
    for part in (part for batch in batches for part in text_slices(batch)):
        versions, none = _versions(part.column("text")), np.zeros(part.num_rows, np.int32)
        before = [0, 0, 0]  # words of each reading in earlier blocks
        for texts, begin, end in _blocks(part.column("text")):
            by_reading = readings(texts)
            own = [np.searchsorted(r.starts, [begin, end]) for r in by_reading]
            for kind in kinds:
                w = _windows_of(by_reading, kind)
                a, b = own[min(kind, 2)]
                found = np.flatnonzero(w.searchable & passing[(w.hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                                       & (w.first >= a) & (w.first < b))
                yield _rows(part.column("doc_id"), versions, texts, w, found, w.place + (before[min(kind, 2)] - a),
                            np.zeros(len(w.reading.slot), bool), none)
            before = [n + int(b - a) for n, (a, b) in zip(before, own)]


def _value(data: np.ndarray, start: int) -> str:
    size = 64
    while len(word := data[start:start + size].tobytes().split(None, 1)[0]) == size:
        size *= 8
    return word.decode("utf-8", "ignore").strip(".,;:!?()\"'")


def _filter_of(windows: DataFrame) -> np.ndarray:
    """Which values the upper bits of the benchmark's windows take: at most 2**FILTER_BITS bits, joined per 32,768."""
    value = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    parts = windows.groupBy(F.shiftright(value, 15).alias("part")).agg(F.bitmap_construct_agg(value.bitwiseAND(F.lit(32767))).alias("bits"))
    out = np.zeros(1 << FILTER_BITS, bool)
    for r in parts.collect():
        bits = np.unpackbits(np.frombuffer(bytes(r.bits), np.uint8), bitorder="little")
        out[r.part << 15:(r.part << 15) + len(bits)] = bits
    return out


def _judged(matches: list[dict], in_all: int) -> tuple[float, float]:
    """Coverage and agreement of matches that belong together."""
    pairs = {(s["slots"], s["own"]) for m in matches for s in m["slot"] if s["slots"] is not None}
    return len({m["at"] for m in matches}) / in_all, len({p[0] for p in pairs}) / len(pairs) if pairs else 1.0


def best_occurrence(matches: list[dict], in_all: int, min_coverage: float, min_agreement: float) -> tuple[float, float] | None:
    """Coverage and agreement of the best occurrence of an item in a document, None if there is none.

    Windows of one occurrence lie equally far behind their places in the item,
    but for a few added or missing words. Parts of an item that other text
    separates count together if they agree throughout the document.
    """
    matches = sorted(matches, key=lambda m: (m["place"] - m["at"], m["at"]))
    behind = np.array([m["place"] - m["at"] for m in matches])
    first = np.unique(behind, return_index=True)[1]
    last = np.searchsorted(behind, behind[first] + int(SHIFT * in_all), "right")
    best = None
    for a, b in [(0, len(matches)), *zip(first.tolist(), last.tolist())]:
        if b - a >= min_coverage * in_all:
            found = _judged(matches[a:b], in_all)
            if found[0] >= min_coverage and found[1] >= min_agreement and (best is None or found > best):
                best = found
                if best == (1.0, 1.0):
                    break
    return best


def _judge(batches: Iterator[pa.RecordBatch], min_coverage: float, min_agreement: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best_occurrence(m.as_py(), n.as_py(), min_coverage, min_agreement)
                 for m, n in zip(batch.column("matches"), batch.column("in_all"))]
        kept = batch.select(["doc_id", "item_id"]).filter(pa.array([f is not None for f in found], pa.bool_()))
        scores = [pa.array([f[i] for f in found if f], pa.float64()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*kept.columns, *scores], names=["doc_id", "item_id", "coverage", "agreement"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", min_coverage: float = MIN_COVERAGE,
                         min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """Pairs of document and benchmark item found in it: ``doc_id, item_id, coverage, agreement``.

    Both figures are those of the best occurrence. ``agreement`` is 1.0 if every
    slot value of the item has one counterpart throughout the occurrence, lower
    if values were put together at random.
    """
    items = written(texts_of(benchmark, item_col, item_text_col).mapInArrow(_item_windows, WINDOWS), "benchmark-windows")
    kinds = sorted(r.kind for r in items.select("kind").distinct().collect())
    passing = docs.sparkSession.sparkContext.broadcast(_filter_of(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _document_windows(batches, kinds, passing.value)

    found = texts_of(docs, id_col, text_col).mapInArrow(run, WINDOWS).select(
        F.col("id").alias("doc_id"), F.col("version").alias("doc_version"), "window", F.col("at").alias("place"), F.col("slots").alias("own"))
    items = items.withColumnRenamed("id", "item_id").dropDuplicates(["item_id", "version", "window"])
    match = F.struct("place", "at", F.arrays_zip("slots", "own").alias("slot"))
    seen = (found.join(items, "window").groupBy("doc_id", "doc_version", "item_id", "version", "kind", "in_all")
            .agg(F.collect_list(match).alias("matches")).where(F.size("matches") >= min_coverage * F.col("in_all")))
    judge = partial(_judge, min_coverage=min_coverage, min_agreement=min_agreement)
    return (seen.select("doc_id", "item_id", "in_all", "matches")
            .mapInArrow(judge, "doc_id long, item_id long, coverage double, agreement double")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "agreement")).alias("best")).select("doc_id", "item_id", "best.*"))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` in which no benchmark item was found; rows that share an id go together, null ids stay."""
    found = find_benchmark_items(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col(id_col).cast("long") == F.col("_found"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark"))
