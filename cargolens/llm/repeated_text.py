"""Removal of long byte strings that a corpus holds more than once, found with suffix arrays.

Every window of ``WINDOW`` bytes has an anchor: its 32-byte string with the
smallest hash. Equal windows have equal anchors, so all places of a repeated
string meet in one group, without comparing documents with each other:

1. Each text is cut into segments, runs of windows with the same anchor.
   Segments whose anchor occurs once hold no repeated window and are left out.
2. Equal segments are counted; one of each goes on. The segments of whole
   groups are joined to shards of bounded size, each with its own suffix array
   by induced sorting. A window repeats if its suffix has a common prefix of
   ``WINDOW`` bytes with a neighbour, or if its segment occurs more than once.
3. The places found are carried back to all documents and cut out.

An anchor with so many different segments that they would not fit a shard (a
phrase in millions of texts) is settled by counting the hashes of its windows.

Matches never cross documents. Null and short texts have nothing to remove.
Every copy is removed, the first one included. Texts are judged as given, so
one pass may bring together bytes that now form a new repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import key_runs, read_corpus_table, text_partitions, texts_of, written
from .shingles import _BYTE_VALUES, _POWERS, mixed, utf8_view
from .suffix_array import common_prefixes, suffix_array

WINDOW = 200
ANCHOR = 32
# Bytes of segment text in one suffix array, and different segments of one anchor that may share it.
SHARD_BYTES = 1 << 18
SHARD_SEGMENTS = 3000
# Bytes of a text that are cut into segments at once.
CUT_BYTES = 1 << 18

# Hash values of the 256 bytes: words ignore punctuation, repeated strings do not.
_VALUES = mixed(_BYTE_VALUES + np.arange(1, 257, dtype=np.uint64))
_PLACE = np.uint64((1 << 20) - 1)


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _POWERS[0][:len(data)], dtype=np.uint64)])


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal strings have equal hashes wherever they stand."""
    return mixed((sums[end] - sums[start]) * _POWERS[1][start] + (end - start).astype(np.uint64))


def segments(data: np.ndarray, window: int, anchor: int) -> tuple:
    """Start, size, anchor hash and content hash of the segments of up to 2**20 bytes."""
    sums = _prefix_sums(data)
    at = np.arange(len(data) - anchor + 1)
    hashes = _hashes(sums, at, at + anchor)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    least = (hashes & ~_PLACE) | at.astype(np.uint64)
    width, span, n = window - anchor + 1, 1, len(data) - window + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    place = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    ends = np.append(starts[1:], n) + window - 1
    return starts, ends - starts, hashes[place[starts]], _hashes(sums, starts, ends)


SEGMENTS = "doc_id long, text_hash long, at long, size int, anchor long, content long"


def _cut(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    step = max(CUT_BYTES, 2 * window)
    for batch in batches:
        data, rows = utf8_view(batch.column("text"))
        ids, hashes = batch.column("doc_id"), batch.column("text_hash")
        which, parts, held = [], [], 0
        for r in np.flatnonzero(np.diff(rows) >= window).tolist():
            for a in range(int(rows[r]), int(rows[r + 1]) - window + 1, step):
                at, *rest = segments(data[a:min(a + step + window - 1, int(rows[r + 1]))], window, anchor)
                parts.append((at + a - rows[r], *rest))
                which.append(np.full(len(at), r))
                held += len(at)
                if held > 200_000:
                    yield _segment_batch(ids, hashes, which, parts)
                    which, parts, held = [], [], 0
        if held:
            yield _segment_batch(ids, hashes, which, parts)


def _segment_batch(ids: pa.Array, hashes: pa.Array, which: list, parts: list) -> pa.RecordBatch:
    rows = pa.array(np.concatenate(which))
    at, size, anchor, content = (np.concatenate(p) for p in zip(*parts))
    return pa.RecordBatch.from_arrays(
        [ids.take(rows), hashes.take(rows), pa.array(at), pa.array(size.astype(np.int32)),
         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
        names=["doc_id", "text_hash", "at", "size", "anchor", "content"])


def repeated_starts(texts: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text, which windows (by start) occur again in any of them or in a copy of the text."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 2
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 1
    joined = np.append(joined, np.int16(0))
    array = suffix_array(joined)
    before, length = common_prefixes(joined, array)
    long = np.flatnonzero(length >= window)
    again = np.zeros(len(joined), bool)
    again[long] = True
    again[before[long]] = True
    out = []
    for end, size, n in zip(ends, sizes, copies):
        found = again[end - size:end - window + 1]
        out.append(np.ones(len(found), bool) if n > 1 else found)
    return out


RANGES = "anchor long, content long, low int, high int"


def _search(batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    size = 0
    for group in key_runs(batches, "anchor"):
        held.append(group)
        size += int(group.column("bytes").nbytes)
        if size >= shard_bytes:
            yield _ranges(pa.concat_tables(held), window)
            held, size = [], 0
    if held:
        yield _ranges(pa.concat_tables(held), window)


def _ranges(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Byte ranges of each segment that repeated windows cover."""
    starts = repeated_starts(rows.column("bytes").to_pylist(), rows.column("copies").to_numpy(), window)
    which, low, high = [], [], []
    for r, found in enumerate(starts):
        edge = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
        which += [r] * (len(edge) // 2)
        low += edge[::2].tolist()
        high += (edge[1::2] + window - 1).tolist()
    rows = rows.select(["anchor", "content"]).take(pa.array(which, pa.int64())).combine_chunks()
    columns = [rows.column(c).combine_chunks() if rows.num_rows else pa.array([], pa.int64()) for c in ("anchor", "content")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(low, pa.int32()), pa.array(high, pa.int32())],
                                      names=["anchor", "content", "low", "high"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the given segments with its hash."""
    for batch in batches:
        for r in range(0, batch.num_rows, 1000):
            part = batch.slice(r, 1000)
            which, low, found = [], [], []
            for i, text in enumerate(part.column("bytes").to_pylist()):
                sums = _prefix_sums(np.frombuffer(text, np.uint8))
                at = np.arange(len(text) - window + 1)
                found.append(_hashes(sums, at, at + window))
                low.append(at)
                which.append(np.full(len(at), i))
            rows = pa.array(np.concatenate(which))
            yield pa.RecordBatch.from_arrays(
                [part.column(c).take(rows) for c in ("anchor", "content", "copies")]
                + [pa.array(np.concatenate(low).astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))],
                names=["anchor", "content", "copies", "low", "window_hash"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching ranges of a document joined to spans.

    Documents may have very many ranges, so these stay in arrays and never become Python objects.
    """
    for batch in batches:
        for r in range(0, batch.num_rows, 1000):
            part = batch.slice(r, 1000)
            ranges = part.column("ranges")
            row = np.repeat(np.arange(len(ranges)), pc.list_value_length(ranges).to_numpy())
            start, stop = (c.to_numpy() for c in ranges.flatten().flatten())
            order = np.lexsort((start, row))
            row = row[order]
            # Each document is moved behind the one before it, so that one running maximum serves all.
            shift = row * (stop.max() + 1)
            start, reach = start[order] + shift, np.maximum.accumulate(stop[order] + shift)
            first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
            last = np.append(first[1:], len(row)) - 1
            spans = pa.StructArray.from_arrays([pa.array(start[first] - shift[first]), pa.array(reach[last] - shift[last])],
                                               names=["start", "stop"])
            offsets = np.searchsorted(row[first], np.arange(len(ranges) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                                             names=["doc_id", "text_hash", "spans"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   shard_bytes: int = SHARD_BYTES, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """``doc_id``, ``text_hash`` (xxhash64 of the text) and ``spans`` of every text with repeated windows.

    Spans are disjoint byte ranges ``start`` to ``stop`` (exclusive), ascending.
    """
    parts = text_partitions(docs.sparkSession)
    rows = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    cut = written(rows.where(F.octet_length("text") >= window)
                  .mapInArrow(partial(_cut, window=window, anchor=min(ANCHOR, window)), SEGMENTS), "segments")
    often = cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = written(cut.join(often, "anchor"), "places")

    # One place stands for all equal segments; its text is fetched from its document.
    one = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at"))
    distinct = places.groupBy("anchor", "content", "size").agg(F.count("*").alias("copies"), one.alias("one"))
    wanted = (distinct.select(F.col("one.doc_id").alias("in_doc"), F.col("one.text_hash").alias("in_text"),
                              F.struct("anchor", "content", "copies", "one.at", "size").alias("segment"))
              .groupBy("in_doc", "in_text").agg(F.collect_list("segment").alias("found")))
    fetched = (rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")))
               .select(F.col("text").cast("binary").alias("text"), F.explode("found").alias("s"))
               .select("s.anchor", "s.content", "s.copies", F.substring("text", F.col("s.at").cast("int") + 1, F.col("s.size")).alias("bytes")))
    fetched = written(fetched, "segment-texts")
    many = fetched.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > shard_segments).select("anchor")
    searched = (fetched.join(many, "anchor", "left_anti").repartition(parts, "anchor").sortWithinPartitions("anchor")
                .mapInArrow(partial(_search, window=window, shard_bytes=shard_bytes), RANGES))
    listed = fetched.join(many, "anchor", "left_semi").mapInArrow(
        partial(_windows, window=window), "anchor long, content long, copies long, low int, window_hash long")
    twice = listed.groupBy("anchor", "window_hash").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    counted = listed.join(twice, ["anchor", "window_hash"]).select(
        "anchor", "content", "low", (F.col("low") + window).alias("high"))
    ranges = written(searched.unionByName(counted), "ranges")

    return (places.join(ranges, ["anchor", "content"])
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct((F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("stop"))).alias("ranges"))
            .mapInArrow(_merged, "doc_id long, text_hash long, spans array<struct<start:long,stop:long>>"))


def without_spans(text: Column, spans: Column) -> Column:
    """Bytes of ``text`` outside its spans."""
    data = text.cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
    piece = lambda a, stop: F.concat(a["kept"], F.substring(data, a["at"].cast("int") + 1, (stop - a["at"]).cast("int")))
    return F.aggregate(
        spans, start, lambda a, s: F.struct(s["stop"].alias("at"), piece(a, s["start"]).alias("kept")),
        lambda a: piece(a, F.octet_length(text).cast("long")))


def with_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, **sizes: int) -> DataFrame:
    """Every row as ``doc`` (a struct of all its columns), with the ``spans`` to remove from its text, if any."""
    spans = repeated_spans(docs, id_col, text_col, window, **sizes).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = F.col(f"doc.`{id_col}`").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(f"doc.`{text_col}`").cast("string")) == F.col("_hash"))
    return rows.join(spans, same, "left").select("doc", "spans")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with repeated passages cut from their text; rows of which nothing but blanks is left go.

    A character that a cut would split is removed with it.
    """
    found = with_spans(docs, id_col, text_col)
    text = F.col(f"doc.`{text_col}`").cast("string")
    left = F.replace(F.make_valid_utf8(without_spans(text, F.col("spans")).cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = found.withColumn("doc", F.when(F.col("spans").isNull(), F.col("doc")).otherwise(F.col("doc").withField(f"`{text_col}`", left)))
    return cut.where(F.col("spans").isNull() | (F.trim(text) != "")).select("doc.*")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated 200-byte strings leaves of every document."""
    found = with_spans(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce("doc.text", F.lit(""))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    spans = F.coalesce("spans", none)
    kept = F.when(F.col("spans").isNull(), text.cast("binary")).otherwise(without_spans(text, F.col("spans")))
    return found.select(
        "doc.doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"))
