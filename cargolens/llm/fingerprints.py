"""Document fingerprints: the k smallest hashes of a text's five-word shingles (a bottom-k sketch).

Two fingerprints give estimates of the share of common shingles (resemblance),
of how much of one text lies in the other (containment) and of the number of
distinct shingles, without the texts. The fingerprint of a text that was split
is the merged fingerprint of its parts, but for shingles across the cuts.

Nulls count as empty texts. Texts without words have an empty fingerprint; two
such texts are alike (1.0), one such text and any other are not (0.0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import id_bounds, range_of, read_corpus_table, text_partitions, texts_of
from .shingles import shingle_hashes

# Hashes kept per text: the error of a likeness is about 0.5 / sqrt(k), 0.03 here.
SKETCH_SIZE = 256
_SPAN = 2.0**32


def sketch(hashes: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The k smallest distinct hashes, cut to their upper 32 bits, ascending."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    if len(short) > 8 * k:
        # The smallest 4k values hold k distinct ones unless many repeat; then all are looked at.
        few = np.unique(np.partition(short, 4 * k)[:4 * k])
        if len(few) > k:
            return few[:k]
    return np.unique(short)[:k]


def to_text(values: np.ndarray) -> str:
    """A sketch as text: eight hexadecimal digits for each hash, ascending."""
    return values.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4").astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """Sketch of the union of both texts' shingles."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among those of either text."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True).sum() / len(both))


def distinct_shingles(a: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles (exact below k)."""
    return float(len(a)) if len(a) < k else (k - 1) * _SPAN / (float(a[k - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second one has."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return min(1.0, common / max(distinct_shingles(a, k), 1.0))


def _sketches(texts: list[str], k: int) -> list[np.ndarray]:
    hashes, rows = shingle_hashes(pa.array(texts, pa.string()))
    return [sketch(hashes[a:b], k) for a, b in zip(rows[:-1], rows[1:])]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and estimated ``n_shingles`` of every document. Needs no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _sketches(batch.column("text").to_pylist(), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([to_text(s) for s in found], pa.string()),
                 pa.array([distinct_shingles(s, k) for s in found], pa.float64())],
                names=["doc_id", "fingerprint", "n_shingles"])

    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint string, n_shingles double")


def merge_fingerprints(parts: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per ``key`` from the fingerprints of its parts.

    Only the k smallest hashes of a key leave a task, so a key with very many
    parts stays cheap. Keys whose parts are all empty get an empty fingerprint.
    """
    width = F.floor(F.length("fingerprint") / 8).cast("int")
    hashes = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.substring(F.col("fingerprint"), i * 8 + 1, F.lit(8)))
    each = parts.select(F.col(key), F.explode_outer(F.when(width > 0, hashes)).alias("hash")).distinct()
    order = Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())
    least = each.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return least.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list("hash")), "").alias("fingerprint"))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter of characters replaced by the first as many of ``following``."""
    q = len(text) // 4
    return text[:len(text) - q] + following[:q]


def _compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Fingerprint rows that come in order of their range; ``guest`` rows only close the range before them."""
    held: tuple | None = None  # the last document that waits for the next one: (range, id, text)
    for batch in batches:
        rows = list(zip(batch.column("range").to_pylist(), batch.column("doc_id").to_pylist(),
                        batch.column("text").to_pylist(), batch.column("guest").to_pylist()))
        chunk: list[tuple] = []
        for where, doc, text, guest in rows:
            text = text or ""
            if held and held[0] == where:
                chunk.append((held[1], held[2], text))
                held = None
            if guest:
                continue  # further guests of the range follow no document
            held = (where, doc, text)
        for i in range(0, len(chunk), 512):
            yield _compared(chunk[i:i + 512], k)


def _compared(pairs: list[tuple], k: int) -> pa.RecordBatch:
    texts = [p[1] for p in pairs]
    edited = [edited_text(p[1], p[2]) for p in pairs]
    own, other = _sketches(texts, k), _sketches(edited, k)
    # Most often the next document is the next pair's own; only at the end of a range or chunk it is not.
    ends = [i for i, p in enumerate(pairs) if i + 1 == len(pairs) or p[2] is not pairs[i + 1][1]]
    following = own[1:] + own[:1]
    for i, s in zip(ends, _sketches([pairs[i][2] for i in ends], k)):
        following[i] = s
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for p in pairs], pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([to_text(s) for s in own], pa.string()),
        pa.array([to_text(s) for s in other], pa.string()),
        pa.array([resemblance(a, b, k) for a, b in zip(own, other)], pa.float64()),
        pa.array([resemblance(a, b, k) for a, b in zip(own, following)], pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every document, its edited text and compare both, and it with the next document.

    The next document is the next in ascending id; ids that repeat follow in
    order of their text, null ids come first, and the first document follows
    the last. Texts are shuffled once, by id range; the first document of each
    range also goes to the range before it, so no range waits for another.
    """
    rows = texts_of(docs, id_col, text_col)
    parts = text_partitions(rows.sparkSession)
    # Null ids sort before all others, as the lowest number.
    lowest = -(2**63)
    rows = rows.select(F.coalesce("doc_id", F.lit(lowest)).alias("_at"), "doc_id", "text")
    bounds = id_bounds(rows, parts, "_at")
    own = range_of("_at", bounds)
    last = len(bounds) - 1
    # A row whose id opens a range is also a guest at the end of the range before (the first range: of the last).
    before = F.when(F.col("_at").isin(bounds), F.when(own == 0, F.lit(last)).otherwise(own - 1))
    visits = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                     F.struct(before.alias("range"), F.lit(True).alias("guest")))
    spread = (rows.withColumn("_visit", F.explode(F.filter(visits, lambda v: v["range"].isNotNull())))
              .select("_visit.range", "_visit.guest", "_at", "doc_id", "text"))
    ordered = spread.repartition(parts, "range").sortWithinPartitions("range", "guest", "_at", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, k)

    return ordered.select("range", "guest", "doc_id", "text").mapInArrow(run, COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_next(read_corpus_table(spark, data_dir))
