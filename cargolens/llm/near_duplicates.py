"""Near-duplicate documents: Jaccard join on five-word shingles with Bayesian candidate pruning.

1. Each text gets a MinHash signature. Texts with the same set of shingles
   form one class, so copies are compared once, however many there are.
2. Classes that agree on one band of the signature become candidates. A pair
   at the threshold is missed by all bands with a probability below 1e-5.
3. Candidate groups are compared block by block. Signatures are read in steps;
   after each step a pair is dropped when the posterior probability that its
   similarity reaches the threshold falls below ``TOLERANCE``.
4. The rest is verified exactly on the sets of shingles.

No pair list leaves a task: a block returns the number of links and one local
group per class, so the output grows with the documents, not with the pairs.

Nulls and texts without words have no shingles and are similar to nothing, not
even to each other; each stands alone. Repeated ids are separate documents
with the same id. Nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import key_runs, read_corpus_table, text_partitions, texts_of, written
from .components import connected_components
from .shingles import distinct_per_row, mixed, shingle_hashes

THRESHOLD = 0.8
TOLERANCE = 1e-6
BAND_ROWS, BANDS = 4, 24
STEP = 16
# A block of a candidate group holds about this much text and so many rows.
BLOCK_BYTES, BLOCK_ROWS = 8 << 20, 1500

_FACTORS = np.random.default_rng(7).integers(1, 2**62, BAND_ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values (upper 32 bits) of a non-empty set of shingle hashes."""
    least = np.full(len(_FACTORS), np.uint64(2**64 - 1))
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, i:i + 1024]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band; keys of different bands never meet."""
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.zeros(rows.shape[:2], np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys ^ rows[:, :, k])
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    """128-bit hash of a set of shingles, the same for every text that has it."""
    return np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles)),
                     mixed(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 512):
            part = batch.slice(i, 512)
            sets = distinct_per_row(*shingle_hashes(part.column("text")))
            full = [s for s in sets if len(s)]
            signed = np.array([signature(s) for s in full], np.uint32).reshape(-1, len(_FACTORS))
            keys = iter(_band_keys(signed).tolist())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_hash"),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "text_hash", "node", "bands"])


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Fewest equal MinHash values, after each step, at which a pair stays a candidate.

    With a uniform prior, the similarity after m of n equal values has a Beta
    distribution; its tail above the threshold is a binomial sum.
    """
    out = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance and m <= n:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _links(sets: list, signs: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> tuple:
    """Index pairs (i in left, j in right, i < j) whose exact similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    least = least_matches(threshold, tolerance)
    found_i, found_j = [], []
    for a in range(0, len(left), 128):
        rows = left[a:a + 128]
        small, large = np.minimum(sizes[rows][:, None], sizes[right]), np.maximum(sizes[rows][:, None], sizes[right])
        i, j = np.nonzero((small >= threshold * large) & (rows[:, None] < right))
        i, j = rows[i], right[j]
        for b in range(0, len(i), 100_000):
            p, q = i[b:b + 100_000], j[b:b + 100_000]
            same = np.zeros(len(p), np.int32)
            for step, need in enumerate(least):
                cut = slice(step * STEP, (step + 1) * STEP)
                same += (signs[p, cut] == signs[q, cut]).sum(axis=1, dtype=np.int32)
                stay = same >= need
                p, q, same = p[stay], q[stay], same[stay]
            found_i.append(p)
            found_j.append(q)
    if not found_i:
        return np.zeros(0, int), np.zeros(0, int)
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    common = _common(sets, i, j)
    ok = common >= threshold * (sizes[i] + sizes[j] - common) - 1e-9
    return i[ok], j[ok]


def _common(sets: list, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact number of common shingles of each pair."""
    if len(i) <= 8 * len(sets):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(i, j)], int)
    # Many pairs among few texts: one matrix product over the shingles that several of them have.
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = uses[column] > 1
    owner, column = owner[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for c in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, [c, c + 4096])
        some = np.zeros((len(sets), 4096), np.float32)
        some[owner[a:b], column[a:b] - c] = 1
        total += some @ some.T
    return total[i, j].astype(int)


def _local_groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest index that each index is linked to, directly or through others."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    for rows in key_runs(batches, "pair"):
        # In order of node, one row each: rows that repeat an id and a text stand for the same class.
        nodes, order = np.unique(np.array(rows.column("node").to_pylist(), dtype=object), return_index=True)
        copies = rows.column("copies").to_numpy()[order]
        side = rows.column("side").to_numpy()[order]
        sets = distinct_per_row(*shingle_hashes(rows.column("text").combine_chunks().take(pa.array(order))))
        signs = np.array([signature(s) for s in sets], np.uint32)
        both = np.arange(len(nodes))
        first, second = rows.column("pair")[0].as_py().split("-")[-2:]
        if first == second:  # a block against itself
            i, j = _links(sets, signs, both, both, threshold, tolerance)
        else:
            zero, one = both[side == 0], both[side == 1]
            i, j = _links(sets, signs, zero, one, threshold, tolerance)
            k, m = _links(sets, signs, one, zero, threshold, tolerance)
            i, j = np.concatenate([i, k]), np.concatenate([j, m])
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        linked = links > 0
        yield pa.RecordBatch.from_arrays([
            pa.array(nodes[linked], pa.binary()), pa.array(nodes[_local_groups(len(nodes), i, j)][linked], pa.binary()),
            pa.array(links[linked].astype(np.int64)),
        ], names=["node", "local_group", "links"])


def _classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``near_duplicate_classes`` with the ``text_hash`` (xxhash64) and the ``component`` of each document.

    Documents share a component if links join them; texts without words have none.
    """
    rows = texts_of(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    signed = written(rows.mapInArrow(_sign, "doc_id long, text_hash long, node binary, bands array<long>"), "signatures")
    one = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    classes = written(signed.where("node is not null").groupBy("node").agg(
        one.alias("one"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .select("node", "one.doc_id", "one.text_hash", "copies", "bands"), "classes")

    keyed = classes.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = keyed.join(shared, "band").where("node <> low").select(F.col("node").alias("u"), F.col("low").alias("v"))
    members = connected_components(stars).withColumnRenamed("component", "candidates")

    # One text stands for each candidate class.
    wanted = classes.drop("bands").join(members, "node")
    same_row = (rows["doc_id"].eqNullSafe(wanted["doc_id"])) & (rows["text_hash"] == wanted["text_hash"])
    found = written(rows.join(wanted, same_row).select("node", "copies", "candidates", "text"), "candidates")
    size = found.groupBy("candidates").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("b"))
    size = size.select("candidates", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("b") / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = found.join(size, "candidates").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.concat_ws("-", F.hex("candidates"), F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"), "node", "copies", "text")
    run = partial(_compare, threshold=threshold, tolerance=tolerance)
    linked = written(pairs.repartition(text_partitions(docs.sparkSession), "pair").sortWithinPartitions("pair")
                     .mapInArrow(run, "node binary, local_group binary, links long"), "linked")

    joined = connected_components(linked.select(F.col("node").alias("u"), F.col("local_group").alias("v")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (classes.select("node", "doc_id", "copies").join(counts, "node", "left").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    final = known.join(least, "component").select(
        "node", "component", "class_id", F.col("doc_id").alias("copy_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("doc_id", "text_hash", "node").join(final, "node", "left")
            .select("doc_id", "text_hash", "component", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("copy_of", "doc_id").alias("copy_of")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``copy_of``.

    ``class_id`` is the smallest id among all documents that links join, directly
    or through others; ``n_links`` counts the other documents with a similarity
    of at least ``threshold``, copies included; ``copy_of`` is the smallest id
    with the same set of shingles. Rows with a null id keep a null ``class_id``
    unless a similar document has an id.
    """
    return _classes(docs, id_col, text_col, threshold, tolerance).drop("text_hash", "component")


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each class the document with the smallest id stays.

    Texts without words have no duplicates and all stay. Of other rows that repeat both an id and a text, one stays.
    """
    found = written(_classes(docs, id_col, text_col, THRESHOLD, TOLERANCE), "classes-of-documents")
    first = (found.where("component is not null").groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("one"))
             .select(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_hash")))
    rows = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count("*").alias("_n"))
    same = lambda a, b: a["_id"].eqNullSafe(b["_id"]) & (a["_hash"] == b["_hash"])
    chosen = rows.join(first, same(rows, first), "left_semi")
    here = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).cast("long").alias("_id"),
                       F.xxhash64(F.col(text_col).cast("string")).alias("_hash"))
    wordless = found.where("component is null").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    single, repeated = chosen.where("_n = 1").drop("_n").unionByName(wordless), chosen.where("_n > 1")
    once = here.join(single, same(here, single), "left_semi")
    again = here.join(repeated, same(here, repeated), "left_semi").dropDuplicates(["_id", "_hash"])
    return once.unionByName(again).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes and link counts of all documents."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))
