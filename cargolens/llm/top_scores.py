"""Exact top-k search: the vectors with the highest inner products for each query.

Vectors are grouped by length into buckets, longest first. For a query, the
score to reach, divided by its length and that of a bucket's longest vector, is
the cosine that a vector of this bucket needs. Over 1 the bucket is skipped. If
the needed cosine is high, only vectors are looked at whose component on the
query's strongest axis lies in the range that such an angle allows
(coordinate pruning); if it is low, all vectors that are long enough (length
pruning). What is left is verified by its exact product.

Rows that can't be compared are left out (see ``scaled_vectors``). Repeated rows
each count. If queries share an id, the smallest vector asks. A query never finds
rows with its own id. Equal scores are ranked by ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table
from .vector_groups import best_rows, exact_type, in_groups, matrix, scaled_vectors

BUCKET_ROWS = 2048
# From this cosine on, the range on one axis leaves out more than its lookup costs.
HIGH_COSINE = 0.8
_LEAST = np.iinfo(np.int64).min


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.lengths = ids, vectors, lengths
        self._axes: dict = {}

    def on_axis(self, axis: int, low: float, high: float) -> np.ndarray:
        """Rows whose direction has a component between ``low`` and ``high`` on an axis."""
        if axis not in self._axes:
            share = self.vectors[:, axis] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(share, kind="stable")
            self._axes[axis] = order, share[order]
        order, share = self._axes[axis]
        return order[np.searchsorted(share, low - 1e-6):np.searchsorted(share, high + 1e-6, side="right")]


class Best:
    """The k best rows so far for each query of a block; ``floors`` are the scores that further rows must reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors, k
        self.query = self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floors[query[last]] = np.maximum(self.floors[query[last]], scores[last])
        self.query, self.ids, self.scores = query[rank < self.k], ids[rank < self.k], scores[rank < self.k]


def _by_length(bucket: Bucket, queries: np.ndarray, lengths: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int):
    """Rows long enough to reach a query's floor, with their products."""
    least = np.where(floors > 0, floors / np.maximum(lengths, 1e-300), 0).min() * (1 - 1e-9)
    n = int(np.searchsorted(-bucket.lengths, -least, side="right"))
    kind = exact_type(float(lengths.max() * bucket.lengths[0]))
    scores = queries.astype(kind) @ bucket.vectors[:n].astype(kind).T
    mine = np.flatnonzero(np.isin(bucket.ids[:n], own))
    at, col = np.nonzero(own[:, None] == bucket.ids[mine])
    scores[at, mine[col]] = (np.finfo(kind) if kind is not np.int64 else np.iinfo(kind)).min
    least_scores = floors.astype(kind)
    if n > k and (floors == _LEAST).any():
        new = floors == _LEAST
        least_scores[new] = np.partition(scores[new], n - k, axis=1)[:, n - k]
    query, row = np.nonzero(scores >= least_scores[:, None])
    return query, row, scores[query, row].astype(np.int64)


def _by_axis(bucket: Bucket, queries: np.ndarray, lengths: np.ndarray, cosines: np.ndarray):
    """Rows within the angle on each query's strongest axis, with their products."""
    axes = np.abs(queries).argmax(axis=1)
    angle = np.arccos(np.clip(queries[np.arange(len(queries)), axes] / lengths, -1, 1))
    wide = np.arccos(np.clip(cosines, -1, 1))
    low, high = np.cos(np.minimum(angle + wide, np.pi)), np.cos(np.maximum(angle - wide, 0))
    rows = [bucket.on_axis(int(a), x, y) for a, x, y in zip(axes, low, high)]
    query = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scores = [bucket.vectors[r] @ q for r, q in zip(rows, queries)]
    return query, np.concatenate(rows), np.concatenate(scores)


def search_buckets(group: pa.Table, k: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Answers blocks of queries from one group of vectors."""
    ids, vectors, lengths = group["vec_id"].to_numpy(), matrix(group["vector"]), group["length"].to_numpy()
    order = np.lexsort((ids, -lengths))
    buckets = [Bucket(ids[rows], vectors[rows], lengths[rows])
               for rows in (order[a:a + BUCKET_ROWS] for a in range(0, len(order), BUCKET_ROWS))]

    def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, far = batch.column("query_id").to_numpy(), batch.column("length").to_numpy()
        queries = matrix(batch.column("vector"), vectors.shape[1])[:, :vectors.shape[1]]
        best = Best(np.array([_LEAST if f is None else f for f in batch.column("floor").to_pylist()], np.int64), k)
        for bucket in buckets:
            reach = far * bucket.lengths[0]
            open_ = best.floors <= reach * (1 + 1e-9)
            if not open_.any():
                break  # all further vectors are shorter still
            narrow = open_ & (best.floors > HIGH_COSINE * reach)
            found = []
            if (at := np.flatnonzero(open_ & ~narrow)).size:
                found.append((at, *_by_length(bucket, queries[at], far[at], own[at], best.floors[at], k)))
            if (at := np.flatnonzero(narrow)).size:
                found.append((at, *_by_axis(bucket, queries[at], far[at], best.floors[at] / np.maximum(reach[at], 1e-300))))
            for at, query, row, scores in found:
                query, rows = at[query], bucket.ids[row]
                stays = (scores >= best.floors[query]) & (rows != own[query])
                best.add(query[stays], rows[stays], scores[stays])
        return pa.RecordBatch.from_arrays([pa.array(own[best.query]), pa.array(best.ids), pa.array(best.scores)],
                                          names=["query_id", "vec_id", "score"])

    return answer


def top_scores(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each row where ``asks`` holds.

    ``vectors`` are scaled vectors; all other rows are candidates. Queries with fewer than k get all.
    """
    one = F.min(F.struct("vector", "length")).alias("one")
    queries = vectors.where(asks).groupBy(F.col("vec_id").alias("query_id")).agg(one).select("query_id", "one.*")
    return best_rows(queries, in_groups(vectors, F.desc("length")), partial(search_buckets, k=k), k, ["query_id"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest scores of every 20th embedding among all others, in steps of 1/64 per component."""
    vectors = scaled_vectors(read_corpus_table(spark, data_dir, "embeddings"), 64)
    return top_scores(vectors, F.col("vec_id") % 20 == 0)
