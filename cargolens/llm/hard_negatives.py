"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

The best-scoring rows of an anchor's own label are its positives. For each of
them, the hard negatives are the best rows of other labels whose score lies in a
window below the positive's: near enough to teach something, not so near that
the label itself is in doubt.

Each group of vectors is packed into an R-tree by sorting and tiling one
coordinate after the other. The bounding box of a node bounds every
coordinate, and so the inner product with an anchor from both sides. A queue
takes up the node with the highest possible score first; nodes outside the
window are left out, and the search ends when no node can reach the kth score.

Rows without a label take no part, nor do those that can't be compared (see
``scaled_vectors``). Repeated rows each count. If anchors share an id, the smallest vector is
used. No row with the anchor's id is its positive. Equal scores are ranked by ``vec_id``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vector_groups import best_rows, exact_type, in_groups, matrix

LEAF_ROWS = 512
CHILDREN = 16


def tiles(vectors: np.ndarray, rows: np.ndarray, axis: int = 0, size: int = LEAF_ROWS) -> Iterator[np.ndarray]:
    """The rows in tiles of at most ``size``: sorted and cut along one axis after the other."""
    leaves = math.ceil(len(rows) / size)
    if leaves <= 1:
        yield rows
        return
    left = vectors.shape[1] - axis
    # The last axis, or vectors without any, are cut into as many pieces as needed.
    slabs = leaves if left <= 1 else math.ceil(leaves ** (1 / left))
    if left > 0:
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    width = math.ceil(leaves / slabs) * size
    for a in range(0, len(rows), width):
        yield from tiles(vectors, rows[a:a + width], axis + 1, size)


class Tree:
    """An R-tree: rows in leaves, and the boxes of all nodes, level by level from the leaves to the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, kind: type, size: int = LEAF_ROWS):
        self.leaves = [(ids[r], labels[r], vectors[r].astype(kind)) for r in tiles(vectors, np.arange(len(ids)), 0, size)]
        low = np.stack([v.min(axis=0) for _, _, v in self.leaves])
        high = np.stack([v.max(axis=0) for _, _, v in self.leaves])
        self.boxes = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), CHILDREN)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.boxes.append((low, high))

    def intervals(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest possible score of every anchor with the rows of every node, by level."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.boxes]

    def search(self, least: list[np.ndarray], most: list[np.ndarray], low: float, high: float, k: int,
               verify: Callable[[int, float, float], list[tuple]]) -> list[tuple]:
        """The k best verified rows as (-score, id), from one anchor's intervals of all levels."""
        found: list[tuple] = []
        top = len(most) - 1
        queue = [(-most[top][0], top, 0)] if most[top][0] >= low and least[top][0] <= high else []
        while queue and -queue[0][0] >= low:
            _, level, node = heapq.heappop(queue)
            if level:
                a = node * CHILDREN
                reach = most[level - 1][a:a + CHILDREN]
                for c in np.flatnonzero((reach >= low) & (least[level - 1][a:a + CHILDREN] <= high)).tolist():
                    heapq.heappush(queue, (-reach[c], level - 1, a + c))
            elif hits := verify(node, low, high):
                found = heapq.nsmallest(k, found + hits)
                if len(found) == k:
                    low = max(low, -found[-1][0])
        return found


def search_tree(group: pa.Table, k: int, same: bool, keys: list[str]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Answers blocks of anchors with the best rows of the same or of other labels within their windows."""
    vectors, farthest = matrix(group["vector"]), float(group["length"].to_numpy().max())
    trees: dict = {}

    def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
        # A box may reach further than its vectors: up to the root of the number of axes times as far.
        kind = exact_type(farthest * float(batch.column("length").to_numpy().max()) * max(1, vectors.shape[1]) ** 0.5)
        if kind not in trees:
            trees[kind] = Tree(group["vec_id"].to_numpy(), group["label"].to_numpy(), vectors, kind)
        tree = trees[kind]
        anchors = matrix(batch.column("vector"), vectors.shape[1])[:, :vectors.shape[1]].astype(kind)
        bounds = tree.intervals(anchors)
        ids, labels = batch.column("anchor_id").to_pylist(), batch.column("anchor_label").to_pylist()
        lows, highs, floors = (batch.column(c).to_pylist() for c in ("low", "high", "floor"))
        asked, found = [], []
        products: dict = {}
        for i, (own, label) in enumerate(zip(ids, labels)):
            if i and own != ids[i - 1]:
                products = {}  # those of one anchor serve all its windows

            def verify(leaf: int, low: float, high: float) -> list[tuple]:
                rows, kinds, values = tree.leaves[leaf]
                if leaf not in products:
                    products[leaf] = values @ anchors[i]
                scores = products[leaf]
                fits = np.flatnonzero((scores >= low) & (scores <= high))
                fits = fits[((kinds[fits] == label) == same) & (rows[fits] != own)]
                return list(zip((-scores[fits]).astype(np.int64).tolist(), rows[fits].tolist()))

            low = max(x for x in (lows[i], floors[i], -math.inf) if x is not None)
            high = math.inf if highs[i] is None else highs[i]
            best = tree.search([b[0][i] for b in bounds], [b[1][i] for b in bounds], low, high, k, verify)
            asked += [i] * len(best)
            found += best
        return pa.RecordBatch.from_arrays(
            [*(batch.column(key).take(pa.array(asked, pa.int64())) for key in keys),
             pa.array([row for _, row in found], pa.int64()), pa.array([-score for score, _ in found], pa.int64())],
            names=[*keys, "vec_id", "score"])

    return answer


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` are scaled vectors with labels; ``anchors`` tells which rows to
    mine for. ``window`` bounds the negatives' scores, in percent of the
    positive's score. Anchors and positives with fewer negatives get all of them.
    """
    vectors = vectors.where(F.col("label").isNotNull())
    # The first cut of the tiling is made here: each group is a slab along the first axis.
    groups = in_groups(vectors, F.get("vector", F.lit(0)))
    one = F.min(F.struct("vector", "length", F.col("label").alias("anchor_label"))).alias("one")
    asked = vectors.where(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(one).select("anchor_id", "one.*")
    anyhow = F.lit(None).cast("long")
    near = best_rows(asked.withColumns({"low": anyhow, "high": anyhow}), groups,
                     partial(search_tree, k=positives, same=True, keys=["anchor_id"]), positives, ["anchor_id"])
    keys = ["anchor_id", "place", "positive_id", "positive_score"]
    least, most = window
    # Below a negative score, the window would lie upside down: no row fits.
    pairs = (near.where(F.col("score") >= 0)
             .select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
             .withColumn("low", F.expr(f"({least} * positive_score + 99) div 100"))
             .withColumn("high", F.expr(f"{most} * positive_score div 100")))
    found = best_rows(pairs.join(asked, "anchor_id"), groups,
                      partial(search_tree, k=negatives, same=False, keys=keys), negatives, keys)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
