import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.llm import vector_groups
from cargolens.llm.hard_negatives import LEAF_ROWS, Tree, hard_negatives, tiles
from cargolens.llm.top_scores import top_scores
from cargolens.llm.vector_groups import exact_type, scaled_vectors

# Columns that operators also use for their own output.
SCHEMA = "vec_id long, embedding array<float>, label int, score string, part int, length string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, None) for i, v, label in rows], SCHEMA).repartition(5)


def odd_rows(rng, n=700, width=6):
    """Vectors of very different length, near copies, ties, zeros and rows that can't be compared."""
    rows = []
    for i in range(n):
        far = rng.choice([0.2, 1, 1, 5, 40])
        rows.append((i, [float(np.float32(rng.gauss(0, far))) for _ in range(width)], rng.randrange(4)))
    same = [0.5] * width
    rows += [(n + i, same, i % 3) for i in range(150)]  # ties
    rows += [(n + 150 + i, [x + rng.random() / 50 for x in rows[3][1]], 2) for i in range(60)]
    rows += [(3000, [0.0] * width, 1), (3020, [], 1), (3040, [1.0, 2.0], 0), (3100, [2.0] * (width + 2), 0)]
    rows += [(3060, None, 1), (3080, [1.0, None, 3.0], 1), (3200, [math.nan] * width, 1), (3300, [math.inf, 1.0], 2),
             (None, same, 1), (3400, same, None)]
    return rows + rows[20:23] + [(40, same, 1)]  # repeated rows, and an id with two vectors


def compared(rows, scale, labelled=False):
    """Ids, labels and padded whole-number vectors of the rows that take part."""
    fit = [(i, v, label) for i, v, label in rows if i is not None and v is not None and (label is not None or not labelled)
           and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in fit)
    whole = [[math.floor(scale * float(np.float32(x))) for x in v] + [0] * (width - len(v)) for _, v, _ in fit]
    return np.array([i for i, _, _ in fit]), np.array([-1 if k is None else k for _, _, k in fit]), np.array(whole)


def asking_rows(ids, vectors, every):
    for i in sorted({int(i) for i in ids if i % every == 0}):
        yield i, min(np.flatnonzero(ids == i), key=lambda r: vectors[r].tolist())


@pytest.fixture(params=[vector_groups.GROUP_VALUES, 1000])
def group_values(request, monkeypatch):
    """One round over all vectors, and several rounds over small groups."""
    monkeypatch.setattr(vector_groups, "GROUP_VALUES", request.param)


def test_top_scores_equal_all_products(spark, group_values):
    rows = odd_rows(random.Random(6))
    ids, _, vectors = compared(rows, 64)
    expected = []
    for i, at in asking_rows(ids, vectors, 20):
        scores = vectors @ vectors[at]
        order = [r for r in np.lexsort((ids, -scores)) if ids[r] != i][:7]
        expected += [(i, n, int(ids[r]), int(scores[r])) for n, r in enumerate(order, 1)]
    got = top_scores(scaled_vectors(table(spark, rows), 64), F.col("vec_id") % 20 == 0, 7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected


def test_hard_negatives_equal_all_products(spark, group_values):
    rows = odd_rows(random.Random(7))
    ids, labels, vectors = compared(rows, 256, labelled=True)
    expected = []
    for i, at in asking_rows(ids, vectors, 25):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        for p in [r for r in order if labels[r] == labels[at] and ids[r] != i][:5]:
            fits = [r for r in order if labels[r] != labels[at] and 30 * scores[p] <= 100 * scores[r] <= 90 * scores[p]][:10]
            expected += [(i, int(ids[p]), n, int(ids[r]), int(scores[p]), int(scores[r])) for n, r in enumerate(fits, 1)]
    got = hard_negatives(scaled_vectors(table(spark, rows), 256, label_col="label"), F.col("vec_id") % 25 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_rows(spark):
    none = scaled_vectors(table(spark, [(1, None, 1)]), 64, label_col="label")
    assert top_scores(none, F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives(none, F.col("vec_id") % 20 == 0).count() == 0


def test_tree_holds_every_row_within_its_boxes():
    vectors = np.random.default_rng(8).integers(-99, 99, (5000, 5))
    rows = np.concatenate(list(tiles(vectors, np.arange(5000))))
    assert sorted(rows.tolist()) == list(range(5000))
    tree = Tree(np.arange(5000), np.zeros(5000), vectors, np.int64)
    assert max(len(leaf[0]) for leaf in tree.leaves) <= LEAF_ROWS and len(tree.boxes[-1][0]) == 1
    anchor = vectors[:1]
    for low, high in tree.intervals(anchor):
        assert low.min() <= (vectors @ anchor[0]).min() and high.max() >= (vectors @ anchor[0]).max()
    least, most = tree.intervals(anchor)[0]
    for node, (_, _, values) in enumerate(tree.leaves):
        assert least[0][node] <= (values @ anchor[0]).min() and (values @ anchor[0]).max() <= most[0][node]


def test_scores_stay_exact():
    assert [exact_type(x) for x in (2.0**23, 2.0**24, 2.0**53)] == [np.float32, np.float64, np.int64]
