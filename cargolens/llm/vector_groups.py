"""Best-scoring rows of a vector table for many requests at once, searched group by group.

Vectors are scaled to whole numbers, so that scores (inner products) are exact
and do not depend on the order of additions. The table is cut into groups of
bounded size; a task holds one group and answers the requests sent to it.

Groups are searched in rounds, each over twice as many groups as the one before.
After each round only the best k rows of a request stay, and their lowest score is the
least that later groups must reach. So about k rows per request and round are
shuffled, whatever the size of the table, and a request is not sent to groups
whose longest vector can't reach that score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import text_partitions, written

# Numbers in the vectors of a group: 64 MB as a task holds them.
GROUP_VALUES = 2**23
# Small tables are still cut into groups, of this many rows at least, to use all tasks.
LEAST_ROWS = 2048
# Requests are answered in blocks of this many.
BLOCK = 1024


def scaled_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str | None = None) -> DataFrame:
    """``vec_id``, ``label``, ``vector`` (each component floor(scale * x)) and its ``length``.

    Rows without an id or a vector and vectors with a null, infinite or undefined
    component are left out, as are vectors of a length of 2**31 or more, whose scores
    may not fit into 64 bits. Missing trailing components count as zeros.
    """
    ship_package(table.sparkSession)
    unfit = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    label = F.col(label_col) if label_col else F.lit(None)
    return (table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(~unfit)
            .select(F.col(id_col).cast("long").alias("vec_id"), label.cast("long").alias("label"), whole.alias("vector"))
            .withColumn("length", length).where(F.col("length") < 2.0**31))


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors of an Arrow column as the rows of a matrix at least ``width`` wide, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def exact_type(bound: float) -> type:
    """The fastest number type that gives exact scores up to ``bound`` in any order of additions."""
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


def in_groups(vectors: DataFrame, *order) -> tuple[DataFrame, int, int]:
    """The vectors with the number of their ``part`` in the given order; how many parts; how many make a first round."""
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    most = max(1, GROUP_VALUES // max(1, width or 1))
    parts = max(1, math.ceil(rows / most), min(text_partitions(vectors.sparkSession), rows // LEAST_ROWS))
    # The numbers are written down: they would change if a lost task sorted its rows anew.
    dealt = written(vectors.repartitionByRange(parts, *order, "vec_id").withColumn("part", F.spark_partition_id()), "vectors")
    return dealt, parts, max(1, parts * most // max(1, rows)) if rows > most else parts


def _answered(batches: Iterator[pa.RecordBatch], build: Callable) -> Iterator[pa.RecordBatch]:
    """Answers of one task, whose rows are the vectors of a group and then the requests."""
    held: list[pa.RecordBatch] = []
    answer = None
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        first = int(np.searchsorted(asks, True))
        if first:
            held.append(batch.slice(0, first))
        if first < batch.num_rows and held:
            answer = answer or build(pa.Table.from_batches(held))
            for a in range(first, batch.num_rows, BLOCK):
                yield answer(batch.slice(a, min(BLOCK, batch.num_rows - a)))


def best_rows(requests: DataFrame, groups: tuple[DataFrame, int, int], build: Callable, k: int, keys: list[str]) -> DataFrame:
    """The k best rows for each request: its ``keys``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``requests`` have ``keys`` (numbers, unique together), ``vector``, ``length`` and whatever else the answers
    need. ``build`` takes the vectors of a group and returns a function from a block of requests to
    ``keys, vec_id, score``; it gets ``floor``, the least score that still counts, or null.
    """
    vectors, parts, first = groups
    tasks = text_partitions(requests.sparkSession)
    longest = vectors.groupBy("part").agg(F.max("length").alias("longest"))
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    hits = ", ".join(f"{key} long" for key in keys) + ", vec_id long, score long"
    best, begin, end = None, 0, first
    while begin < parts:
        end = min(end, parts)
        # With few groups, requests are dealt to several tasks that hold the same group.
        copies = max(1, tasks // (end - begin))
        unit = (F.col("part") - begin) * copies + F.col("copy")
        held = (vectors.where(F.col("part").between(begin, end - 1))
                .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
        asked = requests.withColumn("floor", F.lit(None).cast("long"))
        if best is not None:
            floors = best.where(F.col("rank") == k).select(*keys, F.col("score").alias("floor"))
            asked = requests.join(floors, keys, "left")
        # One row per group: a few thousand at most.
        sent = (asked.withColumn("part", F.explode(F.sequence(F.lit(begin), F.lit(end - 1))))
                .join(F.broadcast(longest), "part")
                .where(F.col("floor").isNull() | (F.col("floor") <= F.col("longest") * F.col("length") * (1 + 1e-9)))
                .withColumn("copy", F.pmod(F.xxhash64(*keys), F.lit(copies)).cast("int")).drop("longest"))
        rows = (held.withColumn("asks", F.lit(False)).unionByName(sent.withColumn("asks", F.lit(True)), allowMissingColumns=True)
                .withColumn("unit", unit.cast("int")))
        found = (rows.repartitionById((end - begin) * copies, "unit").sortWithinPartitions("asks", *keys)
                 .mapInArrow(lambda batches: _answered(batches, build), hits))
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if end < parts:
            best = written(best, "best")
        begin, end = end, end + 2 * (end - begin)
    return best.select(*keys, "rank", "vec_id", "score")
