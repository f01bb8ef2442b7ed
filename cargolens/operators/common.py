"""Small helpers shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import small_tasks, stored


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    The frames are stacked (missing columns null) and folded with
    ``first(ignorenulls)``, so no join between them is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def sorted_parts(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Rows in a total order with their 1-based position ``name``, their part ``_part`` and place ``_at`` in it.

    Rows are range-partitioned and sorted once, and stored with the number of
    their part, so every later step sees the same parts. Each part holds a
    neighbouring stretch of the order and has the size of a task. ``order``
    must end with a unique key so the order is total.
    """
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    with small_tasks(df.sparkSession):
        parts = stored(numbered.select(*df.columns, F.shiftright("_id", 33).alias("_part"), place.alias("_at")), "sorted")
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per part.
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return parts.join(F.broadcast(before), "_part").withColumn(name, F.col("_before") + F.col("_at") + 1).drop("_before")


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, without a single-task sort (see ``sorted_parts``)."""
    return sorted_parts(df, order, name).drop("_part", "_at")


def running_before(df: DataFrame, key: str, order: list, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the same ``key`` (0 for the first), as column ``name``.

    A key with very many rows is not gathered in one task: sums run inside
    each sorted part, and only a key that began in an earlier part needs what
    came before. There is one such key per part at most. ``key`` is never null
    and ``order`` makes its rows unique.
    """
    r = sorted_parts(df, [F.asc(key), *order], name="_g")
    at_border = r.where("_at = 0").select(F.col(key).alias("_key")).distinct()
    per_part = r.join(F.broadcast(at_border), F.col(key) == F.col("_key")).groupBy("_key", "_part").agg(F.sum(value).alias("_sum"))
    w = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_part.select("_key", F.col("_part").alias("_in_part"), F.sum("_sum").over(w).alias("_earlier"))
    w = Window.partitionBy("_part", key).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_inside", F.sum(value).over(w)).join(
        F.broadcast(earlier), (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_in_part")), "left")
    zero = F.lit(0)
    return r.select(*df.columns, (F.coalesce("_inside", zero) + F.coalesce("_earlier", zero)).alias(name))


def add_provenance(df: DataFrame, source_file: str, sheet: str | None = None, order: list | None = None) -> DataFrame:
    """Tag rows with their source file, optional sheet, and a 1-based ``row_id`` unless one exists.

    Row numbers follow ``order`` (a total order) and are assigned with
    ``global_rank``, so numbering a large source needs no single-task sort.
    """
    out = df.withColumn("prov_source_file", F.lit(source_file))
    if sheet is not None:
        out = out.withColumn("prov_sheet", F.lit(sheet))
    if "row_id" not in df.columns:
        if not order:
            raise ValueError("numbering rows needs a total order")
        out = global_rank(out, order, name="row_id")
    return out


def exact_median(df: DataFrame, keys: list, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    No group is gathered in one task: rows are globally sorted by (keys,
    value) with ``global_rank``, each group's size and first rank come from
    a map-side combined aggregate, and only the one or two middle rows of
    every group are kept and averaged.
    """
    v = df.where(F.col(value).isNotNull()).select(*keys, value)
    ranked = global_rank(v, [*[F.asc(k) for k in keys], F.asc(value)], name="_g")
    groups = ranked.groupBy(*keys).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_n"))
    middles = groups.select(*keys, F.explode(F.array_distinct(F.array(
        F.col("_first") + F.floor((F.col("_n") - 1) / 2), F.col("_first") + F.floor(F.col("_n") / 2)))).alias("_g"))
    return ranked.select("_g", value).join(middles, "_g").groupBy(*keys).agg(F.avg(value).alias(name))
