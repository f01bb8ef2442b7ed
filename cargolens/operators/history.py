"""Versions of each case over the load dates of the case lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_by_day(listed: DataFrame, values: list[str]) -> DataFrame:
    """The row of each case that counts on each load date: that with the smallest ``row_id``.

    Applying this to its own result and further rows gives the same as applying it to all rows at once.
    """
    best = F.min_by(F.struct("row_id", *values), "row_id").alias("_row")
    return listed.groupBy("sku", "loaded_on").agg(best).select("sku", "loaded_on", "_row.*")


def versions(days: DataFrame, content: list[str]) -> DataFrame:
    """One row per case and version, from its rows by day.

    A version is a stretch of load dates with equal ``content``; it keeps the
    ``row_id`` and other values of its first row. ``changed_columns`` names what
    differs from the version before, ``first_loaded`` is the case's first load date and ``latest``
    marks its last version. Null equals null.
    """
    by_day = Window.partitionBy("sku").orderBy("loaded_on")
    every = Window.partitionBy("sku")
    before = F.lag(F.struct(*content)).over(by_day)
    rows = days.withColumn("_before", before).withColumn("first_loaded", F.min("loaded_on").over(every))
    inserted = F.col("loaded_on") == F.col("first_loaded")
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(content)]))
    rows = (rows.withColumn("changed_columns", F.when(inserted, F.array().cast("array<string>")).otherwise(differs))
            .where(inserted | (F.size("changed_columns") > 0)).drop("_before"))
    return (rows.withColumn("version", F.row_number().over(by_day))
            .withColumn("latest", F.col("loaded_on") == F.max("loaded_on").over(every)))
