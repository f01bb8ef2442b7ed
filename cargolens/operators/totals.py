"""Totals over cases that follow every change: a replaced case is taken back and added anew.

Totals are kept per vendor, flow code and final location. Every measure is a
sum that can be taken back exactly (counts, and decimals instead of doubles),
so totals after any number of changes equal those of a full count. Smallest,
largest and middle values cannot be taken back and are not kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact, round_half_up

KEYS = ("vendor_code", "flow_code", "final_location")
SUM = "decimal(38,9)"
MEASURES = {"cases": "bigint", "pkgs": "bigint", "weighed": "bigint", "measured": "bigint", "gw_kg": SUM, "cbm": SUM, "sqm": SUM}
TOTALS = "vendor_code string, flow_code int, final_location string, " + ", ".join(f"{c} {t}" for c, t in MEASURES.items())
# What a row of a summary stands for, by name.
DIMENSIONS = {
    "all": (), "vendor": ("vendor_code",), "flow": ("flow_code",), "location": ("final_location",),
    "vendor_flow": ("vendor_code", "flow_code"), "flow_location": ("flow_code", "final_location"),
}


def _summed(rows: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in MEASURES.items()])


def case_totals(cases: DataFrame) -> DataFrame:
    """Totals of enriched cases (with flow code, final location and resolved area)."""
    amount = lambda c: F.coalesce(exact(c), F.lit(0)).cast(SUM)
    return _summed(cases.select(
        *KEYS, F.lit(1).alias("cases"), F.coalesce("pkg", F.lit(0)).alias("pkgs"), F.col("gw_kg").isNotNull().cast("int").alias("weighed"),
        F.col("cbm").isNotNull().cast("int").alias("measured"), amount("gw_kg").alias("gw_kg"), amount("cbm").alias("cbm"),
        amount("sqm_resolved").alias("sqm")))


def changed_totals(totals: DataFrame, taken_back: DataFrame, added: DataFrame) -> DataFrame:
    """``totals`` after some cases are taken back and others added (both as totals). Groups without cases go."""
    less = taken_back.select(*KEYS, *[(-F.col(c)).cast(t).alias(c) for c, t in MEASURES.items()])
    return _summed(reduce(DataFrame.unionByName, [totals, less, added])).where("cases <> 0")


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def summaries(totals: DataFrame) -> DataFrame:
    """Cases, share, packages, means and sums for every group of each of ``DIMENSIONS``. Only totals are read."""
    parts = []
    for name, keys in DIMENSIONS.items():
        found = _summed(totals, keys).where("cases > 0")
        parts.append(found.select(F.lit(name).alias("dimension"), *[(F.col(k) if k in keys else F.lit(None).cast(totals.schema[k].dataType)).alias(k) for k in KEYS],
                                  *MEASURES))
    every = F.sum("cases").over(Window.partitionBy("dimension"))
    return reduce(DataFrame.unionByName, parts).select(
        "dimension", *KEYS, "cases", round_half_up(100.0 * F.col("cases") / every, 2).alias("pct"), "pkgs",
        _mean("gw_kg", "weighed").alias("mean_gw"), _mean("cbm", "measured").alias("mean_cbm"),
        (F.col("gw_kg").cast("double") / 1000).alias("tonnes"), F.col("cbm").cast("double").alias("total_cbm"), F.col("sqm").cast("double").alias("total_sqm"))
