"""Invoice exceptions mapped back to cases, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import code_norm, expand_codes, expand_short_codes, round_half_up


def exceptions_by_code(exceptions: DataFrame, cases: DataFrame) -> DataFrame:
    """Failed codes mapped to cases whose normalised code equals one of its expanded codes.

    An exception that reaches no case keeps one row with a null sku.
    """
    exp = exceptions.select("raw_code", "match_status", "err_gw", "err_cbm",
                            F.explode(expand_codes(F.col("raw_code"))).alias("_e"))
    exp = exp.withColumn("code_norm", code_norm("_e")).where(F.col("code_norm").isNotNull())
    mapped = exp.join(cases.select("sku", "code_norm"), "code_norm").select(
        "raw_code", "sku", F.lit(True).alias("mapped"), "match_status", "err_gw", "err_cbm").distinct()
    unmapped = exceptions.join(mapped.select("raw_code"), "raw_code", "left_anti").select(
        "raw_code", F.lit(None).cast("string").alias("sku"), F.lit(False).alias("mapped"),
        "match_status", "err_gw", "err_cbm")
    return mapped.unionByName(unmapped)


def exceptions_by_token(exceptions: DataFrame, cases: DataFrame) -> DataFrame:
    """Failed codes linked to cases through the four-digit number embedded in the case key."""
    toks = exceptions.select("raw_code", F.explode(expand_short_codes(F.col("raw_code"))).alias("token"))
    keyed = cases.select("sku", F.regexp_extract("sku", r"[A-Z]+([0-9]{4})", 1).alias("token")).where(F.col("token") != "")
    j = toks.join(keyed, "token")
    return j.groupBy("raw_code", "sku").agg(F.min("token").alias("token")).withColumn("status", F.lit("FAIL"))


def mapping_rate(bridge: DataFrame) -> DataFrame:
    """MAPPED and UNMAPPED row counts with shares (both rows always present)."""
    c = bridge.agg(F.count_if(F.col("sku").isNotNull()).cast("long").alias("m"),
                   F.count_if(F.col("sku").isNull()).cast("long").alias("u"))
    n = F.col("m") + F.col("u")

    def pct(x):
        return F.coalesce(round_half_up(F.try_divide(100.0 * x, n), 2), F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("MAPPED").alias("status"), F.col("m").alias("rows"), pct(F.col("m")).alias("pct")),
        F.struct(F.lit("UNMAPPED").alias("status"), F.col("u").alias("rows"), pct(F.col("u")).alias("pct")),
    )
    return c.select(F.inline(rows))


def rollup_by_case(bridge: DataFrame) -> DataFrame:
    """Per mapped case: exception rows, distinct raw codes joined, smallest status."""
    m = bridge.where(F.col("sku").isNotNull())
    return m.groupBy("sku").agg(
        F.count(F.lit(1)).cast("long").alias("exceptions"),
        F.array_join(F.array_sort(F.collect_set("raw_code")), ", ").alias("raw_codes"),
        F.min("match_status").alias("min_status"),
    )


def patterns(bridge: DataFrame) -> DataFrame:
    """Top statuses, top cases, affected cases, maximum and mean exceptions per case."""
    status = bridge.groupBy(F.col("match_status").alias("item")).agg(F.count(F.lit(1)).alias("value"))
    status = status.orderBy(F.desc("value"), F.asc("item")).limit(10)
    status = status.select(F.lit("status").alias("section"), "item",
                           F.row_number().over(Window.orderBy(F.desc("value"), F.asc("item"))).cast("int").alias("rank"),
                           F.col("value").cast("double"))
    per_case = bridge.where(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("item")).agg(
        F.count(F.lit(1)).alias("value"))
    top = per_case.orderBy(F.desc("value"), F.asc("item")).limit(20)
    top = top.select(F.lit("case").alias("section"), "item",
                     F.row_number().over(Window.orderBy(F.desc("value"), F.asc("item"))).cast("int").alias("rank"),
                     F.col("value").cast("double"))
    summ = per_case.agg(F.count(F.lit(1)).cast("double").alias("a"), F.max("value").cast("double").alias("mx"),
                        F.avg("value").alias("mean"))
    rows = F.array(*[
        F.struct(F.lit("summary").alias("section"), F.lit(k).alias("item"), F.lit(None).cast("int").alias("rank"),
                 F.coalesce(v, F.lit(0.0)).alias("value"))
        for k, v in (("affected_cases", F.col("a")), ("max_per_case", F.col("mx")), ("mean_per_case", F.col("mean")))
    ])
    return status.unionByName(top).unionByName(summ.select(F.inline(rows)))

