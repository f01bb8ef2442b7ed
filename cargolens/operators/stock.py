"""Stock workbooks: observations, per-case stock summary, summary-sheet metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..functions import location_key, month_of, normalize_sku, parse_stock_date, trim_ws
from ..sources.rules import Catalog
from .cases import code_of_display_map

OUT_BY_SHEET = "OUT (by OUTsheet)"
OUT_ABSENT = "OUT (absent in latest snapshot)"
STOCK_IN = "IN"
# Words of a sheet name that mark an outbound sheet.
OUTBOUND_WORDS = ("OUT", "OUTBOUND", "DISPATCH")
# Cleaned keys that are not cases on stock sheets.
STOCK_JUNK_KEYS = ("", "NAN")


def is_outbound_sheet(sheet: Column) -> Column:
    """True when the sheet name has the word OUT, OUTBOUND or DISPATCH (any case)."""
    words = F.split(F.upper(sheet), r"[^\p{L}]+")
    return F.exists(words, lambda w: w.isin(*OUTBOUND_WORDS))


def case_sheet_rows(rows: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Data rows of case sheets: header rows and summary sheets left out."""
    return rows.where((F.col("row_no") > 1) & ~F.col("sheet_name").isin(*cfg.summary_sheets))


def stock_case_rows(rows: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Data rows that name a case, with its cleaned key ``sku``."""
    r = case_sheet_rows(rows, cfg).withColumn("sku", normalize_sku("col_b"))
    return r.where(F.col("sku").isNotNull() & ~F.col("sku").isin(*STOCK_JUNK_KEYS))


def observations(rows: DataFrame, catalog: Catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Distinct (case, direction, date, location) observations of the case sheets.

    Each observation keeps the smallest ``row_id`` among its copies.
    """
    o = stock_case_rows(rows, cfg).select(
        "sku",
        F.when(is_outbound_sheet(F.col("sheet_name")), F.lit("OUT")).otherwise(F.lit("IN")).alias("direction"),
        parse_stock_date("col_h", cfg.default_stock_year).alias("obs_date"),
        F.try_element_at(code_of_display_map(catalog), location_key("col_d")).alias("location"),
        "row_id",
    )
    return o.groupBy("sku", "direction", "obs_date", "location").agg(F.min("row_id").alias("row_id"))


def stock_summary(obs: DataFrame) -> DataFrame:
    """One row per observed case: inbound count and dates, last location and status.

    The latest inbound date over all cases is a one-value aggregate, read back
    and used as a literal in the status rule.
    """
    inbound = F.col("direction") == "IN"
    latest = obs.where(inbound).agg(F.max("obs_date")).first()[0]
    in_date = F.when(inbound, F.col("obs_date"))
    per = obs.groupBy("sku").agg(
        F.count_if(inbound).cast("int").alias("in_count"),
        F.min(in_date).alias("first_seen"),
        F.max(in_date).alias("last_seen"),
        F.array_sort(F.collect_set(in_date.cast("string"))).alias("_dates"),
        F.max_by(F.when(inbound, F.col("location")),
                 F.when(inbound, F.struct(F.col("obs_date").isNotNull(), F.col("obs_date"), F.col("row_id")))).alias("last_location"),
        F.count_if(~inbound).alias("_outs"),
    )
    status = F.when(F.col("_outs") > 0, F.lit(OUT_BY_SHEET))
    if latest is not None:
        status = status.when(F.col("last_seen") < F.lit(latest), F.lit(OUT_ABSENT))
    status = status.otherwise(F.lit(STOCK_IN))
    return per.select(
        "sku", "in_count", "first_seen", "last_seen",
        F.when(F.size("_dates") > 0, F.array_join("_dates", ", ")).alias("seen_dates"),
        "last_location", status.alias("status"),
    )


def stock_timeline(summary: DataFrame) -> DataFrame:
    """Stock-tracked cases by first-seen month, last-seen month, last location and status."""
    none = F.lit("NONE")
    dims = F.array(
        F.struct(F.lit("first_month").alias("dimension"), F.coalesce(month_of("first_seen"), none).alias("value")),
        F.struct(F.lit("last_month").alias("dimension"), F.coalesce(month_of("last_seen"), none).alias("value")),
        F.struct(F.lit("location").alias("dimension"), F.coalesce("last_location", none).alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.coalesce("status", none).alias("value")),
    )
    return summary.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("cases"))


def _num(col: str) -> Column:
    return trim_ws(col).try_cast("double")


def stock_sheet_metrics(rows: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The pre-aggregated summary sheets as distinct long (kind, item, date, metric, value) rows."""
    r = rows.where((F.col("row_no") > 1) & F.col("sheet_name").isin(*cfg.summary_sheets))
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")

    def m(kind, item, date, metric, value):
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"), date.alias("obs_date"),
                        F.lit(metric).alias("metric"), value.alias("value"))

    sheet = F.col("sheet_name")
    metrics = (
        F.when(sheet == "Daily_Trend", F.array(
            m("daily", null_s, F.to_date(F.try_to_timestamp(trim_ws("col_a"), F.lit("yyyy-MM-dd"))), "SKU_Count", _num("col_b"))))
        .when(sheet == "Monthly_Analysis", F.array(
            m("monthly", F.col("col_a"), null_d, "Total_IN", _num("col_b")),
            m("monthly", F.col("col_a"), null_d, "Total_OUT", _num("col_c"))))
        .when(sheet == "Warehouse_Status", F.array(
            m("warehouse", F.col("col_a"), null_d, "Current_Stock", _num("col_b")),
            m("warehouse", F.col("col_a"), null_d, "Total_Historical", _num("col_c"))))
        .otherwise(F.array(m("statistic", F.col("col_a"), null_d, "value", _num("col_b"))))
    )
    return r.select(F.inline(metrics)).distinct()


def normalize_dates(rows: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every distinct date text of the case sheets with its parsed date."""
    r = case_sheet_rows(rows, cfg).select(F.col("col_h").alias("raw_text")).distinct()
    return r.select("raw_text", parse_stock_date("raw_text", cfg.default_stock_year).alias("obs_date"))
