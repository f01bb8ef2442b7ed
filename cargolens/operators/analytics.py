"""Analytical queries and dashboard datasets over the hub."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exact, exact_avg, exact_sum, month_of, round_half_up
from ..sources.rules import Catalog
from .common import global_rank

# The five main warehouses whose space per case is graded.
EFFICIENCY_LOCATIONS = ("central_indoor", "port_indoor", "port_outdoor", "hauler_shed", "marine_base")
# Weight bands (kg) and volume bands (m3): upper bounds and labels.
WEIGHT_BANDS = ((500, "light (<500kg)"), (1000, "medium (500-1000kg)"), (2000, "heavy (1-2t)"),
                (5000, "large (2-5t)"), (None, "extra large (5t+)"))
VOLUME_BANDS = ((5, "small (<5m3)"), (15, "medium (5-15m3)"), (30, "large (15-30m3)"), (None, "extra large (30m3+)"))
DELIVERY_TYPES = {1: "Direct Delivery", 2: "Via Warehouse", 3: "Via Offshore"}


def _pct(part: Column, whole: Column, digits: int = 2) -> Column:
    return round_half_up(100.0 * part / whole, digits)


def _share(df: DataFrame, count_col: str = "cases") -> Column:
    """Share of all rows of an aggregate (the window runs over aggregated groups only)."""
    return _pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy(F.lit(0))))


def warehouse_stock(hub: DataFrame, catalog: Catalog) -> DataFrame:
    names = [x.display_name for x in catalog.stores]
    return hub.where(F.col("final_location").isin(*names)).groupBy("final_location").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), F.sum("pkg").cast("long").alias("pkgs"),
        F.avg("gw_kg").alias("mean_gw"), F.sum("cbm").alias("total_cbm"))


def flow_mix(hub: DataFrame) -> DataFrame:
    g = hub.groupBy("flow_code").agg(F.first("flow_desc").alias("flow_desc"), F.count(F.lit(1)).cast("long").alias("cases"),
                                     F.avg("gw_kg").alias("mean_gw"), F.sum("cbm").alias("total_cbm"))
    return g.select("flow_code", "flow_desc", "cases", _share(g).alias("pct"), "mean_gw", "total_cbm")


def site_deliveries(hub: DataFrame, catalog: Catalog) -> DataFrame:
    names = [x.display_name for x in catalog.sites]
    return hub.where(F.col("final_location").isin(*names)).groupBy("final_location").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), F.sum("pkg").cast("long").alias("pkgs"),
        (F.sum("gw_kg") / 1000).alias("tonnes"), F.sum("cbm").alias("cbm"))


def warehouse_efficiency(hub: DataFrame, catalog: Catalog) -> DataFrame:
    names = [catalog.by_code(c).display_name for c in EFFICIENCY_LOCATIONS if c in catalog.codes()]
    g = hub.where(F.col("final_location").isin(*names)).groupBy("final_location").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), exact_avg("gw_kg").alias("_gw"), exact_sum("cbm").alias("_cbm"))
    per = F.round(F.col("_cbm").cast("decimal(28,9)") / F.col("cases"), 3).cast("double")
    return g.select(
        "final_location", "cases", F.round("_gw", 2).cast("double").alias("avg_gw"),
        F.round("_cbm", 2).cast("double").alias("total_cbm"), per.alias("cbm_per_case"),
        F.when(per < 1.0, "high").when(per < 2.0, "good").otherwise("needs improvement").alias("grade"))


def _band(col: Column, bands) -> Column:
    expr = None
    for bound, label in bands:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        else:
            expr = (F.when(col < bound, F.lit(label)) if expr is None else expr.when(col < bound, F.lit(label)))
    return expr


def weight_bands(hub: DataFrame) -> DataFrame:
    h = hub.where(F.col("gw_kg").isNotNull()).withColumn("band", _band(F.col("gw_kg"), WEIGHT_BANDS))
    g = h.groupBy("band").agg(F.count(F.lit(1)).cast("long").alias("cases"), F.min(exact("gw_kg")).alias("mn"),
                              F.max(exact("gw_kg")).alias("mx"), exact_avg("gw_kg").alias("avg"))
    return g.select("band", "cases", _share(g).alias("pct"),
                    *[F.round(c, 0).cast("double").alias(n) for c, n in (("mn", "min_gw"), ("mx", "max_gw"), ("avg", "mean_gw"))])


def volume_bands(hub: DataFrame) -> DataFrame:
    h = hub.where(F.col("cbm").isNotNull()).withColumn("band", _band(F.col("cbm"), VOLUME_BANDS))
    g = h.groupBy("band").agg(F.count(F.lit(1)).cast("long").alias("cases"), exact_sum("cbm").alias("t"),
                              exact_avg("cbm").alias("m"))
    return g.select("band", "cases", _share(g).alias("pct"), F.round("t", 2).cast("double").alias("total_cbm"),
                    F.round("m", 2).cast("double").alias("mean_cbm"))


def heaviest_cases(hub: DataFrame, n: int = 5) -> DataFrame:
    top = hub.where(F.col("gw_kg").isNotNull()).orderBy(F.desc("gw_kg"), F.asc("sku")).limit(n)
    dtype = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in DELIVERY_TYPES.items() for x in kv]),
                                        F.col("flow_code")), F.lit("Other"))
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("gw_kg"), F.asc("sku"))).cast("int").alias("rank"),
        "sku", "vendor_code", "final_location", dtype.alias("delivery_type"), "pkg",
        F.round(exact("gw_kg"), 0).cast("double").alias("weight_kg"), F.round(exact("cbm"), 2).cast("double").alias("volume"))


def location_share(hub: DataFrame, n: int = 10) -> DataFrame:
    g = hub.groupBy("final_location").agg(F.count(F.lit(1)).cast("long").alias("cases"))
    g = g.withColumn("pct", _share(g))
    top = g.orderBy(F.desc("cases"), F.asc("final_location")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("cases"), F.asc("final_location"))).cast("int").alias("rank"),
                      "final_location", "cases", "pct")


def invoice_status_mix(hub: DataFrame) -> DataFrame:
    g = hub.groupBy(F.coalesce("inv_match_status", F.lit("NO_DATA")).alias("status")).agg(
        F.count(F.lit(1)).cast("long").alias("cases"))
    return g.select("status", "cases", _share(g).alias("pct"))


def vendor_flow(hub: DataFrame) -> DataFrame:
    g = hub.where(F.col("vendor_code").isNotNull() & F.col("flow_code").isNotNull()).groupBy(
        "vendor_code", "flow_code").agg(F.count(F.lit(1)).cast("long").alias("cases"))
    return g.select("vendor_code", "flow_code", "cases", _share(g).alias("pct"))


def _stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("cases"), F.avg("gw_kg").alias("mean_gw"),
                               F.avg("cbm").alias("mean_cbm"), F.sum("pkg").cast("long").alias("pkgs"))


def vendor_stats(hub: DataFrame) -> DataFrame:
    return _stats(hub.where(F.col("vendor_code").isNotNull()), "vendor_code")


def location_stats(hub: DataFrame) -> DataFrame:
    return _stats(hub, "final_location")


def location_daily(hub: DataFrame) -> DataFrame:
    return hub.groupBy("final_location", "first_seen", "last_seen").agg(F.count(F.lit(1)).cast("long").alias("cases"))


def flow_location(hub: DataFrame) -> DataFrame:
    return hub.groupBy("final_location", "flow_code").agg(F.count(F.lit(1)).cast("long").alias("cases"))


def _abs_err() -> Column:
    return F.abs(F.coalesce(F.col("err_gw"), F.lit(0.0))) + F.abs(F.coalesce(F.col("err_cbm"), F.lit(0.0)))


def invoice_failures(hub: DataFrame) -> DataFrame:
    f = hub.where(F.col("inv_match_status").isNull() | (F.col("inv_match_status") != "PASS")).select(
        "sku", "inv_match_status", "err_gw", "err_cbm", _abs_err().alias("abs_err"))
    r = global_rank(f, [F.desc("abs_err"), F.asc("sku")])
    return r.select("rank", "sku", "inv_match_status", "err_gw", "err_cbm", "abs_err")


def exception_context(hub: DataFrame) -> DataFrame:
    f = hub.where(F.col("err_gw").isNotNull() | F.col("err_cbm").isNotNull()).select(
        "sku", "vendor_code", "final_location", "inv_match_status", "err_gw", "err_cbm", _abs_err().alias("abs_err"),
        F.coalesce(F.abs("err_gw") > 10, F.lit(False)).alias("big_gw"))
    r = global_rank(f, [F.desc("abs_err"), F.asc("sku")])
    return r.select("rank", "sku", "vendor_code", "final_location", "inv_match_status", "err_gw", "err_cbm", "abs_err",
                    "big_gw")


def weight_volume_totals(hub: DataFrame) -> DataFrame:
    h = hub.where(F.col("gw_kg").isNotNull() & F.col("cbm").isNotNull())
    return h.agg(F.count(F.lit(1)).cast("long").alias("cases"), (F.sum("gw_kg") / 1000).alias("tonnes"),
                 F.sum("cbm").alias("total_cbm"), F.avg("gw_kg").alias("mean_gw"), F.avg("cbm").alias("mean_cbm"),
                 F.min("gw_kg").alias("min_gw"), F.max("gw_kg").alias("max_gw"))


def dashboard_kpis(hub: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    mism = F.count_if(F.col("inv_match_status").isNotNull() & (F.col("inv_match_status") != "PASS"))
    a = hub.agg(n.alias("rows"), mism.alias("_m"), F.countDistinct("flow_code").alias("_f"),
                F.count("stock_qty").alias("_s"), F.count_if(F.col("sqm_source") == "ACTUAL").alias("_a"),
                F.countDistinct("final_location").cast("long").alias("locations"))
    return a.select(
        F.col("rows").cast("long"), F.try_divide(100.0 * F.col("_m"), F.col("rows")).alias("mismatch_pct"),
        F.when(F.col("rows") > 0, F.col("_f") / 5.0).alias("flow_coverage"),
        F.try_divide(F.col("_s").cast("double"), F.col("rows")).alias("stock_coverage"),
        F.try_divide(F.col("_a").cast("double"), F.col("rows")).alias("area_coverage"),
        F.when(F.col("rows") > 0, F.col("locations")).alias("locations"))


def three_way(hub: DataFrame, tol_pct: float = 10.0, top: int = 5000) -> DataFrame:
    """Verdict and tolerance status per case; the top rows by error with totals over all cases.

    The two totals are one aggregate row, read back and repeated as literals.
    """
    eg, ec = F.coalesce("err_gw", F.lit(0.0)), F.coalesce("err_cbm", F.lit(0.0))
    fail = F.col("inv_match_status").isNotNull() & (F.col("inv_match_status") != "PASS")
    totals = hub.agg(F.count_if(~fail | F.col("inv_match_status").isNull()).alias("p"), F.count_if(fail).alias("f")).first()
    h = hub.select(
        "sku", "inv_match_status", "stock_qty", eg.alias("err_gw"), ec.alias("err_cbm"), "final_location", "flow_code",
        F.when(fail, "FAIL").otherwise("PASS").alias("verdict"),
        F.when(F.coalesce(F.abs(eg) > F.col("gw_kg") * tol_pct / 100, F.lit(False)), "GW_TOLERANCE_EXCEEDED")
        .when(F.coalesce(F.abs(ec) > F.col("cbm") * tol_pct / 100, F.lit(False)), "CBM_TOLERANCE_EXCEEDED")
        .otherwise("WITHIN_TOLERANCE").alias("tolerance_status"))
    order = [F.desc(F.abs(F.col("err_gw"))), F.desc(F.abs(F.col("err_cbm"))), F.asc("sku")]
    t = h.orderBy(*order).limit(top)
    return t.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "sku", "inv_match_status", "stock_qty",
        "err_gw", "err_cbm", "final_location", "flow_code", "verdict", "tolerance_status",
        F.lit(totals["p"]).cast("long").alias("total_pass"), F.lit(totals["f"]).cast("long").alias("total_fail"))


def heatmap(hub: DataFrame) -> DataFrame:
    ym = F.coalesce(month_of("first_seen"), month_of("last_seen"), F.lit("2024-01"))
    g = hub.groupBy(F.col("final_location").alias("loc"), ym.alias("ym")).agg(
        F.sum(F.coalesce("stock_qty", F.lit(0))).cast("long").alias("stock"), F.sum("sqm_resolved").alias("sqm"),
        F.count(F.lit(1)).cast("long").alias("cases"))
    w = Window.partitionBy("loc")
    everything = Window.partitionBy(F.lit(0))
    return g.select(
        "loc", "ym", "stock", "sqm", "cases", F.count(F.lit(1)).over(w).cast("int").alias("active_months"),
        F.sum("stock").over(w).cast("long").alias("total_stock"), F.sum("sqm").over(w).alias("total_sqm"),
        F.avg("stock").over(w).alias("avg_stock"), F.avg("sqm").over(w).alias("avg_sqm"),
        (F.col("stock") / F.greatest(F.max("stock").over(everything), F.lit(1))).cast("double").alias("intensity"))


def exception_audit(rows: DataFrame) -> DataFrame:
    """Audit list: errors defaulted to 0, severity, rank, mean absolute errors per status."""
    eg, ec = F.coalesce("err_gw", F.lit(0.0)), F.coalesce("err_cbm", F.lit(0.0))
    r = rows.select("raw_code", "sku", "match_status", eg.alias("err_gw"), ec.alias("err_cbm"))
    r = r.withColumn("severity", F.when((F.abs("err_gw") > 100) | (F.abs("err_cbm") > 1), "high")
                     .when((F.abs("err_gw") > 10) | (F.abs("err_cbm") > 0.1), "medium").otherwise("low"))
    r = r.withColumn("_abs", F.abs("err_gw") + F.abs("err_cbm"))
    means = r.groupBy("match_status").agg(F.avg(F.abs("err_gw")).alias("mean_abs_gw"),
                                          F.avg(F.abs("err_cbm")).alias("mean_abs_cbm"))
    ranked = global_rank(r, [F.desc("_abs"), F.asc_nulls_last("raw_code"), F.asc_nulls_last("sku")])
    # One row per verdict value (a handful by construction): broadcast, since joining on a
    # status key would send nearly every row to one task.
    means = F.broadcast(means)
    return ranked.join(means, ranked["match_status"].eqNullSafe(means["match_status"]), "left").select(
        "rank", "raw_code", "sku", ranked["match_status"], "err_gw", "err_cbm", "severity", "mean_abs_gw", "mean_abs_cbm")


def search_page(hub: DataFrame, term: str, sort_col: str = "sku", page: int = 2, page_size: int = 50) -> DataFrame:
    """Rows with a column containing ``term`` (any case), sorted, one page."""
    texts = [F.col(c).cast("string") for c in hub.columns]
    t = term.lower()
    hit = F.exists(F.array(*texts), lambda s: F.coalesce(F.lower(s).contains(t), F.lit(False)))
    m = hub.where(hit)
    start = (page - 1) * page_size
    pg = m.orderBy(F.asc(sort_col)).offset(start).limit(page_size)
    return pg.select((F.row_number().over(Window.orderBy(F.asc(sort_col))) + start).cast("int").alias("pos"),
                     "sku", "final_location", "flow_code")
