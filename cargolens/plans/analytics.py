"""Analytical queries and dashboard datasets over the hub, exceptions and quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..operators import analytics as Q
from ..operators import exceptions as E
from ..operators import movements as M
from ..operators import quality as QL
from ..operators.common import one_row
from . import invoices as INV
from .hub import hub
from .reports import balance_check
from .scans import events, transition_violations
from .workspace import Workspace


def _hub(spark, data_dir, cfg) -> tuple:
    ws = Workspace.of(spark, data_dir, cfg)
    return ws, hub(ws)


# ---- hub queries --------------------------------------------------------------------

def warehouse_stock(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases held per warehouse: count, packages, mean weight, total volume."""
    ws, h = _hub(spark, data_dir, cfg)
    return Q.warehouse_stock(h, ws.catalog)


def flow_mix(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases, share, mean weight and total volume per route flow code."""
    return Q.flow_mix(_hub(spark, data_dir, cfg)[1])


def site_deliveries(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per site: cases delivered, packages, tonnes and volume."""
    ws, h = _hub(spark, data_dir, cfg)
    return Q.site_deliveries(h, ws.catalog)


def warehouse_efficiency(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Volume per case in the five main warehouses, graded."""
    ws, h = _hub(spark, data_dir, cfg)
    return Q.warehouse_efficiency(h, ws.catalog)


def weight_bands(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Case weights over five bands."""
    return Q.weight_bands(_hub(spark, data_dir, cfg)[1])


def volume_bands(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Case volumes over four bands."""
    return Q.volume_bands(_hub(spark, data_dir, cfg)[1])


def heaviest_cases(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The five heaviest cases."""
    return Q.heaviest_cases(_hub(spark, data_dir, cfg)[1])


def location_share(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The ten final locations holding most cases, with shares."""
    return Q.location_share(_hub(spark, data_dir, cfg)[1])


def invoice_status_mix(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases and share per invoice match status."""
    return Q.invoice_status_mix(_hub(spark, data_dir, cfg)[1])


def vendor_flow(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases and share per vendor and flow code."""
    return Q.vendor_flow(_hub(spark, data_dir, cfg)[1])


def vendor_stats(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per vendor: cases, mean weight and volume, packages."""
    return Q.vendor_stats(_hub(spark, data_dir, cfg)[1])


def location_stats(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per final location: cases, mean weight and volume, packages."""
    return Q.location_stats(_hub(spark, data_dir, cfg)[1])


def location_daily(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases per final location and first/last seen date."""
    return Q.location_daily(_hub(spark, data_dir, cfg)[1])


def flow_location(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases per final location and flow code."""
    return Q.flow_location(_hub(spark, data_dir, cfg)[1])


def invoice_failures(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Hub cases whose invoice status is not PASS (or missing), ranked by error."""
    return Q.invoice_failures(_hub(spark, data_dir, cfg)[1])


def exception_context(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Hub cases with an invoice error, ranked, flagged above ten kilograms."""
    return Q.exception_context(_hub(spark, data_dir, cfg)[1])


def weight_volume_totals(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Totals and means of weight and volume over fully measured cases."""
    return Q.weight_volume_totals(_hub(spark, data_dir, cfg)[1])


def dashboard_kpis(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Dashboard headline cards."""
    return Q.dashboard_kpis(_hub(spark, data_dir, cfg)[1])


def three_way(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Three-way invoice/stock/case check: top rows by error, totals over all cases."""
    return Q.three_way(_hub(spark, data_dir, cfg)[1], cfg.three_way_tol_pct)


def heatmap(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Stock, area and cases per location and month, with per-location totals and intensity."""
    return Q.heatmap(_hub(spark, data_dir, cfg)[1])


def search_page(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One page of hub rows containing the search term."""
    return Q.search_page(_hub(spark, data_dir, cfg)[1], cfg.search_term, "sku", cfg.page, cfg.page_size)


# ---- exceptions -----------------------------------------------------------------------

def _exceptions(ws: Workspace) -> DataFrame:
    return INV.matches(ws).where(F.col("match_status") != "PASS").select("raw_code", "match_status", "err_gw", "err_cbm")


def bridge(ws: Workspace) -> DataFrame:
    """Exceptions by case, written once per session."""
    return ws.materialize("exceptions_by_case", lambda: E.exceptions_by_code(_exceptions(ws), ws.cases()))


def exceptions_bridge(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Failed invoice codes mapped to their cases, unmapped codes kept; writes the summary views too."""
    ws = Workspace.of(spark, data_dir, cfg)
    b = bridge(ws)
    ws.materialize("exception_mapping_rate", lambda: E.mapping_rate(b))
    ws.materialize("exception_rollup", lambda: E.rollup_by_case(b))
    b.createOrReplaceTempView("exceptions_by_sku")
    return b


def exceptions_by_token(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Failed codes linked to cases through four-digit shipment numbers."""
    ws = Workspace.of(spark, data_dir, cfg)
    return E.exceptions_by_token(_exceptions(ws), ws.cases())


def exception_mapping_rate(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Mapped and unmapped exception rows with shares."""
    return E.mapping_rate(bridge(Workspace.of(spark, data_dir, cfg)))


def exception_rollup(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per mapped case: exceptions, raw codes and lowest status."""
    return E.rollup_by_case(bridge(Workspace.of(spark, data_dir, cfg)))


def exception_patterns(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Top statuses, top cases, affected cases and exceptions per case."""
    return E.patterns(bridge(Workspace.of(spark, data_dir, cfg)))


def exception_audit(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Exceptions audit list with severity and mean absolute errors by verdict."""
    ws = Workspace.of(spark, data_dir, cfg)
    b = bridge(ws)
    if b.limit(1).count() > 0:
        rows = b.select("raw_code", "sku", "match_status", "err_gw", "err_cbm")
    else:
        h = hub(ws)
        rows = h.where(F.col("inv_match_status").isNotNull() & (F.col("inv_match_status") != "PASS")).select(
            F.lit(None).cast("string").alias("raw_code"), "sku", F.col("inv_match_status").alias("match_status"),
            "err_gw", "err_cbm")
    return Q.exception_audit(rows)


# ---- quality ----------------------------------------------------------------------------

def robust_outliers(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Weight and volume outliers within vendor and final-location groups (exact medians)."""
    return QL.robust_outliers(Workspace.of(spark, data_dir, cfg).cases())


def robust_outliers_approx(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The same outliers with estimated medians, for groups too large for exact medians."""
    return QL.robust_outliers(Workspace.of(spark, data_dir, cfg).cases(), approx=True)


def hub_quality(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Four quick quality checks on the hub."""
    return QL.hub_quality(_hub(spark, data_dir, cfg)[1])


def quality_profile(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Null counts and completeness of every conformed case column."""
    ws = Workspace.of(spark, data_dir, cfg)
    from ..operators.cases import case_output_columns, load_cases
    return QL.quality_profile(load_cases(ws.conformed(), ws.catalog).select(*case_output_columns(ws.catalog)))


def kpi_scorecard(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The hub's four KPI gates, pass ratio and total packages."""
    return QL.kpi_scorecard(_hub(spark, data_dir, cfg)[1])


def quality_gates(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Ten data-quality ratios against their limits."""
    ws = Workspace.of(spark, data_dir, cfg)
    conf = ws.conformed()
    cases = ws.cases()
    keys = conf.agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("quarantine_reason").isNull()).alias("_ok"))
    c = cases.agg(
        F.count(F.lit(1)).alias("_cases"), F.count("flow_code").alias("_flow"),
        F.count_if(F.col("final_location") != "Unknown").alias("_loc"),
        F.count_if(F.col("gw_kg").isNull()).alias("_ngw"), F.count_if(F.col("cbm").isNull()).alias("_ncbm"),
        F.count_if(M.time_reversal(ws.catalog)).alias("_rev"),
    )
    inv = INV.matches(ws).agg(F.count(F.lit(1)).alias("_codes"), F.count_if(F.col("match_status") != "PASS").alias("_bad"))
    tv = transition_violations(spark, data_dir, cfg).agg(F.countDistinct("scan_id").alias("_tv"))
    valid = events(ws).agg(F.count_if(F.col("stage_valid")).alias("_valid"))
    bal = balance_check(spark, data_dir, cfg).select(
        (F.col("gap") / F.greatest(F.col("total_in") - F.col("total_out"), F.lit(1))).alias("_gap"))
    v = one_row(keys, c, inv, tv, valid, bal)

    def ratio(a, b):
        return F.try_divide(F.col(a).cast("double"), F.col(b))

    values = v.select(
        ratio("_ok", "_all").alias("key_coverage"), ratio("_flow", "_cases").alias("flow_coverage"),
        ratio("_loc", "_cases").alias("location_coverage"),
        F.try_divide((F.col("_ok") - F.col("_cases")).cast("double"), F.col("_ok")).alias("duplicates"),
        ratio("_ngw", "_cases").alias("null_gw"), ratio("_ncbm", "_cases").alias("null_cbm"),
        ratio("_bad", "_codes").alias("invoice_failures"), ratio("_tv", "_valid").alias("transition_errors"),
        F.col("_gap").cast("double").alias("inventory_gap"), ratio("_rev", "_cases").alias("time_reversals"),
    )
    return QL.quality_gates(values)
