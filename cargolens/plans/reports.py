"""Monthly inventory reports, area charges, occupancy and billing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, STORE_KINDS, ReconConfig
from ..functions import month_of
from ..operators import area as A
from ..operators import movements as M
from ..operators import reports as R
from ..operators.cases import resolve_area
from .hub import case_history
from .movements import inbound_events, outbound_events
from .workspace import Workspace


def _ws(spark, data_dir, cfg) -> Workspace:
    return Workspace.of(spark, data_dir, cfg)


def _visits(ws: Workspace, extra=("pkg",)) -> DataFrame:
    return M.visits(ws.cases(), ws.catalog, extra=extra)


def inbound_pivot(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly raw packages arriving per location, one column per location."""
    ws = _ws(spark, data_dir, cfg)
    return R.inbound_pivot(_visits(ws), ws.catalog)


def warehouse_monthly(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly in/out packages per warehouse with month and warehouse totals."""
    ws = _ws(spark, data_dir, cfg)
    return R.warehouse_monthly(inbound_events(ws), M.transfers(ws.cases(), ws.catalog, ws.lanes),
                               outbound_events(ws), ws.catalog)


def site_monthly(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly arrivals at each site that is the case's final location, with running stock."""
    ws = _ws(spark, data_dir, cfg)
    return R.site_monthly(_visits(ws, extra=("pkg", "final_location")), ws.catalog)


def inventory_crosscheck(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Stated-location packages against physical arrivals per location and month."""
    ws = _ws(spark, data_dir, cfg)
    cases = ws.cases()
    return R.inventory_crosscheck(cases, M.visits(cases, ws.catalog, extra=("pkg",)), ws.catalog)


def balance_check(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Inbound, outbound and current warehouse stock balance with the accuracy gate."""
    ws = _ws(spark, data_dir, cfg)
    cases = ws.cases()
    return R.balance_check(M.inbound_totals(inbound_events(ws)), M.outbound_totals(outbound_events(ws)), cases,
                           inventory_crosscheck(spark, data_dir, cfg), ws.catalog)


def kpi_thresholds(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The report's three KPI gates."""
    ws = _ws(spark, data_dir, cfg)
    cross = inventory_crosscheck(spark, data_dir, cfg)
    return R.kpi_thresholds(ws.cases(), cross, balance_check(spark, data_dir, cfg))


def transaction_summary(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases overall, per vendor and per flow code, with shares."""
    return R.transaction_summary(_ws(spark, data_dir, cfg).cases())


def status_split(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Top ten final locations and cases at warehouses and sites."""
    ws = _ws(spark, data_dir, cfg)
    return R.status_split(ws.cases(), ws.catalog)


# ---- floor area ---------------------------------------------------------------

def area_inbound(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Floor area received per warehouse and month, transfers included."""
    ws = _ws(spark, data_dir, cfg)
    v = _visits(ws, extra=("sqm_resolved",)).where(F.col("kind").isin(*STORE_KINDS))
    return A.area_inbound(v).select("month", "location", "sqm_in")


def area_outbound(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Floor area leaving per warehouse and month: transfers plus every site exit."""
    ws = _ws(spark, data_dir, cfg)
    return A.area_outbound(outbound_events(ws, first_exit_only=False, extra=("sqm_resolved",))).select(
        "month", "location", "sqm_out")


def area_ledger(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly floor-area ledger per warehouse."""
    ws = _ws(spark, data_dir, cfg)
    return A.area_ledger(area_inbound(spark, data_dir, cfg), area_outbound(spark, data_dir, cfg), ws.catalog)


def area_charges(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly storage charges per warehouse, with a total row per month."""
    ws = _ws(spark, data_dir, cfg)
    return A.area_charges(area_ledger(spark, data_dir, cfg), ws.catalog)


def charge_corrections(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, state_dir: str | None = None) -> DataFrame:
    """Monthly storage charges that each case-list batch corrects, from the versions of the incremental hub."""
    ws = _ws(spark, data_dir, cfg)
    until = F.lead("loaded_on").over(Window.partitionBy("sku").orderBy("loaded_on"))
    versions = resolve_area(case_history(spark, data_dir, cfg, state_dir).withColumn("until", until), cfg)
    extra = ("sqm_resolved", "loaded_on", "until")
    arrived = M.visits(versions, ws.catalog, extra=extra).where(F.col("kind").isin(*STORE_KINDS)).withColumn("month", month_of("ts"))
    left = M.outbound_events(versions, ws.catalog, ws.lanes, first_exit_only=False, extra=extra)
    columns = ["month", "location", "loaded_on", "until"]
    moves = arrived.select(*columns, F.col("sqm_resolved").alias("sqm")).unionByName(left.select(*columns, (-F.col("sqm_resolved")).alias("sqm")))
    return A.charge_corrections(moves, ws.catalog)


def area_pivot(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One row per month with each warehouse's in, out, stock and charge."""
    ws = _ws(spark, data_dir, cfg)
    ledger = area_ledger(spark, data_dir, cfg)
    return A.area_pivot(ledger, A.area_charges(ledger, ws.catalog), ws.catalog)


def area_quality(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Share of stated versus estimated floor areas."""
    return A.area_quality(_ws(spark, data_dir, cfg).cases())


# ---- occupancy and billing ------------------------------------------------------

def daily_occupancy(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages held per day up to the reporting date."""
    ws = _ws(spark, data_dir, cfg)
    return A.daily_occupancy(ws.cases(), ws.catalog, cfg)


def daily_billing(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Flat-rate daily storage charge with a running total."""
    return A.daily_billing(daily_occupancy(spark, data_dir, cfg), cfg)


def billing_month_summary(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Monthly roll-up of daily billing."""
    return A.billing_month_summary(daily_billing(spark, data_dir, cfg))


def volume_billing(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Volume-based storage bill of the billing month per warehouse."""
    ws = _ws(spark, data_dir, cfg)
    return A.volume_billing(ws.cases(), ws.catalog, cfg.billing_month, cfg)


def io_net_summary(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases and volume moving in and out of each location in the billing month."""
    ws = _ws(spark, data_dir, cfg)
    return A.io_net_summary(inbound_events(ws, extra=("cbm",)), outbound_events(ws, extra=("cbm",)),
                            cfg.billing_month)


def billing_overview(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases stored in the billing month by vendor and by flow code."""
    ws = _ws(spark, data_dir, cfg)
    stored = A.stored_cases(ws.cases(), ws.catalog, cfg.billing_month, cfg)
    out = R.share_by_dimensions(stored, {
        "vendor": F.coalesce(F.col("vendor_code"), F.lit("UNKNOWN")),
        "flow": F.col("flow_code").cast("string"),
    }, measures=[
        ("pkgs", F.col("qty"), lambda c: F.sum(c).cast("long")),
        ("gw", F.coalesce(F.col("gw_kg"), F.lit(0.0)), lambda c: F.sum(c)),
        ("cbm", F.coalesce(F.col("cbm"), F.lit(0.0)), lambda c: F.sum(c)),
    ])
    return out.select("dimension", "value", "cases", "pkgs", "gw", "cbm")


REPORT_SHEETS = ("inbound_pivot", "warehouse_monthly", "site_monthly", "area_charges", "area_pivot",
                 "kpi_thresholds", "transaction_summary", "direct_delivery")


def monthly_inventory_report(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT,
                             out_dir: str | None = None) -> DataFrame:
    """Stand-alone monthly report: every sheet exported as its own CSV folder.

    Sheets: inbound pivot, warehouse and site monthly movements, area charges
    and their pivot, KPI gates, transaction summary and direct deliveries.
    Returns one row per sheet with the rows written.
    """
    from functools import reduce

    from .movements import direct_delivery
    ws = _ws(spark, data_dir, cfg)
    out = out_dir or ws.path("monthly_report")
    builders = {
        "inbound_pivot": inbound_pivot, "warehouse_monthly": warehouse_monthly, "site_monthly": site_monthly,
        "area_charges": area_charges, "area_pivot": area_pivot, "kpi_thresholds": kpi_thresholds,
        "transaction_summary": transaction_summary, "direct_delivery": direct_delivery,
    }
    counts = []
    for sheet in REPORT_SHEETS:
        df = builders[sheet](spark, data_dir, cfg)
        df.write.mode("overwrite").option("header", True).csv(f"{out}/{sheet}")
        counts.append(spark.read.option("header", True).csv(f"{out}/{sheet}").agg(
            F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(sheet).alias("sheet"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def billing_by_location(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Daily packages, area and charge per warehouse at the volume rate per day of the month."""
    ws = _ws(spark, data_dir, cfg)
    return A.occupancy_by_location(ws.cases(), ws.catalog, cfg)


def balance_by_warehouse(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per-warehouse balance of movements against current stock, alerting above a 10% gap."""
    ws = _ws(spark, data_dir, cfg)
    return R.balance_by_warehouse(warehouse_monthly(spark, data_dir, cfg), ws.cases(), ws.catalog)


def monthly_stock_balance(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per month and warehouse: whether packages in, out and held agree, with an alert at ten percent."""
    ws = _ws(spark, data_dir, cfg)
    return R.monthly_stock_balance(warehouse_monthly(spark, data_dir, cfg), ws.cases(), ws.catalog, cfg)


def storage_bill_check(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Invoiced storage per month and warehouse against the floor-area ledger, with lines billed twice."""
    ws = _ws(spark, data_dir, cfg)
    return A.storage_bill_check(ws.table("invoice_lines"), area_charges(spark, data_dir, cfg), ws.catalog)
