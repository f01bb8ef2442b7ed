"""Following shipments and cases across case lists, stock workbooks, scans and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HOP_KINDS, SITE_KIND
from ..functions import location_key
from ..functions.keys import code_norm
from ..sources import Catalog
from .common import global_rank

ABSENT = "OUT (absent in latest snapshot)"


def _by_name(catalog: Catalog, field: str) -> Column:
    return F.create_map(*[F.lit(v) for x in catalog.locations for v in (x.display_name, getattr(x, field))])


def shipment_status(cases: DataFrame, live: DataFrame, events: DataFrame, violations: DataFrame, codes: DataFrame,
                    verdicts: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per shipment: where its cases are now, when they were delivered, broken journeys and invoice codes.

    Scans and alerts are summed per case first, so a case with very many scans is one row in the joins.
    """
    kinds = _by_name(catalog, "kind")
    kind = F.try_element_at(kinds, F.col("location"))
    now = live.select("sku", F.coalesce(kind, F.lit("other")).alias("_kind"))
    arrived = events.where(kind == SITE_KIND).groupBy("sku").agg(F.min("scan_ts").alias("_arrived"))
    alerts = violations.groupBy("sku").agg(F.count(F.lit(1)).alias("_alerts"))
    each = (cases.where(F.col("code_norm").isNotNull()).select("sku", "code_norm", "qty")
            .join(now, "sku", "left").join(arrived, "sku", "left").join(alerts, "sku", "left"))
    stored = F.col("_kind").isin(*HOP_KINDS)
    site = F.col("_kind") == SITE_KIND
    per = each.groupBy("code_norm").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("qty").cast("long").alias("pkgs"), F.count_if(site).alias("at_site"),
        F.count_if(stored).alias("in_storage"), F.count_if(~site & ~stored).alias("under_way"),
        F.count_if(F.col("_kind").isNull()).alias("unscanned"), F.min("_arrived").alias("first_delivery"),
        F.max("_arrived").alias("last_delivery"), F.coalesce(F.sum("_alerts"), F.lit(0)).alias("alerts"))
    billed = (codes.select("raw_code", code_norm("expanded_code").alias("code_norm")).distinct()
              .join(verdicts.select("raw_code", "match_status"), "raw_code", "left").groupBy("code_norm")
              .agg(F.count(F.lit(1)).alias("invoice_codes"),
                   F.count_if(~F.col("match_status").eqNullSafe(F.lit("PASS"))).alias("failed_codes")))
    none = F.lit(0).cast("long")
    return per.join(billed, "code_norm", "left").select(
        "code_norm", "cases", "pkgs", "at_site", "in_storage", "under_way", "unscanned",
        (F.col("at_site") == F.col("cases")).alias("complete"), "first_delivery", "last_delivery", "alerts",
        F.coalesce("invoice_codes", none).alias("invoice_codes"), F.coalesce("failed_codes", none).alias("failed_codes"))


def case_consistency(conformed: DataFrame, cases: DataFrame, live: DataFrame, events: DataFrame, located: DataFrame,
                     catalog: Catalog) -> DataFrame:
    """Whether the sources of each case agree on its floor area, its route and its location."""
    areas = (conformed.where(F.col("quarantine_reason").isNull())
             .groupBy("sku").agg(F.count_distinct(F.when(F.col("sqm") > 0, F.col("sqm"))).cast("int").alias("area_values")))
    hop = F.try_element_at(_by_name(catalog, "kind"), F.col("location")).isin(*HOP_KINDS)
    hops = events.groupBy("sku").agg(F.size(F.collect_set(F.when(hop, F.col("location")))).alias("_hops"))
    waits = F.coalesce(location_key("location") == "pre arrival", F.lit(False))
    scanned = live.select("sku", waits.alias("_waits")).join(hops, "sku").select(
        "sku", F.when(F.col("_waits"), 0).otherwise(F.least(F.lit(4), F.col("_hops") + 1)).cast("int").alias("flow_scanned"))
    j = (cases.select("sku", F.col("flow_code").alias("flow_listed")).join(areas, "sku", "left").join(scanned, "sku", "left")
         .join(located.select("sku", F.col("verdict").alias("location_verdict")), "sku", "left"))
    verdict = F.col("location_verdict")
    j = j.withColumns({"area_ok": F.col("area_values") <= 1, "flow_ok": F.col("flow_listed") == F.col("flow_scanned"),
                       "location_ok": F.when(verdict == "AGREE", True).when(verdict == "CONFLICT", False)})
    agrees = [F.coalesce(F.col(c), F.lit(True)) for c in ("area_ok", "flow_ok", "location_ok")]
    return j.select("sku", "area_values", "flow_listed", "flow_scanned", "location_verdict", "area_ok", "flow_ok", "location_ok",
                    (agrees[0] & agrees[1] & agrees[2]).alias("consistent"))


def untraced_cases(stock: DataFrame, visits: DataFrame, events: DataFrame, live: DataFrame, cases: DataFrame,
                   catalog: Catalog) -> DataFrame:
    """Cases missing from the latest stock snapshot that no later visit or scan at another location explains."""
    code_of = F.try_element_at(_by_name(catalog, "location"), F.col("location"))
    names = F.create_map(*[F.lit(v) for x in catalog.locations for v in (x.location, x.display_name)])
    latest = stock.agg(F.max("last_seen")).first()[0]
    gone = stock.where(F.col("status") == ABSENT).select("sku", "last_location", "last_seen")
    # The last time a case was at each location tells whether it was there after it was last in stock.
    seen = (visits.select("sku", "location", "ts").unionByName(events.select("sku", code_of.alias("location"), F.col("scan_ts").alias("ts")))
            .where(F.col("location").isNotNull()).groupBy("sku", "location").agg(F.max("ts").alias("ts")))
    elsewhere = F.col("last_location").isNull() | (F.col("location") != F.col("last_location"))
    traced = gone.join(seen, "sku").where((F.col("ts") >= F.col("last_seen").cast("timestamp_ntz")) & elsewhere).select("sku").distinct()
    now = live.select("sku", F.col("location").alias("last_scan_location"), "last_scan_ts")
    return (gone.join(traced, "sku", "left_anti").join(now, "sku", "left")
            .join(cases.select("sku", "vendor_code", "qty", "gw_kg", "cbm"), "sku", "left")
            .select("sku", F.try_element_at(names, F.col("last_location")).alias("last_location"), "last_seen",
                    F.datediff(F.lit(latest), "last_seen").alias("days_missing"), "last_scan_location", "last_scan_ts",
                    "vendor_code", "qty", "gw_kg", "cbm"))


def _days(begin: str, end: str) -> Column:
    """Days with fractions between two timestamps without a time zone."""
    return F.expr(f"cast(cast({end} - {begin} as interval second) as decimal(20, 6))").cast("double") / 86400


def delivery_lead_times(cases: DataFrame, visits: DataFrame) -> DataFrame:
    """Per vendor and month of departure: median days at sea, in port and in all, and the 90% mark of the whole way.

    Medians are exact: all spans are sorted once and the middle ones are picked by rank, so no group is held in one task.
    """
    firsts = visits.groupBy("sku").agg(F.min("ts").alias("_stored"), F.min(F.when(F.col("kind") == SITE_KIND, F.col("ts"))).alias("_site"))
    keys = ["vendor_code", "month"]
    each = (cases.where(F.col("etd_atd").isNotNull()).join(firsts, "sku", "left")
            .select(F.coalesce("vendor_code", F.lit("UNKNOWN")).alias("vendor_code"), F.date_format("etd_atd", "yyyy-MM").alias("month"),
                    "_site", _days("etd_atd", "eta_ata").alias("sea"), _days("eta_ata", "_stored").alias("port"),
                    _days("etd_atd", "_site").alias("total")))
    bad = sum((F.coalesce(F.col(c) < 0, F.lit(False)).cast("int") for c in ("sea", "port", "total")), F.lit(0))
    counts = each.groupBy(*keys).agg(F.count(F.lit(1)).alias("cases"), F.count("_site").alias("delivered"),
                                     F.sum(bad).cast("long").alias("bad_spans"))
    spans = F.array(*[F.struct(F.lit(c).alias("span"), F.col(c).alias("days")) for c in ("sea", "port", "total")])
    long = each.select(*keys, F.inline(spans)).where(F.col("days") >= 0)
    ranked = global_rank(long, [*[F.asc(k) for k in keys], F.asc("span"), F.asc("days")], name="_rank")
    groups = ranked.groupBy(*keys, "span").agg((F.min("_rank") - 1).alias("_before"), F.count(F.lit(1)).alias("_n"))

    def pick(name: str, place: Column) -> Column:
        return F.struct(F.lit(name).alias("figure"), (F.col("_before") + place).cast("long").alias("_rank"))

    n = F.col("_n")
    wanted = groups.select(*keys, "span", F.inline(F.array(
        pick("half", F.floor((n + 1) / 2)), pick("half", F.floor(n / 2) + 1), pick("most", F.floor((n * 9 + 9) / 10)))))
    figures = wanted.join(ranked.select("_rank", "days"), "_rank")

    def figure(span: str, kind: str) -> Column:
        return F.avg(F.when((F.col("span") == span) & (F.col("figure") == kind), F.col("days")))

    found = figures.groupBy(*keys).agg(
        figure("sea", "half").alias("sea_days"), figure("port", "half").alias("port_days"), figure("total", "half").alias("total_days"),
        figure("total", "most").alias("total_days_p90"))
    return counts.join(found, keys, "left").select(
        *keys, "cases", "delivered", "sea_days", "port_days", "total_days", "total_days_p90", "bad_spans")
