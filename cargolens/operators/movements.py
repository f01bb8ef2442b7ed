"""Movements and routes derived from the wide case table.

Each case row carries all of its visits, so visits, transfers, inbound and
outbound events are computed inside the row with higher-order array
functions and exploded afterwards; the only shuffles are the final
aggregates (which combine map-side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, SITE_KIND, STORE_KINDS, ReconConfig
from ..functions import month_of, round_half_up, whole_days_between
from ..sources.rules import Catalog

# Locations whose mean outgoing dwell the route KPIs report ('Port' is the route start).
ROUTE_DWELL_LOCATIONS = ("Port", "hazmat_yard", "port_indoor", "central_indoor", "port_outdoor")
# Location left out of the list-order date check (a courier depot is visited out of order).
ORDER_CHECK_EXCLUDED = ("courier_depot",)
PORT = "Port"

_XFER_TYPE = "array<struct<from_location:string,to_location:string,ts:timestamp_ntz,to_ts:timestamp_ntz>>"


def visits_array(catalog: Catalog, source: str = "") -> Column:
    """Non-null visits of a case row, in catalog list order.

    Struct fields start with (ts, list_ord) so ``sort_array`` orders visits
    by time with list order breaking ties.
    """
    arr = F.array(*[
        F.struct(
            F.col(source + x.location).alias("ts"), F.lit(x.list_ord).alias("list_ord"),
            F.lit(x.location).alias("location"), F.lit(x.display_name).alias("display_name"),
            F.lit(x.kind).alias("kind"), F.lit(x.priority).alias("priority"),
        )
        for x in catalog.locations
    ])
    return F.filter(arr, lambda v: v.ts.isNotNull())


def sorted_visits(catalog: Catalog) -> Column:
    return F.sort_array(visits_array(catalog))


def transfers_array(catalog: Catalog, lanes) -> Column:
    """Same-day moves on listed lanes that pass the priority rule or the whitelist.

    The priority rule only depends on the rule tables, so it is resolved while
    the plan is built; the row only checks that both cells share a date.
    """
    prio = {x.location: x.priority for x in catalog.locations}
    allowed = [
        ln for ln in lanes
        if ln.from_location in prio and ln.to_location in prio
        and (ln.whitelisted or prio[ln.from_location] > prio[ln.to_location])
    ]
    if not allowed:
        return F.array().cast(_XFER_TYPE)
    arr = F.array(*[
        F.struct(
            F.lit(ln.from_location).alias("from_location"), F.lit(ln.to_location).alias("to_location"),
            F.col(ln.from_location).alias("ts"), F.col(ln.to_location).alias("to_ts"),
        )
        for ln in allowed
    ])
    return F.filter(
        arr,
        lambda t: t.ts.isNotNull() & t.to_ts.isNotNull() & (F.to_date(t.ts) == F.to_date(t.to_ts)),
    )


def with_movement_arrays(cases: DataFrame, catalog: Catalog, lanes) -> DataFrame:
    """Adds ``_visits`` (list order) and ``_xfers`` to every case row."""
    return cases.withColumns({"_visits": visits_array(catalog), "_xfers": transfers_array(catalog, lanes)})


def visits(cases: DataFrame, catalog: Catalog, extra: tuple = ()) -> DataFrame:
    """One row per visited location, ``seq`` numbering visits by (ts, list_ord)."""
    v = cases.select("sku", *extra, F.posexplode(sorted_visits(catalog)).alias("_pos", "_v"))
    return v.select(
        "sku", F.col("_v.location").alias("location"), F.col("_v.kind").alias("kind"),
        F.col("_v.list_ord").alias("list_ord"), F.col("_v.ts").alias("ts"),
        (F.col("_pos") + 1).cast("int").alias("seq"), *extra,
        F.col("_v.display_name").alias("display_name"), F.col("_v.priority").alias("priority"),
    )


def transfers(cases: DataFrame, catalog: Catalog, lanes, extra: tuple = ()) -> DataFrame:
    """One row per (case, lane) transfer, dated at the source cell."""
    t = cases.select("sku", "qty", *extra, F.explode(transfers_array(catalog, lanes)).alias("_t"))
    return t.select(
        "sku", F.col("_t.from_location").alias("from_location"), F.col("_t.to_location").alias("to_location"),
        F.col("_t.ts").alias("ts"), month_of(F.col("_t.ts")).alias("month"), F.col("qty").cast("int").alias("qty"),
        *extra,
    )


def _store(v: Column) -> Column:
    return v.kind.isin(*STORE_KINDS)


def inbound_events(cases: DataFrame, catalog: Catalog, lanes, extra: tuple = ()) -> DataFrame:
    """Warehouse/offshore arrivals that are not the destination of a transfer of the same case.

    ``new_case`` marks one arrival of each case and ``new_in_month`` one in each of its months, so
    that cases can be counted by adding up.
    """
    df = with_movement_arrays(cases, catalog, lanes)
    dests = F.transform(F.col("_xfers"), lambda t: t.to_location)
    arrivals = F.filter(F.col("_visits"), lambda v: _store(v) & ~F.array_contains(dests, v.location))
    months = F.transform("_arrivals", lambda v: month_of(v.ts))
    e = df.withColumn("_arrivals", arrivals).select("sku", "qty", *extra, months.alias("_months"), F.posexplode("_arrivals").alias("_i", "_v"))
    month = month_of(F.col("_v.ts"))
    return e.select(
        "sku", F.col("_v.location").alias("location"), F.col("_v.ts").alias("ts"), month.alias("month"), "qty", *extra,
        (F.col("_i") == 0).alias("new_case"), (F.array_position("_months", month) == F.col("_i") + 1).alias("new_in_month"),
    )


def site_exits(catalog: Catalog, first_only: bool) -> Column:
    """Exits to a site: store visits, not a transfer source, with a strictly later site visit.

    Each exit is dated at the earliest later site visit. ``first_only`` keeps
    the first such warehouse in list order (movement counts); otherwise all
    of them (area accounting).
    """
    srcs = F.transform(F.col("_xfers"), lambda t: t.from_location)
    sites = F.filter(F.col("_visits"), lambda v: v.kind == SITE_KIND)
    cands = F.filter(F.col("_visits"), lambda v: _store(v) & ~F.array_contains(srcs, v.location))
    exits = F.filter(
        F.transform(
            cands,
            lambda w: F.struct(
                w.location.alias("location"),
                F.array_min(F.transform(F.filter(sites, lambda s: s.ts > w.ts), lambda s: s.ts)).alias("ts"),
            ),
        ),
        lambda e: e.ts.isNotNull(),
    )
    return F.slice(exits, 1, 1) if first_only else exits


def outbound_events(cases: DataFrame, catalog: Catalog, lanes, first_exit_only: bool = True,
                    extra: tuple = ()) -> DataFrame:
    """Every transfer at its source, plus site exits (see ``site_exits``)."""
    df = with_movement_arrays(cases, catalog, lanes)
    xfers = F.transform(
        F.col("_xfers"), lambda t: F.struct(t.from_location.alias("location"), t.ts.alias("ts"),
                                            F.lit("transfer").alias("event"))
    )
    exits = F.transform(
        site_exits(catalog, first_exit_only),
        lambda e: F.struct(e.location.alias("location"), e.ts.alias("ts"), F.lit("exit").alias("event")),
    )
    e = df.select("sku", "qty", *extra, F.explode(F.concat(xfers, exits)).alias("_e"))
    return e.select(
        "sku", F.col("_e.location").alias("location"), F.col("_e.ts").alias("ts"),
        month_of(F.col("_e.ts")).alias("month"), F.col("_e.event").alias("event"), "qty", *extra,
    )


def _with_totals(df: DataFrame, *sums: Column) -> DataFrame:
    """Sums by (location, month), with 'ALL' totals made from them: rows are not repeated for each total."""
    each = df.groupBy("location", "month").agg(*sums)
    return each.cube("location", "month").agg(*[F.sum(c).cast("long").alias(c) for c in each.columns[2:]]).withColumns({
        "location": F.coalesce(F.col("location"), F.lit("ALL")), "month": F.coalesce(F.col("month"), F.lit("ALL"))})


def inbound_totals(events: DataFrame) -> DataFrame:
    """Packages and distinct cases by (location, month) with 'ALL' totals, from all inbound events.

    A case arrives at a location once, so its arrivals count it there; over all
    locations the marked ones do.
    """
    totals = _with_totals(events, F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("arrivals"),
                          F.count_if("new_in_month").alias("in_month"), F.count_if("new_case").alias("in_all"))
    cases = F.when(F.col("location") != "ALL", F.col("arrivals")).when(F.col("month") != "ALL", F.col("in_month")).otherwise(F.col("in_all"))
    return totals.select("location", "month", "qty", cases.alias("cases"))


def outbound_totals(events: DataFrame) -> DataFrame:
    """Packages and event counts by (location, month) with 'ALL' totals."""
    return _with_totals(events, F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("events")).select("location", "month", "qty", "events")


def direct_delivery(cases_with_flow: DataFrame, catalog: Catalog) -> DataFrame:
    """Site visits of cases routed straight from port to site (flow code 1)."""
    direct = cases_with_flow.where(F.col("flow_code") == 1)
    sites = F.filter(visits_array(catalog), lambda v: v.kind == SITE_KIND)
    e = direct.select("sku", "qty", F.explode(sites).alias("_v"))
    return e.select(
        "sku", F.col("_v.location").alias("site"), F.col("_v.ts").alias("ts"),
        month_of(F.col("_v.ts")).alias("month"), F.col("qty").cast("int").alias("qty"),
    )


def route_segments(cases: DataFrame, catalog: Catalog) -> DataFrame:
    """Consecutive legs Port -> first visit -> ... with whole elapsed days of dwell."""
    sv = sorted_visits(catalog)
    segs = F.transform(
        sv,
        lambda v, i: F.struct(
            (i + 1).alias("seg"),
            F.when(i == 0, F.lit(PORT)).otherwise(sv[i - 1].location).alias("from_location"),
            v.location.alias("to_location"),
            F.when(i == 0, v.ts).otherwise(sv[i - 1].ts).alias("start_ts"),
            v.ts.alias("end_ts"),
        ),
    )
    s = cases.select("sku", "pkg", F.explode(segs).alias("_s"))
    return s.select(
        "sku", F.col("_s.seg").cast("int").alias("seg"), F.col("_s.from_location").alias("from_location"),
        F.col("_s.to_location").alias("to_location"), F.col("_s.start_ts").alias("start_ts"),
        F.col("_s.end_ts").alias("end_ts"),
        whole_days_between(F.col("_s.start_ts"), F.col("_s.end_ts")).alias("dwell_days"),
        F.coalesce(F.col("pkg"), F.lit(1)).cast("int").alias("pkg_weight"),
    )


def route_edges(segments: DataFrame) -> DataFrame:
    """Packages and legs per (from, to), with 0-based node ids of the sorted names."""
    edges = segments.groupBy("from_location", "to_location").agg(
        F.sum("pkg_weight").cast("long").alias("pkgs"), F.count(F.lit(1)).cast("long").alias("segments")
    )
    # Node names are catalog codes plus 'Port': a bounded set, numbered after aggregation.
    names = (
        edges.select(F.col("from_location").alias("name"))
        .union(edges.select(F.col("to_location").alias("name")))
        .distinct()
    )
    ids = names.select("name", (F.row_number().over(_global_order("name")) - 1).cast("int").alias("id"))
    ids = F.broadcast(ids)
    return (
        edges.join(ids.withColumnsRenamed({"name": "from_location", "id": "from_id"}), "from_location")
        .join(ids.withColumnsRenamed({"name": "to_location", "id": "to_id"}), "to_location")
        .select("from_location", "to_location", "pkgs", "segments", "from_id", "to_id")
    )


def _global_order(col: str):
    from pyspark.sql import Window
    return Window.orderBy(F.col(col).cast("binary"))


def route_kpis(cases_with_flow: DataFrame, segments: DataFrame, catalog: Catalog) -> DataFrame:
    """Offshore touch %, direct delivery %, mean dwell leaving key locations."""
    offshore = [x.location for x in catalog.locations if x.kind == "offshore"]
    touches = F.exists(visits_array(catalog), lambda v: v.location.isin(*offshore)) if offshore else F.lit(False)
    per_case = cases_with_flow.agg(
        F.count_if(F.col("visit_count") > 0).alias("routed"),
        F.count_if((F.col("visit_count") > 0) & touches).alias("touch"),
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("flow_code") == 1).alias("direct"),
    )
    dwell = segments.agg(*[
        F.avg(F.when(F.col("from_location") == loc, F.col("dwell_days"))).alias(f"dwell_{loc.lower()}")
        for loc in ROUTE_DWELL_LOCATIONS
    ])
    case_rows = F.array(
        F.struct(F.lit("offshore_touch_pct").alias("kpi"), F.try_divide(100.0 * F.col("touch"), F.col("routed")).alias("value")),
        F.struct(F.lit("direct_pct").alias("kpi"), F.try_divide(100.0 * F.col("direct"), F.col("cases")).alias("value")),
    )
    dwell_rows = F.array(*[
        F.struct(F.lit(f"dwell_{loc.lower()}").alias("kpi"), F.col(f"dwell_{loc.lower()}").cast("double").alias("value"))
        for loc in ROUTE_DWELL_LOCATIONS
    ])
    out = per_case.select(F.inline(case_rows)).unionByName(dwell.select(F.inline(dwell_rows)))
    return out.select("kpi", round_half_up(F.col("value"), 2).alias("value"))


def flow_violations(cases_raw: DataFrame, catalog: Catalog) -> DataFrame:
    """Cases with an unreadable (1970) date or dates decreasing in list order."""
    checked = [x.location for x in catalog.locations if x.location not in ORDER_CHECK_EXCLUDED]
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    raw = F.array(*[F.col("raw_" + c) for c in checked])
    bad = F.exists(raw, lambda x: x == zero)
    seq = F.filter(raw, lambda x: x.isNotNull() & (x != zero))
    out_of_order = seq != F.array_sort(seq)
    return cases_raw.select(
        "sku", F.when(bad, F.lit("bad_date")).when(out_of_order, F.lit("out_of_order")).alias("reason")
    ).where(F.col("reason").isNotNull())


def location_as_of(cases: DataFrame, catalog: Catalog, dates=None, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Latest visit on or before each date (end of day); ties by smallest priority number."""
    dates = dates or cfg.as_of_dates
    v = visits_array(catalog)

    def at(d: dt.date) -> Column:
        limit = F.lit(d + dt.timedelta(days=1)).cast("timestamp_ntz")
        best = F.array_max(F.transform(
            F.filter(v, lambda x: x.ts < limit),
            lambda x: F.struct(x.ts.alias("ts"), (-x.priority).alias("np"), x.display_name.alias("place")),
        ))
        return F.struct(F.lit(d).alias("as_of"), F.coalesce(best.getField("place"), F.lit("Unknown")).alias("location"),
                        best.getField("ts").alias("visit_ts"))

    return cases.select("sku", F.inline(F.array(*[at(d) for d in dates])))


def time_reversal(catalog: Catalog) -> Column:
    """True when some site visit is earlier than some warehouse/offshore visit."""
    v = visits_array(catalog)
    latest_store = F.array_max(F.transform(F.filter(v, _store), lambda x: x.ts))
    return F.coalesce(F.exists(F.filter(v, lambda x: x.kind == SITE_KIND), lambda s: s.ts < latest_store),
                      F.lit(False))
