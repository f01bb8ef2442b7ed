"""Floor-area ledger, storage charges, occupancy and billing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..functions import exact, exact_sum, location_key, month_of, ntz_literal, round_half_up
from ..functions.dates import EXACT
from ..session import stored
from ..sources.rules import Catalog
from .cases import code_of_display_map
from .movements import sorted_visits, visits_array


def area_inbound(store_visits: DataFrame) -> DataFrame:
    """Area received per (month, warehouse), transfer destinations included."""
    return store_visits.groupBy(month_of("ts").alias("month"), "location").agg(
        exact_sum("sqm_resolved").cast("double").alias("sqm_in")
    )


def area_outbound(out_events: DataFrame) -> DataFrame:
    """Area leaving per (month, warehouse): transfers plus every qualifying site exit."""
    return out_events.groupBy("month", "location").agg(exact_sum("sqm_resolved").cast("double").alias("sqm_out"))


def _store_attrs(catalog: Catalog) -> Column:
    return F.array(*[
        F.struct(F.lit(x.location).alias("location"), F.lit(x.capacity_sqm).cast("double").alias("capacity"),
                 F.lit(x.rate_sqm_month).cast("double").alias("rate"))
        for x in catalog.stores
    ])


def area_ledger(sqm_in: DataFrame, sqm_out: DataFrame, catalog: Catalog) -> DataFrame:
    """Months with activity x warehouses: in, out, net, running stock, capacity, utilisation.

    Areas are summed as exact decimals, so the running stock and the rounded
    utilisation do not depend on row order; outputs are doubles.
    """
    months = sqm_in.select("month").union(sqm_out.select("month")).distinct()
    grid = months.select("month", F.inline(_store_attrs(catalog)))
    g = grid.join(sqm_in, ["month", "location"], "left").join(sqm_out, ["month", "location"], "left")
    zero = F.lit(0).cast(EXACT)
    g = g.select("month", "location", "capacity", F.coalesce(exact("sqm_in"), zero).alias("sqm_in"),
                 F.coalesce(exact("sqm_out"), zero).alias("sqm_out"))
    g = g.withColumn("net", F.col("sqm_in") - F.col("sqm_out"))
    w = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("stock", F.sum("net").over(w))
    # Narrow decimal operands keep 16 decimals in the quotient before the half-up rounding.
    pct = (F.col("stock").cast("decimal(28,9)") * 100).cast("decimal(28,9)")
    util = F.round(F.try_divide(pct, F.col("capacity").cast("decimal(12,3)")), 2)
    return g.select(
        "month", "location", *[F.col(c).cast("double").alias(c) for c in ("sqm_in", "sqm_out", "net", "stock")],
        "capacity", util.cast("double").alias("utilisation_pct"),
    )


def area_charges(ledger: DataFrame, catalog: Catalog) -> DataFrame:
    """Running stock x monthly rate per warehouse, the month total, and a TOTAL row per month."""
    rates = F.create_map(*[F.lit(v) for x in catalog.stores for v in (x.location, x.rate_sqm_month)])
    c = ledger.select("month", "location", exact("stock").alias("stock"),
                      exact(F.try_element_at(rates, F.col("location"))).alias("rate"), "utilisation_pct")
    c = c.withColumn("charge", (F.col("stock") * F.col("rate")).cast(EXACT))
    c = c.withColumn("month_total", F.sum("charge").over(Window.partitionBy("month")))
    total = c.groupBy("month").agg(F.sum("stock").alias("stock"), F.sum("charge").alias("charge")).select(
        "month", F.lit("TOTAL").alias("location"), "stock", F.lit(0).cast(EXACT).alias("rate"), "charge",
        F.col("charge").alias("month_total"), F.lit(0.0).alias("utilisation_pct"),
    )
    out = c.select("month", "location", "stock", "rate", "charge", "month_total", "utilisation_pct").unionByName(total)
    return out.select("month", "location", *[F.col(x).cast("double").alias(x) for x in ("stock", "rate", "charge", "month_total")],
                      "utilisation_pct")


def charge_corrections(moves: DataFrame, catalog: Catalog) -> DataFrame:
    """Storage charges that each load date changes, by month and warehouse.

    ``moves`` has one row per area movement of a case version: ``month``,
    ``location``, ``sqm`` (negative when leaving), ``loaded_on`` and ``until``,
    the load date of the version that replaced it (null if none did). A
    replaced version is taken back on that date, so only sums of what each date changed are
    compared, never whole hubs. Charges are rounded to 4 decimals; a month without any movement has none.
    """
    signs = F.array(F.struct(F.col("loaded_on").alias("on"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("on"), F.lit(-1).alias("sign")))
    signed = F.when(F.col("sign") > 0, F.col("sqm")).otherwise(-F.col("sqm"))
    steps = stored(moves.select("month", "location", exact("sqm").alias("sqm"), F.inline(signs)).where(F.col("on").isNotNull())
                   .groupBy("on", "month", "location").agg(F.sum(signed).cast(EXACT).alias("net"), F.sum("sign").alias("moves")), "area-steps")
    # From here on there are load dates x months x warehouses at most; the months are those of a few years.
    months = F.array(*[F.lit(r[0]) for r in steps.select("month").distinct().collect()]).cast("array<string>")
    rates = F.array(*[F.struct(F.lit(x.location).alias("location"), F.lit(x.rate_sqm_month).cast("double").alias("rate")) for x in catalog.stores])
    grid = steps.select("on").distinct().select("on", F.explode(months).alias("month")).select("on", "month", F.inline(rates))
    g = grid.join(steps, ["on", "month", "location"], "left").fillna(0, ["moves"]).withColumn("net", F.coalesce("net", F.lit(0).cast(EXACT)))
    so_far = Window.partitionBy("location", "month").orderBy("on").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumns({"net": F.sum("net").over(so_far), "moves": F.sum("moves").over(so_far)})
    g = g.withColumns({"stock": F.sum("net").over(Window.partitionBy("location", "on").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)),
                       "listed": F.sum("moves").over(Window.partitionBy("month", "on")) > 0})
    charge = F.round((F.col("stock").cast(EXACT) * exact("rate")).cast(EXACT), 4)
    none = F.lit(0).cast("decimal(38,4)")
    g = g.withColumn("after", F.when(F.col("listed"), charge).otherwise(none).cast("decimal(38,4)"))
    g = g.withColumn("before", F.coalesce(F.lag("after").over(Window.partitionBy("location", "month").orderBy("on")), none))
    return g.where(F.col("after") != F.col("before")).select(
        F.col("on").alias("loaded_on"), "month", "location", F.col("before").cast("double").alias("charge_before"),
        F.col("after").cast("double").alias("charge_after"), (F.col("after") - F.col("before")).cast("double").alias("correction"))


def area_pivot(ledger: DataFrame, charges: DataFrame, catalog: Catalog) -> DataFrame:
    """One row per month, in/out/stock/charge side by side per warehouse."""
    j = ledger.join(charges.select("month", "location", "charge"), ["month", "location"], "left")
    codes = [x.location for x in catalog.stores]
    p = j.groupBy("month").pivot("location", codes).agg(
        F.first("sqm_in").alias("in"), F.first("sqm_out").alias("out"),
        F.first("stock").alias("stock"), F.first("charge").alias("charge"),
    )
    return p.select("month", *[F.col(f"{c}_{m}").cast("double").alias(f"{c}_{m}")
                               for c in codes for m in ("in", "out", "stock", "charge")])


def area_quality(cases: DataFrame) -> DataFrame:
    """Share of stated versus estimated floor areas."""
    a = cases.agg(
        F.count_if(F.col("sqm_source") == "ACTUAL").cast("long").alias("actual"),
        F.count_if(F.col("sqm_source") == "ESTIMATED").cast("long").alias("estimated"),
        F.count(F.lit(1)).alias("n"),
    )
    pa = round_half_up(F.try_divide(100.0 * F.col("actual"), F.col("n")), 2)
    pe = round_half_up(F.try_divide(100.0 * F.col("estimated"), F.col("n")), 2)
    return a.select("actual", "estimated", pa.alias("actual_pct"), pe.alias("estimated_pct"), pa.alias("score"))


def daily_occupancy(cases: DataFrame, catalog: Catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages held per day from each case's first visit day to ``as_of``.

    Consecutive stays of a case cover every day from its first visit, so each
    case adds +qty on its first visit day; a day spine and a running sum turn
    the daily deltas into occupancy without expanding cases into days.
    """
    as_of = F.lit(cfg.as_of)
    first_day = F.to_date(F.array_min(F.transform(visits_array(catalog), lambda v: v.ts)))
    starts = cases.select(first_day.alias("day"), "qty").where(F.col("day").isNotNull() & (F.col("day") <= as_of))
    deltas = starts.groupBy("day").agg(F.sum("qty").alias("delta"))
    spine = deltas.agg(F.min("day").alias("lo")).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), as_of)).alias("day")
    )
    d = spine.join(deltas, "day", "left").fillna(0, ["delta"])
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return d.select("day", F.sum("delta").over(w).cast("long").alias("pkgs"))


def daily_billing(occupancy: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Flat area per package and flat daily rate, with a running total."""
    area = F.col("pkgs") * F.lit(cfg.daily_area_per_pkg)
    b = occupancy.select("day", "pkgs", area.alias("area"), (area * F.lit(cfg.daily_rate)).alias("charge"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return b.withColumn("cumulative", F.sum("charge").over(w))


def billing_month_summary(billing: DataFrame) -> DataFrame:
    return billing.groupBy(month_of("day").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("pkgs").cast("long").alias("pkg_days"),
        F.sum("area").alias("area_days"), F.sum("charge").alias("total"), F.avg("charge").alias("mean_daily"),
        F.max("charge").alias("peak_daily"), F.min("charge").alias("low_daily"),
    )


def _month_bounds(month: str):
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, nxt


def store_stays(cases: DataFrame, catalog: Catalog, cfg: ReconConfig = DEFAULT, extra: tuple = ()) -> DataFrame:
    """Warehouse/offshore stays: from a visit to the next visit (by ts, list order), the last to the end of ``as_of``."""
    end = dt.datetime.combine(cfg.as_of, dt.time(23, 59, 59))
    sv = sorted_visits(catalog)
    stays = F.transform(sv, lambda v, i: F.struct(
        v.location.alias("location"), v.kind.alias("kind"), v.ts.alias("start_ts"),
        F.coalesce(F.get(sv, i + 1).ts, ntz_literal(end)).alias("end_ts"),
    ))
    s = cases.select("sku", *extra, F.explode(F.filter(stays, lambda x: x.kind.isin("warehouse", "offshore"))).alias("_s"))
    return s.select("sku", *extra, "_s.location", "_s.start_ts", "_s.end_ts")


def overlapping(stays: DataFrame, month: str) -> DataFrame:
    start, nxt = _month_bounds(month)
    return stays.where((F.col("start_ts") < ntz_literal(nxt)) & (F.col("end_ts") >= ntz_literal(start)))


def volume_billing(cases: DataFrame, catalog: Catalog, month: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One month's volume bill per warehouse, with a TOTAL row."""
    rates = {x.location: x.rate_volume for x in catalog.stores if x.rate_volume is not None}
    st = overlapping(store_stays(cases, catalog, cfg, extra=("cbm",)), month)
    st = st.where(F.col("location").isin(*rates)) if rates else st.where(F.lit(False))
    per_case = st.groupBy("location", "sku").agg(F.first(F.coalesce("cbm", F.lit(0.0))).alias("cbm"))
    rate_map = F.create_map(*[F.lit(v) for k, r in rates.items() for v in (k, r)]) if rates else None
    agg = per_case.groupBy("location").agg(F.count(F.lit(1)).cast("long").alias("cases"), F.sum("cbm").alias("cbm"))
    agg = agg.withColumn("area", F.col("cbm") / F.lit(cfg.cbm_per_sqm))
    agg = agg.withColumn("rate", F.try_element_at(rate_map, F.col("location")).cast("double") if rates else F.lit(None).cast("double"))
    agg = agg.withColumn("cost", F.col("area") * F.col("rate"))
    band = (F.when(F.col("area") < 100, "S").when(F.col("area") < 500, "M").when(F.col("area") < 1000, "L").otherwise("XL"))
    rows = agg.withColumn("band", band)
    total = rows.agg(F.sum("cases").cast("long").alias("cases"), F.sum("cbm").alias("cbm"), F.sum("area").alias("area"),
                     F.sum("cost").alias("cost")).where(F.col("cases").isNotNull())
    total = total.select(F.lit("TOTAL").alias("location"), "cases", "cbm", "area",
                         F.when(F.col("area") != 0, F.col("cost") / F.col("area")).alias("rate"), "cost",
                         F.lit(None).cast("string").alias("band"))
    return rows.select("location", "cases", "cbm", "area", "rate", "cost", "band").unionByName(total)


def io_net_summary(in_events: DataFrame, out_events: DataFrame, month: str) -> DataFrame:
    """Distinct cases and their volume moving in and out of each location in one month."""
    def side(ev: DataFrame, tag: str) -> DataFrame:
        per_case = ev.where(F.col("month") == month).groupBy("location", "sku").agg(
            F.first(F.coalesce("cbm", F.lit(0.0))).alias("cbm"))
        return per_case.groupBy("location").agg(F.count(F.lit(1)).cast("long").alias(f"cases_{tag}"),
                                                 F.sum("cbm").alias(f"cbm_{tag}"))
    j = side(in_events, "in").join(side(out_events, "out"), "location", "full_outer")
    j = j.fillna(0, ["cases_in", "cases_out"]).fillna(0.0, ["cbm_in", "cbm_out"])
    return j.select("location", "cases_in", "cbm_in", "cases_out", "cbm_out",
                    (F.col("cases_in") - F.col("cases_out")).alias("net_cases"),
                    (F.col("cbm_in") - F.col("cbm_out")).alias("net_cbm"))


def stored_cases(cases: DataFrame, catalog: Catalog, month: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases with a warehouse/offshore stay overlapping ``month`` (one row each)."""
    st = overlapping(store_stays(cases, catalog, cfg), month).select("sku").distinct()
    return cases.join(st, "sku", "left_semi")


def occupancy_by_location(cases: DataFrame, catalog: Catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages held per (warehouse, day), billed at the volume rate spread over the days of the month.

    Each warehouse/offshore stay covers its visit day up to the day before the
    next visit of the case (any location, sites included), the last stay up to
    ``as_of``. Stays add +qty on their first day and -qty the day after their
    last; a running sum over a (location x day) spine gives occupancy, so no
    case is expanded into days. Only locations with a volume rate are billed.
    """
    rates = {x.location: x.rate_volume for x in catalog.stores if x.rate_volume is not None}
    if not rates:
        return cases.sparkSession.createDataFrame(
            [], "location string, day date, pkgs bigint, area double, daily_rate double, charge double")
    as_of = F.lit(cfg.as_of)
    sv = sorted_visits(catalog)
    stays = F.transform(sv, lambda v, i: F.struct(
        v.location.alias("location"), F.to_date(v.ts).alias("first_day"),
        F.coalesce(F.to_date(F.get(sv, i + 1).ts), F.date_add(as_of, 1)).alias("end_day"),
    ))
    s = cases.select("qty", F.explode(F.filter(stays, lambda x: x.location.isin(*rates))).alias("_s"))
    s = s.select("qty", "_s.location", "_s.first_day", F.least(F.col("_s.end_day"), F.date_add(as_of, 1)).alias("end_day"))
    s = s.where((F.col("first_day") < F.col("end_day")) & (F.col("first_day") <= as_of))
    deltas = s.select("location", F.col("first_day").alias("day"), F.col("qty").alias("d")).unionByName(
        s.where(F.col("end_day") <= as_of).select("location", F.col("end_day").alias("day"), (-F.col("qty")).alias("d")))
    deltas = deltas.groupBy("location", "day").agg(F.sum("d").alias("d"))
    spine = deltas.groupBy("location").agg(F.min("day").alias("lo")).select(
        "location", F.explode(F.sequence(F.col("lo"), as_of)).alias("day"))
    occ = spine.join(deltas, ["location", "day"], "left").fillna(0, ["d"])
    w = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    occ = occ.withColumn("pkgs", F.sum("d").over(w).cast("long"))
    rate = F.create_map(*[F.lit(v) for k, r in rates.items() for v in (k, r)])
    daily_rate = F.try_element_at(rate, F.col("location")) / F.dayofmonth(F.last_day("day"))
    area = F.col("pkgs") * F.lit(cfg.daily_area_per_pkg)
    return occ.select("location", "day", "pkgs", area.alias("area"), daily_rate.alias("daily_rate"),
                      (area * daily_rate).alias("charge"))


def storage_bill_check(lines: DataFrame, charges: DataFrame, catalog: Catalog) -> DataFrame:
    """Invoiced storage per month and warehouse against the ledger's charge, with lines billed twice.

    A line is repeated when it equals one with a smaller ``line_id`` in every
    other column. Copies are counted in aggregates that combine map-side, so a
    line repeated very often is not gathered in one task.
    """
    unknown = F.lit("UNKNOWN")
    content = [c for c in lines.columns if c != "line_id"]
    storage = lines.where(location_key("category") == "storage")
    copies = storage.groupBy(*content).agg(F.count(F.lit(1)).alias("lines"))
    month = F.coalesce(month_of("operation_date"), unknown)
    place = F.coalesce(F.try_element_at(code_of_display_map(catalog), location_key("location")), unknown)
    n, again = F.col("lines"), F.col("lines") - 1
    # Narrow operands keep all decimals in the products.
    amount = F.coalesce(F.col("amount_aed"), F.lit(0.0)).cast("decimal(24,9)")
    billed = copies.groupBy(month.alias("month"), place.alias("location")).agg(
        F.sum(n).alias("lines"), F.sum(again).alias("repeated_lines"),
        exact_sum(amount * n.cast("decimal(12,0)")).alias("billed"), exact_sum(amount * again.cast("decimal(12,0)")).alias("repeated_amount"))
    expected = charges.where(F.col("location") != "TOTAL").select("month", "location", exact("charge").alias("expected"))
    zero = F.lit(0)
    j = billed.join(expected, ["month", "location"], "full_outer")
    j = j.select("month", "location", *[F.coalesce(c, zero).cast("long").alias(c) for c in ("lines", "repeated_lines")],
                 *[exact(F.coalesce(c, zero)).alias(c) for c in ("billed", "repeated_amount", "expected")])
    return j.select("month", "location", "lines", "repeated_lines", *[F.col(c).cast("double").alias(c) for c in (
        "billed", "repeated_amount", "expected")], (F.col("billed") - F.col("expected")).cast("double").alias("diff"))
