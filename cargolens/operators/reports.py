"""Monthly movement reports, cross-checks and KPI gates.

Grids (month x location) are built from an aggregated month range and a
literal location list, so no report ever joins raw rows against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, SITE_KIND, STORE_KINDS, ReconConfig
from ..functions import month_of, round_half_up
from ..sources.rules import Catalog
from .movements import visits_array


def month_spine(months: DataFrame, col: str = "month") -> DataFrame:
    """Every ``yyyy-MM`` from the smallest to the largest month of ``months``, no gaps."""
    bounds = months.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    seq = F.sequence(F.to_date(F.concat(F.col("lo"), F.lit("-01"))),
                     F.to_date(F.concat(F.col("hi"), F.lit("-01"))), F.expr("INTERVAL 1 MONTH"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(seq).alias("_d")).select(
        month_of(F.col("_d")).alias("month")
    )


def with_locations(df: DataFrame, codes: list, name: str = "location") -> DataFrame:
    """Pair every row with every listed location (a literal list, so no join)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(c) for c in codes])))


def inbound_pivot(visits: DataFrame, catalog: Catalog) -> DataFrame:
    """Month x location sums of raw packages over all visits, zero-filled."""
    codes = [x.location for x in catalog.locations if x.kind != "buffer"]
    v = visits.withColumn("month", month_of("ts"))
    piv = v.groupBy("month").pivot("location", codes).agg(F.sum("pkg"))
    out = month_spine(v).join(piv, "month", "left")
    return out.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in codes])


def warehouse_monthly(inbound: DataFrame, transfers: DataFrame, outbound: DataFrame,
                      catalog: Catalog) -> DataFrame:
    """In (inbound + transfers in) and out per month and warehouse, with totals."""
    stores = [x.location for x in catalog.stores]
    ev = (
        inbound.select("month", "location", F.col("qty").alias("qin"), F.lit(0).alias("qout"))
        .unionByName(transfers.select("month", F.col("to_location").alias("location"),
                                      F.col("qty").alias("qin"), F.lit(0).alias("qout")))
        .unionByName(outbound.select("month", "location", F.lit(0).alias("qin"), F.col("qty").alias("qout")))
    )
    agg = ev.groupBy("month", "location").agg(F.sum("qin").alias("qin"), F.sum("qout").alias("qout"))
    grid = with_locations(month_spine(ev), stores).join(agg, ["month", "location"], "left")
    grid = grid.select("month", "location", F.coalesce("qin", F.lit(0)).alias("qin"),
                       F.coalesce("qout", F.lit(0)).alias("qout"))
    out = grid.cube("month", "location").agg(F.sum("qin").alias("qty_in"), F.sum("qout").alias("qty_out"))
    return out.select(
        F.coalesce("month", F.lit("Total")).alias("month"), F.coalesce("location", F.lit("Total")).alias("location"),
        F.col("qty_in").cast("long"), F.col("qty_out").cast("long"),
    )


def site_monthly(cases_visits: DataFrame, catalog: Catalog) -> DataFrame:
    """Raw packages arriving at the site that is also the final location, with running stock.

    ``cases_visits``: visits with the case's ``pkg`` and ``final_location``.
    """
    sites = [x.location for x in catalog.sites]
    arr = cases_visits.where((F.col("kind") == SITE_KIND) & (F.col("display_name") == F.col("final_location")))
    arr = arr.withColumn("month", month_of("ts"))
    agg = arr.groupBy("month", "location").agg(F.sum("pkg").alias("arrivals"))
    grid = with_locations(month_spine(arr), sites).join(agg, ["month", "location"], "left")
    grid = grid.select("month", F.col("location").alias("site"),
                       F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"))
    w = Window.partitionBy("site").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    monthly = grid.withColumn("stock", F.sum("arrivals").over(w).cast("long"))
    total = grid.groupBy("site").agg(F.sum("arrivals").cast("long").alias("arrivals")).select(
        F.lit("Total").alias("month"), "site", "arrivals", F.col("arrivals").alias("stock")
    )
    return monthly.unionByName(total)


def most_filled_location(cases: DataFrame, catalog: Catalog) -> str | None:
    """Location column with the most non-null cells (ties by list order).

    One aggregate row of bounded width is read back to pick a column.
    """
    row = cases.agg(*[F.count(F.col(x.location)).alias(x.location) for x in catalog.locations]).first()
    best, best_n = None, 0
    for x in catalog.locations:
        if row[x.location] > best_n:
            best, best_n = x.location, row[x.location]
    return best


def inventory_crosscheck(cases: DataFrame, visits: DataFrame, catalog: Catalog) -> DataFrame:
    """Packages by stated location and month of the main location column vs. by physical arrival."""
    p = most_filled_location(cases, catalog)
    if p is None:
        status = cases.select(F.lit(None).cast("string").alias("location"),
                              F.lit(None).cast("string").alias("month"),
                              F.lit(0).cast("long").alias("status_pkg")).where(F.lit(False))
    else:
        status = (
            cases.where(F.col(p).isNotNull() & (F.col("final_location") != "Unknown"))
            .groupBy(F.col("final_location").alias("location"), month_of(F.col(p)).alias("month"))
            .agg(F.coalesce(F.sum("pkg"), F.lit(0)).cast("long").alias("status_pkg"))
        )
    physical = visits.groupBy(F.col("display_name").alias("location"), month_of("ts").alias("month")).agg(
        F.sum("pkg").cast("long").alias("physical_pkg")
    )
    j = status.join(physical, ["location", "month"], "full_outer")
    s, ph = F.coalesce("status_pkg", F.lit(0)), F.coalesce("physical_pkg", F.lit(0))
    return j.select(
        "location", "month", s.cast("long").alias("status_pkg"), ph.cast("long").alias("physical_pkg"),
        F.least(s, ph).cast("long").alias("verified"), (s - ph).cast("long").alias("diff"),
        (F.abs(s - ph) > 10).alias("flagged"),
    )


def balance_check(inbound_total: DataFrame, outbound_total: DataFrame, cases: DataFrame,
                  crosscheck: DataFrame, catalog: Catalog) -> DataFrame:
    """In, out and current warehouse stock balance, with the accuracy gate."""
    store_names = [x.display_name for x in catalog.stores]
    parts = (
        inbound_total.where((F.col("location") == "ALL") & (F.col("month") == "ALL"))
        .select(F.col("qty").alias("v"), F.lit("in").alias("k"))
        .unionByName(outbound_total.where((F.col("location") == "ALL") & (F.col("month") == "ALL"))
                     .select(F.col("qty").alias("v"), F.lit("out").alias("k")))
        .unionByName(cases.where(F.col("final_location").isin(*store_names))
                     .agg(F.sum("qty").cast("long").alias("v")).select("v", F.lit("inv").alias("k")))
        .unionByName(crosscheck.agg(F.count_if("flagged").cast("long").alias("v")).select("v", F.lit("flags").alias("k")))
    )
    one = parts.agg(*[F.coalesce(F.max(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("long").alias(k)
                      for k in ("in", "out", "inv", "flags")])
    net = F.col("in") - F.col("out")
    gap = F.abs(net - F.col("inv"))
    acc = round_half_up(100.0 * (1 - gap / F.greatest(net, F.lit(1))), 2)
    return one.select(
        F.col("in").alias("total_in"), F.col("out").alias("total_out"), F.col("inv").alias("inventory"),
        gap.cast("long").alias("gap"), acc.alias("accuracy_pct"),
        (F.col("in") >= F.col("out")).alias("in_ge_out"), (gap <= 0.05 * net).alias("within_5pct"),
        (F.col("flags") == 0).alias("no_flags"),
    ).withColumn("passed", F.col("in_ge_out") & F.col("within_5pct") & F.col("no_flags") & (F.col("accuracy_pct") >= 95))


def kpi_thresholds(cases: DataFrame, crosscheck: DataFrame, balance: DataFrame) -> DataFrame:
    """The report's three gates as PASS/FAIL rows."""
    acc = cases.agg(round_half_up(100.0 * F.coalesce(F.sum("pkg"), F.lit(0)) / F.count(F.lit(1)), 2).alias("value"))
    flags = crosscheck.agg(F.count_if("flagged").cast("double").alias("value"))
    bal = balance.select((F.col("total_in") - F.col("total_out")).cast("double").alias("value"))
    return (
        acc.select(F.lit("pkg_accuracy").alias("kpi"), "value", F.when(F.col("value") >= 99, "PASS").otherwise("FAIL").alias("status"))
        .unionByName(flags.select(F.lit("discrepancies").alias("kpi"), "value",
                                  F.when(F.col("value") == 0, "PASS").otherwise("FAIL").alias("status")))
        .unionByName(bal.select(F.lit("in_out_balance").alias("kpi"), "value",
                                F.when(F.col("value") >= 0, "PASS").otherwise("FAIL").alias("status")))
    )


def share_by_dimensions(df: DataFrame, dims: dict, measures: list | None = None, pct_digits: int = 2) -> DataFrame:
    """Counts (and optional sums) overall and per dimension value, with share of all rows.

    ``dims`` maps a dimension name to its value expression; the overall row is
    dimension 'all', value 'ALL'. One pass with grouping sets.
    """
    measures = measures or []
    cols = {f"_d_{k}": v.cast("string") for k, v in dims.items()}
    base = df.select(*[v.alias(k) for k, v in cols.items()], *[m[1].alias(m[0]) for m in measures])
    keys = list(cols)
    sets = [[]] + [[k] for k in keys]
    aggs = [F.count(F.lit(1)).cast("long").alias("cases")] + [m[2](F.col(m[0])).alias(m[0]) for m in measures]
    g = base.groupingSets(sets, *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    dim = F.lit("all")
    val = F.lit("ALL")
    n = len(keys)
    for i, (name, k) in enumerate(zip(dims, keys)):
        # grouping_id has bit (n - 1 - i) clear when key i is grouped
        only_i = (1 << n) - 1 - (1 << (n - 1 - i))
        dim = F.when(F.col("_gid") == only_i, F.lit(name)).otherwise(dim)
        val = F.when(F.col("_gid") == only_i, F.col(k)).otherwise(val)
    total = F.max(F.when(F.col("_gid") == (1 << n) - 1, F.col("cases"))).over(Window.partitionBy(F.lit(0)))
    out = g.select(dim.alias("dimension"), val.alias("value"), "cases", *[m[0] for m in measures],
                   round_half_up(100.0 * F.col("cases") / total, pct_digits).alias("pct"))
    return out


def transaction_summary(cases: DataFrame) -> DataFrame:
    """Cases overall, per vendor and per flow code, with shares."""
    out = share_by_dimensions(cases, {
        "vendor": F.coalesce(F.col("vendor_code"), F.lit("UNKNOWN")),
        "flow": F.col("flow_code").cast("string"),
    })
    return out.select("dimension", "value", "cases", "pct")


def status_split(cases: DataFrame, catalog: Catalog) -> DataFrame:
    """Top ten final locations, and cases at warehouses, at sites and both."""
    counts = cases.groupBy(F.col("final_location").alias("location")).agg(F.count(F.lit(1)).cast("long").alias("cases"))
    top = counts.orderBy(F.desc("cases"), F.asc("location")).limit(10)
    top = top.select(F.lit("top").alias("row_type"), "location",
                     F.row_number().over(Window.orderBy(F.desc("cases"), F.asc("location"))).cast("int").alias("rank"),
                     "cases")
    stores = [x.display_name for x in catalog.stores]
    sites = [x.display_name for x in catalog.sites]
    tot = cases.agg(
        F.count_if(F.col("final_location").isin(*stores)).cast("long").alias("warehouse"),
        F.count_if(F.col("final_location").isin(*sites)).cast("long").alias("site"),
    )
    rows = F.array(*[
        F.struct(F.lit(k).alias("row_type"), F.lit("ALL").alias("location"), F.lit(None).cast("int").alias("rank"),
                 v.alias("cases"))
        for k, v in (("warehouse", F.col("warehouse")), ("site", F.col("site")),
                     ("in_place", F.col("warehouse") + F.col("site")))
    ])
    return top.unionByName(tot.select(F.inline(rows)))


def balance_by_warehouse(monthly: DataFrame, cases: DataFrame, catalog: Catalog, alert_pct: float = 10.0) -> DataFrame:
    """Per warehouse: packages in and out over all months, book stock, cases' current stock, gap and alert.

    ``monthly`` is the warehouse_monthly table; its ('Total', warehouse) rows
    hold each warehouse's totals. Current stock is the packages of cases whose
    final location is the warehouse. The alert fires when the gap exceeds
    ``alert_pct`` percent of the book stock (at least 1).
    """
    totals = monthly.where((F.col("month") == "Total") & (F.col("location") != "Total"))
    names = F.create_map(*[F.lit(v) for x in catalog.stores for v in (x.display_name, x.location)])
    held = cases.select(F.try_element_at(names, F.col("final_location")).alias("location"), "qty").where(
        F.col("location").isNotNull()).groupBy("location").agg(F.sum("qty").cast("long").alias("inventory"))
    j = totals.join(held, "location", "left").fillna(0, ["inventory"])
    book = F.col("qty_in") - F.col("qty_out")
    gap = F.abs(book - F.col("inventory"))
    gap_pct = round_half_up(100.0 * gap / F.greatest(book, F.lit(1)), 2)
    return j.select("location", "qty_in", "qty_out", book.alias("book"), "inventory", gap.alias("gap"),
                    gap_pct.alias("gap_pct"), (gap_pct > alert_pct).alias("alert"))


def held_changes(cases: DataFrame, catalog: Catalog) -> DataFrame:
    """Monthly change in packages held per warehouse, by where each case stands at the end of a month.

    A case counts at its latest visit (any kind of location; ties go to the
    smallest priority number, then list order). Within the case's row only the
    last visit of each month is kept: it adds the packages there and takes
    them away when the next one follows.
    """
    order = F.transform(visits_array(catalog), lambda v: F.struct(
        v.ts.alias("ts"), (-v.priority).alias("_p"), (-v.list_ord).alias("_o"), month_of(v.ts).alias("month"),
        v.location.alias("location"), v.kind.isin(*STORE_KINDS).alias("store")))
    c = cases.select("qty", F.array_sort(order).alias("v"))
    c = c.select("qty", F.filter("v", lambda v, i: F.coalesce(F.get("v", i + 1).month != v.month, F.lit(True))).alias("v"))
    moves = F.transform("v", lambda v, i: F.array(
        F.struct(v.month.alias("month"), v.location.alias("location"), v.store.alias("store"), F.lit(1).alias("sign")),
        F.struct(F.get("v", i + 1).month.alias("month"), v.location.alias("location"), v.store.alias("store"), F.lit(-1).alias("sign"))))
    m = c.select("qty", F.inline(F.flatten(moves))).where(F.col("store") & F.col("month").isNotNull())
    return m.groupBy("month", "location").agg(F.sum(F.col("qty") * F.col("sign")).cast("long").alias("moved"))


def monthly_stock_balance(monthly: DataFrame, cases: DataFrame, catalog: Catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per month and warehouse: packages in and out so far, book stock, packages held, gap and status.

    ``monthly`` is the warehouse_monthly table. Running sums are over months of
    one warehouse, after aggregation.
    """
    grid = monthly.where((F.col("month") != "Total") & (F.col("location") != "Total")).withColumn("_grid", F.lit(True))
    zero = F.lit(0)
    j = grid.join(held_changes(cases, catalog), ["month", "location"], "full_outer")
    w = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = {n: F.sum(F.coalesce(c, zero)).over(w).cast("long") for n, c in
            (("total_in", "qty_in"), ("total_out", "qty_out"), ("held", "moved"))}
    j = j.withColumns(sums).where(F.col("_grid")).withColumn("book", F.col("total_in") - F.col("total_out"))
    j = j.withColumn("gap", F.col("held") - F.col("book"))
    # Whole numbers on both sides, so the limits are exact.
    off, base = 100 * F.abs("gap"), F.greatest("book", F.lit(1))
    return j.select(
        "month", "location", "qty_in", "qty_out", "total_in", "total_out", "book", "held", "gap",
        round_half_up(off / base, 2).alias("gap_pct"), (100 * F.col("total_out") <= 105 * F.col("total_in")).alias("in_covers_out"),
        F.when(off <= cfg.balance_ok_pct * base, "OK").when(off >= cfg.balance_alert_pct * base, "ALERT").otherwise("WARN").alias("status"))
