"""Summary jobs against the rows they sum up, worked out again in plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cargolens.plans import analytics, cases, invoices, movements, reports, stock
from cargolens.plans.workspace import Workspace
from cargolens.operators import movements as M

MONTH = "2024-06"


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/sf0.01"


def half_up(x, digits=2):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def near(x):
    return None if x is None else pytest.approx(x, rel=1e-9, abs=1e-6)


def test_route_edges_and_kpis(spark, path):
    segments = movements.route_segments(spark, path).collect()
    pkgs, count = Counter(), Counter()
    for s in segments:
        pkgs[s.from_location, s.to_location] += s.pkg_weight
        count[s.from_location, s.to_location] += 1
    number = {name: i for i, name in enumerate(sorted({n for pair in count for n in pair}))}
    got = {tuple(r) for r in movements.route_edges(spark, path).select("from_location", "to_location", "pkgs", "segments", "from_id", "to_id").collect()}
    assert got == {(a, b, pkgs[a, b], count[a, b], number[a], number[b]) for a, b in count}

    kpis = {r.kpi: r.value for r in movements.route_kpis(spark, path).collect()}
    touched = {s.sku for s in segments if "marine_base" in (s.from_location, s.to_location)}
    flows = [r.flow_code for r in cases.flow_code(spark, path).collect()]
    assert kpis["offshore_touch_pct"] == half_up(100 * len(touched) / len({s.sku for s in segments}))
    assert kpis["direct_pct"] == half_up(100 * flows.count(1) / len(flows))
    for place in ("Port", "hazmat_yard", "port_indoor", "central_indoor", "port_outdoor"):
        days = [s.dwell_days for s in segments if s.from_location == place]
        assert kpis[f"dwell_{place.lower()}"] == (half_up(sum(days) / len(days)) if days else None)


def test_area_pivot(spark, path):
    ledger = {(r.month, r.location): r for r in reports.area_ledger(spark, path).collect()}
    charge = {(r.month, r.location): r.charge for r in reports.area_charges(spark, path).collect()}
    rows = reports.area_pivot(spark, path).collect()
    assert len(rows) == len({m for m, _ in ledger}) and len(rows) > 20
    for r in rows:
        for place in {p for _, p in ledger}:
            x = ledger[r.month, place]
            assert (r[f"{place}_in"], r[f"{place}_out"], r[f"{place}_stock"], r[f"{place}_charge"]) == (x.sqm_in, x.sqm_out, x.stock, charge[r.month, place])


def test_billing_month_summary(spark, path):
    months = defaultdict(list)
    for r in reports.daily_billing(spark, path).collect():
        months[f"{r[0]:%Y-%m}"].append(r)
    got = reports.billing_month_summary(spark, path).collect()
    assert {r.month for r in got} == set(months)
    for r in got:
        days = months[r.month]
        charge = [d.charge for d in days]
        assert (r.days, r.pkg_days, r.area_days) == (len(days), sum(d.pkgs for d in days), near(sum(d.area for d in days)))
        assert (r.total, r.mean_daily, r.peak_daily, r.low_daily) == (near(sum(charge)), near(sum(charge) / len(days)), max(charge), min(charge))


def stays(ws):
    """Location of every stay that overlaps the month, with its case."""
    begin, end = dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)
    kept, known = defaultdict(set), {c.sku: c for c in ws.cases().collect()}
    visits = defaultdict(list)
    for v in M.visits(ws.cases(), ws.catalog).collect():
        visits[v.sku].append(v)
    for sku, row in visits.items():
        row.sort(key=lambda v: v.seq)
        for v, after in zip(row, [*(x.ts for x in row[1:]), dt.datetime(2025, 7, 31, 23, 59, 59)]):
            if v.kind in ("warehouse", "offshore") and v.ts < end and after >= begin:
                kept[v.location].add(sku)
    return kept, known


def test_volume_billing_and_overview(spark, path):
    ws = Workspace.of(spark, path)
    kept, known = stays(ws)
    want, total = {}, [0, 0.0, 0.0, 0.0]
    for x in ws.catalog.locations:
        if kept[x.location] and x.rate_volume is not None:
            cbm = sum(known[s].cbm or 0 for s in kept[x.location])
            area = cbm / 2.5
            want[x.location] = (len(kept[x.location]), near(cbm), near(area), near(x.rate_volume), near(area * x.rate_volume),
                                "S" if area < 100 else "M" if area < 500 else "L" if area < 1000 else "XL")
            total = [a + b for a, b in zip(total, (len(kept[x.location]), cbm, area, area * x.rate_volume))]
    want["TOTAL"] = (total[0], near(total[1]), near(total[2]), near(total[3] / total[2]), near(total[3]), None)
    assert {r.location: tuple(r)[1:] for r in reports.volume_billing(spark, path).collect()} == want and len(want) > 3

    groups = defaultdict(list)
    for sku in set().union(*kept.values()):
        c = known[sku]
        for key in (("all", "ALL"), ("vendor", c.vendor_code or "UNKNOWN"), ("flow", str(c.flow_code))):
            groups[key].append(c)
    got = {(r.dimension, r.value): (r.cases, r.pkgs, r.gw, r.cbm) for r in reports.billing_overview(spark, path).collect()}
    assert got == {k: (len(v), sum(c.qty for c in v), near(sum(c.gw_kg or 0 for c in v)), near(sum(c.cbm or 0 for c in v))) for k, v in groups.items()}


def test_io_net_summary(spark, path):
    ws = Workspace.of(spark, path)
    cbm = {c.sku: c.cbm or 0 for c in ws.cases().select("sku", "cbm").collect()}
    sides = []
    for events in (movements.inbound_events(ws), movements.outbound_events(ws)):
        side = defaultdict(set)
        for e in events.where(F.col("month") == MONTH).collect():
            side[e.location].add(e.sku)
        sides.append(side)
    into, out = sides
    volume = lambda skus: sum(cbm[s] for s in skus)
    want = {p: (len(into[p]), near(volume(into[p])), len(out[p]), near(volume(out[p])), len(into[p]) - len(out[p]), near(volume(into[p]) - volume(out[p])))
            for p in {*into, *out}}
    got = {r.location: tuple(r[c] for c in ("cases_in", "cbm_in", "cases_out", "cbm_out", "net_cases", "net_cbm"))
           for r in reports.io_net_summary(spark, path).collect()}
    assert got == want and want


def test_stock_timeline(spark, path):
    want = Counter()
    for r in stock.stock_snapshot_load(spark, path).collect():
        month = lambda d: f"{d:%Y-%m}" if d else "NONE"
        want.update([("first_month", month(r.first_seen)), ("last_month", month(r.last_seen)), ("location", r.last_location or "NONE"), ("status", r.status)])
    assert {(r.dimension, r.value): r.cases for r in stock.stock_timeline(spark, path).collect()} == want


def test_exception_summaries(spark, path):
    rows = analytics.exceptions_bridge(spark, path).collect()
    mapped = [r for r in rows if r.sku is not None]
    rate = {r.status: (r.rows, r.pct) for r in analytics.exception_mapping_rate(spark, path).collect()}
    assert rate == {"MAPPED": (len(mapped), half_up(100 * len(mapped) / len(rows))),
                    "UNMAPPED": (len(rows) - len(mapped), half_up(100 * (len(rows) - len(mapped)) / len(rows)))}
    each = defaultdict(list)
    for r in mapped:
        each[r.sku].append(r)
    got = {r.sku: (r.exceptions, r.raw_codes, r.min_status) for r in analytics.exception_rollup(spark, path).collect()}
    assert got == {s: (len(x), ", ".join(sorted({r.raw_code for r in x})), min(r.match_status for r in x)) for s, x in each.items()}
    patterns = {(r.section, r.item): (r["rank"], r.value) for r in analytics.exception_patterns(spark, path).collect()}
    def ranked(section, counts, n):
        first = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n]
        return {(section, item): (i, float(count)) for i, (item, count) in enumerate(first, 1)}
    sizes = {s: len(x) for s, x in each.items()}
    assert patterns == {**ranked("status", Counter(r.match_status for r in rows), 10), **ranked("case", sizes, 20),
                        ("summary", "affected_cases"): (None, float(len(sizes))), ("summary", "max_per_case"): (None, float(max(sizes.values()))),
                        ("summary", "mean_per_case"): (None, near(len(mapped) / len(sizes)))}


def test_best_match_keeps_an_exact_hit_or_the_smaller_error(spark, path):
    targets = {r.raw_code: r for r in invoices.invoice_validation(spark, path).collect()}
    found = invoices.subset_match_best(spark, path).collect()
    assert len(found) == len(targets) and sum(r.found for r in found) > 10
    for r in found:
        t = targets[r.raw_code]
        if r.found:
            assert abs(r.err_gw) <= 0.1 + 1e-6 and abs(r.err_cbm) <= 0.1 + 1e-6 and r.sum_gw - r.err_gw == near(t.gw_target)
        # Packages that match on their own match here as well.
        assert r.found or t.match_status != "PASS"


def test_inbound_totals_count_each_case_once(spark, path):
    events = movements.inbound_events(Workspace.of(spark, path)).collect()
    qty, skus = Counter(), defaultdict(set)
    for e in events:
        for key in ((e.location, e.month), (e.location, "ALL"), ("ALL", e.month), ("ALL", "ALL")):
            qty[key] += e.qty
            skus[key].add(e.sku)
    assert len(skus["ALL", "ALL"]) < len(events)
    assert {(r.location, r.month): (r.qty, r.cases) for r in movements.inbound(spark, path).collect()} == {k: (qty[k], len(skus[k])) for k in qty}
