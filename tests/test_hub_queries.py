"""Queries on the hub, on five made-up cases with results worked out by hand."""

import datetime as dt

import pytest

from cargolens.config import FLOW_LABELS
from cargolens.operators import analytics as A

HUB = ("sku string, vendor_code string, pkg int, gw_kg double, cbm double, sqm_resolved double, sqm_source string, "
       "flow_code int, flow_desc string, final_location string, first_seen date, last_seen date, stock_qty int, "
       "inv_match_status string, err_gw double, err_cbm double")
JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 9)


@pytest.fixture(scope="module")
def hub(spark):
    rows = [
        ("A", "HE", 2, 400.0, 4.0, 3.0, "ACTUAL", 1, "Site Delta", None, None, None, "PASS", 0.05, 0.0),
        ("B", "HE", 1, 500.0, 5.0, 1.5, "ESTIMATED", 2, "Port Indoor", JAN, FEB, 1, "FAIL", -12.0, 0.5),
        ("C", "SIM", None, 1000.5, None, 1.5, "ESTIMATED", 2, "Port Indoor", None, FEB, 3, None, None, None),
        ("D", None, 3, None, 20.0, 9.0, "ACTUAL", 3, "Marine Base", JAN, JAN, 0, "FAIL", 12.0, -0.5),
        ("E", "SIM", 4, 6000.0, 31.0, 6.0, "ESTIMATED", 4, "Unknown", None, None, None, "FAIL", None, None),
    ]
    return spark.createDataFrame([(*r[:8], FLOW_LABELS[r[7]], *r[8:]) for r in rows], HUB).cache()


def rows(df):
    """Rows as a set, with floats rounded."""
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_locations_and_flows(hub, catalog):
    assert rows(A.warehouse_stock(hub, catalog)) == {("Port Indoor", 2, 1, 750.25, 5.0), ("Marine Base", 1, 3, None, 20.0)}
    assert rows(A.site_deliveries(hub, catalog)) == {("Site Delta", 1, 2, 0.4, 4.0)}
    assert rows(A.flow_mix(hub)) == {
        (1, FLOW_LABELS[1], 1, 20.0, 400.0, 4.0), (2, FLOW_LABELS[2], 2, 40.0, 750.25, 5.0),
        (3, FLOW_LABELS[3], 1, 20.0, None, 20.0), (4, FLOW_LABELS[4], 1, 20.0, 6000.0, 31.0)}
    assert rows(A.warehouse_efficiency(hub, catalog)) == {
        ("Port Indoor", 2, 750.25, 5.0, 2.5, "needs improvement"), ("Marine Base", 1, None, 20.0, 20.0, "needs improvement")}
    assert [tuple(r) for r in A.location_share(hub).orderBy("rank").collect()] == [
        (1, "Port Indoor", 2, 40.0), (2, "Marine Base", 1, 20.0), (3, "Site Delta", 1, 20.0), (4, "Unknown", 1, 20.0)]
    assert rows(A.flow_location(hub)) == {("Site Delta", 1, 1), ("Port Indoor", 2, 2), ("Marine Base", 3, 1), ("Unknown", 4, 1)}
    assert rows(A.location_daily(hub)) == {("Site Delta", None, None, 1), ("Port Indoor", JAN, FEB, 1),
                                           ("Port Indoor", None, FEB, 1), ("Marine Base", JAN, JAN, 1), ("Unknown", None, None, 1)}


def test_bands_and_heaviest(hub):
    assert rows(A.weight_bands(hub)) == {
        ("light (<500kg)", 1, 25.0, 400.0, 400.0, 400.0), ("medium (500-1000kg)", 1, 25.0, 500.0, 500.0, 500.0),
        ("heavy (1-2t)", 1, 25.0, 1001.0, 1001.0, 1001.0), ("extra large (5t+)", 1, 25.0, 6000.0, 6000.0, 6000.0)}
    assert rows(A.volume_bands(hub)) == {
        ("small (<5m3)", 1, 25.0, 4.0, 4.0), ("medium (5-15m3)", 1, 25.0, 5.0, 5.0),
        ("large (15-30m3)", 1, 25.0, 20.0, 20.0), ("extra large (30m3+)", 1, 25.0, 31.0, 31.0)}
    assert [tuple(r) for r in A.heaviest_cases(hub, 3).orderBy("rank").collect()] == [
        (1, "E", "SIM", "Unknown", "Other", 4, 6000.0, 31.0), (2, "C", "SIM", "Port Indoor", "Via Warehouse", None, 1001.0, None),
        (3, "B", "HE", "Port Indoor", "Via Warehouse", 1, 500.0, 5.0)]


def test_vendors_and_totals(hub):
    assert rows(A.vendor_flow(hub)) == {("HE", 1, 1, 25.0), ("HE", 2, 1, 25.0), ("SIM", 2, 1, 25.0), ("SIM", 4, 1, 25.0)}
    assert rows(A.vendor_stats(hub)) == {("HE", 2, 450.0, 4.5, 3), ("SIM", 2, 3500.25, 31.0, 4)}
    assert rows(A.location_stats(hub)) == {("Site Delta", 1, 400.0, 4.0, 2), ("Port Indoor", 2, 750.25, 5.0, 1),
                                           ("Marine Base", 1, None, 20.0, 3), ("Unknown", 1, 6000.0, 31.0, 4)}
    assert rows(A.weight_volume_totals(hub)) == {(3, 6.9, 40.0, 2300.0, 13.333333, 400.0, 6000.0)}
    assert rows(A.dashboard_kpis(hub)) == {(5, 60.0, 0.8, 0.6, 0.4, 4)}
    assert rows(A.dashboard_kpis(hub.limit(0))) == {(0, None, None, None, None, None)}


def test_invoice_views(hub):
    assert rows(A.invoice_status_mix(hub)) == {("PASS", 1, 20.0), ("FAIL", 3, 60.0), ("NO_DATA", 1, 20.0)}
    assert rows(A.invoice_failures(hub)) == {
        (1, "B", "FAIL", -12.0, 0.5, 12.5), (2, "D", "FAIL", 12.0, -0.5, 12.5), (3, "C", None, None, None, 0.0),
        (4, "E", "FAIL", None, None, 0.0)}
    assert rows(A.exception_context(hub)) == {
        (1, "B", "HE", "Port Indoor", "FAIL", -12.0, 0.5, 12.5, True), (2, "D", None, "Marine Base", "FAIL", 12.0, -0.5, 12.5, True),
        (3, "A", "HE", "Site Delta", "PASS", 0.05, 0.0, 0.05, False)}
    check = [(r.rank, r.sku, r.verdict, r.tolerance_status, r.total_pass, r.total_fail)
             for r in A.three_way(hub, tol_pct=2.0).orderBy("rank").collect()]
    within = "WITHIN_TOLERANCE"
    assert check == [(1, "B", "FAIL", "GW_TOLERANCE_EXCEEDED", 2, 3), (2, "D", "FAIL", "CBM_TOLERANCE_EXCEEDED", 2, 3),
                     (3, "A", "PASS", within, 2, 3), (4, "C", "PASS", within, 2, 3), (5, "E", "FAIL", within, 2, 3)]


def test_heatmap_and_search(hub):
    got = {(r.loc, r.ym): (r.stock, r.sqm, r.cases, r.active_months, r.total_stock, r.total_sqm, r.avg_stock, round(r.intensity, 4))
           for r in A.heatmap(hub).collect()}
    assert got == {("Site Delta", "2024-01"): (0, 3.0, 1, 1, 0, 3.0, 0.0, 0.0), ("Unknown", "2024-01"): (0, 6.0, 1, 1, 0, 6.0, 0.0, 0.0),
                   ("Marine Base", "2024-01"): (0, 9.0, 1, 1, 0, 9.0, 0.0, 0.0),
                   ("Port Indoor", "2024-01"): (1, 1.5, 1, 2, 4, 3.0, 2.0, 0.3333),
                   ("Port Indoor", "2024-02"): (3, 1.5, 1, 2, 4, 3.0, 2.0, 1.0)}
    assert rows(A.search_page(hub, "INDOOR", page=2, page_size=1)) == {(2, "C", "Port Indoor", 2)}
    assert rows(A.search_page(hub, "2024-01-05", page=1, page_size=9)) == {(1, "B", "Port Indoor", 2), (2, "D", "Marine Base", 3)}


def test_exception_audit(spark):
    r = spark.createDataFrame([("X", "1", "FAIL", 101.0, None), ("Y", None, "FAIL", -11.0, 0.0), (None, "3", None, None, 0.05),
                               ("X", None, "FAIL", -101.0, 0.0)],
                              "raw_code string, sku string, match_status string, err_gw double, err_cbm double")
    assert rows(A.exception_audit(r)) == {
        (1, "X", "1", "FAIL", 101.0, 0.0, "high", 71.0, 0.0), (2, "X", None, "FAIL", -101.0, 0.0, "high", 71.0, 0.0),
        (3, "Y", None, "FAIL", -11.0, 0.0, "medium", 71.0, 0.0), (4, None, "3", None, 0.0, 0.05, "low", 0.0, 0.05)}
