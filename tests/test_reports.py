"""Monthly reports, stock balance and bill checks on a few made-up cases, with results worked out by hand."""

import datetime as dt

import pytest

from cargolens.operators import area, movements as M
from cargolens.operators import invoices as I
from cargolens.operators import reports as R

from .conftest import case_rows
from .test_hub_queries import rows


@pytest.fixture(scope="module")
def cases(spark, catalog):
    return case_rows(spark, catalog, [
        {"sku": "K1", "pkg": 2, "cbm": 10.0, "port_indoor": "2024-01-10", "site_delta": "2024-03-05", "status_location": "Site Delta"},
        {"sku": "K2", "pkg": 3, "cbm": 5.0, "central_indoor": "2024-01-20", "status_location": "Central Indoor"},
    ]).cache()


@pytest.fixture(scope="module")
def events(cases, catalog):
    return M.inbound_events(cases, catalog, ()), M.transfers(cases, catalog, ()), M.outbound_events(cases, catalog, ())


def busy(df):
    """Rows of a month x location table in which something moved."""
    return {tuple(r) for r in df.collect() if any(r[2:4])}


def test_monthly_movements(cases, catalog, events):
    monthly = R.warehouse_monthly(*events, catalog)
    assert busy(monthly) == {
        ("2024-01", "port_indoor", 2, 0), ("2024-01", "central_indoor", 3, 0), ("2024-03", "port_indoor", 0, 2),
        ("2024-01", "Total", 5, 0), ("2024-03", "Total", 0, 2), ("Total", "port_indoor", 2, 2), ("Total", "central_indoor", 3, 0),
        ("Total", "Total", 5, 2)}
    assert monthly.count() == 4 * (len(catalog.stores) + 1)
    sites = R.site_monthly(M.visits(cases, catalog, extra=("pkg", "final_location")), catalog)
    assert busy(sites) == {("2024-03", "site_delta", 2, 2), ("Total", "site_delta", 2, 2)}


def test_balance_and_gates(cases, catalog, events):
    cross = R.inventory_crosscheck(cases, M.visits(cases, catalog, extra=("pkg",)), catalog)
    assert {(r.location, r.month, r.physical_pkg) for r in cross.collect() if r.physical_pkg} == {
        ("Port Indoor", "2024-01", 2), ("Central Indoor", "2024-01", 3), ("Site Delta", "2024-03", 2)}
    balance = R.balance_check(M.inbound_totals(events[0]), M.outbound_totals(events[2]), cases, cross, catalog)
    assert rows(balance) == {(5, 2, 3, 0, 100.0, True, True, True, True)}
    assert rows(R.kpi_thresholds(cases, cross, balance)) == {
        ("pkg_accuracy", 250.0, "PASS"), ("discrepancies", 0.0, "PASS"), ("in_out_balance", 3.0, "PASS")}
    assert rows(R.status_split(cases, catalog)) == {
        ("top", "Central Indoor", 1, 1), ("top", "Site Delta", 2, 1), ("warehouse", "ALL", None, 1), ("site", "ALL", None, 1),
        ("in_place", "ALL", None, 2)}


def test_monthly_stock_balance(spark, catalog, cases, events):
    got = {(r.month, r.location): r for r in R.monthly_stock_balance(R.warehouse_monthly(*events, catalog), cases, catalog).collect()}
    assert len(got) == 3 * len(catalog.stores)
    port = [got[m, "port_indoor"] for m in ("2024-01", "2024-02", "2024-03")]
    assert [(r.total_in, r.total_out, r.book, r.held, r.gap, r.status) for r in port] == [
        (2, 0, 2, 2, 0, "OK"), (2, 0, 2, 2, 0, "OK"), (2, 2, 0, 0, 0, "OK")]
    assert port[2].in_covers_out
    # Twenty packages booked in, one held less: 5 % is fine; two less alert at 10 %.
    monthly = spark.createDataFrame([("2024-01", "port_indoor", 20, 0), ("2024-02", "port_indoor", 0, 0), ("Total", "port_indoor", 20, 0)],
                                    "month string, location string, qty_in long, qty_out long")
    held = case_rows(spark, catalog, [{"sku": "P", "pkg": 18, "port_indoor": "2024-01-02"},
                                      {"sku": "Q", "pkg": 1, "port_indoor": "2024-01-02", "site_delta": "2024-02-02"}])
    got = sorted(tuple(r)[7:] for r in R.monthly_stock_balance(monthly, held, catalog).collect())
    assert got == [(18, -2, 10.0, True, "ALERT"), (19, -1, 5.0, True, "OK")]


def test_cases_seen_twice_at_one_time_are_held_at_the_smaller_priority(spark, catalog):
    a, b = sorted((x for x in catalog.stores), key=lambda x: (x.priority, x.list_ord))[:2]
    c = case_rows(spark, catalog, [{"sku": "T", "pkg": 4, a.location: "2024-01-02", b.location: "2024-01-02"}])
    assert rows(R.held_changes(c, catalog)) == {("2024-01", a.location, 4)}


def test_storage_bill_check(spark, catalog):
    day = dt.date(2024, 1, 3)
    # Made-up invoice lines: the second repeats the first, the third differs in the spelling of its location.
    lines = spark.createDataFrame([
        (1, "INV", day, "Port Indoor", "Storage", 10.25), (2, "INV", day, "Port Indoor", "Storage", 10.25),
        (3, "INV", day, " port  INDOOR ", "storage ", 10.25), (4, "INV", None, None, "STORAGE", None),
        (5, "INV", None, None, "STORAGE", None), (6, "INV", day, "Port Indoor", "Handling", 99.0), (7, "INV", day, "Port Indoor", None, 99.0),
    ], "line_id long, invoice_no string, operation_date date, location string, category string, amount_aed double")
    charges = spark.createDataFrame([("2024-01", "port_indoor", 20.0), ("2024-01", "TOTAL", 27.0), ("2024-01", "marine_base", 7.0)],
                                    "month string, location string, charge double")
    assert rows(area.storage_bill_check(lines, charges, catalog)) == {
        ("2024-01", "port_indoor", 3, 1, 30.75, 10.25, 20.0, 10.75), ("2024-01", "marine_base", 0, 0, 0.0, 0.0, 7.0, -7.0),
        ("UNKNOWN", "UNKNOWN", 2, 1, 0.0, 0.0, 0.0, 0.0)}


def test_invoice_lists(spark):
    day = dt.date(2024, 1, 3)
    v = spark.createDataFrame([
        ("A", "m1", 1, 0.05, 0.0, "PASS", day), ("B", "m1", 2, -3.0, 1.0, "FAIL", None), ("C", "m1", 3, 4.0, None, "FAIL", day),
        ("D", "none", 0, None, None, "FAIL", day),
    ], "raw_code string, method string, k int, err_gw double, err_cbm double, match_status string, operation_date date")
    assert [(r.rank, r.raw_code, r.abs_err) for r in I.invoice_exceptions(v).orderBy("rank").collect()] == [
        (1, "C", 4.0), (2, "B", 4.0), (3, "D", 0.0)]
    assert rows(I.invoice_kpis(v)) == {("m1", 3, 1, 2, 66.7, 33.3, 2.35, 0.333), ("none", 1, 0, 1, 100.0, 0.0, 0.0, 0.0),
                                       ("ALL", 4, 1, 3, 75.0, 25.0, 1.763, 0.25)}
    lines = spark.createDataFrame([(7, "B", None, 1, 2.0, 3.0), (8, None, 1, 1, 2.0, 3.0), (9, "A", 1, 1, 2.0, 3.0)],
                                  "line_id long, raw_code string, rev_no int, pkgs int, weight_kg double, cbm double")
    assert [(r.seq, r.line_id, r.match_status, r.method, r.err_gw) for r in I.invoice_annotated(lines, v).orderBy("seq").collect()] == [
        (1, 8, "NO_MATCH", None, 0.0), (2, 9, "PASS", "m1", 0.05), (3, 7, "FAIL", "m1", -3.0)]
