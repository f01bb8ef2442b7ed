"""Shipments and cases followed across all sources, on small made-up tables."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from cargolens.operators import movements as M
from cargolens.operators import reports as R
from cargolens.operators import tracking as T
from cargolens.plans.workspace import Workspace

from .conftest import case_rows, ts

SCANS = "sku string, location string, stage int, scan_ts timestamp_ntz"


def names(catalog):
    site, store, other = catalog.sites[0], catalog.stores[0], catalog.stores[1]
    return site, store, other


def live(spark, rows):
    return spark.createDataFrame([(s, p, ts(t)) for s, p, t in rows], "sku string, location string, last_scan_ts timestamp_ntz")


def test_shipment_status(spark, catalog):
    site, store, _ = names(catalog)
    cases = case_rows(spark, catalog, [{"sku": s, "code_norm": c, "pkg": p} for s, c, p in (
        ("a", "X-1", 2), ("b", "X-1", None), ("c", "X-1", 1), ("d", "X-1", 1), ("e", "X-2", 4), ("f", None, 1))])
    now = live(spark, [("a", site.display_name, "2024-05-02"), ("b", store.display_name, "2024-05-01"), ("c", None, "2024-05-01"),
                       ("e", site.display_name, "2024-06-01")])
    events = spark.createDataFrame([("a", site.display_name, 4, ts("2024-04-02")), ("a", site.display_name, 4, ts("2024-05-02")),
                                    ("b", site.display_name, 4, ts("2024-04-20")), ("e", site.display_name, 4, ts("2024-06-01"))], SCANS)
    alerts = spark.createDataFrame([("a",), ("a",), ("e",), ("zz",)], "sku string")
    codes = spark.createDataFrame([("x-1", "x-1"), ("X-1,2", "X-1"), ("X-1,2", "X-2"), ("X 1", "Y-1")], "raw_code string, expanded_code string")
    verdicts = spark.createDataFrame([("x-1", "PASS"), ("X-1,2", "FAIL")], "raw_code string, match_status string")
    got = {r.code_norm: tuple(r)[1:] for r in T.shipment_status(cases, now, events, alerts, codes, verdicts, catalog).collect()}
    assert got == {"X-1": (4, 5, 1, 1, 1, 1, False, ts("2024-04-02"), ts("2024-04-20"), 2, 2, 1),
                   "X-2": (1, 4, 1, 0, 0, 0, True, ts("2024-06-01"), ts("2024-06-01"), 1, 1, 1)}


def test_case_consistency(spark, catalog):
    site, store, other = names(catalog)
    cases = case_rows(spark, catalog, [{"sku": "a", store.location: "2024-01-01"}, {"sku": "b"}, {"sku": "c"}])
    conformed = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), ("a", 0.0, None), ("b", None, None), ("b", 3.0, "junk"), ("c", 1.0, None),
                                       ("c", 1.0, None)], "sku string, sqm double, quarantine_reason string")
    now = live(spark, [("a", site.display_name, "2024-02-01"), ("b", "Pre  arrival", "2024-02-01")])
    events = spark.createDataFrame([("a", x.display_name, 2, ts("2024-01-01")) for x in (store, other, store, site)]
                                   + [("b", store.display_name, 2, ts("2024-01-01"))], SCANS)
    located = spark.createDataFrame([("a", "AGREE"), ("b", "CONFLICT"), ("c", "SINGLE")], "sku string, verdict string")
    got = {r.sku: tuple(r)[1:] for r in T.case_consistency(conformed, cases, now, events, located, catalog).collect()}
    assert got == {"a": (2, 2, 3, "AGREE", False, False, True, False), "b": (0, 1, 0, "CONFLICT", True, False, False, False),
                   "c": (1, 1, None, "SINGLE", True, None, None, True)}


def test_untraced_cases(spark, catalog):
    site, store, other = names(catalog)
    day = dt.date(2024, 3, 1)
    stock = spark.createDataFrame(
        [(s, store.location, day, T.ABSENT) for s in ("lost", "moved", "scanned", "same", "early")]
        + [("nowhere", None, day, T.ABSENT), ("there", store.location, dt.date(2024, 3, 11), "IN")],
        "sku string, last_location string, last_seen date, status string")
    visits = spark.createDataFrame([("moved", site.location, ts("2024-03-01")), ("early", site.location, ts("2024-02-29T23:59:59")),
                                    ("nowhere", store.location, ts("2024-03-05"))], "sku string, location string, ts timestamp_ntz")
    events = spark.createDataFrame([("scanned", other.display_name, 2, ts("2024-03-02")), ("same", store.display_name, 2, ts("2024-03-02")),
                                    ("lost", "Port of Entry", 1, ts("2024-03-02"))], SCANS)
    now = live(spark, [("lost", "Port of Entry", "2024-03-02")])
    cases = case_rows(spark, catalog, [{"sku": "lost", "gw_kg": 5.0, "cbm": 2.0}])
    got = {r.sku: tuple(r)[1:] for r in T.untraced_cases(stock, visits, events, now, cases, catalog).collect()}
    gone = (store.display_name, day, 10)
    assert got == {"lost": (*gone, "Port of Entry", ts("2024-03-02"), "HE", 1, 5.0, 2.0), "same": (*gone, *[None] * 6), "early": (*gone, *[None] * 6)}


def test_lead_times_equal_plain_python(spark, data_root):
    ws = Workspace.of(spark, f"{data_root}/sf0.01")
    cases, visits = ws.cases(), M.visits(ws.cases(), ws.catalog)
    first, site = {}, {}
    for v in visits.select("sku", "ts", "kind").collect():
        first[v.sku] = min(v.ts, first.get(v.sku, v.ts))
        if v.kind == "site":
            site[v.sku] = min(v.ts, site.get(v.sku, v.ts))
    groups = defaultdict(lambda: {"cases": 0, "delivered": 0, "bad": 0, "sea": [], "port": [], "total": []})
    for c in cases.where("etd_atd is not null").select("sku", "vendor_code", "etd_atd", "eta_ata").collect():
        g = groups[c.vendor_code or "UNKNOWN", f"{c.etd_atd:%Y-%m}"]
        g["cases"] += 1
        g["delivered"] += c.sku in site
        for span, a, b in (("sea", c.etd_atd, c.eta_ata), ("port", c.eta_ata, first.get(c.sku)), ("total", c.etd_atd, site.get(c.sku))):
            if a and b:
                days = (b - a).total_seconds() / 86400
                g["bad"] += days < 0
                g[span] += [days] if days >= 0 else []
    got = {(r.vendor_code, r.month): r for r in T.delivery_lead_times(cases, visits).collect()}
    assert got.keys() == groups.keys()
    near = lambda a, b: a == b or abs(a - b) < 1e-9
    for key, g in groups.items():
        r = got[key]
        assert (r.cases, r.delivered, r.bad_spans) == (g["cases"], g["delivered"], g["bad"])
        assert near(r.sea_days, median(g["sea"]) if g["sea"] else None) and near(r.port_days, median(g["port"]) if g["port"] else None)
        assert near(r.total_days, median(g["total"]) if g["total"] else None)
        assert near(r.total_days_p90, sorted(g["total"])[-(-9 * len(g["total"]) // 10) - 1] if g["total"] else None)


def test_groups_of_null_packages_stay_in_the_crosscheck(spark, catalog):
    store = catalog.stores[0]
    cases = case_rows(spark, catalog, [{"sku": "a", "status_location": store.display_name, store.location: "2024-01-05"}])
    cases = cases.withColumn("pkg", F.lit(None).cast("int"))
    cross = R.inventory_crosscheck(cases, M.visits(cases, catalog, extra=("pkg",)), catalog)
    assert [tuple(r) for r in cross.collect()] == [(store.display_name, "2024-01", 0, 0, 0, 0, False)]
    status_only = R.inventory_crosscheck(cases, M.visits(cases, catalog, extra=("pkg",)).limit(0), catalog)
    assert status_only.count() == 1
