import datetime as dt

from pyspark.sql import functions as F

from cargolens.config import ReconConfig
from cargolens.operators import area as A
from cargolens.operators import movements as M

from .conftest import case_rows

# Same-day moves between warehouses (port_indoor -> central_indoor, hazmat_yard -> port_indoor/central_indoor).
TRANSFER_CASES = [
    {"sku": "I1", "pkg": 1, "port_indoor": "2024-06-01T09:00", "central_indoor": "2024-06-01T15:00"},
    {"sku": "I2", "pkg": 2, "port_indoor": "2024-06-02", "central_indoor": "2024-06-03"},
    {"sku": "I3", "pkg": 1, "central_indoor": "2024-06-01"},
    {"sku": "I4", "pkg": 3, "port_indoor": "2024-06-03", "hazmat_yard": "2024-06-03"},
    {"sku": "I5", "pkg": 2, "central_indoor": "2024-06-01", "hazmat_yard": "2024-06-01"},
]


def test_transfers_fixture(spark, catalog, lanes):
    cases = case_rows(spark, catalog, TRANSFER_CASES)
    got = {(r.sku, r.from_location, r.to_location, r.month) for r in M.transfers(cases, catalog, lanes).collect()}
    assert got == {("I1", "port_indoor", "central_indoor", "2024-06"), ("I4", "hazmat_yard", "port_indoor", "2024-06"),
                   ("I5", "hazmat_yard", "central_indoor", "2024-06")}


def test_inbound_and_outbound_totals(spark, catalog, lanes):
    cases = case_rows(spark, catalog, TRANSFER_CASES)
    inbound = {(r.location, r.month): r.qty for r in M.inbound_totals(M.inbound_events(cases, catalog, lanes)).collect()}
    assert inbound[("ALL", "ALL")] == 11
    assert inbound[("port_indoor", "ALL")] == 3 and inbound[("central_indoor", "ALL")] == 3
    assert inbound[("hazmat_yard", "ALL")] == 5
    outbound = {(r.location, r.month): r.qty for r in M.outbound_totals(M.outbound_events(cases, catalog, lanes)).collect()}
    assert outbound[("ALL", "ALL")] == 6


def test_one_exit_versus_every_exit(spark, catalog, lanes):
    cases = case_rows(spark, catalog, [
        {"sku": "E1", "pkg": 2, "port_outdoor": "2024-01-01", "marine_base": "2024-01-10", "site_north": "2024-01-20"},
    ])
    first = M.outbound_events(cases, catalog, lanes, first_exit_only=True).collect()
    every = M.outbound_events(cases, catalog, lanes, first_exit_only=False).collect()
    # port_outdoor -> marine_base is a whitelisted lane but not a same-day move, so both are site exits.
    assert [(r.location, r.ts.date()) for r in first] == [("port_outdoor", dt.date(2024, 1, 20))]
    assert sorted(r.location for r in every) == ["marine_base", "port_outdoor"]


def test_visits_order_and_segments(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "R1", "pkg": None, "port_indoor": "2024-01-01", "marine_base": "2024-01-03T12:00",
         "central_indoor": "2024-01-05"},
        {"sku": "R2", "pkg": 0, "hazmat_yard": "2024-02-01", "port_indoor": "2024-02-01"},
        {"sku": "R3", "pkg": 4},
    ])
    v = [(r.sku, r.location, r.seq) for r in M.visits(cases, catalog).orderBy("sku", "seq").collect()]
    assert v == [("R1", "port_indoor", 1), ("R1", "marine_base", 2), ("R1", "central_indoor", 3),
                 ("R2", "hazmat_yard", 1), ("R2", "port_indoor", 2)]
    segs = M.route_segments(cases, catalog).orderBy("sku", "seg").collect()
    assert [(s.from_location, s.to_location, s.dwell_days, s.pkg_weight) for s in segs if s.sku == "R1"] == [
        ("Port", "port_indoor", 0, 1), ("port_indoor", "marine_base", 2, 1), ("marine_base", "central_indoor", 1, 1)]
    assert [s.pkg_weight for s in segs if s.sku == "R2"] == [0, 0]


def test_flow_code_and_final_location(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "F0", "status_location": "  pre   ARRIVAL ", "port_indoor": "2024-01-01"},
        {"sku": "F1", "status_location": "site north", "site_north": "2024-01-01"},
        {"sku": "F3", "status_location": None, "port_indoor": "2024-01-01", "central_indoor": "2024-01-02"},
        {"sku": "F4", "status_location": "Somewhere ", "port_indoor": "2024-01-01", "central_indoor": "2024-01-02",
         "marine_base": "2024-01-03", "overflow_yard": "2024-01-04"},
    ])
    got = {r.sku: (r.flow_code, r.final_location) for r in cases.collect()}
    assert got == {"F0": (0, "Pre Arrival"), "F1": (1, "Site North"), "F3": (3, "Unknown"), "F4": (4, "Somewhere")}


def test_area_ledger_fixture(spark, catalog, lanes):
    cases = case_rows(spark, catalog, [
        {"sku": "A1", "pkg": 1, "sqm": 10.0, "port_indoor": "2025-05-01"},
        {"sku": "A2", "pkg": 1, "sqm": 10.0, "port_indoor": "2025-06-01", "site_delta": "2025-06-02"},
        {"sku": "A3", "pkg": 1, "sqm": 15.0, "port_indoor": "2025-07-01", "site_ridge": "2025-07-02"},
    ])
    store = M.visits(cases, catalog, extra=("sqm_resolved",)).where(F.col("kind").isin("warehouse", "offshore"))
    out = M.outbound_events(cases, catalog, lanes, first_exit_only=False, extra=("sqm_resolved",))
    ledger = A.area_ledger(A.area_inbound(store), A.area_outbound(out), catalog)
    rows = ledger.where(F.col("location") == "port_indoor").orderBy("month").collect()
    assert [(r.month, r.sqm_in, r.sqm_out, r.stock) for r in rows] == [
        ("2025-05", 10, 0, 10), ("2025-06", 10, 10, 10), ("2025-07", 15, 15, 10)]
    assert ledger.count() == 24
    charges = A.area_charges(ledger, catalog).where(F.col("location") == "TOTAL").orderBy("month").collect()
    assert [r.charge for r in charges] == [280.0, 280.0, 280.0]


def test_daily_occupancy_and_billing_fixture(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "S1", "pkg": 2, "port_indoor": "2024-01-01", "marine_base": "2024-01-03"},
        {"sku": "S2", "pkg": 3, "port_indoor": "2024-01-02", "marine_base": "2024-01-05"},
        {"sku": "S3", "pkg": 1, "marine_base": "2024-01-04", "site_delta": "2024-01-06"},
    ])
    cfg = ReconConfig(as_of=dt.date(2024, 1, 7))
    occ = A.daily_occupancy(cases, catalog, cfg)
    assert [r.pkgs for r in occ.orderBy("day").collect()] == [2, 5, 5, 6, 6, 6, 6]
    bill = A.daily_billing(occ, cfg).orderBy("day").collect()
    assert [r.charge for r in bill] == [29.0, 72.5, 72.5, 87.0, 87.0, 87.0, 87.0]
    assert bill[-1].cumulative == 522.0


def test_location_as_of_prefers_priority_on_ties(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "T1", "hazmat_yard": "2024-03-01", "port_indoor": "2024-03-01", "central_indoor": "2024-03-01"},
    ])
    cfg = ReconConfig(as_of_dates=(dt.date(2024, 2, 29), dt.date(2024, 3, 1)))
    got = {r.as_of: r.location for r in M.location_as_of(cases, catalog, cfg=cfg).collect()}
    assert got == {dt.date(2024, 2, 29): "Unknown", dt.date(2024, 3, 1): "Central Indoor"}


def test_flow_violations(spark, catalog):
    zero = "1970-01-01T00:00"
    rows = [
        {"sku": "V1", "hazmat_yard": "2024-01-01", "port_indoor": "2024-01-03"},
        {"sku": "V2", "hazmat_yard": "2024-01-02", "central_indoor": "2024-01-01"},
        {"sku": "V3", "port_indoor": zero},
        {"sku": "V4", "marine_base": "2024-01-06", "site_north": "2024-01-07", "courier_depot": "2023-01-01"},
    ]
    cases = case_rows(spark, catalog, rows)
    for c in catalog.codes():
        cases = cases.withColumn("raw_" + c, F.col(c))
    got = {r.sku: r.reason for r in M.flow_violations(cases, catalog).collect()}
    assert got == {"V2": "out_of_order", "V3": "bad_date"}


def test_occupancy_by_location_fixture(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "S1", "pkg": 2, "port_indoor": "2024-01-01", "marine_base": "2024-01-03"},
        {"sku": "S2", "pkg": 3, "port_indoor": "2024-01-02", "marine_base": "2024-01-05"},
        {"sku": "S3", "pkg": 1, "marine_base": "2024-01-04", "site_delta": "2024-01-06"},
    ])
    cfg = ReconConfig(as_of=dt.date(2024, 1, 7))
    rows = A.occupancy_by_location(cases, catalog, cfg).orderBy("location", "day").collect()
    got = {}
    for r in rows:
        got.setdefault(r.location, []).append(r.pkgs)
    assert got == {"port_indoor": [2, 5, 3, 3, 0, 0, 0], "marine_base": [2, 3, 6, 5, 5]}
    mb = [r for r in rows if r.location == "marine_base"][0]
    assert abs(mb.charge - 2 * 0.5 * 40.0 / 31) < 1e-9
