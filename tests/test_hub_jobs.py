"""Hub builds, change log, provenance, journeys and location checks."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cargolens.operators import hub as H
from cargolens.plans import cases, hub, invoices

from .conftest import case_rows
from .test_hub_queries import rows

DAY, NEXT = dt.date(2024, 1, 5), dt.date(2024, 1, 9)
STOCK = "sku string, first_seen date, last_seen date, last_location string, status string"


def test_hub_follows_new_files_and_logs_every_run(spark, data_root):
    folder = tempfile.mkdtemp(prefix="hub-feed-")
    for name in ("invoice_lines", "site_catalog", "stock_sheet_rows", "transfer_lanes"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(200).write.parquet(f"{folder}/{name}.parquet")
    listed = spark.read.parquet(f"{data_root}/sf0.001/case_manifest.parquet").limit(20)
    listed.write.parquet(f"{folder}/case_manifest.parquet")
    first = hub.reconciliation_hub_build(spark, folder)
    before = first.count()
    listed.limit(1).withColumn("case_no", F.lit("ADDED-1")).withColumn("row_id", F.lit(10**9).cast("long")).write.mode(
        "append").parquet(f"{folder}/case_manifest.parquet")
    second = hub.reconciliation_hub_build(spark, folder)
    assert second.count() == before + 1 and second.where("sku = 'ADDED-1'").count() == 1
    # A result that still reads the earlier hub stays valid.
    assert first.count() == before
    assert spark.read.parquet(hub.run_log_path(spark, folder)).count() == 2


def test_changeset_agrees_with_the_incremental_hub(spark, data_root):
    path, state = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="merge-")
    log = hub.hub_changeset(spark, path, state_dir=state)
    merged = {r.sku: r.version for r in hub.hub_incremental_merge(spark, path, state_dir=state).collect()}
    assert {r.sku: r.v for r in log.groupBy("sku").agg(F.max("version").alias("v")).collect()} == merged
    assert log.where("change_type = 'INSERT'").count() == len(merged)
    assert log.where("(change_type = 'UPDATE') = (size(changed_columns) = 0)").count() == 0
    assert sorted(hub.hub_changeset(spark, path, state_dir=state).collect()) == sorted(log.collect())


def test_batch_changes_name_the_columns(spark):
    t = dt.datetime(2024, 1, 1, 8)
    schema = "sku string, row_id long, source_file string, seen timestamp_ntz, gw_kg double, cbm double"
    one = H.merge_batch(None, spark.createDataFrame([("a", 1, "f", t, None, 1.0), ("b", 2, "f", t, 1.0, 1.0)], schema), DAY, ["seen", "gw_kg", "cbm"])
    batch = spark.createDataFrame([("a", 3, "g", t + dt.timedelta(microseconds=1), 2.0, 1.0), ("b", 4, "g", t, 1.0, 1.0),
                                   ("c", 5, "g", None, None, None)], schema)
    two = H.merge_batch(one, batch, NEXT, ["seen", "gw_kg", "cbm"])
    got = {r.sku: tuple(r)[2:] for r in H.batch_changes(one, two, NEXT, ["seen", "gw_kg", "cbm"]).collect()}
    assert got == {"a": ("UPDATE", 2, 3, ["gw_kg", "seen"]), "c": ("INSERT", 1, 5, [])}


def test_provenance_marks_one_listed_row_per_case(spark, data_root):
    path = f"{data_root}/sf0.001"
    p = hub.case_provenance(spark, path)
    listed = p.where("source = 'case_list'").groupBy("sku").agg(F.count_if("used").alias("used"), F.count_if(~F.col("used")).alias("rest"))
    want = {(r.sku, 1, r.duplicate_rows) for r in cases.case_manifest_load(spark, path).collect()}
    assert {tuple(r) for r in listed.collect()} == want
    assert p.where("source = 'stock' and not used").count() == 0 < p.where("source = 'stock'").count()


def test_location_reconciliation(spark, catalog):
    c = case_rows(spark, catalog, [{"sku": "1", "status_location": "port  indoor"}, {"sku": "2", "status_location": "Port Indoor"},
                                   {"sku": "3", "status_location": "Pre Arrival"}])
    stock = spark.createDataFrame([("1", None, None, "port_indoor", "IN"), ("2", None, None, "marine_base", "OUT (by OUTsheet)"),
                                   ("4", None, None, "marine_base", "IN"), ("TOTAL", None, None, "marine_base", "IN")], STOCK)
    live = spark.createDataFrame([("1", "Port Indoor"), ("4", "Port Indoor"), ("3", "Port of Entry"), (None, "Port Indoor")],
                                 "sku string, location string")
    port, base = "Port Indoor", "Marine Base"
    assert rows(H.location_reconciliation(c, stock, live, catalog)) == {
        ("1", True, True, True, port, port, port, "AGREE"), ("2", True, True, False, port, None, None, "SINGLE"),
        ("3", True, False, True, None, None, None, "UNKNOWN"), ("4", False, True, True, None, base, port, "CONFLICT")}


def test_journey_without_scans(spark, catalog, data_root):
    c = case_rows(spark, catalog, [{"sku": s, "status_location": "Port Indoor"} for s in "abc"])
    stock = spark.createDataFrame([("a", DAY, NEXT, None, "IN"), ("b", DAY, DAY, None, "IN"), ("c", None, None, None, "IN")], STOCK)
    midnight = [dt.datetime(d.year, d.month, d.day) for d in (DAY, NEXT)]
    assert rows(H.days_in_stock(c, stock)) == {(s, n, "simulated", t, None, "Port Indoor", None) for s, n, t in (
        ("a", 1, midnight[0]), ("a", 2, midnight[1]), ("b", 1, midnight[0]))}
    path = f"{data_root}/sf0.001"
    full = hub.case_journey(spark, path).collect()
    assert [r.seq for r in sorted(full, key=lambda r: (r.ts, r.scan_id))] == list(range(1, len(full) + 1)) and full
    assert hub.case_journey(spark, path, sku=" hexu0001–00000000").count() == len(full)
    assert hub.case_journey(spark, path, sku="no such case").count() == 0


def test_keys_match_in_the_guarded_join(spark, data_root):
    path = f"{data_root}/sf0.001"
    j = hub.guarded_join(spark, path)
    listed = spark.read.parquet(f"{path}/case_manifest.parquet")
    assert j.count() == listed.count() == j.select("row_id").distinct().count()
    summary = {r.sku: (r.status, r.last_seen) for r in hub.stock_summary(hub.Workspace.of(spark, path)).collect()}
    got = j.collect()
    assert all((r.stock_status, r.last_seen) == summary.get(r.sku or None, (None, None)) for r in got)
    keys = [r.sku for r in got if r.sku]
    assert {(r.left_dups, r.right_dups) for r in got} == {(len(keys) - len(set(keys)), 0)}


def test_hub_statistics_add_up(spark, data_root):
    path = f"{data_root}/sf0.001"
    s = hub.hub_statistics(spark, path).first()
    h = hub.reconciliation_hub_build(spark, path).collect()
    rated = [r.inv_match_status for r in h if r.inv_match_status]
    assert (s.hub_rows, s.flows, s.locations) == (len(h), len({r.flow_code for r in h}), len({r.final_location for r in h}))
    assert s.duplicate_rows == sum(r.duplicate_rows for r in cases.case_manifest_load(spark, path).collect())
    assert (s.pass_rate, s.fail_count) == (rated.count("PASS") / len(rated), rated.count("FAIL"))
    assert s.stock_coverage == sum(r.stock_status is not None for r in h) / len(h)


def test_own_tolerances_change_only_their_codes(spark, data_root):
    path = f"{data_root}/sf0.01"
    v = invoices.invoice_validation_by_tolerance(spark, path).collect()
    flat = {r.raw_code: (r.method, r.sum_gw, r.match_status) for r in invoices.invoice_validation(spark, path).collect()}
    assert {r.raw_code for r in v} == set(flat) and len(v) == len(flat)
    assert any(r.gw_tol != 0.1 for r in v)
    for r in v:
        assert r.flat_status == flat[r.raw_code][2]
        if (r.gw_tol, r.cbm_tol) == (0.1, 0.1):
            assert (r.method, r.sum_gw, r.match_status) == flat[r.raw_code]
        elif r.flat_status == "PASS" and r.method != "robust-greedy-local-exploded":
            assert r.match_status == "PASS"


def test_picked_units_are_those_of_the_pool(spark, data_root):
    path = f"{data_root}/sf0.01"
    units = {(u.raw_code, u.pos): (u.sku, u.unit_no, u.unit_gw, u.unit_cbm) for u in invoices.explode_units(spark, path).collect()}
    picked = invoices.picked_detail(spark, path).collect()
    assert picked and all(units[p.raw_code, p.pos] == (p.sku, p.unit_no, p.unit_gw, p.unit_cbm) for p in picked)
    found = invoices.matches(invoices.Workspace.of(spark, path)).where("picked is not null")
    assert len(picked) == found.agg(F.sum(F.size("picked"))).first()[0]
