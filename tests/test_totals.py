"""Running totals of the incremental hub, against a full count after every file."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cargolens.operators import analytics as Q
from cargolens.operators import cases as C
from cargolens.operators import totals as T
from cargolens.plans import hub
from cargolens.plans.history import CaseHistory
from cargolens.plans.workspace import Workspace

from .conftest import case_rows


def key(row):
    return tuple(str(v) for v in row)


def enriched(versions, catalog):
    return C.with_final_location(C.with_flow(C.resolve_area(versions.where("latest")), catalog), catalog)


def test_totals_equal_a_full_count_after_every_file(spark, data_root):
    folder, state = tempfile.mkdtemp(prefix="lists-"), tempfile.mkdtemp(prefix="history-")
    spark.read.parquet(f"{data_root}/sf0.001/site_catalog.parquet").write.parquet(f"{folder}/site_catalog.parquet")
    rows = spark.read.parquet(f"{data_root}/sf0.001/case_manifest.parquet")
    # The third file moves some cases to another vendor, place and weight; the last one comes late, for the first date.
    moved = rows.where("row_id % 5 = 0").withColumns({
        "row_id": F.col("row_id") + 10**6, "loaded_at": F.col("loaded_at") + F.expr("interval 400 days"),
        "status_location": F.lit("Pre Arrival"), "gw_kg": F.lit(None).cast(rows.schema["gw_kg"].dataType)})
    for part in (rows.where("row_id % 3 = 0"), rows.where("row_id % 3 = 1"), moved, rows.where("row_id % 3 = 2")):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/case_manifest.parquet")
        got = hub.case_totals(spark, folder, state_dir=state)
        ws = Workspace.of(spark, folder)
        cases = enriched(hub.case_history(spark, folder, state_dir=state), ws.catalog)
        full = T.case_totals(cases)
        kept = CaseHistory(ws, state).totals()
        assert sorted(map(key, kept.collect())) == sorted(map(key, full.collect()))
        assert sorted(map(key, got.collect())) == sorted(map(key, T.summaries(full).collect()))
    assert got.where("dimension = 'all'").first().cases == cases.count()


def test_summaries_agree_with_the_hub_queries(spark, catalog):
    names = [x.display_name for x in catalog.locations]
    rows = [{"sku": f"S{i}", "vendor_code": ("HE", "SIM", None)[i % 3], "pkg": (None, 1, 7)[i % 3], "gw_kg": None if i % 4 == 0 else i * 10.25,
             "cbm": i / 8, "status_location": (names[i % 5], "Pre Arrival", None)[i % 3]} for i in range(60)]
    cases = case_rows(spark, catalog, rows)
    found = T.summaries(T.case_totals(cases)).collect()
    of = lambda name: [r for r in found if r.dimension == name]
    places = {r.final_location: (r.cases, pytest.approx(r.mean_gw), pytest.approx(r.mean_cbm), r.pkgs or 0) for r in Q.location_stats(cases).collect()}
    assert {r.final_location: (r.cases, r.mean_gw, r.mean_cbm, r.pkgs) for r in of("location")} == places
    flows = {r.flow_code: (r.cases, r.pct, pytest.approx(r.total_cbm)) for r in Q.flow_mix(cases).collect()}
    assert {r.flow_code: (r.cases, r.pct, r.total_cbm) for r in of("flow")} == flows
    both = {(r.final_location, r.flow_code): r.cases for r in Q.flow_location(cases).collect()}
    assert {(r.final_location, r.flow_code): r.cases for r in of("flow_location")} == both


def test_cases_taken_back_leave_nothing(spark, catalog):
    all_cases = case_rows(spark, catalog, [{"sku": f"S{i}", "gw_kg": 0.1 * i, "cbm": 0.3, "vendor_code": "AB"[i % 2]} for i in range(20)])
    whole, some = T.case_totals(all_cases), T.case_totals(all_cases.where("vendor_code = 'A'"))
    none = spark.createDataFrame([], T.TOTALS)
    left = T.changed_totals(whole, some, none)
    assert left.collect() == T.case_totals(all_cases.where("vendor_code = 'B'")).collect()
    assert T.changed_totals(whole, whole, none).isEmpty() and T.summaries(none).isEmpty()
