"""Corrections of storage charges per load date, against charges worked out anew after every date."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cargolens.config import STORE_KINDS
from cargolens.operators import area as A
from cargolens.operators import movements as M
from cargolens.operators.cases import resolve_area
from cargolens.plans import hub, reports
from cargolens.plans.workspace import Workspace


def charges(ws, cases):
    """Charges of one state of the hub, rounded to 4 decimals."""
    cases = resolve_area(cases)
    visits = M.visits(cases, ws.catalog, extra=("sqm_resolved",)).where(F.col("kind").isin(*STORE_KINDS))
    left = M.outbound_events(cases, ws.catalog, ws.lanes, first_exit_only=False, extra=("sqm_resolved",))
    ledger = A.area_ledger(A.area_inbound(visits), A.area_outbound(left), ws.catalog)
    found = A.area_charges(ledger, ws.catalog).where("location != 'TOTAL'").collect()
    return {(r.month, r.location): round(r.charge, 4) for r in found}


def test_corrections_equal_the_difference_of_whole_hubs(spark, data_root):
    path, state = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="history-")
    ws = Workspace.of(spark, path)
    got = {(r.loaded_on, r.month, r.location): (r.charge_before, r.charge_after, r.correction)
           for r in reports.charge_corrections(spark, path, state_dir=state).collect()}
    versions = hub.case_history(spark, path, state_dir=state)
    want, before = {}, {}
    for (day,) in versions.select("loaded_on").distinct().orderBy("loaded_on").collect():
        upto = versions.where(F.col("loaded_on") <= F.lit(day))
        latest = upto.groupBy("sku").agg(F.max("version").alias("version"))
        after = charges(ws, upto.join(latest, ["sku", "version"]))
        for key in before.keys() | after.keys():
            a, b = before.get(key, 0.0), after.get(key, 0.0)
            if a != b:
                want[day, *key] = (a, b, pytest.approx(b - a, abs=1e-6))
        before = after
    assert len(got) > 50 and got == want
