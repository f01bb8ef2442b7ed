"""Scans are shuffled once and no more is sorted, written or asked of the state than the result needs."""

import datetime as dt
import glob
import tempfile

import pandas as pd

from cargolens import session
from cargolens.config import DEFAULT
from cargolens.plans.workspace import Workspace
from cargolens.sources import SCHEMAS
from cargolens.streaming import journeys as J
from cargolens.streaming import scans as ST

START = dt.datetime(2024, 1, 1)


def made_up_scans(spark, ids):
    """Made-up scans of three cases, one every 31 hours; every fifth is delivered twice."""
    rows = [(i, f"HEXU{i % 3}", None, i * i % 5, START + dt.timedelta(hours=31 * i), START + dt.timedelta(hours=31 * i + 1), "gate", None, None)
            for i in ids for _ in range(1 + (i % 5 == 0))]
    return spark.createDataFrame(rows, SCHEMAS["case_scans"])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_not_sorted_before_they_are_shuffled(spark, catalog):
    events = ST.dedup_batch(ST.clean_scans(made_up_scans(spark, range(40)), catalog))
    assert events.count() == 40
    below = plan(events).split("Exchange", 1)[1]
    assert "Aggregate" not in below and "Sort" not in below.split("\n", 1)[1]


def test_ingest_writes_nothing_but_the_events(spark, catalog):
    folder = tempfile.mkdtemp(prefix="ingest-")
    steps = f"{spark.conf.get('spark.cargolens.workDir')}/**/scan-batch*"
    before = set(glob.glob(steps, recursive=True))
    for ids in (range(0, 60), range(40, 90), range(40, 90)):
        made_up_scans(spark, ids).write.mode("append").parquet(f"{folder}/case_scans.parquet")
        ST.ingest_stream(spark, f"{folder}/case_scans.parquet", catalog, f"{folder}/events", f"{folder}/checkpoint")
    got = [r.scan_id for r in ST.read_events(spark, f"{folder}/events").collect()]
    assert sorted(got) == list(range(90))
    assert set(glob.glob(steps, recursive=True)) == before


def test_transitions_across_blocks_without_sorting_by_case_again(spark, catalog, monkeypatch):
    events = ST.dedup_batch(ST.clean_scans(made_up_scans(spark, range(120)), catalog))
    want = set(map(tuple, ST.transition_violations(events).collect()))
    monkeypatch.setattr(ST, "BLOCK", 4)
    found = ST.transition_violations(events)
    assert set(map(tuple, found.collect())) == want and {r[1] for r in want} >= {"reversal", "illegal_transition"}
    assert "SortAggregate" not in plan(found)


class State:
    """Stands for the state of one case and counts how often it is asked."""

    calls = 0

    def __init__(self):
        self.value, self.lists = None, {}

    def __getattribute__(self, name):
        if name in ("get", "update", "exists", "getValue", "updateValue"):
            State.calls += 1
        return object.__getattribute__(self, name)

    def get(self):
        return self.value

    def exists(self):
        return self.value is not None

    def update(self, value):
        self.value = value

    def getValue(self, key):
        return self.lists[key]

    def updateValue(self, key, value):
        self.lists[key] = value

    def getMapState(self, *_):
        return State()

    getValueState = getMapState


def test_a_case_with_few_scans_is_one_value_in_the_state():
    journeys = J.Journeys(DEFAULT)
    journeys.init(State())
    State.calls = 0
    times = [START + dt.timedelta(days=10 * i) for i in range(40)]
    scans = pd.DataFrame({"sku": "HEXU1", "scan_id": range(40), "stage": [i % 5 for i in range(40)], "scan_ts": times})
    entries = list(journeys.handleInputRows(("HEXU1",), iter([scans]), None))
    assert len(entries) == 1 and State.calls == 2


def test_tables_are_written_by_tasks_of_bounded_size(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="pieces-")
    spark.range(4000).repartition(80).write.parquet(f"{folder}/pieces")
    before = {key: spark.conf.get(key) for key in session.SMALL_TASKS}
    monkeypatch.setitem(session.SMALL_TASKS, "spark.sql.files.maxPartitionBytes", "4000")
    ws = Workspace(spark, f"{data_root}/sf0.001")
    written = ws.materialize("pieces", lambda: spark.read.parquet(f"{folder}/pieces"))
    assert written.count() == 4000 and len(written.inputFiles()) >= 40
    assert {key: spark.conf.get(key) for key in session.SMALL_TASKS} == before
