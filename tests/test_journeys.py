"""Journey alerts on scans that arrive in any order, against the batch rules."""

import datetime as dt
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from cargolens.config import DEFAULT
from cargolens.streaming import journeys as J
from cargolens.streaming import scans as ST


def waiting_too_long(events, cfg):
    """Scans of cases that never moved on after a first pre-arrival scan long ago."""
    first, moved = {}, set()
    for r in events.where("stage_valid").collect():
        if r.stage:
            moved.add(r.sku)
        else:
            first[r.sku] = min((r.scan_ts, r.scan_id), first.get(r.sku, (r.scan_ts, r.scan_id)))
    limit = dt.datetime.combine(cfg.as_of - dt.timedelta(days=cfg.max_pre_arrival_days), dt.time())
    return {(i, "overdue_pre_arrival") for sku, (t, i) in first.items() if sku not in moved and t < limit}


def test_alerts_follow_late_scans(spark, data_root, catalog):
    scans = spark.read.parquet(f"{data_root}/sf0.001/case_scans.parquet")
    events = ST.dedup_batch(ST.clean_scans(scans, catalog)).withColumn("received_month", F.trunc("received_ts", "month"))
    # Later parts hold scans from between those of earlier ones; some cases have only their first scans.
    kept = events.where("pmod(hash(sku), 5) > 0 or stage = 0")
    kept = spark.createDataFrame(kept.collect(), kept.schema)
    folder = tempfile.mkdtemp(prefix="journeys-")
    spark.createDataFrame([], f"{J.LOG}, batch_id long").write.parquet(f"{folder}/log")
    arrived = None
    for part in (2, 0, 1):
        new = kept.where(F.pmod(F.hash("scan_id"), F.lit(3)) == part)
        new.select(*ST.EVENT_COLUMNS, "received_month").write.mode("append").partitionBy("received_month").parquet(f"{folder}/events")
        arrived = new if arrived is None else arrived.unionByName(new)
        # Each run starts the query anew from its checkpoint.
        J.alert_stream(spark, f"{folder}/events", f"{folder}/log", f"{folder}/checkpoint")
        got = J.current_alerts(spark.read.parquet(f"{folder}/log")).collect()
        want = {(r.scan_id, r.rule) for r in ST.transition_violations(arrived).collect()} | waiting_too_long(arrived, DEFAULT)
        assert len(got) == len(want) and {(r.scan_id, r.rule) for r in got} == want
    assert {r.rule for r in got} >= {"reversal", "overdue_pre_arrival"}
    # Without new scans, cases become overdue as time passes.
    later = replace(DEFAULT, as_of=DEFAULT.as_of - dt.timedelta(days=700))
    before = {r.scan_id for r in J.current_alerts(spark.read.parquet(f"{folder}/log"), later).where("rule = 'overdue_pre_arrival'").collect()}
    assert before == {i for i, _ in waiting_too_long(kept, later)} and len(before) < len(waiting_too_long(kept, DEFAULT))
