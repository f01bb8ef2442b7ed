"""Alerts on broken case journeys, kept up to date while scans arrive.

Each case keeps its valid scans in order of time. Nearly all cases have few scans
and keep them in one value, read and written once per batch. A case with a very
long history keeps one list per 30 days, so a scan changes one list. A new scan is
compared with the one before it, and so is the scan after it. What is found
goes to a log; the latest entry about a scan counts, so an alert that a late
scan disproves is withdrawn. Another entry tells how long the case waited
before arrival. A case that never moved on needs no further scan: its waiting time is judged when
the alerts are read.
"""

from __future__ import annotations

import datetime as dt
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..config import DEFAULT, ReconConfig
from ..functions import ntz_literal
from .scans import EVENTS

HOUR, DAY = 3_600_000_000, 86_400_000_000
SPAN = 30 * DAY
# Scans up to which a case keeps them all in one value.
SHORT = 200
WAITING = "waiting"
# ``about`` is the scan that an entry judges, null for the entry on a case's time before arrival.
LOG = "sku string, about long, scan_id long, stage int, scan_ts timestamp_ntz, rules array<string>"
_SCAN = "ts bigint, id bigint, stage int"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _columns(scans: list[tuple]) -> tuple[list, list, list]:
    """Scans as lists of times, ids and stages."""
    ts, ids, stages = zip(*scans) if scans else ((), (), ())
    return list(ts), list(ids), list(stages)


class Journeys(StatefulProcessor):
    """Keeps the scans of each case and returns log entries for what new scans change."""

    def __init__(self, cfg: ReconConfig):
        self.legal = set(cfg.legal_transitions)
        self.grace, self.wait = cfg.reversal_grace_hours * HOUR, cfg.max_pre_arrival_days * DAY
        latest = dt.datetime.combine(cfg.as_of + dt.timedelta(days=cfg.future_grace_days), dt.time())
        self.latest = int((latest - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.scans = handle.getMapState("scans", "span bigint", "ts array<bigint>, id array<bigint>, stage array<int>")
        self.case = handle.getValueState("case", "span array<bigint>, first array<bigint>, moved array<bigint>, "
                                                 "ts array<bigint>, id array<bigint>, stage array<int>")

    def close(self) -> None:
        pass

    def broken(self, scan: tuple, before: tuple | None) -> list[str]:
        """Rules that a scan breaks, given the one before it."""
        ts, _, stage = scan
        found = ["future_date"] if ts > self.latest else []
        if before and stage < before[2] and ts > before[0] + self.grace:
            found.append("reversal")
        if before and stage > before[2] and (before[2], stage) not in self.legal:
            found.append("illegal_transition")
        return found

    def _load(self, span: int) -> list[tuple]:
        return list(zip(*self.scans.getValue((span,))))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new: dict[int, list[tuple]] = {}
        for frame in rows:
            times = frame["scan_ts"].to_numpy("datetime64[us]").astype("int64")
            for scan in zip(times.tolist(), frame["scan_id"].tolist(), frame["stage"].astype(int).tolist()):
                new.setdefault(scan[0] // SPAN, []).append(scan)
        known, first, moved, *kept = self.case.get() or ([],) * 6
        spans, lists = list(known), {}
        for scan in zip(*kept):
            lists.setdefault(scan[0] // SPAN, []).append(scan)
        short = len(lists) == len(spans)
        for span, scans in new.items():
            if span not in spans:
                lists[span] = []
                insort(spans, span)
            elif span not in lists:
                lists[span] = self._load(span)
            lists[span] = sorted({*lists[span], *scans})
        entries = []
        fresh = {scan for scans in new.values() for scan in scans}
        for span in sorted(new):
            at = spans.index(span)
            for near in spans[max(0, at - 1):at + 2]:
                if near not in lists:
                    lists[near] = self._load(near)
            before = lists[spans[at - 1]][-1] if at else None
            # The first scan of the next list may have a new one before it.
            following = lists[spans[at + 1]][:1] if at + 1 < len(spans) and spans[at + 1] not in new else []
            changed = before in fresh
            for scan in [*lists[span], *following]:
                if scan in fresh or changed:
                    rules = self.broken(scan, before)
                    # An entry without rules withdraws an earlier one; a new scan has none.
                    if rules or scan not in fresh:
                        entries.append((scan[1], *scan, rules))
                before, changed = scan, scan in fresh
        firsts, entry = self._before_arrival(list(fresh), first, moved)
        entries += entry
        short = short and sum(map(len, lists.values())) <= SHORT
        rest = [scan for span in spans for scan in lists[span]] if short else []
        if not short:
            # Lists that were part of the case's value so far are written too.
            for span in lists if len(kept[0]) else new:
                self.scans.updateValue((span,), _columns(lists[span]))
        self.case.update((spans, *firsts, *_columns(rest)))
        if entries:
            about, ts, ids, stages, rules = zip(*entries)
            yield pd.DataFrame({"sku": key[0], "about": pd.array(about, "Int64"), "scan_id": ids, "stage": np.array(stages, "int32"),
                                "scan_ts": np.array(ts, "datetime64[us]"), "rules": list(rules)})

    def _before_arrival(self, new: list[tuple], *known: list) -> tuple[list, list[tuple]]:
        """A case's first scans before and after it moved on, and the entry on its time before arrival if new scans change it."""
        old = [tuple(x) if len(x) else None for x in known]
        now = [min((s for s in [first, *new] if s and (s[2] > 0) == moved), default=None) for first, moved in zip(old, (False, True))]
        firsts = [list(x or []) for x in now]
        if now == old:
            return firsts, []
        first, moved = now
        if first and moved:
            return firsts, [(None, *moved, ["long_pre_arrival"] if moved[0] > first[0] + self.wait else [])]
        return firsts, [(None, *first, [WAITING])] if first else []


def alert_stream(spark: SparkSession, events_path: str, log_path: str, checkpoint: str, cfg: ReconConfig = DEFAULT):
    """Start (or resume) the alerts on the events table and run until its present scans are judged."""
    events = spark.readStream.schema(EVENTS).parquet(events_path).where("stage_valid").select("sku", "scan_id", "stage", "scan_ts")
    found = events.groupBy("sku").transformWithStateInPandas(Journeys(cfg), LOG, "Update", "None")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_path)

    # State of this kind needs the store that the library's own sessions use anyway.
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (found.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, before)
    return query


def current_alerts(log: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Alerts that hold now: one row per scan and broken rule."""
    entry = F.max_by(F.struct("scan_id", "stage", "scan_ts", "rules"), "batch_id").alias("_last")
    rows = log.groupBy("sku", "about").agg(entry).select("sku", "_last.scan_id", "_last.stage", "_last.scan_ts", F.explode("_last.rules").alias("rule"))
    overdue = F.col("scan_ts") < ntz_literal(dt.datetime.combine(cfg.as_of - dt.timedelta(days=cfg.max_pre_arrival_days), dt.time()))
    return rows.where((F.col("rule") != WAITING) | overdue).select(
        "scan_id", F.when(F.col("rule") == WAITING, "overdue_pre_arrival").otherwise(F.col("rule")).alias("rule"), "sku", "stage", "scan_ts")
