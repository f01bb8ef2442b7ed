"""The case scan stream: exactly-once ingest, live case status, journey checks.

Ingest is a Structured Streaming job with a checkpoint: the file source
records which input files it has read, and each micro-batch appends the scans
that the events table does not hold yet. A redelivery is an identical row, so
only the arrival months of the batch are looked at. No scan is too late, and a
batch that runs again after a failure appends nothing twice.
The live status reads the deduplicated events table as a second stream,
keeps one aggregate row per case in state and appends changed cases to a
change log; the current status is the latest row per case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..functions import location_key, normalize_sku, ntz_literal
from ..operators.cases import display_name_map
from ..operators.common import sorted_parts
from ..session import small_tasks
from ..sources import SCHEMAS
from ..sources.rules import Catalog

# Status texts that are not catalog locations but kept as written.
KEPT_STATUS = ("port of entry", "pre arrival")
EVENT_COLUMNS = ["scan_id", "sku", "location", "stage", "stage_valid", "scan_ts", "received_ts", "source"]
# The events table lies in one folder per arrival month.
EVENTS = ("scan_id long, sku string, location string, stage int, stage_valid boolean, scan_ts timestamp_ntz, "
          "received_ts timestamp_ntz, source string, received_month date")
# Tasks that can share the scans of one arrival month.
MONTH_SLICES = 32
# Scans in a row that are compared with the one before them in one go.
BLOCK = 1 << 17
# Most bytes of the events table that one task of the live status reads: it sorts them by case in memory.
STATUS_BYTES = 16 << 20
SPLIT = "spark.sql.files.maxPartitionBytes"


def scan_location(catalog: Catalog, col: str = "status_location") -> Column:
    key = location_key(col)
    named = F.try_element_at(display_name_map(catalog), key)
    return F.when(named.isNotNull(), named).when(key.isin(*KEPT_STATUS), F.col(col))


def clean_scans(scans: DataFrame, catalog: Catalog) -> DataFrame:
    """Cleaned key and location, stage validity; one row per input row."""
    return scans.select(
        "scan_id", normalize_sku("case_no").alias("sku"), scan_location(catalog).alias("location"), "stage",
        F.coalesce(F.col("stage").between(0, 4), F.lit(False)).alias("stage_valid"),
        "scan_ts", "received_ts", "source",
    )


def dedup_batch(scans: DataFrame) -> DataFrame:
    """Batch form of the ingest: one row per scan_id (redeliveries are identical rows).

    Few scans are redelivered, so rows are shuffled once, as they are: combining
    them before would sort all of them for nothing.
    """
    cols = [c for c in scans.columns if c != "scan_id"]
    g = scans.repartition("scan_id").groupBy("scan_id").agg(F.first(F.struct(*cols)).alias("_r"))
    return g.select("scan_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table. A table stored as a single file is watched through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ingest_stream(spark: SparkSession, scans_path: str, catalog: Catalog, events_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Start (or resume) the ingest and run it until the input available now is consumed."""
    stream = clean_scans(read_table_stream(spark, scans_path, SCHEMAS["case_scans"], max_files_per_trigger), catalog)
    spark.createDataFrame([], EVENTS).write.mode("ignore").partitionBy("received_month").parquet(events_path)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        month = F.col("received_month")
        scans = batch.withColumns({"received_month": F.trunc("received_ts", "month"), "_known": F.lit(False)})
        known = read_events(spark, events_path)
        if not known.isEmpty():
            first, last = scans.agg(F.min(month), F.max(month)).first()
            known = known.where(month.isNull() | month.between(F.lit(first), F.lit(last)))
            scans = scans.unionByName(known.select("scan_id", month, F.lit(True).alias("_known")), allowMissingColumns=True)
        # Shuffled once: by month, for few files per folder, and by slices of a month, for tasks of even size.
        scans = scans.withColumn("_slice", F.pmod(F.xxhash64("scan_id"), F.lit(MONTH_SLICES))).repartition("received_month", "_slice")
        cols = [c for c in EVENT_COLUMNS if c != "scan_id"]
        new = scans.groupBy("received_month", "_slice", "scan_id").agg(F.first(F.struct(*cols)).alias("_r"), F.max("_known").alias("_known"))
        new = new.where(~F.col("_known")).select("scan_id", "_r.*", "received_month")
        new.write.mode("append").partitionBy("received_month").parquet(events_path)

    with small_tasks(spark):
        q = (stream.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return q


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The events table written by the ingest."""
    return spark.read.schema(EVENTS).parquet(events_path)


def status_stream(spark: SparkSession, events_path: str, status_path: str, checkpoint: str):
    """Keep one row per case from the events table: latest scan by event time, counts, highest stage.

    The aggregation runs in update mode: each micro-batch appends only the
    cases it changed to a change log, tagged with the batch id, so nothing is
    rewritten as the case count grows. A late scan that is newer in event
    time changes its case's row in the batch where it arrives. A batch run
    again after a failure appends the same rows under the same id.
    """
    ev = spark.readStream.schema(EVENTS).parquet(events_path)
    agg = ev.groupBy("sku").agg(
        F.max_by(F.struct("location", "stage", "scan_ts"), F.struct("scan_ts", "scan_id")).alias("_cur"),
        F.count(F.lit(1)).alias("scans"),
        F.max(F.when(F.col("stage_valid"), F.col("stage"))).alias("max_stage"),
    )
    out = agg.select("sku", F.col("_cur.location").alias("location"), F.col("_cur.stage").alias("stage"),
                     F.col("_cur.scan_ts").alias("last_scan_ts"), F.col("scans").cast("long"),
                     F.col("max_stage").cast("int"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(status_path)

    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, str(STATUS_BYTES))
    try:
        q = (out.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        spark.conf.set(SPLIT, before)
    return q


def current_status(changes: DataFrame) -> DataFrame:
    """Latest row per case from the status change log (map-side combined ``max_by``)."""
    cols = ["location", "stage", "last_scan_ts", "scans", "max_stage"]
    g = changes.groupBy("sku").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return g.select("sku", *[F.col(f"_r.{c}").alias(c) for c in cols])


def case_timeline(events: DataFrame, sku: str | None = None) -> DataFrame:
    """Every scan with its 1-based position in its case's history, ordered by (scan_ts, scan_id).

    With ``sku`` only that case is read. A case with a very long history (a
    returnable rack) is not sorted in one task: all scans are sorted by case
    and time and numbered within their part. Only the first case of a part can
    have begun in an earlier one; there is one such case per part at most, and
    its first position is looked up.
    """
    rows = events.select("sku", "scan_id", "scan_ts", "location", "stage")
    if sku is not None:
        rows = rows.where(F.col("sku") == sku)
    r = sorted_parts(rows, [F.asc("sku"), F.asc("scan_ts"), F.asc("scan_id")], name="_g")
    at_border = r.where("_at = 0").select(F.col("sku").alias("_case")).distinct()
    same = F.col("sku").eqNullSafe(F.col("_case"))
    begun = r.join(F.broadcast(at_border), same).groupBy("_case").agg(F.min("_g").alias("_first"))
    inside = F.row_number().over(Window.partitionBy("_part", "sku").orderBy("_g")).cast("long")
    r = r.withColumn("_in", inside).join(F.broadcast(begun), same, "left")
    return r.select("sku", F.coalesce(F.col("_g") - F.col("_first") + 1, F.col("_in")).alias("seq"), "scan_id", "scan_ts",
                    "location", "stage")


def case_timeline_stats(events: DataFrame) -> DataFrame:
    per = events.groupBy("sku").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("stage") == 4).alias("site"))
    return per.agg(F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).cast("long").alias("cases"),
                   F.count_if(F.col("site")).cast("long").alias("reached_site"),
                   F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1))).alias("mean_events"))


def transition_violations(events: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Scans breaking the journey rules (stage jumps, long reversals, long pre-arrival, far-future dates).

    A case's scans are not gathered in one task (one returnable rack holds a
    large share of all scans): valid scans are sorted by case and time, and the
    previous scan is the row before it in its block, a short stretch of that
    order. The first row of a block takes the last row of the block before it;
    there is one per block. A case's first pre-arrival and first later scan are
    known by their place in the order. Only a scan that follows a pre-arrival
    one can end a long pre-arrival, so few rows are compared with these.
    """
    v = events.where(F.col("stage_valid")).select("scan_id", "sku", "stage", "scan_ts")
    r = sorted_parts(v, [F.asc("sku"), F.asc("scan_ts"), F.asc("scan_id")], name="_g")
    row = F.struct("sku", "stage", "scan_ts")
    starts = r.where(F.col("_at") % BLOCK == 0).select("_g")
    last = r.select((F.col("_g") + 1).alias("_g"), row.alias("_last")).join(F.broadcast(starts), "_g")
    block = Window.partitionBy("_part", "_block").orderBy("_g")
    j = r.withColumn("_block", F.floor(F.col("_at") / BLOCK)).withColumn("_prev", F.lag(row).over(block)).join(F.broadcast(last), "_g", "left")
    j = j.withColumn("_prev", F.coalesce("_prev", "_last"))
    same = F.col("_prev.sku") == F.col("sku")
    j = j.select("_g", "scan_id", "sku", "stage", "scan_ts", F.when(same, F.col("_prev.stage")).alias("prev_stage"),
                 F.when(same, F.col("_prev.scan_ts")).alias("prev_ts"))
    waits, moved = F.col("stage") == 0, F.col("stage") > 0
    firsts = r.groupBy("sku").agg(F.min(F.when(waits, F.col("scan_ts"))).alias("_waits"), F.min(F.when(moved, F.col("scan_ts"))).alias("_moved"),
                                  F.min(F.when(moved, F.col("_g"))).alias("_g"))
    late = firsts.where(F.col("_moved") > F.col("_waits") + F.expr(f"INTERVAL {cfg.max_pre_arrival_days} DAYS"))
    late = late.select("_g", F.lit("long_pre_arrival").alias("_late"))
    legal = F.array(*[F.lit(f"{a}-{b}") for a, b in cfg.legal_transitions])
    pair = F.concat_ws("-", F.col("prev_stage").cast("string"), F.col("stage").cast("string"))
    grace = F.expr(f"INTERVAL {cfg.reversal_grace_hours} HOURS")
    reversal = (F.col("stage") < F.col("prev_stage")) & (F.col("scan_ts") > F.col("prev_ts") + grace)
    illegal = (F.col("stage") > F.col("prev_stage")) & ~F.array_contains(legal, pair)
    future = ntz_literal(dt.datetime.combine(cfg.as_of + dt.timedelta(days=cfg.future_grace_days), dt.time()))
    rules = F.filter(F.array(
        F.when(F.coalesce(reversal, F.lit(False)), F.lit("reversal")),
        F.when(F.coalesce(illegal, F.lit(False)), F.lit("illegal_transition")),
        F.when(F.col("scan_ts") > future, F.lit("future_date")),
    ), lambda x: x.isNotNull())
    left = moved & F.coalesce(F.col("prev_stage") == 0, F.lit(False))
    few = j.withColumn("_rules", rules).where((F.size("_rules") > 0) | left).join(late, "_g", "left")
    found = F.when(F.col("_late").isNull(), F.col("_rules")).otherwise(F.array_append("_rules", F.col("_late")))
    out = few.select("scan_id", "sku", "prev_stage", "stage", "scan_ts", F.explode(found).alias("rule"))
    return out.select("scan_id", "rule", "sku", "prev_stage", "stage", "scan_ts")
