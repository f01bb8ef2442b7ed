"""The reconciliation hub: build, run log, incremental merge and exports."""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, DoubleType

from ..config import DEFAULT, ReconConfig
from ..functions import normalize_sku, trim_ws
from ..operators import cases as C
from ..operators import hub as H
from ..operators.common import one_row
from ..operators.stock import stock_case_rows
from ..operators.totals import summaries
from ..session import work_root
from ..streaming.scans import case_timeline
from . import invoices as INV
from .history import CaseHistory
from .stock import stock_summary
from .workspace import Workspace

HUB_INPUTS = ("case_manifest", "invoice_lines", "site_catalog", "stock_sheet_rows")
RUN_LOG_SCHEMA = StructType([
    StructField("run_at", TimestampNTZType()), StructField("inputs", StringType()),
    StructField("records", LongType()), StructField("seconds", DoubleType()),
])


def hub(ws: Workspace, again: bool = False) -> DataFrame:
    """The last hub table of the session (sorted by sku), built if there is none or ``again`` is set."""
    def build():
        if ws.table("case_manifest").limit(1).count() == 0:
            raise ValueError("case input is empty; the hub cannot be built")
        status = H.invoice_status_by_case(INV.pool(ws), INV.matches(ws))
        return H.build_hub(ws.cases(), stock_summary(ws), status)
    df = ws.materialize("hub", build, sort_by="sku", again=again)
    df.createOrReplaceTempView("hub")
    return df


def _digest(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def run_log_path(spark: SparkSession, data_dir: str) -> str:
    return f"{work_root(spark)}/run_log/{_digest(data_dir)}"


def reconcile(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> tuple:
    """Build the hub from the current input files, count keys kept out of it, and append a run-log row."""
    started = time.time()
    ws = Workspace.of(spark, data_dir, cfg)
    ws.refresh()
    h = hub(ws, again=True)
    ws.materialize("hub_null_keys", lambda: ws.conformed().agg(
        F.count_if(F.col("quarantine_reason").isNotNull()).cast("long").alias("rows_kept_out")))
    records = h.count()
    row = (dt.datetime.now().replace(microsecond=0), ",".join(sorted(HUB_INPUTS)), records, round(time.time() - started, 3))
    log_row = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    log_row.write.mode("append").parquet(run_log_path(spark, data_dir))
    return h, log_row


def reconciliation_hub_build(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One row per case: cleaned case data, flow, final location, area, stock status and invoice verdict.

    Fails on empty case input, writes the hub sorted by sku, registers the
    ``hub`` view for ad hoc SQL, counts rows kept out by unusable keys, and
    appends a row to the run log.
    """
    h, _ = reconcile(spark, data_dir, cfg)
    return h.select(*H.HUB_COLUMNS)


def run_log(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Run the reconciliation once and return the run-log row it appended."""
    _, row = reconcile(spark, data_dir, cfg)
    return row


def hub_statistics(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Hub health: rows, keys, distinct flows and locations, pass rate, coverage."""
    ws = Workspace.of(spark, data_dir, cfg)
    h = hub(ws)
    loaded = ws.conformed().where(F.col("quarantine_reason").isNull()).agg(F.count(F.lit(1)).alias("loaded_rows"))
    stats = h.agg(
        F.count(F.lit(1)).alias("hub_rows"), F.countDistinct("flow_code").cast("int").alias("flows"),
        F.countDistinct("final_location").cast("int").alias("locations"),
        F.count_if(F.col("inv_match_status") == "PASS").alias("_pass"),
        F.count(F.col("inv_match_status")).alias("_rated"),
        F.count_if(F.col("inv_match_status") == "FAIL").cast("long").alias("fail_count"),
        F.count(F.col("stock_status")).alias("_stock"), F.count_if(F.col("sqm_source") == "ACTUAL").alias("_actual"),
    )
    return one_row(loaded, stats).select(
        F.col("loaded_rows").cast("long"), F.col("hub_rows").cast("long"),
        (F.col("loaded_rows") - F.col("hub_rows")).cast("long").alias("duplicate_rows"), "flows", "locations",
        F.coalesce(F.try_divide(F.col("_pass").cast("double"), F.col("_rated")), F.lit(0.0)).alias("pass_rate"),
        "fail_count",
        F.try_divide(F.col("_stock").cast("double"), F.col("hub_rows")).alias("stock_coverage"),
        F.try_divide(F.col("_actual").cast("double"), F.col("hub_rows")).alias("area_coverage"),
    )


def hub_incremental_merge(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT,
                          state_dir: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Merge new files of the case list into a hub that outlives the session, and return that hub.

    A batch is all rows of one load date. The result is that of applying all
    batches in date order, in whatever order their files came (see
    ``plans.history``). A stopped run leaves the hub as it was, and running again without new files
    changes nothing. ``stop_after`` merges only so many new load dates.
    """
    rows = case_history(spark, data_dir, cfg, state_dir, stop_after).where("latest")
    return rows.select("sku", "row_id", "source_file", "code_norm", "vendor_code", "pkg", "qty", "gw_kg", "cbm", "sqm",
                       "status_location", "visit_count", "version", "first_loaded", F.col("loaded_on").alias("last_changed"))


def merge_state(spark: SparkSession, data_dir: str) -> str:
    """Folder of the incremental hub."""
    return f"{work_root(spark)}/case_history/{_digest(data_dir)}"


def case_history(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, state_dir: str | None = None,
                 stop_after: int | None = None) -> DataFrame:
    """All versions of every case, after merging new files."""
    history = CaseHistory(Workspace.of(spark, data_dir, cfg), state_dir or merge_state(spark, data_dir))
    history.merge(stop_after)
    return history.versions()


def case_totals(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, state_dir: str | None = None) -> DataFrame:
    """Cases, packages, weight, volume and area per vendor, flow and location, kept up to date with every case-list file.

    New files are merged first. The figures come from running totals, so the
    hub itself is not read; see ``operators.totals``.
    """
    history = CaseHistory(Workspace.of(spark, data_dir, cfg), state_dir or merge_state(spark, data_dir))
    history.merge()
    return summaries(history.totals())


def hub_changeset(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, state_dir: str | None = None) -> DataFrame:
    """What each case-list batch inserted or replaced in the incremental hub, with the changed columns."""
    kind = F.when(F.col("version") == 1, "INSERT").otherwise("UPDATE").alias("change_type")
    return case_history(spark, data_dir, cfg, state_dir).select("loaded_on", "sku", kind, "version", "row_id", "changed_columns")


def case_export_by_vendor(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Export hub rows as CSV: one folder per vendor, a combined file set, and a 1,000-row sample.

    Returns the rows written per vendor (null vendor as UNKNOWN).
    """
    ws = Workspace.of(spark, data_dir, cfg)
    h = hub(ws).withColumn("vendor", F.coalesce(F.col("vendor_code"), F.lit("UNKNOWN")))
    out = out_dir or ws.path("export")
    h.write.mode("overwrite").partitionBy("vendor").option("header", True).csv(f"{out}/by_vendor")
    h.drop("vendor").write.mode("overwrite").option("header", True).csv(f"{out}/combined")
    h.drop("vendor").orderBy("row_id").limit(1000).coalesce(1).write.mode("overwrite").option("header", True).csv(
        f"{out}/sample")
    return h.groupBy(F.col("vendor").alias("vendor_code")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def guarded_join(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Raw case-list rows left-joined to the stock summary on cleaned keys, with duplicate counts."""
    ws = Workspace.of(spark, data_dir, cfg)
    left = ws.table("case_manifest").select("row_id", normalize_sku("case_no").alias("sku"))
    right = stock_summary(ws).select("sku", F.col("status").alias("stock_status"), "last_seen")
    usable = F.coalesce(F.col("sku") != "", F.lit(False))
    # Two numbers, read back once and repeated on every row.
    counts = one_row(
        left.where(usable).agg((F.count(F.lit(1)) - F.countDistinct("sku")).alias("left_dups")),
        right.agg((F.count(F.lit(1)) - F.countDistinct("sku")).alias("right_dups")),
    ).first()
    j = left.where(usable).join(right.where(usable), "sku", "left")
    # Rows without a key match nothing; in the join they would all go to one task.
    j = j.unionByName(left.where(~usable), allowMissingColumns=True)
    return j.select("row_id", "sku", "stock_status", "last_seen", F.lit(counts["left_dups"]).cast("long").alias("left_dups"),
                    F.lit(counts["right_dups"]).cast("long").alias("right_dups"))


def source_profile(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Rows and filled cells per loaded sheet and location column (key column for stock sheets)."""
    ws = Workspace.of(spark, data_dir, cfg)
    m = ws.table("case_manifest")
    locs = ws.catalog.codes()
    cm = m.groupBy("source_file", "sheet_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.col(c)).alias(c) for c in locs])
    cm = cm.select("source_file", "sheet_name", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("filled")) for c in locs])))
    s = ws.table("stock_sheet_rows").where(F.col("row_no") > 1)
    filled = F.col("col_b").isNotNull() & (trim_ws("col_b") != "")
    sp = s.groupBy(F.col("file_name").alias("source_file"), "sheet_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(filled).cast("long").alias("filled")
    ).withColumn("column_name", F.lit("col_b"))
    cols = ["source_file", "sheet_name", "column_name", F.col("rows").cast("long").alias("rows"), "filled"]
    return cm.select(*cols).unionByName(sp.select(*cols))


def case_provenance(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every case-list and stock-sheet row that names a case, marking the row its values come from."""
    ws = Workspace.of(spark, data_dir, cfg)
    return H.case_provenance(ws.conformed(), ws.cases(), stock_case_rows(ws.table("stock_sheet_rows"), cfg))


def location_reconciliation(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Where case lists, stock workbooks and scans place each case, and whether they agree."""
    from .scans import live_case_status

    ws = Workspace.of(spark, data_dir, cfg)
    return H.location_reconciliation(ws.cases(), stock_summary(ws), live_case_status(spark, data_dir, cfg), ws.catalog)


def case_journey(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, sku: str | None = None) -> DataFrame:
    """The history of one case in time order: its scans, or else its first and last day in stock."""
    from .scans import events

    ws = Workspace.of(spark, data_dir, cfg)
    key = spark.range(1).select(normalize_sku(F.lit(sku or cfg.journey_case))).first()[0]
    scans = events(ws).where(F.col("sku") == key)
    if not scans.isEmpty():
        return case_timeline(scans).select("sku", "seq", F.lit("event").alias("source_type"), F.col("scan_ts").alias("ts"),
                                           "scan_id", "location", "stage")
    return H.days_in_stock(ws.cases().where(F.col("sku") == key), stock_summary(ws).where(F.col("sku") == key))


def register_views(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> list:
    """Register the published tables for ad hoc SQL: ``hub``, ``exceptions_by_sku`` and ``events``."""
    from .analytics import bridge
    from .scans import events

    ws = Workspace.of(spark, data_dir, cfg)
    hub(ws).createOrReplaceTempView("hub")
    bridge(ws).createOrReplaceTempView("exceptions_by_sku")
    events(ws).createOrReplaceTempView("events")
    return ["hub", "exceptions_by_sku", "events"]
