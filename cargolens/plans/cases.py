"""Jobs over the vendor case lists: load, key cleaning, per-case attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..functions import normalize_sku as sku_expr
from ..operators import cases as C
from ..operators.common import one_row
from .workspace import Workspace


def case_manifest_load(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Conform the case lists into one row per case and quarantine unusable keys.

    Writes three tables under the work folder: ``cases_enriched`` (the
    conformed case table, one row per key, with flow code, final location
    and resolved area beside the loaded columns), ``quarantine`` (rows with
    an unusable key and the reason) and ``load_report`` (rows read,
    quarantined, duplicate-key rows). The case table is written once and the
    returned frame is a projection of it.
    """
    ws = Workspace.of(spark, data_dir, cfg)
    conformed = ws.conformed()
    cols = C.case_output_columns(ws.catalog)
    cases = ws.cases().select(*cols)
    ws.materialize("quarantine", lambda: C.quarantine_rows(conformed))
    ws.materialize("load_report", lambda: one_row(
        conformed.agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count_if(F.col("quarantine_reason").isNotNull()).alias("quarantined")),
        cases.agg(F.sum("duplicate_rows").cast("long").alias("duplicate_rows")),
    ))
    return cases


def normalize_sku(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every distinct raw case key with its canonical form and row count."""
    ws = Workspace.of(spark, data_dir, cfg)
    m = ws.table("case_manifest").where(F.col("case_no").isNotNull())
    return m.groupBy(F.col("case_no").alias("raw_key")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_key", sku_expr("raw_key").alias("sku"), "rows"
    )


def package_quantity(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Weighting quantity and handling count of every case-list row."""
    return C.package_quantity(Workspace.of(spark, data_dir, cfg).table("case_manifest"))


def resolve_area(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Floor area per case: stated when positive, else estimated from packages."""
    return Workspace.of(spark, data_dir, cfg).cases().select("sku", "sqm_resolved", "sqm_source")


def flow_code(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Route type of every case."""
    return Workspace.of(spark, data_dir, cfg).cases().select("sku", "flow_code", "flow_desc")


def final_location(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Final location of every case, in catalog spelling."""
    return Workspace.of(spark, data_dir, cfg).cases().select("sku", "final_location")


def location_class(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Catalog location, storage type and delivery category per raw status text."""
    ws = Workspace.of(spark, data_dir, cfg)
    return C.location_class(ws.table("case_manifest"), ws.catalog)
