"""Jobs over the stock workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, ReconConfig
from ..operators import stock as T
from .workspace import Workspace


def stock_summary(ws: Workspace) -> DataFrame:
    """Per-case stock summary, written once per session."""
    def build():
        obs = ws.materialize("stock_observations", lambda: T.observations(ws.table("stock_sheet_rows"), ws.catalog, ws.cfg))
        return T.stock_summary(obs)
    return ws.materialize("stock_summary", build)


def stock_snapshot_load(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Parse the stock workbooks into observations and one summary row per case.

    Writes ``stock_observations``, ``stock_summary`` and the summary-sheet
    metrics (``stock_sheet_metrics``), which never become case observations.
    """
    ws = Workspace.of(spark, data_dir, cfg)
    summary = stock_summary(ws)
    ws.materialize("stock_sheet_metrics", lambda: T.stock_sheet_metrics(ws.table("stock_sheet_rows"), cfg))
    return summary


def normalize_date(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every distinct date text of the case sheets with its parsed date."""
    return T.normalize_dates(Workspace.of(spark, data_dir, cfg).table("stock_sheet_rows"), cfg)


def stock_timeline(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Stock-tracked cases by first/last seen month, last location and status."""
    return T.stock_timeline(stock_summary(Workspace.of(spark, data_dir, cfg)))


def stock_sheet_metrics(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The pre-aggregated summary sheets as long metric rows."""
    return T.stock_sheet_metrics(Workspace.of(spark, data_dir, cfg).table("stock_sheet_rows"), cfg)
