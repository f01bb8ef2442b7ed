"""Jobs over case movements: visits, transfers, inbound/outbound, routes, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, ReconConfig
from ..operators import movements as M
from .workspace import Workspace


def _ws(spark, data_dir, cfg) -> Workspace:
    return Workspace.of(spark, data_dir, cfg)


def visits(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One row per visited location of every case, in visit order."""
    ws = _ws(spark, data_dir, cfg)
    return M.visits(ws.cases(), ws.catalog).select("sku", "location", "kind", "list_ord", "ts", "seq")


def transfers(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Same-day warehouse-to-warehouse transfers allowed by priority or whitelist."""
    ws = _ws(spark, data_dir, cfg)
    return M.transfers(ws.cases(), ws.catalog, ws.lanes)


def inbound_events(ws: Workspace, extra: tuple = ()) -> DataFrame:
    return M.inbound_events(ws.cases(), ws.catalog, ws.lanes, extra=extra)


def outbound_events(ws: Workspace, first_exit_only: bool = True, extra: tuple = ()) -> DataFrame:
    return M.outbound_events(ws.cases(), ws.catalog, ws.lanes, first_exit_only, extra=extra)


def inbound(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages received per warehouse and month, transfers excluded, with totals."""
    return M.inbound_totals(inbound_events(_ws(spark, data_dir, cfg)))


def outbound(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages leaving per warehouse and month: transfers plus one site exit per case."""
    return M.outbound_totals(outbound_events(_ws(spark, data_dir, cfg)))


def direct_delivery(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Site deliveries of cases that went straight from port to site."""
    ws = _ws(spark, data_dir, cfg)
    return M.direct_delivery(ws.cases(), ws.catalog)


def route_segments(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each case's route as consecutive segments with whole-day dwell times."""
    ws = _ws(spark, data_dir, cfg)
    return M.route_segments(ws.cases(), ws.catalog)


def route_edges(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Packages per from-to pair of route segments, with flow-diagram node ids."""
    ws = _ws(spark, data_dir, cfg)
    return M.route_edges(M.route_segments(ws.cases(), ws.catalog))


def route_kpis(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Offshore-touch share, direct-delivery share and mean dwell at key locations."""
    ws = _ws(spark, data_dir, cfg)
    cases = ws.cases()
    return M.route_kpis(cases, M.route_segments(cases, ws.catalog), ws.catalog)


def flow_violations(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases with an unreadable date or dates running backwards in list order."""
    ws = _ws(spark, data_dir, cfg)
    return M.flow_violations(ws.cases(keep_raw=True), ws.catalog)


def location_as_of(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every case located at each reporting date."""
    ws = _ws(spark, data_dir, cfg)
    return M.location_as_of(ws.cases(), ws.catalog, cfg=cfg)
