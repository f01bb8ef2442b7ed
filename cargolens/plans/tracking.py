"""Jobs that follow shipments and cases across all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, ReconConfig
from ..operators import hub as H
from ..operators import invoices as I
from ..operators import movements as M
from ..operators import tracking as T
from ..streaming.scans import transition_violations
from .invoices import invoice_validation
from .scans import ingested, live_case_status
from .stock import stock_summary
from .workspace import Workspace


def shipment_status(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per shipment: cases delivered, stored, under way and unseen, alerts and invoice codes."""
    ws = Workspace.of(spark, data_dir, cfg)
    live = live_case_status(spark, data_dir, cfg)
    scans = ingested(spark, data_dir)
    codes = I.expanded_codes(I.raw_codes(ws.table("invoice_lines")))
    return T.shipment_status(ws.cases(), live, scans, transition_violations(scans, cfg),
                             codes, invoice_validation(spark, data_dir, cfg), ws.catalog)


def case_consistency(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per case: do its sources agree on floor area, route and location?"""
    ws = Workspace.of(spark, data_dir, cfg)
    live = live_case_status(spark, data_dir, cfg)
    located = H.location_reconciliation(ws.cases(), stock_summary(ws), live, ws.catalog)
    return T.case_consistency(ws.conformed(), ws.cases(), live, ingested(spark, data_dir), located, ws.catalog)


def untraced_cases(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases that vanished from the stock snapshots without a trace."""
    ws = Workspace.of(spark, data_dir, cfg)
    live = live_case_status(spark, data_dir, cfg)
    return T.untraced_cases(stock_summary(ws), M.visits(ws.cases(), ws.catalog), ingested(spark, data_dir), live, ws.cases(), ws.catalog)


def delivery_lead_times(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """How long each vendor's cases take to port, storage and site."""
    ws = Workspace.of(spark, data_dir, cfg)
    return T.delivery_lead_times(ws.cases(), M.visits(ws.cases(), ws.catalog))
