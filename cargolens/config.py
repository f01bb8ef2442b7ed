"""Default parameters of the reconciliation.

Business constants that are not stored in the rule tables live here, in one
frozen object, so that every job can be re-run with other values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReconConfig:
    # Reporting date: stays still open run up to this day.
    as_of: dt.date = dt.date(2025, 7, 31)
    # Month used by the one-month billing views (volume bill, in/out summary).
    billing_month: str = "2024-06"
    # Dates at which location_as_of places every case.
    as_of_dates: tuple = (dt.date(2023, 12, 31), dt.date(2024, 12, 31), dt.date(2025, 7, 31))
    # Absolute matching tolerance in kg and m3, and the float allowance on it.
    gw_tol: float = 0.10
    cbm_tol: float = 0.10
    tol_eps: float = 1e-9
    # Invoices with at most this many candidate units use the exhaustive search.
    exact_max_units: int = 18
    # Swap passes of the greedy search.
    greedy_max_passes: int = 300
    # Alternatives: units considered, size spread around k, suggestions kept.
    alt_max_units: int = 22
    alt_size_spread: int = 2
    alt_keep: int = 3
    # Area estimate per package when no floor area is stated (m2).
    sqm_per_pkg: float = 1.5
    # Flat daily billing: area per package (m2) and charge per m2 per day (AED).
    daily_area_per_pkg: float = 0.5
    daily_rate: float = 29.0
    # Volume billing: m3 stacked per m2 of floor.
    cbm_per_sqm: float = 2.5
    # Three-way view tolerance in percent.
    three_way_tol_pct: float = 10.0
    # Year given to stock dates written without one (e.g. 16-Feb).
    default_stock_year: int = 2024
    # Vendors by class.
    primary_vendors: tuple = ("HE", "SIM")
    extended_vendors: tuple = ("SCT", "SEI", "PPL", "MOSB", "ALM", "SHU", "NIE", "ALS", "SKM", "SAS")
    # Stock summary sheets: pre-aggregated, never case observations.
    summary_sheets: tuple = ("Daily_Trend", "Monthly_Analysis", "Warehouse_Status", "Statistics")
    # Scan journey rules.
    legal_transitions: tuple = ((0, 1), (1, 2), (2, 3), (3, 4), (1, 4), (2, 4))
    reversal_grace_hours: int = 24
    max_pre_arrival_days: int = 30
    future_grace_days: int = 7
    # Case whose journey is shown when none is named.
    journey_case: str = "HEXU0001-00000000"
    # Monthly stock balance: gaps in percent of the book stock up to which it is fine, and from which it alerts.
    balance_ok_pct: int = 5
    balance_alert_pct: int = 10
    # Search page defaults.
    search_term: str = "port"
    page: int = 2
    page_size: int = 50


DEFAULT = ReconConfig()

# Labels of the flow codes (route types), by code.
FLOW_LABELS = {
    0: "Pre Arrival",
    1: "Port → Site",
    2: "Port → WH → Site",
    3: "Port → WH → Offshore → Site",
    4: "Port → WH → WH → Offshore → Site",
}

# Catalog kinds that hold stock (billing and movement counts) and that count as a hop.
STORE_KINDS = ("warehouse", "offshore")
HOP_KINDS = ("warehouse", "offshore", "buffer")
SITE_KIND = "site"
