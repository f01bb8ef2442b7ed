"""The three rule tables: location catalog, transfer lanes, tolerance rules.

Rule tables are small and do not grow with the data. They are collected once
per job (after a row-count check that proves the bound) and turned into
literal expressions, so per-row rules such as "is this a warehouse" or "does
this lane pass the priority rule" are folded into the plan instead of being
joined for every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..config import HOP_KINDS, SITE_KIND, STORE_KINDS

# A rule table larger than this is not a rule table; refuse to collect it.
MAX_RULE_ROWS = 10_000


def collect_bounded(df: DataFrame, limit: int = MAX_RULE_ROWS) -> list:
    """Collect a small table, failing when it holds more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rule table exceeds {limit} rows; it cannot be collected")
    return rows


@dataclass(frozen=True)
class Location:
    location: str
    display_name: str
    kind: str
    list_ord: int
    priority: int
    capacity_sqm: float | None
    rate_sqm_month: float | None
    rate_volume: float | None
    storage_type: str


@dataclass(frozen=True)
class Catalog:
    """Locations in catalog list order (``list_ord``), which breaks ties."""

    locations: tuple

    @classmethod
    def from_df(cls, df: DataFrame) -> "Catalog":
        rows = collect_bounded(df)
        locs = [Location(**r.asDict()) for r in rows]
        locs.sort(key=lambda x: (x.list_ord, x.location))
        return cls(tuple(locs))

    def by_code(self, code: str) -> Location:
        for loc in self.locations:
            if loc.location == code:
                return loc
        raise KeyError(code)

    def codes(self, kinds=None) -> list:
        return [x.location for x in self.locations if kinds is None or x.kind in kinds]

    @property
    def stores(self) -> list:
        """Warehouse and offshore locations: they hold stock and are billed."""
        return [x for x in self.locations if x.kind in STORE_KINDS]

    @property
    def hops(self) -> list:
        """Non-site locations that count as a hop in the flow code."""
        return [x for x in self.locations if x.kind in HOP_KINDS]

    @property
    def sites(self) -> list:
        return [x for x in self.locations if x.kind == SITE_KIND]


@dataclass(frozen=True)
class Lane:
    from_location: str
    to_location: str
    whitelisted: bool


def lanes_from_df(df: DataFrame) -> tuple:
    """Distinct transfer lanes; copies of a (from, to) pair collapse to one."""
    seen = {}
    for r in collect_bounded(df):
        key = (r.from_location, r.to_location)
        seen[key] = seen.get(key, False) or bool(r.whitelisted)
    return tuple(Lane(f, t, w) for (f, t), w in sorted(seen.items()))
