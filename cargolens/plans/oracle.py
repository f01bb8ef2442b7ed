"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``sql/<query>.sql`` file computes the result of the job of the same
name directly from the input tables, registered as views under their table
names. Tests run both and compare; the SQL is a check, not the job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle_queries() -> dict:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
