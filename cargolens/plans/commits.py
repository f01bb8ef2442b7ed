"""Tables that change in one step: new data is written beside the old and counts only once a log names it.

The log gets one row, in one file, per finished change. Until that file is
there, readers find what the last one names, also after a failed run. One
writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A written table, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def commits(spark: SparkSession, log: str, schema: str) -> list[Row]:
    """All finished changes, oldest first. ``schema`` begins with ``number`` and ``id``; there is one row per run."""
    rows = read_if_there(spark, log, schema)
    return [] if rows is None else sorted(rows.collect(), key=lambda r: (r.number, r.id))


def commit(spark: SparkSession, log: str, schema: str, row: tuple) -> None:
    """Make a change count, whose data is complete by now."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(log)
