"""The published set: hub, exceptions and scan events of one run, for dashboards and other applications.

Readers need only the location of the input data (and the same shared work
folder). They find the last complete set and build nothing. A set never
changes once it is published; earlier sets stay for those who still read them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..session import work_root
from .analytics import exceptions_bridge
from .commits import commit, commits
from .hub import reconciliation_hub_build
from .scans import scan_stream_ingest

TABLES = {"hub": reconciliation_hub_build, "exceptions": exceptions_bridge, "events": scan_stream_ingest}
SETS = "number long, id string, tables array<string>"


def set_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{work_root(spark)}/published/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def publish(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT, tables: dict = TABLES) -> str:
    """Build all tables and make them the published set in one step. Returns the id of the set."""
    folder, ident = set_folder(spark, data_dir), uuid.uuid4().hex
    for name, build in tables.items():
        build(spark, data_dir, cfg).write.parquet(f"{folder}/{ident}/{name}")
    number = len(commits(spark, f"{folder}/log", SETS)) + 1
    commit(spark, f"{folder}/log", SETS, (number, ident, sorted(tables)))
    return ident


def published(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, DataFrame]]:
    """Id and tables of the set that is published now. Fails if there is none."""
    folder = set_folder(spark, data_dir)
    sets = commits(spark, f"{folder}/log", SETS)
    if not sets:
        raise LookupError(f"nothing was published for {data_dir}")
    last = sets[-1]
    return last.id, {name: spark.read.parquet(f"{folder}/{last.id}/{name}") for name in last.tables}


def published_hub(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Publish a new set and describe each of its tables as a reader finds it."""
    publish(spark, data_dir, cfg)
    ident, tables = published(spark, data_dir)
    described = None
    for name, table in tables.items():
        row = table.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sku").alias("cases")).select(
            F.lit(name).alias("table_name"), "rows", "cases",
            F.array(*[F.lit(c) for c in sorted(table.columns)]).alias("column_names"), F.lit(ident).alias("set_id"))
        described = row if described is None else described.unionByName(row)
    return described
