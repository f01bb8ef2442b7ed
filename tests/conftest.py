import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cargolens.session import SESSION_SETTINGS
from cargolens.sources import Catalog, SCHEMAS, lanes_from_df


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cargolens-test-")
    builder = SparkSession.builder.master("local[*]").appName("cargolens-tests")
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    s = (builder.config("spark.sql.shuffle.partitions", "8")
         .config("spark.cargolens.workDir", os.path.join(work, "work")).getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def catalog(spark, data_root) -> Catalog:
    return Catalog.from_df(spark.read.schema(SCHEMAS["site_catalog"]).parquet(f"{data_root}/sf0.001/site_catalog.parquet"))


@pytest.fixture(scope="session")
def lanes(spark, data_root):
    return lanes_from_df(spark.read.schema(SCHEMAS["transfer_lanes"]).parquet(f"{data_root}/sf0.001/transfer_lanes.parquet"))


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def case_rows(spark, catalog, rows: list) -> "DataFrame":
    """Enriched case rows built from small dicts: sku, qty/pkg, measures and location cells."""
    from pyspark.sql import functions as F

    from cargolens.operators import cases as C

    locs = catalog.codes()
    full = []
    for i, r in enumerate(rows):
        full.append({
            "sku": r["sku"], "row_id": r.get("row_id", i), "source_file": "f.xlsx", "code_norm": r.get("code_norm"),
            "vendor_code": r.get("vendor_code", "HE"), "pkg": r.get("pkg", 1), "gw_kg": r.get("gw_kg"),
            "cbm": r.get("cbm"), "sqm": r.get("sqm"), "status_location": r.get("status_location"),
            "receipt_date": ts(r.get("receipt_date")), **{c: ts(r.get(c)) for c in locs},
        })
    schema = ("sku string, row_id long, source_file string, code_norm string, vendor_code string, pkg int, "
              "gw_kg double, cbm double, sqm double, status_location string, receipt_date timestamp_ntz, "
              + ", ".join(f"{c} timestamp_ntz" for c in locs))
    df = spark.createDataFrame(full, schema)
    df = df.withColumn("qty", C.package_qty(F.col("pkg")))
    df = C.resolve_area(df)
    df = C.with_flow(df, catalog)
    return C.with_final_location(df, catalog)
