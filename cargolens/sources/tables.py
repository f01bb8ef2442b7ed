"""Explicit schemas and readers of the input tables.

Every table is read with a fixed schema, so a changed upstream file fails at
the scan instead of silently shifting columns, and Parquet pruning and
pushdown apply. Floating measures are stored with NaN for "empty" by some
writers; they are turned into null once, here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Location columns of the case lists, one arrival timestamp per catalog location.
MANIFEST_LOCATION_COLUMNS = (
    "hazmat_yard", "central_indoor", "port_indoor", "east_outdoor_yard", "port_outdoor",
    "hauler_shed", "marine_base", "courier_depot", "overflow_yard",
    "site_north", "site_delta", "site_ridge", "site_shoal",
)


def _fields(*spec):
    return StructType([StructField(name, typ, True) for name, typ in spec])


S, I, L, D, TS, DT, B = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType(), DateType(), BooleanType()

SCHEMAS = {
    "site_catalog": _fields(
        ("location", S), ("display_name", S), ("kind", S), ("list_ord", I), ("priority", I),
        ("capacity_sqm", D), ("rate_sqm_month", D), ("rate_volume", D), ("storage_type", S),
    ),
    "transfer_lanes": _fields(("from_location", S), ("to_location", S), ("whitelisted", B)),
    "tolerance_rules": _fields(
        ("vendor_code", S), ("location", S), ("month", S), ("gw_tol", D), ("cbm_tol", D),
    ),
    "case_manifest": _fields(
        ("row_id", L), ("source_file", S), ("sheet_name", S), ("row_no", I), ("loaded_at", TS),
        ("case_no", S), ("shipment_code", S), ("vendor", S), ("pkg", I), ("gw_kg", D), ("cbm", D),
        ("sqm", D), ("status_location", S), ("etd_atd", TS), ("eta_ata", TS), ("receipt_date", TS),
        *[(c, TS) for c in MANIFEST_LOCATION_COLUMNS],
        ("wh_handling", I), ("site_handling", I), ("total_handling", I), ("remarks", S),
    ),
    "stock_sheet_rows": _fields(
        ("row_id", L), ("file_name", S), ("sheet_name", S), ("row_no", I),
        *[(f"col_{c}", S) for c in "abcdefgh"],
    ),
    "invoice_lines": _fields(
        ("line_id", L), ("invoice_no", S), ("raw_code", S), ("rev_no", I), ("operation_date", DT),
        ("pkgs", I), ("weight_kg", D), ("cbm", D), ("location", S), ("category", S), ("amount_aed", D),
    ),
    "case_scans": _fields(
        ("scan_id", L), ("case_no", S), ("status_location", S), ("stage", I), ("scan_ts", TS),
        ("received_ts", TS), ("source", S), ("device_id", S), ("note", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    cols = [
        F.when(F.isnan(F.col(f.name)), F.lit(None).cast(DoubleType())).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return nan_to_null(df)
