"""Case lists: conform, quarantine, one row per case, and per-case attributes.

The case table is wide (one arrival timestamp per catalog location), so every
per-case rule is a projection of one row: no shuffle until an aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, FLOW_LABELS, ReconConfig
from ..functions import code_norm, is_junk_key, location_key, normalize_sku, trim_ws
from ..sources.rules import Catalog

# A cell holding 1970-01-01 00:00 is an empty spreadsheet cell read as zero.
EMPTY_CELL_TS = "1970-01-01 00:00:00"

# Locations the delivery category calls WAREHOUSE (hazmat yard and courier depot are OTHER).
WAREHOUSE_CATEGORY_LOCATIONS = (
    "central_indoor", "port_indoor", "east_outdoor_yard", "port_outdoor", "hauler_shed", "marine_base",
)

# Columns of the conformed case table, in order.
CASE_VALUE_COLUMNS = (
    "row_id", "source_file", "code_norm", "vendor_code", "pkg", "qty", "gw_kg", "cbm", "sqm",
    "status_location", "etd_atd", "eta_ata", "receipt_date",
)


def py_location_key(text: str) -> str:
    """Python twin of ``location_key`` for literal catalog names."""
    return re.sub(r"\s+", " ", text.strip()).lower()


def clean_cell(col: str) -> Column:
    c = F.col(col)
    return F.when(c == F.lit(EMPTY_CELL_TS).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")).otherwise(c)


def package_qty(pkg: Column) -> Column:
    """Packages used for weighting: 1 when pkg is null or 0."""
    return F.when(pkg.isNull() | (pkg == 0), F.lit(1)).otherwise(pkg)


def conform_manifest(manifest: DataFrame, catalog: Catalog) -> DataFrame:
    """Row-level conformance of raw case-list rows.

    Adds ``sku`` (clean key), ``quarantine_reason`` (null for usable keys),
    ``code_norm``, ``vendor_code`` and ``qty``; location cells holding the
    1970 zero date become null, and ``raw_<location>`` keeps the original cell.
    """
    sku = normalize_sku("case_no")
    reason = (
        F.when(sku.isNull(), F.lit("null_key"))
        .when(sku == "", F.lit("empty_key"))
        .when(is_junk_key(sku), F.concat(F.lit("junk_key:"), sku))
    )
    locs = catalog.codes()
    keep = [c for c in manifest.columns if c not in locs]
    return manifest.select(
        *keep,
        sku.alias("sku"),
        reason.alias("quarantine_reason"),
        code_norm("shipment_code").alias("code_norm"),
        F.upper(trim_ws("vendor")).alias("vendor_code"),
        package_qty(F.col("pkg")).alias("qty"),
        *[clean_cell(c).alias(c) for c in locs],
        *[F.col(c).alias(f"raw_{c}") for c in locs],
    )


def quarantine_rows(conformed: DataFrame) -> DataFrame:
    """Rows whose key is unusable, with the reason."""
    return conformed.where(F.col("quarantine_reason").isNotNull()).select(
        "row_id", "source_file", "sheet_name", "row_no", "case_no", "quarantine_reason"
    )


def first_per_key(df: DataFrame, key: str, order: str, cols: list, count_as: str | None = None) -> DataFrame:
    """First row per key by ``order`` (smallest wins), as one aggregate.

    ``min_by`` over a struct is combined map-side, so a key repeated on a
    large share of the rows never lands whole in one task.
    """
    aggs = [F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    extra = [F.col(count_as)] if count_as else []
    return out.select(key, *[F.col(f"_w.{c}").alias(c) for c in cols], *extra)


def load_cases(conformed: DataFrame, catalog: Catalog, keep_raw: bool = False) -> DataFrame:
    """One row per usable key: the row with the smallest ``row_id`` wins.

    ``duplicate_rows`` counts the other rows of the key and ``visit_count`` the
    non-null location cells of the winner.
    """
    locs = catalog.codes()
    cols = list(CASE_VALUE_COLUMNS) + locs + (["raw_" + c for c in locs] if keep_raw else [])
    usable = conformed.where(F.col("quarantine_reason").isNull())
    cases = first_per_key(usable, "sku", "row_id", cols, count_as="_rows")
    visit_count = sum(F.col(c).isNotNull().cast("int") for c in locs)
    return cases.select(
        "sku", *cols,
        visit_count.alias("visit_count"),
        (F.col("_rows") - 1).cast("int").alias("duplicate_rows"),
    )


def case_output_columns(catalog: Catalog) -> list:
    return ["sku", *CASE_VALUE_COLUMNS, *catalog.codes(), "visit_count", "duplicate_rows"]


def resolve_area(cases: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Stated floor area when positive (ACTUAL), else qty x 1.5 (ESTIMATED)."""
    actual = F.col("sqm") > 0
    return cases.withColumns({
        "sqm_resolved": F.when(actual, F.col("sqm")).otherwise(F.col("qty") * F.lit(cfg.sqm_per_pkg)),
        "sqm_source": F.when(actual, F.lit("ACTUAL")).otherwise(F.lit("ESTIMATED")),
    })


def flow_code_expr(catalog: Catalog) -> Column:
    """0 for pre-arrival status, else min(4, 1 + warehouses/offshore/buffer visited)."""
    status = F.lower(F.regexp_replace(F.col("status_location"), r"(?U)\s+", " "))
    hops = sum((F.col(x.location).isNotNull().cast("int") for x in catalog.hops), F.lit(0))
    return F.when(F.coalesce(status.contains("pre arrival"), F.lit(False)), F.lit(0)).otherwise(
        F.least(F.lit(4), F.lit(1) + hops)
    ).cast("int")


def flow_desc_expr(code: Column) -> Column:
    labels = F.create_map(*[x for k, v in FLOW_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, code)


def with_flow(cases: DataFrame, catalog: Catalog) -> DataFrame:
    return cases.withColumn("flow_code", flow_code_expr(catalog)).withColumn(
        "flow_desc", flow_desc_expr(F.col("flow_code"))
    )


def display_name_map(catalog: Catalog) -> Column:
    """Literal map: comparison key of a display name -> display name."""
    return F.create_map(*[F.lit(v) for x in catalog.locations for v in (py_location_key(x.display_name), x.display_name)])


def code_of_display_map(catalog: Catalog) -> Column:
    """Literal map: comparison key of a display name -> catalog location code."""
    return F.create_map(*[F.lit(v) for x in catalog.locations for v in (py_location_key(x.display_name), x.location)])


def final_location_expr(catalog: Catalog, col: str = "status_location") -> Column:
    """Catalog display name of the stated status, 'Pre Arrival', other text trimmed, or 'Unknown'."""
    key = location_key(col)
    named = F.try_element_at(display_name_map(catalog), key)
    return (
        F.when(F.col(col).isNull(), F.lit("Unknown"))
        .when(named.isNotNull(), named)
        .when(key == "pre arrival", F.lit("Pre Arrival"))
        .otherwise(trim_ws(col))
    )


def with_final_location(cases: DataFrame, catalog: Catalog) -> DataFrame:
    return cases.withColumn("final_location", final_location_expr(catalog))


def location_class(manifest: DataFrame, catalog: Catalog) -> DataFrame:
    """Per raw status text: catalog name, storage type, delivery category, rows."""
    counted = manifest.groupBy("status_location").agg(F.count(F.lit(1)).alias("cases"))
    key = location_key("status_location")
    named = F.try_element_at(display_name_map(catalog), key)
    code = F.try_element_at(code_of_display_map(catalog), key)
    storage = F.create_map(*[F.lit(v) for x in catalog.locations for v in (x.location, x.storage_type)])
    kind = F.create_map(*[F.lit(v) for x in catalog.locations for v in (x.location, x.kind)])
    category = (
        F.when(F.coalesce(key == "pre arrival", F.lit(False)), F.lit("PRE_ARRIVAL"))
        .when(F.coalesce(F.try_element_at(kind, code) == "site", F.lit(False)), F.lit("SITE_DELIVERED"))
        .when(F.coalesce(code.isin(*WAREHOUSE_CATEGORY_LOCATIONS), F.lit(False)), F.lit("WAREHOUSE"))
        .otherwise(F.lit("OTHER"))
    )
    return counted.select(
        "status_location",
        named.alias("location"),
        F.coalesce(F.try_element_at(storage, code), F.lit("Unknown")).alias("storage_type"),
        category.alias("category"),
        "cases",
    )


def package_quantity(manifest: DataFrame) -> DataFrame:
    """Weighting quantity and effective handling count of every case-list row."""
    return manifest.select(
        "row_id", "pkg", "total_handling",
        package_qty(F.col("pkg")).alias("qty"),
        F.coalesce(F.col("total_handling"), F.col("pkg"), F.lit(1)).alias("handling"),
    )
