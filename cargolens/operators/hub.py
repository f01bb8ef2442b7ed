"""The per-case master hub and its incremental maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_junk_key, location_key
from ..sources.rules import Catalog
from .cases import display_name_map
from .stock import STOCK_IN

CHANGES = ("loaded_on date, sku string, change_type string, version int, row_id long, "
           "changed_columns array<string>")
HUB_COLUMNS = [
    "sku", "code_norm", "vendor_code", "pkg", "gw_kg", "cbm", "sqm_resolved", "sqm_source", "flow_code", "flow_desc",
    "final_location", "first_seen", "last_seen", "stock_status", "stock_qty", "inv_match_status", "err_gw", "err_cbm",
    "prov_source_file", "row_id",
]


def invoice_status_by_case(pool: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Verdict of the code whose pool holds the case; several codes: the one invoiced first.

    ``min_by`` over (first line id) is combined map-side, so a case pooled by
    many codes never gathers them in one task.
    """
    j = pool.select("raw_code", "sku").join(
        verdicts.select("raw_code", "first_line_id", "match_status", "err_gw", "err_cbm"), "raw_code")
    best = j.groupBy("sku").agg(F.min_by(F.struct("match_status", "err_gw", "err_cbm"), F.col("first_line_id")).alias("_v"))
    return best.select("sku", F.col("_v.match_status").alias("inv_match_status"), F.col("_v.err_gw").alias("err_gw"),
                       F.col("_v.err_cbm").alias("err_cbm"))


def build_hub(cases: DataFrame, stock: DataFrame, invoice_status: DataFrame) -> DataFrame:
    """Cases left-joined to their stock summary and invoice verdict (keys are unique on every side)."""
    s = stock.select("sku", "first_seen", "last_seen", F.col("status").alias("stock_status"))
    h = cases.join(s, "sku", "left").join(invoice_status, "sku", "left")
    stock_qty = (F.when(F.col("stock_status") == "IN", F.col("qty"))
                 .when(F.col("stock_status").startswith("OUT"), F.lit(0)))
    return h.select(
        "sku", "code_norm", "vendor_code", "pkg", "gw_kg", "cbm", "sqm_resolved", "sqm_source", "flow_code", "flow_desc",
        "final_location", "first_seen", "last_seen", "stock_status", stock_qty.cast("int").alias("stock_qty"),
        "inv_match_status", "err_gw", "err_cbm", F.col("source_file").alias("prov_source_file"), "row_id",
    )


def merge_batch(hub: DataFrame | None, batch: DataFrame, batch_date, content_cols: list) -> DataFrame:
    """Apply one deduplicated batch: insert new keys, replace changed ones, keep the rest.

    Equal content leaves the hub row untouched (row_id included), so applying
    a batch twice changes nothing.
    """
    d = F.lit(batch_date).cast("date")
    b = batch.select("sku", "row_id", "source_file", *content_cols)
    if hub is None:
        return b.withColumns({"version": F.lit(1), "first_loaded": d, "last_changed": d})
    here = F.lit(True).alias("_here")
    j = hub.select("*", here).alias("h").join(b.select("*", here).alias("b"), "sku", "full_outer")
    new = F.col("h._here").isNull()
    content = [F.struct(*[F.col(f"{side}.{c}") for c in content_cols]) for side in "hb"]
    changed = F.col("b._here").isNotNull() & ~new & ~content[0].eqNullSafe(content[1])
    take_b = new | changed

    def pick(c):
        return F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"h.{c}")).alias(c)

    return j.select(
        "sku", pick("row_id"), pick("source_file"), *[pick(c) for c in content_cols],
        F.when(new, F.lit(1)).when(changed, F.col("h.version") + 1).otherwise(F.col("h.version")).cast("int").alias("version"),
        F.when(new, d).otherwise(F.col("h.first_loaded")).alias("first_loaded"),
        F.when(take_b, d).otherwise(F.col("h.last_changed")).alias("last_changed"),
    )


def batch_changes(before: DataFrame | None, after: DataFrame, batch_date, content_cols: list) -> DataFrame:
    """The cases a batch inserted or replaced, with the content columns that differ from ``before``."""
    d = F.lit(batch_date).cast("date")
    new = after.where(F.col("last_changed") == d)
    inserted = F.col("version") == 1
    names = F.array().cast("array<string>")
    if before is not None:
        new = new.alias("a").join(before.select("sku", F.struct(*content_cols).alias("_old")), "sku", "left")
        differs = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(content_cols)]
        names = F.when(inserted, names).otherwise(F.array_compact(F.array(*differs)))
    return new.select(d.alias("loaded_on"), "sku", F.when(inserted, "INSERT").otherwise("UPDATE").alias("change_type"),
                      "version", "row_id", names.alias("changed_columns"))


def case_provenance(conformed: DataFrame, cases: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """One row per input row that names a case; ``used`` marks rows its values come from.

    The case-list row in use is found by case and row number together, so a
    case listed very often is spread over many tasks.
    """
    listed = conformed.where(F.col("quarantine_reason").isNull()).join(
        cases.select("sku", "row_id", F.lit(True).alias("_kept")), ["sku", "row_id"], "left")

    def rows(df, source, file, used):
        return df.select(F.lit(source).alias("source"), "row_id", "sku", F.col(file).alias("prov_source_file"),
                         F.col("sheet_name").alias("prov_sheet"), "row_no", used.alias("used"))

    return rows(listed, "case_list", "source_file", F.coalesce("_kept", F.lit(False))).unionByName(
        rows(stock_rows, "stock", "file_name", F.lit(True)))


def location_reconciliation(cases: DataFrame, stock: DataFrame, live: DataFrame, catalog: Catalog) -> DataFrame:
    """Catalog location per case by case list, stock (only what is still in) and latest scan, with a verdict.

    UNKNOWN: no source names a location; SINGLE: one does; AGREE or CONFLICT: two or three do.
    """
    names = display_name_map(catalog)
    by_code = F.create_map(*[F.lit(v) for x in catalog.locations for v in (x.location, x.display_name)])
    here = F.lit(True)
    sources = [
        cases.select("sku", here.alias("in_list"), F.try_element_at(names, location_key("final_location")).alias("listed")),
        stock.select("sku", here.alias("in_stock"), F.when(
            F.col("status") == STOCK_IN, F.try_element_at(by_code, F.col("last_location"))).alias("stocked")),
        live.select("sku", here.alias("in_scans"), F.try_element_at(names, location_key("location")).alias("scanned")),
    ]
    a, b, c = [s.where(~is_junk_key(F.col("sku"))) for s in sources]
    j = a.join(b, "sku", "full_outer").join(c, "sku", "full_outer")
    places = F.array_compact(F.array("listed", "stocked", "scanned"))
    verdict = (F.when(F.size(places) == 0, "UNKNOWN").when(F.size(places) == 1, "SINGLE")
               .when(F.size(F.array_distinct(places)) == 1, "AGREE").otherwise("CONFLICT"))
    return j.select("sku", *[F.coalesce(x, F.lit(False)).alias(x) for x in ("in_list", "in_stock", "in_scans")],
                    "listed", "stocked", "scanned", verdict.alias("verdict"))


def days_in_stock(cases: DataFrame, stock: DataFrame) -> DataFrame:
    """A journey for cases without scans: the first and the last day seen in stock, at the final location."""
    days = F.array_sort(F.array_distinct(F.array_compact(F.array("first_seen", "last_seen"))))
    j = cases.select("sku", "final_location").join(stock, "sku").select("sku", "final_location", F.posexplode(days).alias("_i", "_day"))
    return j.select("sku", (F.col("_i") + 1).cast("long").alias("seq"), F.lit("simulated").alias("source_type"),
                    F.col("_day").cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("scan_id"),
                    F.col("final_location").alias("location"), F.lit(None).cast("int").alias("stage"))
