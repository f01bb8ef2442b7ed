"""Invoice validation jobs: code forms, candidate pools, searches and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..functions import code_number as number_expr
from ..functions import code_parts as parts_expr
from ..functions import expand_short_codes as short_expr
from ..functions import light_code, strict_code
from ..operators import invoices as I
from .workspace import Workspace


def _ws(spark, data_dir, cfg) -> Workspace:
    return Workspace.of(spark, data_dir, cfg)


def pool(ws: Workspace) -> DataFrame:
    """Candidate pool rows, written once per session (used by the hub and exceptions too)."""
    return ws.materialize("invoice_pool", lambda: I.candidate_pool(ws.table("invoice_lines"), ws.cases(), ws.cfg))


def _search_in(ws: Workspace) -> DataFrame:
    targets = I.invoice_targets(ws.table("invoice_lines"))
    return I.search_input(targets, I.pools_per_code(pool(ws)))


def matches(ws: Workspace) -> DataFrame:
    """Verdict per raw code with picks, written once per session."""
    def build():
        lines = ws.table("invoice_lines")
        targets = I.invoice_targets(lines)
        pools = I.pools_per_code(pool(ws))
        search = I.run_search(_search_in(ws), ws.cfg)
        return I.verdicts(targets, pools, search, ws.cfg)
    return ws.materialize("invoice_matches", build)


def invoice_validation(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Match every invoiced code to case packages and give it a verdict.

    Writes the verdicts plus the exceptions, annotated lines, picked units
    and KPI tables under the work folder.
    """
    ws = _ws(spark, data_dir, cfg)
    v = matches(ws)
    ws.materialize("invoice_exceptions", lambda: I.invoice_exceptions(v))
    ws.materialize("invoice_annotated", lambda: I.invoice_annotated(ws.table("invoice_lines"), v))
    ws.materialize("invoice_picked", lambda: picked_detail(spark, data_dir, cfg))
    ws.materialize("invoice_kpis", lambda: I.invoice_kpis(v))
    return v.select(*I.VERDICT_COLUMNS)


def candidate_pool(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Cases that may hold each invoice code's packages."""
    return pool(_ws(spark, data_dir, cfg)).select("raw_code", "sku", "row_id", "pkg", "gw_kg", "cbm", "by_code")


def explode_units(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every package of every candidate case with its weight and volume share."""
    return I.explode_units(pool(_ws(spark, data_dir, cfg)))


def _search_rows(spark, data_dir, cfg, method: str) -> DataFrame:
    v = matches(_ws(spark, data_dir, cfg))
    return v.where(F.col("method") == method).select("raw_code", "units", "k", "picked", "sum_gw", "sum_cbm")


def subset_match_exact(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """First k-unit combination within tolerance, for codes with at most 18 units."""
    return _search_rows(spark, data_dir, cfg, I.METHOD_EXACT)


def subset_match_greedy(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Seeded swap search for codes with more than 18 units."""
    return _search_rows(spark, data_dir, cfg, I.METHOD_GREEDY)


def picked_detail(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every picked unit with its case, shares, code membership, vendor class and storage type."""
    ws = _ws(spark, data_dir, cfg)
    v = matches(ws)
    unit = F.explode(F.arrays_zip("picked", "picked_sku", "picked_unit")).alias("_u")
    picks = v.where(F.col("picked").isNotNull()).select("raw_code", unit).select(
        "raw_code", F.col("_u.picked").alias("pos"), F.col("_u.picked_sku").alias("sku"), F.col("_u.picked_unit").alias("unit_no"))
    storage = F.create_map(*[F.lit(x) for loc in ws.catalog.locations for x in (loc.display_name, loc.storage_type)])
    vendor = I.vendor_of(I.raw_codes(ws.table("invoice_lines")), cfg).select("raw_code", "vendor_class")
    j = (picks.join(pool(ws), ["raw_code", "sku"]).join(ws.cases().select("sku", "final_location"), "sku")
         .join(vendor, "raw_code"))
    return j.select(
        "raw_code", "pos", "sku", "unit_no", (F.col("gw_kg") / F.col("pkg")).alias("unit_gw"),
        (F.col("cbm") / F.col("pkg")).alias("unit_cbm"), F.col("gw_kg").alias("case_gw"), F.col("cbm").alias("case_cbm"),
        F.col("pkg").alias("case_pkg"), F.col("by_code").alias("in_expanded"), "vendor_class",
        F.coalesce(F.try_element_at(storage, F.col("final_location")), F.lit("Unknown")).alias("storage_type"),
    )


def invoice_exceptions(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Codes that did not pass, ranked by error."""
    return I.invoice_exceptions(matches(_ws(spark, data_dir, cfg)))


def invoice_annotated(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every invoice line with its code's verdict."""
    ws = _ws(spark, data_dir, cfg)
    return I.invoice_annotated(ws.table("invoice_lines"), matches(ws))


def invoice_kpis(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Matching totals, fail rate, mean errors and success rate per method."""
    return I.invoice_kpis(matches(_ws(spark, data_dir, cfg)))


def match_alternatives(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Three closest unit subsets for every failed code."""
    ws = _ws(spark, data_dir, cfg)
    failed = matches(ws).where((F.col("match_status") != I.PASS) & (F.col("units") > 0)).select("raw_code")
    targets = I.invoice_targets(ws.table("invoice_lines")).join(failed, "raw_code", "left_semi")
    first = I.pools_per_code(I.leading_cases(pool(ws), cfg.alt_max_units))
    return I.match_alternatives(I.search_input(targets, first), cfg)


def tolerance_lookup(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Weight and volume tolerance per case from vendor, location and month rules."""
    ws = _ws(spark, data_dir, cfg)
    return I.tolerance_lookup(ws.cases(), ws.table("tolerance_rules"), ws.catalog, cfg)


def invoice_validation_by_tolerance(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Verdicts within the tolerance of each code's vendor, warehouse and month, beside the flat ones."""
    ws = _ws(spark, data_dir, cfg)
    lines = ws.table("invoice_lines")
    tolerances = I.code_tolerances(lines, ws.table("tolerance_rules"), ws.catalog, cfg)
    return I.verdicts_by_tolerance(matches(ws), tolerances, I.invoice_targets(lines), I.pools_per_code(pool(ws)), cfg)


# ---- code forms -------------------------------------------------------------------

def _all_codes(ws: Workspace) -> DataFrame:
    return (ws.table("case_manifest").select(F.col("shipment_code").alias("raw_code"))
            .union(ws.table("invoice_lines").select("raw_code"))
            .where(F.col("raw_code").isNotNull()).distinct())


def normalize_code(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Strict and light normal forms of every shipment code."""
    return _all_codes(_ws(spark, data_dir, cfg)).select(
        "raw_code", strict_code("raw_code").alias("strict"), light_code("raw_code").alias("light"))


def code_parts(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The first five parts of every strict code."""
    strict = _all_codes(_ws(spark, data_dir, cfg)).select(strict_code("raw_code").alias("strict")).distinct()
    p = parts_expr(F.col("strict"))
    return strict.select("strict", *[p[i].alias(f"part{i + 1}") for i in range(5)])


def code_number(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The number part of every strict code without leading zeros, so 0014 and 14 compare equal."""
    return code_parts(spark, data_dir, cfg).select("strict", "part4", number_expr("part4").alias("number"))


def expand_codes(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Full shipment codes named by every invoice code."""
    return I.expanded_codes(I.raw_codes(_ws(spark, data_dir, cfg).table("invoice_lines")))


def expand_short_codes(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Four-digit shipment-number tokens of every invoice code."""
    codes = I.raw_codes(_ws(spark, data_dir, cfg).table("invoice_lines"))
    return codes.select("raw_code", F.explode(short_expr(F.col("raw_code"))).alias("token")).distinct()


def vendor_class(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Vendor part of every invoice code and its class."""
    return I.vendor_of(I.raw_codes(_ws(spark, data_dir, cfg).table("invoice_lines")), cfg)


def subset_match_best(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Matcher variant that tries whole cases, then package units, and keeps the preferred result."""
    return I.subset_match_best(_search_in(_ws(spark, data_dir, cfg)), cfg)


def fuzzy_code_join(spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Case shipment codes similar to each invoice code (ratio >= 0.9), for review only."""
    from ..operators.fuzzy import similar_codes
    ws = _ws(spark, data_dir, cfg)
    inv = I.raw_codes(ws.table("invoice_lines")).select(strict_code("raw_code").alias("strict"))
    cases = ws.table("case_manifest").where(F.col("shipment_code").isNotNull()).select(
        strict_code("shipment_code").alias("strict"))
    return similar_codes(inv, cases)
