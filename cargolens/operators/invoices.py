"""Invoice matching: targets, candidate pools, package-subset search, verdicts.

Plan: aggregate invoice lines per raw code -> expand shorthand codes ->
one equi-join of expanded codes to cases on the first four code parts (a
disjunctive "same code OR same first four parts" collapses to it, since equal
codes share their first four parts) -> one row per code holding its
candidate cases -> the subset search in ``mapInPandas`` -> native verdict
columns. The only Python step is the search itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ..config import DEFAULT, ReconConfig
from ..functions import code_norm, code_parts, exact_avg, exact_sum, expand_codes, first_parts_key, location_key, month_of, round_half_up, strict_code
from . import subset_search as S
from .cases import code_of_display_map
from .common import global_rank, running_before

METHOD_NONE = "no-candidate"
METHOD_EXACT = "exact-exploded"
METHOD_GREEDY = "robust-greedy-local-exploded"
PASS, FAIL = "PASS", "FAIL"


def vendor_class_expr(vendor: Column, cfg: ReconConfig = DEFAULT) -> Column:
    return (
        F.when(vendor.isin(*cfg.primary_vendors), F.lit("PRIMARY_VENDOR"))
        .when(vendor.isin(*cfg.extended_vendors), F.lit("EXTENDED_VENDOR"))
        .otherwise(F.lit("NO_DATA"))
    )


def raw_codes(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("raw_code").isNotNull()).select("raw_code").distinct()


def expanded_codes(codes: DataFrame) -> DataFrame:
    """(raw_code, expanded_code) for every distinct raw code."""
    return codes.select("raw_code", F.explode(expand_codes(F.col("raw_code"))).alias("expanded_code")).distinct()


def vendor_of(codes: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Vendor part of the base code and its class, per raw code."""
    base = F.get(expand_codes(F.col("raw_code")), 0)
    vendor = code_parts(strict_code(base))[2]
    return codes.select("raw_code", vendor.alias("vendor")).withColumn(
        "vendor_class", vendor_class_expr(F.col("vendor"), cfg)
    )


def invoice_targets(lines: DataFrame) -> DataFrame:
    """Per non-null raw code: k, weight and volume targets, revisions, first and last line."""
    revs = F.array_sort(F.collect_set("rev_no"))
    t = lines.where(F.col("raw_code").isNotNull()).groupBy("raw_code").agg(
        F.coalesce(F.sum("pkgs"), F.lit(0)).cast("int").alias("k"),
        F.coalesce(exact_sum("weight_kg").cast("double"), F.lit(0.0)).alias("gw_target"),
        F.coalesce(exact_sum("cbm").cast("double"), F.lit(0.0)).alias("cbm_target"),
        revs.alias("_revs"),
        F.min("line_id").alias("first_line_id"),
        F.max_by("operation_date", "line_id").alias("operation_date"),
    )
    return t.select(
        "raw_code", "k", "gw_target", "cbm_target",
        F.when(F.size("_revs") > 0, F.array_join(F.transform("_revs", lambda r: r.cast("string")), ", "))
        .otherwise(F.lit("N/A")).alias("rev_list"),
        F.size("_revs").cast("int").alias("rev_count"),
        "first_line_id", "operation_date",
    )


def candidate_pool(lines: DataFrame, cases: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """(raw_code, sku) pairs: the case's code equals an expanded code, or shares its first four parts.

    Codes whose vendor class is NO_DATA get no pool; cases without a code never qualify.
    """
    codes = raw_codes(lines)
    known = vendor_of(codes, cfg).where(F.col("vendor_class") != "NO_DATA").select("raw_code")
    exp = expanded_codes(known).select("raw_code", code_norm("expanded_code").alias("exp_norm"))
    exp = exp.where(F.col("exp_norm").isNotNull()).withColumn("p4", first_parts_key(F.col("exp_norm")))
    c = cases.where(F.col("code_norm").isNotNull()).select(
        "sku", "row_id", "pkg", "gw_kg", "cbm", "code_norm", first_parts_key(F.col("code_norm")).alias("p4"),
    )
    j = exp.join(c, "p4")
    return j.groupBy("raw_code", "sku").agg(
        F.first("row_id").alias("row_id"), F.first("pkg").alias("pkg"), F.first("gw_kg").alias("gw_kg"),
        F.first("cbm").alias("cbm"), F.max(F.col("code_norm") == F.col("exp_norm")).alias("by_code"),
    )


def explode_units(pool: DataFrame) -> DataFrame:
    """One row per package of every pooled case, with equal weight and volume shares.

    ``pos`` numbers the units of a code by (row_id, unit_no) from 0; the start
    of each case is the running package count of the code's earlier cases.
    """
    p = pool.where(F.col("pkg") >= 1).select("raw_code", "sku", "row_id", "pkg", "gw_kg", "cbm")
    p = running_before(p, "raw_code", [F.asc("row_id"), F.asc("sku")], "pkg", "_start")
    u = p.select("raw_code", "sku", "_start", "pkg", "gw_kg", "cbm",
                 F.explode(F.sequence(F.lit(1), F.col("pkg"))).alias("unit_no"))
    return u.select(
        "raw_code", (F.col("_start") + F.col("unit_no") - 1).cast("int").alias("pos"), "sku",
        F.col("unit_no").cast("int").alias("unit_no"),
        (F.col("gw_kg") / F.col("pkg")).alias("unit_gw"), (F.col("cbm") / F.col("pkg")).alias("unit_cbm"),
    )


def pools_per_code(pool: DataFrame) -> DataFrame:
    """One row per raw code with its pooled cases ordered by row_id."""
    cases = F.array_sort(F.collect_list(F.struct(
        F.col("row_id"), F.col("sku"), F.col("pkg"), F.col("gw_kg").alias("gw"), F.col("cbm"))))
    return pool.groupBy("raw_code").agg(
        F.count(F.lit(1)).cast("int").alias("pool_cases"),
        F.coalesce(F.sum("pkg"), F.lit(0)).cast("int").alias("pool_pkgs"),
        cases.alias("cases"),
    )


SEARCH_SCHEMA = StructType([
    StructField("raw_code", StringType()), StructField("units", IntegerType()),
    StructField("method", StringType()), StructField("picked", ArrayType(IntegerType())),
    StructField("picked_sku", ArrayType(StringType())), StructField("picked_unit", ArrayType(IntegerType())),
    StructField("sum_gw", DoubleType()), StructField("sum_cbm", DoubleType()),
])


def _search_batches(cfg: ReconConfig):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                cases = list(r.cases) if r.cases is not None else []
                units = S.case_units(cases)
                n = int(units.count.sum())
                k = int(r.k)
                res = None
                if r.pool_pkgs is None or r.pool_pkgs == 0 or k <= 0:
                    method = METHOD_NONE
                elif n <= cfg.exact_max_units:
                    method = METHOD_EXACT
                    gw, cbm = np.repeat(units.gw, units.count), np.repeat(units.cbm, units.count)
                    res = S.exact_first(gw, cbm, k, r.gw_target, r.cbm_target, r.gw_tol, r.cbm_tol, cfg.tol_eps)
                else:
                    method = METHOD_GREEDY
                    res = S.greedy_swap(units.gw, units.cbm, k, r.gw_target, r.cbm_target, r.gw_tol, r.cbm_tol,
                                        cfg.tol_eps, cfg.greedy_max_passes, units.count)
                picks, sg, sc = res if res else (None, None, None)
                owner, unit = units.locate(picks) if res else (None, None)
                skus = [cases[i]["sku"] for i in owner] if res else None
                out.append((r.raw_code, n, method, picks, skus, unit, sg, sc))
            yield pd.DataFrame(out, columns=[f.name for f in SEARCH_SCHEMA.fields])
    return run


def _tolerances(df: DataFrame, cfg: ReconConfig) -> DataFrame:
    """The frame with ``gw_tol`` and ``cbm_tol``: its own, or the flat tolerances."""
    flat = {"gw_tol": F.lit(cfg.gw_tol), "cbm_tol": F.lit(cfg.cbm_tol)}
    return df.withColumns({c: v for c, v in flat.items() if c not in df.columns})


def search_input(targets: DataFrame, pools: DataFrame) -> DataFrame:
    """Targets joined to their pools: one row per raw code."""
    return targets.join(pools, "raw_code", "left").fillna(0, ["pool_cases", "pool_pkgs"])


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread rows by code right before a CPU-bound Python step.

    Size-based coalescing would put these small rows into one task, so the
    partition count is set explicitly. The key is a hash of the code rather
    than the code itself: an upstream aggregate already partitioned by the
    code would otherwise satisfy the request, the shuffle would be dropped,
    and adaptive coalescing would merge the rows into a single task.
    """
    n = parallelism or df.sparkSession.sparkContext.defaultParallelism * 2
    return df.repartition(n, F.xxhash64(F.col("raw_code")))


def run_search(search_in: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Picked units per code, within the row's ``gw_tol`` and ``cbm_tol`` where it has them."""
    cols = ["raw_code", "k", "gw_target", "cbm_target", "gw_tol", "cbm_tol", "pool_pkgs", "cases"]
    return spread(_tolerances(search_in, cfg).select(*cols)).mapInPandas(_search_batches(cfg), SEARCH_SCHEMA)


def verdicts(targets: DataFrame, pools: DataFrame, search: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Per raw code: targets, pool size, method, picked sums, errors, package and match status."""
    j = _tolerances(targets, cfg).join(pools.select("raw_code", "pool_cases", "pool_pkgs"), "raw_code", "left").join(
        search, "raw_code", "left")
    j = j.fillna(0, ["pool_cases", "pool_pkgs"])
    err_gw = F.col("sum_gw") - F.col("gw_target")
    err_cbm = F.col("sum_cbm") - F.col("cbm_target")
    pkg_ok = F.col("pool_pkgs") >= F.col("k")
    tol_ok = (F.abs(err_gw) <= F.col("gw_tol") + cfg.tol_eps) & (F.abs(err_cbm) <= F.col("cbm_tol") + cfg.tol_eps)
    return j.select(
        "raw_code", "k", "gw_target", "cbm_target", "rev_list", "rev_count",
        F.col("pool_cases").cast("int"), F.col("pool_pkgs").cast("int"),
        F.when(pkg_ok, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("pkg_status"),
        "method", "sum_gw", "sum_cbm", err_gw.alias("err_gw"), err_cbm.alias("err_cbm"),
        F.when(pkg_ok & F.coalesce(tol_ok, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("match_status"),
        "units", "picked", "picked_sku", "picked_unit", "first_line_id", "operation_date",
    )


VERDICT_COLUMNS = ["raw_code", "k", "gw_target", "cbm_target", "rev_list", "rev_count", "pool_cases", "pool_pkgs",
                   "pkg_status", "method", "sum_gw", "sum_cbm", "err_gw", "err_cbm", "match_status"]


def abs_err(col_gw: str = "err_gw", col_cbm: str = "err_cbm") -> Column:
    return F.abs(F.coalesce(F.col(col_gw), F.lit(0.0))) + F.abs(F.coalesce(F.col(col_cbm), F.lit(0.0)))


def invoice_exceptions(v: DataFrame) -> DataFrame:
    """Codes that did not pass, ranked by total absolute error then newest operation date."""
    e = v.where(F.col("match_status") != PASS).withColumn("abs_err", abs_err())
    r = global_rank(e, [F.desc("abs_err"), F.desc_nulls_last("operation_date"), F.asc("raw_code")])
    return r.select(F.col("rank").cast("int").alias("rank"), "raw_code", "method", "k", "err_gw",
                    "err_cbm", "abs_err", "operation_date", "match_status")


def invoice_annotated(lines: DataFrame, v: DataFrame) -> DataFrame:
    """Every invoice line with its code's verdict; lines without a code are NO_MATCH."""
    j = lines.join(v.select("raw_code", "match_status", "method", "err_gw", "err_cbm"), "raw_code", "left")
    no_code = F.col("raw_code").isNull()
    j = global_rank(j, [F.asc_nulls_last("rev_no"), F.asc("line_id")], name="seq")
    return j.select(
        "seq", "line_id", "raw_code", "rev_no", "pkgs", "weight_kg", "cbm",
        F.when(no_code, F.lit("NO_MATCH")).otherwise(F.col("match_status")).alias("match_status"),
        F.when(no_code, F.lit(None).cast("string")).otherwise(F.col("method")).alias("method"),
        F.when(no_code, F.lit(0.0)).otherwise(F.col("err_gw")).alias("err_gw"),
        F.when(no_code, F.lit(0.0)).otherwise(F.col("err_cbm")).alias("err_cbm"),
    )


def invoice_kpis(v: DataFrame) -> DataFrame:
    """Totals, fail rate, mean absolute errors and success rate per method and overall."""
    passed = F.count_if(F.col("match_status") == PASS)
    n = F.count(F.lit(1))
    g = v.rollup("method").agg(
        n.cast("long").alias("codes"), passed.cast("long").alias("passed"),
        exact_avg(F.abs(F.coalesce("err_gw", F.lit(0.0)))).alias("gw"),
        exact_avg(F.abs(F.coalesce("err_cbm", F.lit(0.0)))).alias("cbm"),
        F.grouping_id().alias("_g"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("method")).alias("method"),
        "codes", "passed", (F.col("codes") - F.col("passed")).alias("failed"),
        round_half_up(100.0 * (F.col("codes") - F.col("passed")) / F.col("codes"), 1).alias("fail_pct"),
        round_half_up(100.0 * F.col("passed") / F.col("codes"), 1).alias("success_pct"),
        F.round("gw", 3).cast("double").alias("mean_abs_err_gw"), F.round("cbm", 3).cast("double").alias("mean_abs_err_cbm"),
    )


ALT_SCHEMA = StructType([
    StructField("raw_code", StringType()), StructField("rank", IntegerType()),
    StructField("positions", ArrayType(IntegerType())), StructField("size", IntegerType()),
    StructField("sum_gw", DoubleType()), StructField("sum_cbm", DoubleType()), StructField("error", DoubleType()),
])


def _alt_batches(cfg: ReconConfig):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                cases = list(r.cases) if r.cases is not None else []
                gw, cbm, _, _ = S.expand_units(cases)
                alts = S.top_alternatives(gw, cbm, int(r.k), r.gw_target, r.cbm_target,
                                          cfg.alt_max_units, cfg.alt_size_spread, cfg.alt_keep)
                for rank, (pos, sg, sc, err) in enumerate(alts, start=1):
                    out.append((r.raw_code, rank, pos, len(pos), sg, sc, err))
            yield pd.DataFrame(out, columns=[f.name for f in ALT_SCHEMA.fields])
    return run


def leading_cases(pool: DataFrame, units: int) -> DataFrame:
    """The cases that hold the first ``units`` packages of each code (a case holds at least one)."""
    w = Window.partitionBy("raw_code").orderBy("row_id", "sku")
    p = pool.where(F.col("pkg") >= 1).withColumn("_place", F.row_number().over(w))
    return p.where(F.col("_place") <= units).drop("_place")


def match_alternatives(failed_in: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Closest unit subsets for failed codes (input: search rows of failed codes)."""
    cols = ["raw_code", "k", "gw_target", "cbm_target", "cases"]
    return spread(failed_in.select(*cols)).mapInPandas(_alt_batches(cfg), ALT_SCHEMA)


def with_rule_tolerances(df: DataFrame, rules: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Adds ``gw_tol`` and ``cbm_tol`` of the most specific rule for the row's vendor, location and month.

    From specific to general: vendor, location and month; vendor and location;
    vendor and month; vendor; the rule for all. Missing values match no rule
    but the last, and without any rule the flat tolerances apply. Rules are
    looked up once per distinct combination.
    """
    keys = ["vendor", "location", "month"]
    every, always = F.lit("*"), F.lit("")
    wanted = [keys, ["vendor", "location", always], ["vendor", every, "month"], ["vendor", every, always], [every, every, always]]
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[(F.col(c) if isinstance(c, str) else c).alias(f"rule_{k}")
                                                          for k, c in zip(keys, w)]) for i, w in enumerate(wanted)])
    r = rules.select(F.col("vendor_code").alias("rule_vendor"), F.col("location").alias("rule_location"),
                     F.coalesce("month", always).alias("rule_month"), F.struct("gw_tol", "cbm_tol").alias("_tol"))
    combos = df.select(*keys).distinct()
    found = combos.select(*keys, F.inline(levels)).join(r, ["rule_vendor", "rule_location", "rule_month"]).groupBy(*keys).agg(
        F.min(F.struct("level", "_tol")).alias("_rule"))
    same = reduce(lambda a, b: a & b, [F.col(f"d.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys])
    return df.alias("d").join(found.alias("f"), same, "left").select(
        "d.*", F.coalesce("_rule._tol.gw_tol", F.lit(cfg.gw_tol)).alias("gw_tol"),
        F.coalesce("_rule._tol.cbm_tol", F.lit(cfg.cbm_tol)).alias("cbm_tol"))


def tolerance_lookup(cases: DataFrame, rules: DataFrame, catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Weight and volume tolerance per case from the most specific matching rule."""
    c = cases.select(
        "sku", F.substring("vendor_code", 1, 3).alias("vendor"),
        F.try_element_at(code_of_display_map(catalog), F.lower(F.col("final_location"))).alias("location"),
        month_of("receipt_date").alias("month"))
    return with_rule_tolerances(c, rules, cfg)


def code_tolerances(lines: DataFrame, rules: DataFrame, catalog, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Tolerances per raw code, by its vendor and the location and month of its first line."""
    first = lines.where(F.col("raw_code").isNotNull()).groupBy("raw_code").agg(
        F.min_by(F.struct("location", "operation_date"), "line_id").alias("_first"))
    c = vendor_of(first, cfg).join(first, "raw_code").select(
        "raw_code", F.substring("vendor", 1, 3).alias("vendor"),
        F.try_element_at(code_of_display_map(catalog), location_key(F.col("_first.location"))).alias("location"),
        month_of(F.col("_first.operation_date")).alias("month"))
    return with_rule_tolerances(c, rules, cfg)


def verdicts_by_tolerance(flat: DataFrame, tolerances: DataFrame, targets: DataFrame, pools: DataFrame,
                          cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Verdicts within each code's own tolerances, beside the ``flat`` ones.

    Only codes whose tolerances differ from the flat ones are searched again.
    """
    own = (F.col("gw_tol") != cfg.gw_tol) | (F.col("cbm_tol") != cfg.cbm_tol)
    again = targets.join(tolerances.where(own).select("raw_code", "gw_tol", "cbm_tol"), "raw_code")
    cols = ["raw_code", "method", "sum_gw", "sum_cbm", "match_status"]
    new = verdicts(again, pools, run_search(search_input(again, pools), cfg), cfg).select(*cols)
    kept = flat.join(tolerances.where(~own), "raw_code", "left_semi").select(*cols)
    return tolerances.join(kept.unionByName(new), "raw_code").join(
        flat.select("raw_code", F.col("match_status").alias("flat_status")), "raw_code").select(
        "raw_code", "vendor", "location", "month", "gw_tol", "cbm_tol", *cols[1:], "flat_status")


BEST_SCHEMA = StructType([
    StructField("raw_code", StringType()), StructField("grain", StringType()), StructField("method", StringType()),
    StructField("found", BooleanType()), StructField("picked", ArrayType(IntegerType())),
    StructField("sum_gw", DoubleType()), StructField("sum_cbm", DoubleType()),
    StructField("err_gw", DoubleType()), StructField("err_cbm", DoubleType()),
])


def _search(units: S.Units, k, r, cfg: ReconConfig, grain: str):
    """One search at a grain: (method, found, picks, sum_gw, sum_cbm)."""
    n = int(units.count.sum())
    suffix = "" if grain == "case" else "-exploded"
    if n < k or k <= 0:
        return ("invalid" if grain == "case" else "no-units" + suffix), False, None, None, None
    if n <= cfg.exact_max_units:
        gw, cbm = np.repeat(units.gw, units.count), np.repeat(units.cbm, units.count)
        res = S.exact_first(gw, cbm, k, r.gw_target, r.cbm_target, cfg.gw_tol, cfg.cbm_tol, cfg.tol_eps)
        method = "exact" + suffix
    else:
        res = S.greedy_swap(units.gw, units.cbm, k, r.gw_target, r.cbm_target, cfg.gw_tol, cfg.cbm_tol, cfg.tol_eps,
                            cfg.greedy_max_passes, units.count)
        method = "robust-greedy-local" + suffix
    if not res:
        return method, False, None, None, None
    picks, sg, sc = res
    ok = S.within(sg, sc, r.gw_target, r.cbm_target, cfg.gw_tol, cfg.cbm_tol, cfg.tol_eps)
    return method, ok, picks, sg, sc


def _best_batches(cfg: ReconConfig):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                cases = list(r.cases) if r.cases is not None else []
                k = int(r.k)
                if not cases or k <= 0:
                    out.append((r.raw_code, "case", METHOD_NONE, False, None, None, None, None, None))
                    continue
                cg = np.asarray([S._num(c["gw"]) or 0.0 for c in cases], dtype=float)
                cc = np.asarray([S._num(c["cbm"]) or 0.0 for c in cases], dtype=float)
                each = np.arange(len(cases))
                whole = ("case",) + _search(S.Units(cg, cc, np.ones_like(each), each), k, r, cfg, "case")
                units = ("unit",) + _search(S.case_units(cases), k, r, cfg, "unit")
                hits = [x for x in (whole, units) if x[2]]
                exact_hits = [x for x in hits if x[1].startswith("exact")]
                if exact_hits:
                    best = exact_hits[0]
                elif hits:
                    best = min(hits, key=lambda x: abs(x[4] - r.gw_target) + abs(x[5] - r.cbm_target))
                else:
                    best = whole
                grain, method, found, picks, sg, sc = best
                eg = None if sg is None else sg - r.gw_target
                ec = None if sc is None else sc - r.cbm_target
                out.append((r.raw_code, grain, method, bool(found), picks, sg, sc, eg, ec))
            yield pd.DataFrame(out, columns=[f.name for f in BEST_SCHEMA.fields])
    return run


def subset_match_best(search_in: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Whole-case search, then unit search; keep an exact hit (whole cases first), else the smallest error."""
    cols = ["raw_code", "k", "gw_target", "cbm_target", "cases"]
    return spread(search_in.select(*cols)).mapInPandas(_best_batches(cfg), BEST_SCHEMA)
