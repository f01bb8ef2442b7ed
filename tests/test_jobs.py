import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from cargolens.plans import analytics, cases, hub, invoices, movements, reports, stock
from cargolens.plans.oracle import oracle_queries

JOBS = {
    "normalize_sku": cases.normalize_sku, "package_quantity": cases.package_quantity, "flow_code": cases.flow_code,
    "location_class": cases.location_class, "stock_sheet_metrics": stock.stock_sheet_metrics,
    "source_profile": hub.source_profile, "expand_short_codes": invoices.expand_short_codes,
    "transaction_summary": reports.transaction_summary, "vendor_class": invoices.vendor_class,
    "code_parts": invoices.code_parts, "area_quality": reports.area_quality, "visits": movements.visits,
    "transfers": movements.transfers, "inbound": movements.inbound, "outbound": movements.outbound,
    "case_manifest_load": cases.case_manifest_load, "final_location": cases.final_location,
    "resolve_area": cases.resolve_area, "normalize_code": invoices.normalize_code,
    "direct_delivery": movements.direct_delivery, "area_inbound": reports.area_inbound,
    "daily_occupancy": reports.daily_occupancy, "route_segments": movements.route_segments,
    "location_as_of": movements.location_as_of, "area_outbound": reports.area_outbound,
    "area_ledger": reports.area_ledger, "area_charges": reports.area_charges, "inbound_pivot": reports.inbound_pivot,
    "daily_billing": reports.daily_billing,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    folder = f"{data_root}/sf0.001"
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_root, duck, name):
    got = JOBS[name](spark, f"{data_root}/sf0.001").collect()
    want = duck.execute(oracle_queries()[name]).fetchall()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hub_has_one_row_per_key(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    h = hub.reconciliation_hub_build(spark, path)
    agg = h.agg(F.count("*").alias("n"), F.countDistinct("sku").alias("k"), F.count("sku").alias("nn")).first()
    assert agg.n == agg.k == agg.nn > 0
    loaded = cases.case_manifest_load(spark, path)
    assert loaded.count() == agg.n
    # Quarantined keys never reach the hub.
    assert h.where(F.col("sku").isin("", "NAN", "NONE", "TOTAL")).count() == 0


def test_stock_summary_rules(spark, data_root):
    s = stock.stock_snapshot_load(spark, f"{data_root}/sf0.01")
    statuses = {r.status for r in s.select("status").distinct().collect()}
    assert statuses == {"IN", "OUT (by OUTsheet)", "OUT (absent in latest snapshot)"}
    bad = s.where((F.col("in_count") == 0) & F.col("first_seen").isNotNull()).count()
    assert bad == 0


def test_invoice_methods_all_appear(spark, data_root):
    v = invoices.invoice_validation(spark, f"{data_root}/sf0.01")
    methods = {r.method for r in v.select("method").distinct().collect()}
    assert methods == {"no-candidate", "exact-exploded", "robust-greedy-local-exploded"}
    assert {r.match_status for r in v.select("match_status").distinct().collect()} == {"PASS", "FAIL"}


def test_incremental_merge_resumes(spark, data_root):
    path = f"{data_root}/sf0.001"
    state = tempfile.mkdtemp(prefix="merge-")
    first = hub.hub_incremental_merge(spark, path, state_dir=state, stop_after=1)
    assert first.count() > 0
    resumed = hub.hub_incremental_merge(spark, path, state_dir=state)
    fresh = hub.hub_incremental_merge(spark, path, state_dir=tempfile.mkdtemp(prefix="merge-"))
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    again = hub.hub_incremental_merge(spark, path, state_dir=state)
    assert sorted(again.collect()) == sorted(fresh.collect())
    assert fresh.where(F.col("version") > 1).count() > 0


def test_views_are_registered_for_sql(spark, data_root):
    names = hub.register_views(spark, f"{data_root}/sf0.001")
    for n in names:
        assert spark.sql(f"SELECT count(*) AS n FROM {n}").first().n > 0


def _py_stock_summary(rows, display_to_code):
    """Plain-Python stock summary, written directly from the rules, for comparison."""
    import datetime as dt
    import re

    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

    def key(s):
        if s is None:
            return None
        s = re.sub(r"\s+", "", s.upper()).replace("–", "-").replace("—", "-")
        return re.sub(r"^0+(?=[^\W_])", "", s)

    def parse(t):
        if t is None:
            return None
        t = t.strip()
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
                return dt.date.fromisoformat(t)
            if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
                return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
            if re.fullmatch(r"\d{2}/\d{2}/\d{4}", t):
                return dt.datetime.strptime(t, "%d/%m/%Y").date()
            m = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})", t)
            if m and m.group(2).lower() in months:
                return dt.date(2024, months.index(m.group(2).lower()) + 1, int(m.group(1)))
            if re.fullmatch(r"\d{1,9}", t) and 1 <= int(t) <= 100000:
                return dt.date(1899, 12, 30) + dt.timedelta(days=int(t))
        except ValueError:
            return None
        return None

    obs = {}
    for r in rows:
        if r.row_no <= 1 or r.sheet_name in ("Daily_Trend", "Monthly_Analysis", "Warehouse_Status", "Statistics"):
            continue
        k = key(r.col_b)
        if k is None or k in ("", "NAN"):
            continue
        words = re.split(r"[^A-Za-z]+", r.sheet_name.upper())
        direction = "OUT" if {"OUT", "OUTBOUND", "DISPATCH"} & set(words) else "IN"
        loc = None if r.col_d is None else display_to_code.get(re.sub(r"\s+", " ", r.col_d.strip()).lower())
        o = (k, direction, parse(r.col_h), loc)
        obs[o] = min(obs.get(o, r.row_id), r.row_id)
    latest = max((o[2] for o in obs if o[1] == "IN" and o[2] is not None), default=None)
    out = {}
    for (k, d, date, loc), rid in obs.items():
        out.setdefault(k, []).append((d, date, loc, rid))
    result = {}
    for k, items in out.items():
        ins = [i for i in items if i[0] == "IN"]
        dates = sorted({i[1] for i in ins if i[1] is not None})
        last = max(ins, key=lambda i: (i[1] is not None, i[1] or dt.date.min, i[3]), default=None)
        status = "IN"
        if any(i[0] == "OUT" for i in items):
            status = "OUT (by OUTsheet)"
        elif dates and latest is not None and dates[-1] < latest:
            status = "OUT (absent in latest snapshot)"
        result[k] = (len(ins), dates[0] if dates else None, dates[-1] if dates else None,
                     ", ".join(d.isoformat() for d in dates) or None, last[2] if last else None, status)
    return result


def test_stock_summary_matches_plain_python(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{path}/stock_sheet_rows.parquet").collect()
    cat = spark.read.parquet(f"{path}/site_catalog.parquet").collect()
    want = _py_stock_summary(rows, {c.display_name.lower(): c.location for c in cat})
    got = {r.sku: (r.in_count, r.first_seen, r.last_seen, r.seen_dates, r.last_location, r.status)
           for r in stock.stock_snapshot_load(spark, path).collect()}
    assert got == want


def _py_expand(raw):
    import re
    s = re.sub(r"\s+", "", raw.upper())
    if "," not in s:
        return [s]
    toks = s.split(",")
    base = toks[0]
    parts = base.split("-")
    prefix = "-".join(parts[:3]) + "-"
    suffix = "-" + parts[4] if len(parts) > 4 else ""
    out = [base]
    for t in toks[1:]:
        if not t:
            continue
        if re.fullmatch(r"\d+", t):
            out.append(prefix + t.zfill(4) + suffix)
        elif re.fullmatch(r"\d+-\d+", t):
            a, b = t.split("-")
            out.append(prefix + a.zfill(4) + "-" + b)
        else:
            out.append(t)
    return list(dict.fromkeys(out))


def _py_code_norm(s):
    import re
    s = s.upper().replace("–", "-").replace("—", "-")
    s = re.sub(r"-{2,}", "-", re.sub(r"[^A-Z0-9-]", "", s)).strip("-")
    return s or None


def test_invoice_verdicts_match_plain_python(spark, data_root):
    import itertools
    import re

    import numpy as np

    from cargolens.operators import subset_search as S

    path = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{path}/invoice_lines.parquet").collect()
    listed = cases.case_manifest_load(spark, path).select("sku", "row_id", "code_norm", "pkg", "gw_kg", "cbm").collect()
    targets = {}
    for ln in lines:
        if ln.raw_code is None:
            continue
        t = targets.setdefault(ln.raw_code, [0, 0.0, 0.0])
        t[0] += ln.pkgs or 0
        t[1] += 0.0 if ln.weight_kg is None or math.isnan(ln.weight_kg) else ln.weight_kg
        t[2] += 0.0 if ln.cbm is None or math.isnan(ln.cbm) else ln.cbm
    want = {}
    for raw, (k, g, c) in targets.items():
        exp = [_py_code_norm(e) for e in _py_expand(raw)]
        exp = [e for e in exp if e]
        strict = re.sub(r"-{2,}", "-", re.sub(r"[^\w-]", "", _py_expand(raw)[0].upper()))
        p3 = [p for p in strict.split("-") if p][2:3]
        vendor = p3[0] if p3 and p3[0] not in ("NAN", "NONE") else None
        known = vendor in ("HE", "SIM", "SCT", "SEI", "PPL", "MOSB", "ALM", "SHU", "NIE", "ALS", "SKM", "SAS")
        p4s = {"-".join(e.split("-")[:4]) for e in exp}
        pool = sorted((cs for cs in listed if known and cs.code_norm is not None
                       and (cs.code_norm in exp or "-".join(cs.code_norm.split("-")[:4]) in p4s)),
                      key=lambda cs: cs.row_id)
        gw, cbm = [], []
        for cs in pool:
            if cs.pkg is not None and cs.pkg >= 1:
                gw += [0.0 if cs.gw_kg is None else cs.gw_kg / cs.pkg] * cs.pkg
                cbm += [0.0 if cs.cbm is None else cs.cbm / cs.pkg] * cs.pkg
        pool_pkgs = sum(cs.pkg or 0 for cs in pool)
        picks = None
        if pool_pkgs == 0 or k <= 0:
            method = "no-candidate"
        elif len(gw) <= 18:
            method = "exact-exploded"
            for comb in itertools.combinations(range(len(gw)), k):
                if (abs(sum(gw[i] for i in comb) - g) <= 0.1 + 1e-9
                        and abs(sum(cbm[i] for i in comb) - c) <= 0.1 + 1e-9):
                    picks = list(comb)
                    break
        else:
            method = "robust-greedy-local-exploded"
            res = S.greedy_swap(np.array(gw), np.array(cbm), k, g, c, 0.1, 0.1, 1e-9)
            picks = res[0] if res else None
        ok = (picks is not None and pool_pkgs >= k and abs(sum(gw[i] for i in picks) - g) <= 0.1 + 1e-9
              and abs(sum(cbm[i] for i in picks) - c) <= 0.1 + 1e-9)
        want[raw] = (k, len(pool), pool_pkgs, method, "PASS" if ok else "FAIL", picks)
    got = {r.raw_code: (r.k, r.pool_cases, r.pool_pkgs, r.method, r.match_status, r.picked)
           for r in invoices.matches(invoices.Workspace.of(spark, path)).collect()}
    assert got == want


def test_hub_joins_match_plain_python(spark, data_root):
    path = f"{data_root}/sf0.01"
    ws = invoices.Workspace.of(spark, path)
    lines = spark.read.parquet(f"{path}/invoice_lines.parquet").collect()
    first_line = {}
    for ln in lines:
        if ln.raw_code is not None:
            first_line[ln.raw_code] = min(first_line.get(ln.raw_code, ln.line_id), ln.line_id)
    verdict = {r.raw_code: (r.match_status, r.err_gw, r.err_cbm) for r in invoices.matches(ws).collect()}
    best = {}
    for p in invoices.candidate_pool(spark, path).collect():
        cur = best.get(p.sku)
        if cur is None or first_line[p.raw_code] < first_line[cur]:
            best[p.sku] = p.raw_code
    stock_rows = {s.sku: s for s in stock.stock_snapshot_load(spark, path).collect()}
    listed = {c.sku: c for c in cases.case_manifest_load(spark, path).collect()}
    h = {r.sku: r for r in hub.reconciliation_hub_build(spark, path).collect()}
    assert set(h) == set(listed)
    for sku, row in h.items():
        st = stock_rows.get(sku)
        status = st.status if st else None
        qty = listed[sku].qty
        want_qty = qty if status == "IN" else (0 if status and status.startswith("OUT") else None)
        want_inv = verdict[best[sku]] if sku in best else (None, None, None)
        assert (row.stock_status, row.stock_qty, row.first_seen) == (status, want_qty, st.first_seen if st else None)
        assert (row.inv_match_status, row.err_gw, row.err_cbm) == want_inv
        assert (row.row_id, row.prov_source_file) == (listed[sku].row_id, listed[sku].source_file)


def test_exception_mapping_matches_plain_python(spark, data_root):
    import re

    path = f"{data_root}/sf0.01"
    ws = invoices.Workspace.of(spark, path)
    failed = {r.raw_code: r for r in invoices.matches(ws).collect() if r.match_status != "PASS"}
    listed = cases.case_manifest_load(spark, path).select("sku", "code_norm").collect()
    by_code = {}
    for c in listed:
        by_code.setdefault(c.code_norm, []).append(c.sku)
    want = set()
    for raw in failed:
        skus = {s for e in _py_expand(raw) for s in by_code.get(_py_code_norm(e), [])}
        want |= {(raw, s) for s in skus} if skus else {(raw, None)}
    got = {(r.raw_code, r.sku) for r in analytics.exceptions_bridge(spark, path).collect()}
    assert got == want

    def tokens(raw):
        toks = [t.strip() for t in raw.split(",")]
        m = re.search(r"\d{3,}", toks[0])
        if not m:
            return set()
        base = m.group(0).zfill(4)
        out = {base}
        for t in toks[1:]:
            d = re.match(r"\d*", t).group(0)
            if len(d) == 2:
                out.add(base[:2] + d)
            elif len(d) >= 3:
                out.add(d.zfill(4))
        return out

    sku_token = {}
    for c in listed:
        m = re.search(r"[A-Z]+(\d{4})", c.sku)
        if m:
            sku_token.setdefault(m.group(1), []).append(c.sku)
    want_tok = {(raw, s) for raw in failed for t in tokens(raw) for s in sku_token.get(t, [])}
    got_tok = {(r.raw_code, r.sku) for r in analytics.exceptions_by_token(spark, path).collect()}
    assert got_tok == want_tok


def test_parameters_never_share_written_tables(spark, data_root):
    import datetime as dt

    from cargolens.config import ReconConfig

    path = f"{data_root}/sf0.001"
    early = ReconConfig(as_of=dt.date(2024, 1, 31))
    a = reports.daily_occupancy(spark, path).agg(F.max("day")).first()[0]
    b = reports.daily_occupancy(spark, path, early).agg(F.max("day")).first()[0]
    assert (a, b) == (dt.date(2025, 7, 31), dt.date(2024, 1, 31))
    ws_default = invoices.Workspace.of(spark, path)
    ws_early = invoices.Workspace.of(spark, path, early)
    assert ws_default.folder != ws_early.folder


def test_vendor_export_round_trip(spark, data_root):
    path = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="export-")
    counts = {r.vendor_code: r.rows for r in hub.case_export_by_vendor(spark, path, out_dir=out).collect()}
    h = hub.reconciliation_hub_build(spark, path)
    want = {r.v: r.n for r in h.groupBy(F.coalesce("vendor_code", F.lit("UNKNOWN")).alias("v"))
            .agg(F.count("*").alias("n")).collect()}
    assert counts == want
    combined = spark.read.option("header", True).csv(f"{out}/combined")
    assert combined.count() == h.count()
    sample = spark.read.option("header", True).csv(f"{out}/sample")
    smallest = [r.row_id for r in h.orderBy("row_id").limit(1000).select("row_id").collect()]
    assert sorted(int(r.row_id) for r in sample.select("row_id").collect()) == smallest


def test_monthly_report_sheets_are_written(spark, data_root):
    path = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="report-")
    rows = {r.sheet: r.rows for r in reports.monthly_inventory_report(spark, path, out_dir=out).collect()}
    assert set(rows) == set(reports.REPORT_SHEETS)
    assert rows["kpi_thresholds"] == 3
    assert rows["warehouse_monthly"] == reports.warehouse_monthly(spark, path).count()


def test_balance_by_warehouse_adds_up_to_the_monthly_totals(spark, data_root):
    path = f"{data_root}/sf0.01"
    per = reports.balance_by_warehouse(spark, path).collect()
    monthly = {(r.month, r.location): r for r in reports.warehouse_monthly(spark, path).collect()}
    assert sum(r.qty_in for r in per) == monthly[("Total", "Total")].qty_in
    assert sum(r.qty_out for r in per) == monthly[("Total", "Total")].qty_out
    for r in per:
        assert r.gap == abs(r.book - r.inventory)
        assert r.alert == (r.gap_pct > 10)
