import itertools
import random
import time

import numpy as np
from pyspark.sql import functions as F

from cargolens.operators import invoices as I
from cargolens.operators import subset_search as S

from .conftest import case_rows

GW = np.array([10.0 * (i + 1) for i in range(10)])
CBM = np.array([0.1 * (i + 1) for i in range(10)])


def test_exact_first_fixture():
    picks, sg, sc = S.exact_first(GW, CBM, 2, 30.0, 0.3, 0.10, 0.10, 1e-9)
    assert picks == [0, 1] and abs(sg - 30) < 1e-9
    assert S.exact_first(GW, CBM, 11, 30.0, 0.3, 0.10, 0.10, 1e-9) is None


def test_alternatives_fixture():
    alts = S.top_alternatives(GW, CBM, 2, 30.0, 0.3)
    assert [a[0] for a in alts] == [[2], [0, 1], [1]]
    assert abs(alts[2][3] - 10.1) < 1e-9
    assert S.top_alternatives(GW, CBM, 20, 30.0, 0.3) == []
    assert S.top_alternatives(np.array([]), np.array([]), 2, 30.0, 0.3) == []


def brute_first(gw, cbm, k, g, c, tol=0.10, eps=1e-9):
    for comb in itertools.combinations(range(len(gw)), k):
        sg = sum(gw[i] for i in comb)
        sc = sum(cbm[i] for i in comb)
        if abs(sg - g) <= tol + eps and abs(sc - c) <= tol + eps:
            return list(comb)
    return None


def brute_alternatives(gw, cbm, k, g, c, max_units=22, keep=3):
    n = min(len(gw), max_units)
    found = []
    for size in range(max(1, k - 2), k + 3):
        for comb in itertools.combinations(range(n), size):
            err = abs(sum(gw[i] for i in comb) - g) + abs(sum(cbm[i] for i in comb) - c)
            found.append((err, size, list(comb)))
    found.sort()
    return [f[2] for f in found[:keep]]


def test_exact_and_alternatives_against_brute_force():
    rnd = random.Random(7)
    for _ in range(40):
        n = rnd.randint(1, 9)
        # Made-up package weights with repeats, as cases split into equal shares.
        gw = np.array([rnd.choice([10.0, 12.5, 20.0, 7.25]) for _ in range(n)])
        cbm = np.array([rnd.choice([0.1, 0.25, 0.2]) for _ in range(n)])
        k = rnd.randint(1, n + 1)
        pick = rnd.sample(range(n), min(k, n))
        g, c = float(sum(gw[pick])), float(sum(cbm[pick]))
        res = S.exact_first(gw, cbm, k, g, c, 0.10, 0.10, 1e-9)
        assert (res[0] if res else None) == brute_first(gw, cbm, k, g, c)
        assert [a[0] for a in S.top_alternatives(gw, cbm, k, g + 1.0, c)] == brute_alternatives(gw, cbm, k, g + 1.0, c)


def test_greedy_properties():
    rnd = np.random.default_rng(3)
    for _ in range(20):
        n = int(rnd.integers(19, 60))
        gw = rnd.uniform(50, 500, n).round(2)
        cbm = rnd.uniform(0.5, 5, n).round(3)
        k = int(rnd.integers(1, n))
        target = rnd.choice(n, k, replace=False)
        g, c = float(gw[target].sum()) + 3.0, float(cbm[target].sum())
        picks, sg, sc = S.greedy_swap(gw, cbm, k, g, c, 0.10, 0.10, 1e-9)
        assert len(picks) == k and len(set(picks)) == k
        assert abs(sg - gw[picks].sum()) < 1e-6 and abs(sc - cbm[picks].sum()) < 1e-6
    assert S.greedy_swap(gw[:3], cbm[:3], 5, 1.0, 1.0, 0.1, 0.1, 1e-9) is None


def plain_swap_search(gw, cbm, k, g, c, tol=0.10, eps=1e-9, small=1e-6):
    """The swap search written out unit by unit."""
    n = len(gw)
    gn, cn = [x / max(g, small) for x in gw], [x / max(c, small) for x in cbm]
    mg, mc = sum(gn) / n, sum(cn) / n
    score = [0.6 * abs(gw[i] / max(cbm[i], small) - g / max(c, small)) + 0.4 * (abs(gn[i] - mg) + abs(cn[i] - mc))
             for i in range(n)]
    picks = sorted(range(n), key=lambda i: (score[i], i))[:k]

    def off(p):
        return abs(sum(gw[i] for i in p) - g), abs(sum(cbm[i] for i in p) - c)

    for _ in range(300):
        changed = False
        for slot in range(k):
            if max(off(picks)) <= tol + eps:
                return picks
            best, best_err = None, sum(off(picks))
            for unit in range(n):
                if unit not in picks:
                    err = sum(off(picks[:slot] + [unit] + picks[slot + 1:]))
                    if err < best_err:
                        best, best_err = unit, err
            if best is not None:
                picks[slot] = best
                changed = True
        if not changed:
            break
    return picks


def test_greedy_equals_a_plain_search():
    rnd = random.Random(11)
    for _ in range(60):
        n = rnd.randint(19, 32)
        # Multiples of 1/8 add up exactly in any order; few values give many ties.
        gw = [rnd.choice([8, 20, 33, 57, 64, 91]) / 8 for _ in range(n)]
        cbm = [rnd.choice([0, 1, 2, 5]) / 8 for _ in range(n)]
        k = rnd.randint(1, n)
        g, c = rnd.randint(8, 91) * k / 8, rnd.randint(0, 5) * k / 8
        assert S.greedy_swap(np.array(gw), np.array(cbm), k, g, c, 0.10, 0.10, 1e-9)[0] == plain_swap_search(gw, cbm, k, g, c)


def test_greedy_handles_a_large_pool():
    rnd = np.random.default_rng(5)
    gw, cbm = rnd.uniform(50, 500, 20_000), rnd.uniform(0.5, 5, 20_000)
    start = time.perf_counter()
    picks, _, _ = S.greedy_swap(gw, cbm, 1000, 300_000.0, 100.0, 0.10, 0.10, 1e-9, max_passes=1)
    assert len(set(picks)) == 1000 and time.perf_counter() - start < 10


def test_expand_units_shares_sum_back():
    cases = [{"pkg": 3, "gw": 100.0, "cbm": 3.3}, {"pkg": None, "gw": 5.0, "cbm": 1.0}, {"pkg": 0, "gw": 1.0, "cbm": 1.0},
             {"pkg": 2, "gw": None, "cbm": 0.4}]
    gw, cbm, owner, unit = S.expand_units(cases)
    assert len(gw) == 5 and owner == [0, 0, 0, 3, 3] and unit == [1, 2, 3, 1, 2]
    assert abs(gw[:3].sum() - 100.0) < 1e-9 and list(gw[3:]) == [0.0, 0.0]


def test_pool_verdict_and_units(spark, catalog):
    cases = case_rows(spark, catalog, [
        {"sku": "C1", "code_norm": "P-L-HE-0001", "pkg": 2, "gw_kg": 100.0, "cbm": 2.0},
        {"sku": "C2", "code_norm": "P-L-HE-0001-1", "pkg": 1, "gw_kg": 30.0, "cbm": 0.5},
        {"sku": "C3", "code_norm": "P-L-HE-0002", "pkg": 1, "gw_kg": 40.0, "cbm": 1.0},
        {"sku": "C4", "code_norm": None, "pkg": 1, "gw_kg": 40.0, "cbm": 1.0},
        {"sku": "C5", "code_norm": "P-L-XXX-0001", "pkg": 1, "gw_kg": 40.0, "cbm": 1.0},
    ])
    lines = spark.createDataFrame([
        (1, "p-l-he-0001", 1, 2, 80.0, 1.5), (2, "P-L-HE-0001,2", 1, 1, 40.0, 1.0), (3, "P-L-XXX-0001", 1, 1, 40.0, 1.0),
        (4, None, 1, 1, 1.0, 1.0), (5, "P-L-HE-0001,2", None, 1, 50.0, 1.0),
    ], "line_id long, raw_code string, rev_no int, pkgs int, weight_kg double, cbm double").withColumn(
        "operation_date", F.lit(None).cast("date"))
    pool = I.candidate_pool(lines, cases)
    got = {(r.raw_code, r.sku, r.by_code) for r in pool.collect()}
    assert got == {("p-l-he-0001", "C1", True), ("p-l-he-0001", "C2", False),
                   ("P-L-HE-0001,2", "C1", True), ("P-L-HE-0001,2", "C2", False), ("P-L-HE-0001,2", "C3", True)}
    units = I.explode_units(pool).where(F.col("raw_code") == "p-l-he-0001").orderBy("pos").collect()
    assert [(u.pos, u.sku, u.unit_no, u.unit_gw) for u in units] == [(0, "C1", 1, 50.0), (1, "C1", 2, 50.0),
                                                                   (2, "C2", 1, 30.0)]
    targets = I.invoice_targets(lines)
    pools = I.pools_per_code(pool)
    v = I.verdicts(targets, pools, I.run_search(I.search_input(targets, pools)), I.DEFAULT).collect()
    v = {r.raw_code: r for r in v}
    assert v["p-l-he-0001"].match_status == "PASS" and v["p-l-he-0001"].picked == [0, 2]
    assert v["P-L-XXX-0001"].method == "no-candidate" and v["P-L-XXX-0001"].match_status == "FAIL"
    assert v["P-L-HE-0001,2"].k == 2 and v["P-L-HE-0001,2"].rev_list == "1"
    assert None not in v


def test_tolerance_lookup(spark, catalog, data_root):
    rules = spark.read.parquet(f"{data_root}/sf0.001/tolerance_rules.parquet")
    cases = case_rows(spark, catalog, [
        {"sku": "K1", "vendor_code": "HE", "status_location": "Port Indoor", "receipt_date": "2024-05-01"},
        {"sku": "K2", "vendor_code": "HE", "status_location": "Marine Base", "receipt_date": "2024-05-01"},
        {"sku": "K3", "vendor_code": "SIM", "status_location": "Port Indoor"},
        {"sku": "K4", "vendor_code": "HE", "status_location": "Hauler Shed", "receipt_date": "2024-12-03"},
        {"sku": "K5", "vendor_code": None, "status_location": None},
    ])
    got = {r.sku: (r.gw_tol, r.cbm_tol) for r in I.tolerance_lookup(cases, rules, catalog).collect()}
    assert got == {"K1": (0.15, 0.12), "K2": (0.20, 0.15), "K3": (0.10, 0.10), "K4": (0.12, 0.12), "K5": (0.10, 0.10)}


def test_pools_of_equal_packages_are_searched_like_single_units():
    rng = np.random.default_rng(11)
    for _ in range(200):
        counts = rng.integers(1, 9, rng.integers(3, 12))
        gw, cbm = rng.choice([100.0, 250.5, 99.9, 412.25], len(counts)), rng.choice([1.0, 2.5, 0.75], len(counts))
        each = np.repeat(gw, counts), np.repeat(cbm, counts)
        k = int(rng.integers(1, counts.sum() + 1))
        target = rng.choice(counts.sum(), k, replace=False)
        goal = float(each[0][target].sum()) + rng.choice([0.0, 4.0]), float(each[1][target].sum())
        assert S.greedy_swap(gw, cbm, k, *goal, 0.10, 0.10, 1e-9, counts=counts) == S.greedy_swap(*each, k, *goal, 0.10, 0.10, 1e-9)


def test_a_pool_of_millions_of_packages():
    units = S.case_units([{"pkg": 5_000_000, "gw": 5e8, "cbm": 5e6}, {"pkg": 7, "gw": 1400.0, "cbm": 7.0}, {"pkg": None, "gw": 1.0, "cbm": 1.0}])
    assert units.count.tolist() == [5_000_000, 7] and units.locate([4_999_999, 5_000_000]) == ([0, 1], [5_000_000, 1])
    picks, gw, _ = S.greedy_swap(units.gw, units.cbm, 3, 400.0, 3.0, 0.10, 0.10, 1e-9, counts=units.count)
    assert gw == 400.0 and sorted(picks)[-1] == 5_000_000


def test_alternatives_of_22_units_do_not_hold_all_four_million_subsets():
    import itertools
    import tracemalloc

    import numpy as np

    from cargolens.operators.subset_search import top_alternatives

    rnd = np.random.default_rng(5)
    gw, cbm = np.round(rnd.uniform(50, 3000, 22), 2), np.round(rnd.uniform(0.1, 20, 22), 3)
    tracemalloc.start()
    got = top_alternatives(gw, cbm, 2, 4100.0, 17.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
    sets = [list(c) for size in range(1, 5) for c in itertools.combinations(range(22), size)]
    errors = sorted((abs(sum(gw[c]) - 4100.0) + abs(sum(cbm[c]) - 17.0), len(c), c) for c in sets)
    assert [positions for positions, *_ in got] == [c for _, _, c in errors[:3]]
