"""Similar shipment codes, against a comparison of all pairs."""

import random
import time

from cargolens.operators.fuzzy import RATIO, sequence_ratio, similar_codes


def test_equals_all_pairs_and_skips_lonely_lengths(spark):
    rnd = random.Random(3)
    # Made-up codes: a few stems with one to three changed characters.
    stems = ["PRJ-ADOPT-HE-0001", "PRJ-ADOPT-SIM-0042", "AB-12", "X"]

    def changed(code):
        chars = list(code)
        for _ in range(rnd.randint(0, 3)):
            chars[rnd.randrange(len(chars))] = rnd.choice("0123456789-")
        return "".join(chars)

    left = {changed(rnd.choice(stems)) for _ in range(40)} | {""}
    right = {changed(rnd.choice(stems)) for _ in range(40)} | {"PRJ-ADOPT-HE-0001" + "-0123456789" * 3}
    want = {(a, b) for a in left for b in right if a and b and (a == b or sequence_ratio(a, b) >= RATIO - 1e-12)}
    frames = [spark.createDataFrame([(c,) for c in sorted(side)] + [(None,)], "strict string") for side in (left, right)]
    start = time.perf_counter()
    got = similar_codes(*frames).collect()
    # The 50-character code alone would have over a billion deletion variants.
    assert time.perf_counter() - start < 60
    assert {(r.invoice_code, r.case_code) for r in got} == want and len(got) == len(want)
    assert all(r.exact == (r.invoice_code == r.case_code) for r in got)


def test_short_lists_of_codes_are_spread_and_their_many_variants_never_broadcast(spark):
    # Made-up codes; the list is tiny, its variants are not.
    codes = spark.createDataFrame([(f"PRJ-L00-HE-{i:04d}",) for i in range(300)], "strict string").coalesce(1)
    found = similar_codes(codes, codes)
    assert found.count() > 300
    lines = found._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [line for line in lines if "Join [key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
