import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cargolens.functions import code_norm, normalize_sku, strict_code
from cargolens.plans import cases, movements, reports


def _py_sku(s):
    s = re.sub(r"\s+", "", s.upper()).replace("–", "-").replace("—", "-")
    return re.sub(r"^0+(?=[^\W_])", "", s)


def _py_code_norm(s):
    s = re.sub(r"[^A-Z0-9-]", "", s.upper().replace("–", "-").replace("—", "-"))
    s = re.sub(r"-{2,}", "-", s).strip("-")
    return s or None


KEY_TEXT = st.text(alphabet=st.sampled_from(list("0aZ9-–— \t_x7K.")), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(KEY_TEXT, min_size=30, max_size=60))
def test_key_and_code_cleaning_agree_with_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", normalize_sku("v").alias("sku"), code_norm("v").alias("code"),
                     strict_code(normalize_sku("v")).alias("again")).collect()
    for r in rows:
        assert r.sku == _py_sku(r.v)
        assert r.code == _py_code_norm(r.v)
    # Cleaning a clean key changes nothing.
    twice = df.select(normalize_sku(normalize_sku("v")).alias("a"), normalize_sku("v").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    path = f"{data_root}/sf0.01"
    jobs = [movements.inbound, movements.outbound, movements.route_edges, reports.area_ledger, reports.area_charges,
            reports.warehouse_monthly, reports.daily_billing, cases.flow_code]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, path).collect()), key=repr) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dirty_keys_collapse_to_one_case(spark):
    # Made-up variants of one key: case, padding, dashes and leading zeros.
    raw = ["hexu0002-00000022", " HEXU0002 - 00000022\t", "HEXU0002–00000022", "0HEXU0002-00000022"]
    got = spark.createDataFrame([(v,) for v in raw], "v string").select(normalize_sku("v").alias("k")).distinct()
    assert [r.k for r in got.collect()] == ["HEXU0002-00000022"]
