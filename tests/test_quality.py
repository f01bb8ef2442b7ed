import numpy as np
from pyspark.sql import functions as F
from cargolens.operators.common import global_rank
from cargolens.operators.hub import merge_batch


def test_global_rank_matches_a_single_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k")).repartition(7)
    ranked = global_rank(df, [F.desc("v"), F.asc("k")]).select("k", "rank")
    ref = df.select("k", F.row_number().over(Window.orderBy(F.desc("v"), F.asc("k"))).alias("rank"))
    assert sorted(ranked.collect()) == sorted(ref.collect())


def test_merge_batch_is_idempotent(spark):
    schema = "sku string, row_id long, source_file string, a int, b string"
    b1 = spark.createDataFrame([("X", 1, "f1", 1, "p"), ("Y", 2, "f1", 2, None)], schema)
    h1 = merge_batch(None, b1, "2025-08-01", ["a", "b"])
    b2 = spark.createDataFrame([("X", 7, "f2", 1, "p"), ("Y", 8, "f2", 3, None), ("Z", 9, "f2", 1, "q")], schema)
    h2 = merge_batch(h1, b2, "2025-08-15", ["a", "b"])
    got = {r.sku: (r.row_id, r.version, str(r.first_loaded), str(r.last_changed)) for r in h2.collect()}
    assert got == {"X": (1, 1, "2025-08-01", "2025-08-01"), "Y": (8, 2, "2025-08-01", "2025-08-15"),
                   "Z": (9, 1, "2025-08-15", "2025-08-15")}
    again = merge_batch(h2, b2, "2025-08-15", ["a", "b"])
    assert sorted(again.collect()) == sorted(h2.collect())


def test_exact_median_equals_builtin(spark):
    from cargolens.operators.common import exact_median
    rnd = np.random.default_rng(2)
    rows = [("g1" if i % 3 else "g2", float(v)) for i, v in enumerate(rnd.integers(0, 50, 401))]
    rows += [("g3", 5.0), ("g4", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got == want
