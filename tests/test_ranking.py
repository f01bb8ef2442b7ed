"""Positions in a total order on inputs of several parts, and the jobs built on them."""

import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargolens.functions.dates import parse_stock_date
from cargolens.functions.keys import expand_codes
from cargolens.operators.common import exact_median, global_rank
from cargolens.session import work_root
from cargolens.streaming import scans as streaming


@pytest.fixture(scope="module")
def many(spark):
    """500,000 rows with many ties and columns that the order does not use."""
    return spark.range(500_000, numPartitions=11).select(
        "id", (F.xxhash64("id") % 5000).alias("value"), (F.col("id") % 3).alias("group"), F.repeat(F.lit("x"), 20).alias("note"))


def test_every_row_gets_its_position(spark, many):
    ranked = global_rank(many, [F.desc("value"), F.asc("id")])
    assert ranked.columns == [*many.columns, "rank"]
    got = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (500_000, 500_000, 1, 500_000)
    before = F.lag(F.struct(-F.col("value"), "id")).over(Window.partitionBy(F.lit(0)).orderBy("rank"))
    wrong = ranked.select((F.struct(-F.col("value"), "id") < before).alias("wrong")).where("wrong")
    assert wrong.count() == 0


def test_exact_medians(many):
    want = {r.group: r.m for r in many.groupBy("group").agg(F.median("value").alias("m")).collect()}
    assert {r.group: r.median for r in exact_median(many, ["group"], "value").collect()} == want


def test_long_histories_keep_their_order(spark):
    """One case holds half of all scans and spans several parts."""
    events = spark.range(60_000, numPartitions=7).select(
        F.when(F.col("id") % 2 == 0, "rack").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("sku"), F.col("id").alias("scan_id"),
        (F.timestamp_seconds(F.abs(F.xxhash64("id")) % 10_000_000)).cast("timestamp_ntz").alias("scan_ts"), F.lit("x").alias("location"),
        (F.abs(F.xxhash64("id", F.lit(1))) % 5).cast("int").alias("stage"), F.lit(True).alias("stage_valid"))
    order = Window.partitionBy("sku").orderBy("scan_ts", "scan_id")
    want = events.select("scan_id", F.row_number().over(order).cast("long").alias("seq"))
    got = streaming.case_timeline(events).select("scan_id", "seq")
    assert got.count() == 60_000 and got.exceptAll(want).count() == 0
    assert streaming.case_timeline(events, "c7").count() == events.where("sku = 'c7'").count()
    previous = events.select("scan_id", F.lag("stage").over(order).alias("prev_stage"))
    found = streaming.transition_violations(events).where("rule in ('reversal', 'illegal_transition')").select("scan_id", "prev_stage")
    assert found.count() > 1000 and found.exceptAll(previous).count() == 0


def test_codes_and_day_numbers_of_any_length(spark):
    code = "A-L-HE-0001," + ",".join(str(i) for i in range(2, 3000))
    row = spark.range(1).select(F.size(expand_codes(F.lit(code))).alias("n"), parse_stock_date(F.lit("000000045000")).alias("d"),
                                parse_stock_date(F.lit("45000")).alias("e"), parse_stock_date(F.lit("x")).alias("x")).first()
    assert row.n == 2999 and row.d == row.e is not None and row.x is None


def test_clusters_need_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="all executors share"):
        work_root(Session)
