"""The incremental hub with files that come in any order."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cargolens.operators.hub import batch_changes, merge_batch
from cargolens.operators import cases as C
from cargolens.plans import hub
from cargolens.plans.commits import commits
from cargolens.plans.history import COMMITS
from cargolens.plans.workspace import Workspace


@pytest.fixture(scope="module")
def listed(spark, data_root):
    """The case list in four files: the dates, the first of them in two parts."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/case_manifest.parquet").withColumn("_on", F.to_date("loaded_at"))
    dates = [r[0] for r in rows.select("_on").distinct().orderBy("_on").collect()]
    first = F.col("_on") == F.lit(dates[0])
    parts = [first & (F.col("row_id") % 4 == 0), first & (F.col("row_id") % 4 != 0), *[F.col("_on") == F.lit(d) for d in dates[1:]]]
    return [rows.where(p).drop("_on") for p in parts]


def step_by_step(spark, data_root):
    """Hub and change log from one merge per load date."""
    ws = Workspace.of(spark, f"{data_root}/sf0.001")
    rows = ws.conformed().withColumn("_on", F.to_date("loaded_at"))
    cols = C.case_output_columns(ws.catalog)
    content = [c for c in cols if c not in ("sku", "row_id", "source_file", "duplicate_rows")]
    merged, log = None, []
    for (day,) in rows.select("_on").distinct().orderBy("_on").collect():
        after = merge_batch(merged, C.load_cases(rows.where(F.col("_on") == F.lit(day)), ws.catalog).select(*cols), day, content)
        after = spark.createDataFrame(after.collect(), after.schema)
        log += batch_changes(merged, after, day, content).collect()
        merged = after
    return merged, log


def test_any_order_of_files_gives_the_same_hub(spark, data_root, listed):
    merged, log = step_by_step(spark, data_root)
    for order in ((0, 1, 2, 3), (3, 1, 2, 0), (2, 0, 3, 1)):
        folder, state = tempfile.mkdtemp(prefix="lists-"), tempfile.mkdtemp(prefix="history-")
        spark.read.parquet(f"{data_root}/sf0.001/site_catalog.parquet").write.parquet(f"{folder}/site_catalog.parquet")
        for i in order:
            listed[i].coalesce(1).write.mode("append").parquet(f"{folder}/case_manifest.parquet")
            now = hub.hub_incremental_merge(spark, folder, state_dir=state)
        assert sorted(now.collect()) == sorted(merged.select(*now.columns).collect())
        assert sorted(hub.hub_changeset(spark, folder, state_dir=state).collect()) == sorted(log)
        assert len(commits(spark, f"{state}/log", COMMITS)) == len(order)


def test_only_touched_buckets_are_written(spark, data_root, listed):
    folder, state = tempfile.mkdtemp(prefix="lists-"), tempfile.mkdtemp(prefix="history-")
    spark.read.parquet(f"{data_root}/sf0.001/site_catalog.parquet").write.parquet(f"{folder}/site_catalog.parquet")
    listed[1].write.parquet(f"{folder}/case_manifest.parquet")
    before = hub.hub_incremental_merge(spark, folder, state_dir=state)
    rows = before.count()
    one = listed[1].limit(1).withColumns({"case_no": F.lit("ADDED-1"), "row_id": F.lit(10**9).cast("long")})
    one.write.mode("append").parquet(f"{folder}/case_manifest.parquet")
    assert hub.hub_incremental_merge(spark, folder, state_dir=state).count() == rows + 1
    assert [len(c.buckets) for c in commits(spark, f"{state}/log", COMMITS)][1:] == [1]
    # A result that still reads the earlier state stays valid.
    assert before.count() == rows
