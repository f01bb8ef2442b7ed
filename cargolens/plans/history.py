"""The incremental hub: all versions of every case, kept in buckets of cases.

A run reads only files that it has not merged yet. For every case and load
date the row with the smallest number is kept, so files may come in any order,
also for dates that were merged long ago: the result is that of a build from
all files at once. Only buckets that new rows fall into are written anew.

Totals over the current cases are kept beside them. A run takes back what the
cases in its files counted before and adds what they count now.

Files of the case list are added, never changed; a file that was written again
is merged again. The number of buckets is fixed when the first files are merged.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cases as C
from ..operators import history as V
from ..operators import totals as T
from ..session import stored
from ..sources import SCHEMAS, nan_to_null, table_path
from .commits import commit, commits, read_if_there
from .workspace import Workspace

BUCKETS = 32
COMMITS = "number long, id string, merged_on array<date>, buckets array<int>, of int"
FILES = "id string, path string, changed timestamp, length long"


class CaseHistory:
    def __init__(self, ws: Workspace, state: str):
        self.ws, self.spark, self.state = ws, ws.spark, state
        self.content = [c for c in C.case_output_columns(ws.catalog) if c not in ("sku", "row_id", "source_file", "duplicate_rows")]
        self.commits = commits(self.spark, f"{state}/log", COMMITS)

    def _new_files(self) -> DataFrame:
        """Files of the case list that no finished run has merged, with their times and sizes. None of them is read."""
        try:
            found = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
                     .load(table_path(self.ws.data_dir, "case_manifest")))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], FILES).drop("id")
            raise
        found = found.select("path", F.col("modificationTime").alias("changed"), "length")
        seen = read_if_there(self.spark, f"{self.state}/files", FILES)
        if seen is None or not self.commits:
            return found
        done = self.spark.createDataFrame([(c.id,) for c in self.commits], "id string")
        return found.join(seen.join(F.broadcast(done), "id"), ["path", "changed", "length"], "left_anti")

    def _listed(self, paths: list[str]) -> DataFrame:
        """Usable rows of these files, one per case and load date."""
        rows = nan_to_null(self.spark.read.schema(SCHEMAS["case_manifest"]).parquet(*paths))
        rows = C.conform_manifest(rows, self.ws.catalog).where(F.col("quarantine_reason").isNull())
        visits = sum(F.col(c).isNotNull().cast("int") for c in self.ws.catalog.codes())
        rows = rows.withColumns({"loaded_on": F.to_date("loaded_at"), "visit_count": visits})
        return V.rows_by_day(rows, ["source_file", *self.content])

    def merge(self, stop_after: int | None = None) -> None:
        """Merge all new files; with ``stop_after`` only so many load dates that were not merged before."""
        files = self._new_files().collect()
        if not files:
            return
        of = self.commits[0].of if self.commits else BUCKETS
        bucket = F.pmod(F.xxhash64("sku"), F.lit(of)).cast("int")
        new = stored(self._listed([f.path for f in files]).withColumn("bucket", bucket), "listed")
        dates, touched = new.agg(F.sort_array(F.collect_set("loaded_on")), F.sort_array(F.collect_set("bucket"))).first()
        if stop_after is not None:
            merged = {d for c in self.commits for d in c.merged_on}
            dates = [d for d in dates if d not in merged][:stop_after]
            new = new.where(F.col("loaded_on").isin(dates))
            touched = new.agg(F.sort_array(F.collect_set("bucket"))).first()[0]
        run = uuid.uuid4().hex
        if touched:
            known = self._read("days", touched)
            rows = new if known is None else V.rows_by_day(known.unionByName(new.drop("bucket")), ["source_file", *self.content]).withColumn("bucket", bucket)
            self._write(rows, "days", run)
            days = self.spark.read.parquet(f"{self.state}/days/{run}")
            self._write(V.versions(days, self.content), "versions", run)
            self._change_totals(new.select("sku").distinct(), touched, run)
        if stop_after is None:
            self.spark.createDataFrame([(run, *f) for f in files], FILES).write.mode("append").parquet(f"{self.state}/files")
        row = (len(self.commits) + 1, run, dates, touched, of)
        commit(self.spark, f"{self.state}/log", COMMITS, row)
        self.commits = commits(self.spark, f"{self.state}/log", COMMITS)

    def _write(self, rows: DataFrame, table: str, run: str) -> None:
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.state}/{table}/{run}")

    def _case_totals(self, versions: DataFrame) -> DataFrame:
        cases = C.with_flow(C.resolve_area(versions.where("latest"), self.ws.cfg), self.ws.catalog)
        return T.case_totals(C.with_final_location(cases, self.ws.catalog))

    def _change_totals(self, changed: DataFrame, touched: list[int], run: str) -> None:
        """Write the totals that hold once this run counts, from the ones before and the changed cases."""
        now = self.spark.read.parquet(f"{self.state}/versions/{run}").join(changed, "sku", "left_semi")
        added, before = self._case_totals(now), self._read("versions", touched)
        none = self.spark.createDataFrame([], T.TOTALS)
        taken_back = none if before is None else self._case_totals(before.join(changed, "sku", "left_semi"))
        after = T.changed_totals(self.totals() if self.commits else none, taken_back, added)
        after.coalesce(1).write.parquet(f"{self.state}/totals/{run}")

    def totals(self) -> DataFrame:
        """Totals over the current cases (see ``operators.totals``); counted anew if the last run kept none."""
        last = next((c.id for c in reversed(self.commits) if c.buckets), None)
        kept = read_if_there(self.spark, f"{self.state}/totals/{last}", T.TOTALS) if last else None
        return self._case_totals(self.versions()) if kept is None else kept

    def _read(self, table: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The current state of all or some buckets, None if they are empty."""
        current = {b: c.id for c in self.commits for b in c.buckets}
        paths = [f"{self.state}/{table}/{run}/bucket={b}" for b, run in sorted(current.items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def versions(self) -> DataFrame:
        """All versions of all cases (see ``operators.history.versions``)."""
        found = self._read("versions")
        if found is not None:
            return found
        none = self.ws.table("case_manifest").limit(0)
        rows = C.conform_manifest(none, self.ws.catalog).withColumns({"loaded_on": F.to_date("loaded_at"), "visit_count": F.lit(0)})
        return V.versions(V.rows_by_day(rows, ["source_file", *self.content]), self.content)
