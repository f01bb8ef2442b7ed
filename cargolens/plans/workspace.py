"""Per-session view of one data folder: tables, rules and written intermediates.

Jobs read their inputs through a ``Workspace``. Plans stay lazy; only the
expensive shared results (invoice verdicts, the hub) are written once to the
shared work folder and read back, which also cuts their lineage so a lost
executor never forces the Python matching to run again.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReconConfig
from ..operators import cases as C
from ..session import run_folder, ship_package, small_tasks
from ..sources import Catalog, lanes_from_df, read_table

_LOCK = threading.RLock()
_CACHE: dict = {}


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.cfg = cfg
        self._written: dict = {}
        self._inputs = None
        ship_package(spark)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, cfg: ReconConfig = DEFAULT) -> "Workspace":
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cfg)
        with _LOCK:
            if key not in _CACHE:
                _CACHE[key] = cls(spark, data_dir, cfg)
            return _CACHE[key]

    # ---- inputs -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_df(self.table("site_catalog"))

    @cached_property
    def lanes(self) -> tuple:
        return lanes_from_df(self.table("transfer_lanes"))

    @property
    def folder(self) -> str:
        """Work folder of this data folder and parameter set (other parameters never share tables)."""
        params = hashlib.sha1(repr(self.cfg).encode()).hexdigest()[:8]
        return f"{run_folder(self.spark, self.data_dir)}/{params}"

    def input_files(self):
        """Number and digest of the input files' names, sizes and times. The files are listed, not read."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(self.data_dir))
        return files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()

    def refresh(self) -> None:
        """Forget what was written or read from the inputs if any input file has changed since."""
        with _LOCK:
            now = self.input_files()
            if now != self._inputs:
                self._written.clear()
                self.__dict__.pop("catalog", None)
                self.__dict__.pop("lanes", None)
            self._inputs = now

    # ---- conformed cases ----------------------------------------------------
    def conformed(self) -> DataFrame:
        return C.conform_manifest(self.table("case_manifest"), self.catalog)

    def build_cases(self, keep_raw: bool = False) -> DataFrame:
        """One row per case with flow code, final location and resolved area (lazy plan)."""
        cases = C.load_cases(self.conformed(), self.catalog, keep_raw=keep_raw)
        cases = C.resolve_area(cases, self.cfg)
        cases = C.with_flow(cases, self.catalog)
        return C.with_final_location(cases, self.catalog)

    def cases(self, keep_raw: bool = False) -> DataFrame:
        """The enriched case table, written once per session and shared by every job.

        ``keep_raw`` adds the location cells as read (before blanking the
        1970 zero date), for the date-order check.
        """
        if keep_raw:
            return self.materialize("cases_raw_cells", lambda: self.build_cases(keep_raw=True))
        return self.materialize("cases_enriched", self.build_cases)

    # ---- written intermediates ----------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def materialize(self, name: str, build, sort_by: str | None = None, again: bool = False) -> DataFrame:
        """Write ``build()`` once per session under the work folder and read it back.

        ``again`` writes it anew. Each writing has its own folder, so results
        that still read an earlier one stay valid.
        """
        with _LOCK:
            if self._inputs is None:
                self._inputs = self.input_files()
            if again or name not in self._written:
                df = build()
                if sort_by:
                    df = df.orderBy(sort_by)
                path = f"{self.path(name)}/{uuid.uuid4().hex}"
                with small_tasks(self.spark):
                    df.write.parquet(path)
                self._written[name] = path
            return self.spark.read.parquet(self._written[name])
