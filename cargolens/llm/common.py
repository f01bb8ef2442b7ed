"""Helpers shared by the corpus operators: input columns, written tables, ordered buckets, fold hashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_root


def read_corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder, as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each document, renamed to ``doc_id`` and ``text``.

    Other columns never reach an operator, so their names cannot clash with
    its output columns. Also makes this package importable on the executors.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later reads neither repeat the work nor depend on an executor that may be
    lost meanwhile.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def text_partitions(spark: SparkSession) -> int:
    """Partitions for a shuffle of whole texts: the session's number of shuffle partitions, never merged."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_bounds(ids: DataFrame, buckets: int, col: str = "doc_id") -> list[int]:
    """First ids of about ``buckets`` ranges of similar row counts, ascending and distinct.

    Every bound is an id that occurs, and the first is the smallest. One
    number per range reaches the driver. Null ids are left out.
    """
    found = ids.where(F.col(col).isNotNull()).approxQuantile(col, [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    rough = [-(2**63), *sorted({int(x) for x in found})]
    # Quantiles are rounded to doubles: take the smallest id that really lies in each range.
    lows = ids.where(F.col(col).isNotNull()).groupBy(range_of(col, rough)).agg(F.min(col)).collect()
    return sorted(r[1] for r in lows)


def range_of(col: str, bounds: list[int]) -> Column:
    """Number of the id range that holds ``col``: 0 for nulls and the first range."""
    if not bounds:
        return F.lit(0)
    after = F.array(*[F.lit(b) for b in bounds[1:]]) if len(bounds) > 1 else F.array().cast("array<bigint>")
    return F.coalesce(F.size(F.filter(after, lambda b: b <= F.col(col))), F.lit(0))


def text_slices(batch: pa.RecordBatch, size: int = 1_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in slices with about ``size`` bytes of text, so that memory does not depend on their length.

    A longer text is a slice of its own.
    """
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    # Rows count as well: there may be very many short ones.
    total += np.arange(len(total)) * 64
    cuts = [0, *(np.flatnonzero(np.diff(total // size)) + 1).tolist(), len(total)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_list(column: pa.Array) -> list[str]:
    """Texts of an Arrow column, nulls as empty texts."""
    return [t or "" for t in column.to_pylist()]


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one key at a time, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        values = np.asarray(column.to_pylist(), dtype=object)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and values[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.Table.from_batches(held)
