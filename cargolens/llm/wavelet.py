"""Token ids of a corpus in compressed files that answer queries without being unpacked: wavelet matrices.

A shard holds the ids of some neighbouring documents as bit-planes, from the
highest bit of the ids to the lowest; before each next plane the ids are
parted by their bit, zeros first. With counts of ones before every 512 bits, a
file tells any id by its position, how often a token occurs before a position,
and where it occurs, in one step per plane.

The file format is a Parquet table with one row per shard: ``span`` and
``shard`` (the order of the corpus), ``before`` (ids of the span before the
shard), ``doc_ids`` and ``lengths`` of its documents, ``n_tokens``, ``zeros``
(per plane) and ``planes``. It is written and read by Spark, so it can lie in
any store. Whole documents share a shard; it is closed at ``SHARD_TOKENS`` ids,
so only a longer document makes a larger one.

Documents stand in ascending order of their id: null ids first, repeated ids in
order of their text. Null texts count as empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_root
from .common import id_bounds, range_of, read_corpus_table, text_partitions, text_slices, texts_of
from .token_ids import SLICE_BYTES, encoder, read_tokenizer

SHARD_TOKENS = 1 << 18
END_ID = 2
_BLOCK = 512

FILES = ("span int, shard int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, "
         "zeros array<long>, planes binary")


class WaveletMatrix:
    """Bit-planes of a sequence of token ids."""

    def __init__(self, n: int, zeros: list[int], planes: bytes):
        self.n, self.zeros = n, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        self._before: np.ndarray | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        planes, zeros = [], []
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for b in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << b)).astype(bool)
            planes.append(np.packbits(ones))
            # Places are much faster than a mask where bits change often.
            low = ids.take(np.flatnonzero(~ones))
            zeros.append(len(low))
            ids = np.concatenate([low, ids.take(np.flatnonzero(ones))])
        return cls(len(ids), zeros, np.concatenate(planes).tobytes())

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for b, (plane, z) in enumerate(zip(self.planes[::-1], self.zeros[::-1])):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:z]
            above[np.flatnonzero(ones)] = out[z:] | kind(1 << b)
            out = above
        return out.astype(np.uint32)

    def _ones_before(self, plane: int, i: int) -> int:
        """Rank: ones of a plane before position i, from the count at the last block border."""
        if self._before is None:
            step = _BLOCK // 8
            bits = np.bitwise_count(np.pad(self.planes, ((0, 0), (0, -self.planes.shape[1] % step))))
            sums = bits.reshape(len(self.zeros), -1, step).sum(axis=2, dtype=np.int64)
            self._before = np.concatenate([np.zeros((len(sums), 1), np.int64), sums.cumsum(axis=1)], axis=1)
        block = i // _BLOCK
        rest = np.unpackbits(self.planes[plane, block * _BLOCK // 8:(i + 7) // 8])[:i - block * _BLOCK]
        return int(self._before[plane, block]) + int(rest.sum())

    def _down(self, plane: int, bit: int, i: int) -> int:
        ones = self._ones_before(plane, i)
        return self.zeros[plane] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for plane in range(len(self.zeros)):
            bit = int(self.planes[plane, i // 8] >> (7 - i % 8) & 1)
            value = value * 2 + bit
            i = self._down(plane, bit, i)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        low, high = 0, end
        if token >> len(self.zeros):
            return 0, 0
        for plane in range(len(self.zeros)):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            low, high = self._down(plane, bit, low), self._down(plane, bit, high)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, or how often before position ``end``."""
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def occurrences(self, token: int) -> list[int]:
        """Positions of a token, ascending: its places in the last plane, followed back up (select)."""
        low, high = self._range(token, self.n)
        at = np.arange(low, high)
        for plane in range(len(self.zeros) - 1, -1, -1):
            if not len(at):
                break
            ones = np.unpackbits(self.planes[plane], count=self.n).view(bool)
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            at = np.flatnonzero(ones)[at - self.zeros[plane]] if bit else np.flatnonzero(~ones)[at]
        return at.tolist()


def _encode(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    tokens = encoder(definition)
    span, shard, before = -1, 0, 0
    ids: list[bytes] = []
    docs: list = []

    def close() -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.frombuffer(b"".join(ids), "<u4"))
        row = {"span": span, "shard": shard, "before": before, "doc_ids": list(docs), "lengths": [len(x) // 4 for x in ids],
               "n_tokens": matrix.n, "zeros": matrix.zeros, "planes": matrix.planes.tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    held = 0
    for batch in batches:
        # Words that occur twice in a slice are encoded once, so larger slices save work.
        for part in text_slices(batch, SLICE_BYTES):
            for where, doc, own in zip(part.column("span").to_pylist(), part.column("doc_id").to_pylist(),
                                       tokens.encode(part.column("text"))):
                if docs and (where != span or held >= shard_tokens):
                    yield close()
                    shard += 1
                    before = before + held if where == span else 0
                    ids, docs, held = [], [], 0
                span = where
                ids.append(own + end)
                docs.append(doc)
                held += len(own) // 4 + 1
    if docs:
        yield close()


_SCHEMA = pa.schema([("span", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("zeros", pa.list_(pa.int64())),
                     ("planes", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all documents in ascending order of their id and write them to ``path``."""
    rows = texts_of(docs, id_col, text_col)
    parts = text_partitions(rows.sparkSession)
    spans = rows.select(range_of("doc_id", id_bounds(rows, parts)).cast("int").alias("span"), "doc_id", "text")
    run = partial(_encode, definition=read_tokenizer(tokenizer), end_id=end_id, shard_tokens=shard_tokens)
    (spans.repartitionById(parts, "span").sortWithinPartitions("span", "doc_id", "text")
     .mapInArrow(run, FILES).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a corpus with ``first``, the number of ids before each.

    Only one row per span, of which there are as many as there were partitions,
    is sent around; the shards are read where they lie.
    """
    files = spark.read.schema(FILES).parquet(path)
    spans = files.groupBy("span").agg(F.sum("n_tokens").alias("_n"))
    offsets = spans.select("span", (F.sum("_n").over(Window.orderBy("span")) - F.col("_n")).alias("_offset"))
    return (files.join(F.broadcast(offsets), "span")
            .withColumn("first", F.col("_offset") + F.col("before")).drop("_offset"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = batch.slice(row, 1).to_pylist()[0]
            data = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"]).ids().astype("<u4").tobytes()
            ends = np.cumsum(shard["lengths"])
            starts = ends - np.array(shard["lengths"])
            yield pa.RecordBatch.from_arrays([
                pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["first"], pa.int64()),
                pa.array(shard["lengths"], pa.int64()),
                pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
            ], names=["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files; ids as little-endian unsigned 32-bit numbers."""
    return read_token_files(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def _lookup(batches: Iterator[pa.RecordBatch], token: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            found = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"]).occurrences(token)
            yield pa.RecordBatch.from_arrays([pa.array([shard["first"] + i for i in found], pa.int64())], names=["position"])


def token_positions(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Positions of a token in the whole corpus."""
    return read_token_files(spark, path).mapInArrow(partial(_lookup, token=token), "position long")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and report each document as read back from them."""
    import uuid

    path = f"{work_root(spark)}/corpus/tokens-{uuid.uuid4().hex}"
    write_token_files(read_corpus_table(spark, data_dir), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
