"""Packing of tokenized documents into training sequences of fixed capacity, by sums of squares.

A sequence with free room is an open bin; its gap is that room. Each piece of
text, longest first, goes where the sum over all gaps of the squared number of
open bins with that gap becomes smallest. This keeps bins of many different
gaps at hand, so later pieces fill them exactly. A new bin is opened only when
a piece fits no other.

Pieces are dealt evenly over shards of ``SHARD_PIECES``, each packed in one
task, so the memory of a task and the loss (under two sequences a shard) do
not depend on the size of the corpus, and no key can make a shard large. If the
pieces hold their token ids, a shard has at most about ``SHARD_TOKENS`` of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table, text_slices, texts_of, written
from .token_ids import encoder, read_tokenizer

CAPACITY = 2048
END_ID = 0
SHARD_PIECES = 50_000
SHARD_TOKENS = 8_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document: what is over comes first, then full pieces."""
    full, rest = divmod(n, capacity)
    return ([rest] if rest else []) + [capacity] * full


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece; lengths are from 1 to ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_bins = np.zeros(capacity + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Change of the sum of squares if the piece goes to a bin with gap n, n + 1, ... up to the largest.
        before, after = open_bins[n:capacity], open_bins[:capacity - n]
        fits = np.flatnonzero(before)
        if len(fits):
            change = 2 * (after[fits] - before[fits]) + 2
            if fits[0] == 0:
                change[0] = 1 - 2 * before[0]  # a full bin is no longer open
            gap = n + int(fits[change.argmin()])
            which = with_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, which = capacity, opened
            opened += 1
        bins[i], offsets[i] = which, capacity - gap
        if gap > n:
            with_gap[gap - n].append(which)
            open_bins[gap - n] += 1
    return bins, offsets


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    tokens = encoder(definition)
    for batch in batches:
        # Words that occur twice in a slice are encoded once, so larger slices save work.
        for part in text_slices(batch, 4_000_000):
            rows = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokens.encode(part.column("text"))):
                ids += end
                start = 0
                for k, n in enumerate(piece_lengths(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + n)]
                    rows.append((doc, k, start, n, zlib.crc32(own), own))
                    start += n
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            some = len(names) if keep_ids else len(names) - 1
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:some], kinds)], names=names[:some])


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if not sum(b.num_rows for b in held):
        return
    rows = pa.Table.from_batches(held)
    bins, offsets = place(rows.column("length").to_numpy(), capacity)
    rows = rows.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 32)))
    # A piece may hold 8 KB of ids, and Spark takes in a batch as a whole.
    yield from rows.append_column("offset", pa.array(offsets)).to_batches(max_chunksize=1000)


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     end_id: int = END_ID, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document closed by ``end_id``.

    With ``keep_ids`` each piece also has its ``ids`` (little-endian unsigned
    32-bit numbers). Null and empty texts have one piece, the end id.
    """
    run = partial(_cut, definition=read_tokenizer(tokenizer), end_id=end_id, capacity=capacity, keep_ids=keep_ids)
    return texts_of(docs, id_col, text_col).mapInArrow(run, PIECES + (", ids binary" if keep_ids else ""))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` each) with their ``sequence_id`` and their ``offset`` in it."""
    pieces = written(pieces, "pieces")
    count, tokens = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    shards = max(1, -(-count // shard_pieces), -(-tokens // SHARD_TOKENS) if "ids" in pieces.columns else 1)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.repartition(shards).mapInArrow(partial(_pack, capacity=capacity), schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_pieces(tokenized_pieces(read_corpus_table(spark, data_dir)))
