import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cargolens.llm import repeated_text as rt
from cargolens.llm.suffix_array import common_prefixes, suffix_array
from pyspark.sql import functions as F

from .data import documents, odd_texts, words


def kept_bytes(texts, window):
    """Bytes left, and number of removed runs, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        out.append((bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def corpus():
    rng = random.Random(4)
    shared = [words(rng, 60) for _ in range(4)]
    texts = [words(rng, rng.randint(5, 150)) for _ in range(25)]
    for _ in range(50):
        p = rng.choice(shared)
        cut = rng.randint(0, 100)
        texts.append(words(rng, rng.randint(0, 60)) + p[cut:cut + rng.randint(150, 320)] + words(rng, rng.randint(0, 60)))
    return texts + [texts[0]] * 5 + ["=" * 700, "ab" * 300, "é" * 90 + texts[30][:210], None, "", "short"]


@pytest.mark.parametrize("shard_segments", [3000, 3])  # the second also counts windows of frequent anchors
def test_removed_bytes_equal_a_count_of_all_windows(spark, shard_segments):
    texts = corpus()
    found = rt.with_spans(documents(spark, texts).repartition(3), shard_bytes=20_000, shard_segments=shard_segments)
    rows = found.select(
        "doc.doc_id", F.coalesce("doc.text", F.lit("")).alias("text"), "spans").withColumn(
        "kept", F.when(F.col("spans").isNull(), F.col("text").cast("binary")).otherwise(rt.without_spans(F.col("text"), F.col("spans"))))
    got = {r.doc_id: (bytes(r.kept), len(r.spans or [])) for r in rows.collect()}
    assert [got[i] for i in range(len(texts))] == kept_bytes(texts, 200)


def test_query_digests_and_odd_rows(spark, tmp_path):
    texts = odd_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in rt.removed_repeats(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        size = len((text or "").encode())
        left = b"" if i in (5, 6) else (text or "").encode()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (size, size - len(left), int(i in (5, 6)))
        assert got[i].kept_sha256 == hashlib.sha256(left).hexdigest()
    documents(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert rt.removed_repeats(spark, str(tmp_path / "none")).count() == 0


def range_batch(ranges):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    rows = [[{"start": a, "stop": b} for a, b in r] for r in ranges]
    ids = pa.array(range(len(rows)), pa.int64())
    return pa.RecordBatch.from_arrays([ids, ids, pa.array(rows, kind)], names=["doc_id", "text_hash", "ranges"])


def test_ranges_of_each_document_become_disjoint_spans():
    rng = random.Random(6)
    ranges = [[(a, a + rng.randint(1, 40)) for a in rng.choices(range(400), k=rng.randint(1, 12))] for _ in range(2500)]
    ranges[3:6] = [[(0, 10), (10, 20)], [(5, 9), (0, 30), (31, 32)], [(0, 1)]]
    got = [r for b in rt._merged(iter([range_batch(ranges).slice(2), range_batch([])])) for r in b.to_pylist()]
    assert [r["doc_id"] for r in got] == list(range(2, len(ranges)))
    for r in got:
        covered = np.zeros(500, int)
        for a, b in ranges[r["doc_id"]]:
            covered[a:b] = 1
        edge = np.flatnonzero(np.diff(covered, prepend=0)).tolist()
        assert [(s["start"], s["stop"]) for s in r["spans"]] == list(zip(edge[::2], edge[1::2]))


def test_memory_for_joining_ranges_is_a_small_multiple_of_their_size():
    batch = range_batch([[(i, i + 200) for i in range(0, 5000, 100)]] * 4000)
    tracemalloc.start()
    try:
        spans = sum(len(s) for b in rt._merged(iter([batch])) for s in b.column("spans"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert spans == 4000
    assert peak < 5 * batch.nbytes


def test_suffix_arrays_equal_plain_sorting():
    rng = random.Random(3)
    for trial in range(300):
        t = [rng.randint(1, rng.choice([1, 2, 5, 200])) for _ in range(rng.randint(1, 50))]
        t = np.array(t * rng.randint(1, 3) + [0])
        array = suffix_array(t)
        plain = sorted(range(len(t)), key=lambda i: t[i:].tolist())
        assert array.tolist() == plain
        before, length = common_prefixes(t, array)
        for a, b in zip(plain, plain[1:]):
            n = next(k for k in range(len(t)) if t[a + k:a + k + 1].tolist() != t[b + k:b + k + 1].tolist())
            assert (before[b], length[b]) == (a, n)
