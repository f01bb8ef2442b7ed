import hashlib
import random

import numpy as np
import pytest

from cargolens.llm import fingerprints as fp
from cargolens.llm.shingles import shingle_hashes

from .data import documents, odd_texts, words


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_estimates_against_exact_sets():
    rng = random.Random(1)
    for n in (3, 40, 300, 4000):
        a = words(rng, n)
        b = " ".join(a.split()[n // 3:] + words(rng, n // 4).split())
        x, y = fp._sketches([a, b], fp.SKETCH_SIZE)
        assert fp.resemblance(x, y) == pytest.approx(jaccard(a, b), abs=0.12)
        assert fp.distinct_shingles(x) == pytest.approx(len(shingles(a)), rel=0.25)
        assert fp.containment(x, y) == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a)), abs=0.15)
        assert fp.from_text(fp.to_text(x)).tolist() == x.tolist()


def test_every_document_is_compared_with_the_next(spark):
    rng = random.Random(2)
    texts = [words(rng, rng.randint(0, 60)) for _ in range(60)] + odd_texts()
    ids = [7 * i for i in range(len(texts))]
    got = {r.doc_id: r for r in fp.compare_with_next(documents(spark, texts, ids).repartition(5)).collect()}
    assert sorted(got) == ids
    for k, text in enumerate(texts):
        text, following = text or "", texts[(k + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        row = got[ids[k]]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, other, after = fp._sketches([text, edited, following], fp.SKETCH_SIZE)
        assert row.fingerprint == fp.to_text(own) and row.edited_fingerprint == fp.to_text(other)
        assert row.near_edited == fp.resemblance(own, other) and row.near_next == fp.resemblance(own, after)


def test_repeated_and_null_ids_and_empty_tables(spark):
    texts = ["b b b b", "a a a a", "c c c c", "d d d d", None]
    rows = fp.compare_with_next(documents(spark, texts, [3, 3, None, 3, 9])).collect()
    assert sorted((r.doc_id or -1) for r in rows) == [-1, 3, 3, 3, 9]
    assert fp.compare_with_next(documents(spark, [], [])).count() == 0
    assert fp.compare_with_next(documents(spark, ["one text of a few words"])).first().near_next == 1.0


def test_merged_parts_equal_the_whole(spark):
    import pyarrow as pa
    rng = random.Random(3)
    parts = [words(rng, 200), words(rng, 300), ""]
    df = fp.fingerprint_documents(documents(spark, parts, [1, 1, 2]))
    got = {r.doc_id: r.fingerprint for r in fp.merge_fingerprints(df, "doc_id").collect()}
    hashes = np.concatenate([shingle_hashes(pa.array([p]))[0] for p in parts])
    assert got == {1: fp.to_text(fp.sketch(hashes)), 2: ""}
