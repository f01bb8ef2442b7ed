import random
from itertools import combinations

import pyarrow as pa

from cargolens.llm import near_duplicates as nd

from .data import documents, odd_texts, words
from .test_fingerprints import jaccard


def expected(texts, ids):
    """Classes and link counts by comparing all pairs."""
    label = list(range(len(texts)))
    links = [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if (texts[i] or "").split() and jaccard(texts[i], texts[j]) >= 0.8:
            links[i] += 1
            links[j] += 1
            a, b = label[i], label[j]
            label = [min(a, b) if x in (a, b) else x for x in label]
    return {ids[i]: (min(ids[j] for j in range(len(texts)) if label[j] == label[i]), links[i]) for i in range(len(texts))}


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = "new" + str(rng.randrange(10**6)).translate(str.maketrans("0123456789", "abcdefghij"))
    return " ".join(w)


def corpus():
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = words(rng, rng.randint(30, 200))
        texts += [base, base] + [edited(rng, base, rng.randint(1, 6)) for _ in range(5)]
    base = words(rng, 150)
    return texts + [edited(rng, base, rng.randint(0, 3)) for _ in range(60)] + [words(rng, 50) for _ in range(40)]


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    texts = corpus()
    ids = [3 * i + 1 for i in range(len(texts))]
    monkeypatch.setattr(nd, "BLOCK_ROWS", 20)  # large groups are compared block by block
    got = nd.near_duplicate_classes(documents(spark, texts, ids).repartition(4)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == expected(texts, ids)


def test_odd_rows(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in nd.near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].class_id for i in range(len(texts))] == [0, 1, 2, 3, 4, 5, 5, 7, 7, 9, 10]
    assert got[0].n_links == got[1].n_links == 0 and got[6].n_links == 1
    assert nd.near_duplicate_classes(documents(spark, [])).count() == 0
    same = nd.near_duplicate_classes(documents(spark, ["a b c d e f"] * 3 + ["x y z v w u"], [None, 4, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in same) == [(0, 4, 2), (4, 4, 0), (4, 4, 2), (4, 4, 2)]


def test_pruning_keeps_pairs_at_the_threshold():
    least = nd.least_matches(0.8, 1e-6)
    assert least == sorted(least) and least[0] <= 5 and 45 <= least[-1] <= 62


def test_links_are_counted_once_if_a_block_is_empty():
    text = words(random.Random(1), 200)
    def links(pair):
        rows = {"pair": [pair] * 2, "side": [0, 0], "node": [b"a", b"b"], "copies": [1, 1], "text": [text, text + " more"]}
        return [n for b in nd._compare(iter([pa.RecordBatch.from_pydict(rows)]), nd.THRESHOLD, nd.TOLERANCE) for n in b.column("links").to_pylist()]
    assert links("AB-0-0") == [1, 1] and links("AB-0-1") == []


def test_different_texts_with_null_or_repeated_ids_stay(spark):
    rng = random.Random(3)
    texts = [words(rng, 80) for _ in range(4)]
    docs = documents(spark, [*texts, texts[0] + " more", "!!", "??"], [None, None, 7, 7, None, None, None])
    kept = sorted(r.text for r in nd.one_of_each_class(docs).collect())
    assert len(kept) == 6 and {"!!", "??", *texts[1:]} <= set(kept)
