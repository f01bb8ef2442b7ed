import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cargolens.llm import packing, text_parts, token_counts, token_ids, wavelet

from .data import documents, odd_texts, words

# White space, special strings and symbols where a text must not be cut carelessly; made up for the test.
ODD = ["", "  a b", "a  b", "\n", "a \nb", "a\n b", "a\n\nb c", " a", "a ", "a\tb c", "a \tb", "<|endoftext|> a <|endoftext|>x",
       "x  y z", "　a b", "b\n", "don't we'll  ", "\n a b", "a\r\nb c", "½ ² x²", "a​b", "aaaa aaaaaaaa", "\U0001f600 ok"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(token_ids.read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def corpus():
    rng = random.Random(8)
    return ODD + odd_texts() + [words(rng, rng.choice([3, 50, 700, 3000])) for _ in range(60)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_and_counter_agree_with_the_library(library):
    texts = [t or "" for t in corpus()]
    definition = token_ids.read_tokenizer()
    for _ in range(2):  # the second time all parts are known
        assert [np.frombuffer(x, "<u4").tolist() for x in token_ids.encoder(definition).encode(texts)] == [library(t) for t in texts]
        assert [token_counts.counter(definition).count(t) for t in texts] == [len(library(t)) for t in texts]


def test_words_are_learned_once_whatever_follows_them():
    texts = ["word word, word.\nword; été été, слово слово!", "word (word) a<|endoftext|> b"]
    parts, numbers, rows = text_parts.cut_texts(pa.array(texts))
    assert sorted(parts) == sorted(["word", " word", ",", ".", "\n", ";", " été", " слово", "!", " (word)", " a<|endoftext|>", " b"])
    assert ["".join(parts[i] for i in numbers[a:b]) for a, b in zip(rows[:-1], rows[1:])] == texts


def test_ids_of_texts_cut_at_any_place(library):
    # Made up for the test: characters and strings at whose borders a tokenizer may or may not cut.
    pieces = [*"ab Z1é×ж² \n\t\r\x1c\x85\xa0\u2003\u3000.,'<|—。語\u0301\U0001f600", "  ", " \n", "\n\n", "'s", " the", "<|endoftext|>"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 2, 4, 9, 30]))) for _ in range(5000)]
    got = token_ids.encoder(token_ids.read_tokenizer()).encode(pa.array(texts).slice(3))
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [library(t) for t in texts[3:]]


def test_counts_of_documents(spark, library):
    texts = corpus()
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(documents(spark, texts)).collect()}
    assert got == {i: (len((t or "").encode()), len(library(t))) for i, t in enumerate(texts)}
    assert token_counts.token_counts(documents(spark, [])).count() == 0


def test_token_files_round_trip_and_lookup(spark, library, tmp_path):
    texts = corpus()
    ids = random.Random(1).sample(range(10**6), len(texts))
    path = str(tmp_path / "tokens")
    wavelet.write_token_files(documents(spark, texts, ids).repartition(4), path, shard_tokens=5000)
    got = {r.doc_id: r for r in wavelet.read_documents(spark, path).collect()}
    corpus_ids = []
    for doc, text in sorted(zip(ids, texts)):
        own = library(text) + [wavelet.END_ID]
        assert (got[doc].start, got[doc].n_tokens, bytes(got[doc].ids)) == (len(corpus_ids), len(own), np.array(own, "<u4").tobytes())
        corpus_ids += own
    token = corpus_ids[len(corpus_ids) // 2]
    found = sorted(r.position for r in wavelet.token_positions(spark, path, token).collect())
    assert found == [i for i, t in enumerate(corpus_ids) if t == token]


def test_token_files_are_read_without_moving_shards(spark, tmp_path):
    path = str(tmp_path / "tokens")
    rng = random.Random(2)
    wavelet.write_token_files(documents(spark, [words(rng, 50) for _ in range(200)]), path, shard_tokens=300)
    files = wavelet.read_token_files(spark, path)
    # Only the sizes of spans are shuffled and joined, so no join sorts or shuffles the planes.
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert all("planes" not in line for line in plan.splitlines() if "Exchange" in line or "Sort" in line)
    rows = sorted(files.select("first", "n_tokens", "span", "shard").collect(), key=lambda r: (r.span, r.shard))
    assert len(rows) > 20 and [r.first for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]


def test_wavelet_matrix_queries():
    rng = np.random.default_rng(0)
    for high in (1, 7, 50_257):
        ids = rng.integers(0, high, 2000, dtype=np.uint32)
        m = wavelet.WaveletMatrix.of(ids)
        assert (m.ids() == ids).all()
        for i in (0, 511, 512, 1999):
            assert m.access(i) == ids[i]
            assert m.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
            assert m.occurrences(int(ids[i])) == np.flatnonzero(ids == ids[i]).tolist()
        assert m.count(70_000) == 0 and m.occurrences(70_000) == []


def test_token_files_of_odd_ids_and_no_documents(spark, tmp_path):
    wavelet.write_token_files(documents(spark, ["b", "a", "c", None], [5, 5, None, 9]), str(tmp_path / "a"))
    rows = sorted((r.start, r.doc_id) for r in wavelet.read_documents(spark, str(tmp_path / "a")).collect())
    assert rows == [(0, None), (2, 5), (4, 5), (6, 9)]
    wavelet.write_token_files(documents(spark, []), str(tmp_path / "b"))
    assert wavelet.read_documents(spark, str(tmp_path / "b")).count() == 0


def test_packed_sequences(spark, library):
    texts = corpus()
    pieces = packing.tokenized_pieces(documents(spark, texts), keep_ids=True)
    rows = packing.pack_pieces(pieces).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= 2048 and r.ids_crc32 == zlib.crc32(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 2048
    for i, text in enumerate(texts):
        own = sorted(docs[i])
        whole = library(text) + [0]
        assert b"".join(p[3] for p in own) == np.array(whole, "<u4").tobytes()
        assert [p[1] for p in own] == [sum(x[2] for x in own[:k]) for k in range(len(own))]
        assert len(own) == -(-len(whole) // 2048) and all(p[2] == 2048 for p in own[1:])
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert packing.pack_pieces(packing.tokenized_pieces(documents(spark, []))).count() == 0


def test_packing_is_near_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(2).lognormal(6, 1, 8000).astype(int) + 1, 2048)
    bins, offsets = packing.place(lengths)
    assert bins.max() + 1 <= -(-lengths.sum() // 2048) + 2
    assert (offsets + lengths <= 2048).all()
