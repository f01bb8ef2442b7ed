"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter sequence is the
product of its letters' vectors, the first rolled by two places and the second
by one, so their order counts. A text is the sum over its sequences (word
borders count as a letter), a language the sum of its unit-length training
texts. A text gets the language with the largest cosine.

Texts that are null or hold no letter get ``und`` and the score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold, read_corpus_table, text_list, texts_of

UNKNOWN = "und"
DIMENSIONS = 1024
# The profiles are learned from about this many labelled texts, picked by a hash of the text.
TRAINING_TEXTS = 20_000
# Of each language at least about so many are taken, or all it has, however rare it is.
TEXTS_OF_EACH = 1_000
HELD_OUT_FOLD, FOLDS = 2, 4
# Texts less similar than this to every known language are rejected by filters; short texts in a known one are above it.
REJECTED_BELOW = 0.05

_NOT_LETTERS = regex.compile(r"\P{L}+")
_KEPT_SEQUENCES = 20_000


class SequenceVectors:
    """Vectors of three-letter sequences, made when first needed; they depend on the letters only."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.rows: dict[int, int] = {}
        self.table = np.empty((_KEPT_SEQUENCES, dimensions), np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng([17, code]).integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1
        return self.letters[code]

    def _row(self, key: int) -> int:
        row = self.rows[key] = len(self.rows)
        a, b, c = key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF
        self.table[row] = np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)
        return row

    def of(self, text: str) -> np.ndarray | None:
        """Unit vector of a text, None if it has no letter."""
        letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
        if not letters:
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        keys, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for i in range(0, len(keys), 4096):  # a few thousand sequences at a time, however many scripts a text mixes
            some = keys[i:i + 4096].tolist()
            if len(self.rows) + len(some) > _KEPT_SEQUENCES:
                self.rows.clear()
            rows = [self.rows[k] if k in self.rows else self._row(k) for k in some]
            total += counts[i:i + 4096].astype(np.float32) @ self.table[rows].astype(np.float32)
        size = float(np.linalg.norm(total))
        return total / size if size else total


_VECTORS: dict[int, SequenceVectors] = {}


def _vectors() -> SequenceVectors:
    return _VECTORS.setdefault(DIMENSIONS, SequenceVectors())


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    vectors = _vectors()
    for batch in batches:
        for text, lang in zip(text_list(batch.column("text")), batch.column("lang").to_pylist()):
            v = vectors.of(text)
            if v is not None:
                sums[lang] = sums.get(lang, 0) + v
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "total"])


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   training_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Unit vector of each language in ``labelled``, from about ``training_texts`` of its rows.

    Rare languages have a larger share of their rows taken. One count and one vector per language reach the driver. Rows without a language or text are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = training_texts / max(1, sum(counts.values()))
    below = [(lang, int(min(1.0, max(share, TEXTS_OF_EACH / n)) * 1_000_000) + 1) for lang, n in counts.items()]
    below = F.broadcast(labelled.sparkSession.createDataFrame(below, "lang string, below int"))
    picked = rows.join(below, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("below")).select("text", "lang")
    sums = (picked.mapInArrow(_sum_by_language, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("total")))
    found = {r.lang: np.array([x.x for x in r.total]) for r in sums.collect()}
    return {lang: v / max(float(np.linalg.norm(v)), 1e-9) for lang, v in sorted(found.items())}


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], profiles: np.ndarray) -> Iterator[pa.RecordBatch]:
    vectors = _vectors()
    for batch in batches:
        names, scores = [], []
        for text in text_list(batch.column("text")):
            v = vectors.of(text) if languages else None
            near = profiles @ v if v is not None else np.zeros(1)
            best = int(near.argmax())
            names.append(languages[best] if v is not None else UNKNOWN)
            scores.append(float(min(1.0, max(0.0, near[best]))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         names=["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (cosine to that language) of every document."""
    run = partial(_predict, languages=list(profiles), profiles=np.array(list(profiles.values()), np.float32))
    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")


def _keep(batches: Iterator[pa.RecordBatch], text_col: str, profiles: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    vectors = _vectors()
    for batch in batches:
        keep = []
        for text in text_list(batch.column(text_col)):
            v = vectors.of(text)
            keep.append(v is not None and (not len(profiles) or float((profiles @ v).max(initial=0)) >= least))
        yield batch.filter(pa.array(keep, pa.bool_()))


def keep_known_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", least: float = REJECTED_BELOW) -> DataFrame:
    """Rows of ``docs`` whose text resembles a known language; texts without letters go, too. Without profiles only those go."""
    run = partial(_keep, text_col=text_col, profiles=np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS), least=least)
    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a hash of the id, is never learned from."""
    docs = read_corpus_table(spark, data_dir)
    profiles = learn_profiles(texts_and_languages(docs))
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    return identify_languages(docs, profiles).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def texts_and_languages(docs: DataFrame) -> DataFrame:
    """Texts and languages of the documents that profiles may be learned from."""
    texts_of(docs)  # ships this package to the executors
    return docs.where(fold("doc_id", FOLDS) != HELD_OUT_FOLD).select("text", "lang")
