"""Toxicity scores from a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs used as letters become plain letters, and everything else
becomes a single space. The lexicon holds whole words and beginnings of words
with the evidence that labelled texts give for them. Exception phrases
("trash can") hide the terms inside them; some are given, others are learned
from harmless texts that use them. The sum of the weights, as it is and
for the length of the text, gives the score by a logistic curve.

Null and empty texts match nothing and get the lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fold as fold_of
from .common import read_corpus_table, text_list, texts_of, written

# Bounds of what is learned: labelled texts, and terms in the lexicon.
TRAINING_TEXTS, LEXICON_TERMS = 40_000, 5_000
HELD_OUT_FOLD, FOLDS = 1, 3
TOXIC_FROM = 0.7
STEM_LETTERS = (4, 5, 6, 7, 8)

# Harmless phrases with words that may be in the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser", "pond scum", "soap scum")

# Letters of other alphabets, digits and signs that are written for a plain letter.
LOOK_ALIKES = {
    "a": "аαａ4@", "b": "ьｂ", "c": "сϲｃ", "d": "ԁｄ", "e": "еεｅ3", "g": "ɡｇ9", "h": "һｈ", "i": "іιｉ1!", "j": "јｊ",
    "k": "кκｋ", "l": "ӏｌ|", "m": "мｍ", "n": "пηｎ", "o": "оοσｏ0", "p": "рρｐ", "r": "гｒ", "s": "ѕｓ5$", "t": "тτｔ7",
    "u": "υｕ", "v": "νｖ", "w": "ԝｗ", "x": "хχｘ", "y": "уγｙ", "z": "ｚ2",
}
_FOLD = str.maketrans({sign: letter for letter, signs in LOOK_ALIKES.items() for sign in signs})
_OTHER = re.compile(r"[\W\d_]+")
# Signs stand for letters only inside a word ("id!ot"), not at its end ("idiot!").
_SIGNS_AFTER = re.compile(r"[!|$@]+(?=\s|$)")


def folded(text: str) -> str:
    """Folded words of a text, each with a space before and after it."""
    return f" {_OTHER.sub(' ', _SIGNS_AFTER.sub(' ', text.lower()).translate(_FOLD)).strip()} "


@dataclass
class Lexicon:
    """Weighted terms; a term begins with a space and ends with one if it is a whole word.

    ``curve`` is the bias and the weights of the total and of the total for the length.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 1.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(term, (len(term), weight))
            for phrase in self.exceptions:
                term = folded(phrase)
                self._automaton.add_word(term, (len(term), None))
            self._automaton.make_automaton()
        return self._automaton

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def features(self, text: str) -> tuple[float, float]:
        """Total weight of the matched terms, and the same for the length of the text."""
        words = folded(text)
        if not self.weights or words == "  ":
            return 0.0, 0.0
        found: dict[int, float] = {}
        hidden = []
        for end, (size, weight) in self.automaton().iter(words):
            start = end - size + 1
            if weight is None:
                hidden.append((start, end))
            else:
                found[start] = max(found.get(start, 0.0), weight)  # one term per word, the strongest
        hidden.sort()
        total, covered, i = 0.0, 0, 0
        for at in sorted(found):
            while i < len(hidden) and hidden[i][0] <= at:
                covered = max(covered, hidden[i][1])
                i += 1
            if at >= covered:
                total += found[at]
        return total, total / math.sqrt(4 + words.count(" "))

    def score(self, text: str) -> float:
        """Probability that a text is labelled toxic."""
        total, by_length = self.features(text)
        x = self.curve[0] + self.curve[1] * total + self.curve[2] * by_length
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _terms(text: str) -> set[str]:
    """Whole words of a text and their beginnings."""
    words = set(folded(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LETTERS if len(w) > n}


def _phrases(text: str, lexicon: Lexicon) -> set[str]:
    """Neighbouring words of which one holds a term of the lexicon."""
    words = folded(text).split()
    terms = {w for w in set(words) if lexicon.features(w)[0] > 0}
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in terms or b in terms}


def _counts(batches: Iterator[pa.RecordBatch], parts: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each part occurs."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(text_list(batch.column("text")), batch.column("label").to_pylist()):
            (toxic if label else clean).update(parts(text))
    found = list(toxic.keys() | clean.keys())
    for i in range(0, len(found), 50_000):
        some = found[i:i + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.string()), pa.array([toxic[t] for t in some], pa.int64()), pa.array([clean[t] for t in some], pa.int64())],
            names=["part", "toxic", "clean"])


def _features(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [lexicon.features(t) for t in text_list(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([a for a, _ in x], pa.float64()), pa.array([b for _, b in x], pa.float64())],
                                         names=["label", "total", "by_length"])


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a slight pull to zero, by Newton steps."""
    a = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(a.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (p - y) + 0.05 * w
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def label_shares(labels: DataFrame, label_col: str = "toxic", training_texts: int = TRAINING_TEXTS) -> dict[int, float]:
    """Share of the rows of each label to learn from, so that either label gives up to half of ``training_texts``."""
    rows = labels.groupBy(F.col(label_col).cast("int").alias("label")).agg(F.count("*").alias("n")).where("label in (0, 1)").collect()
    return {r.label: min(1.0, training_texts / 2 / r.n) for r in rows}


def _sampled(hashed: str, label: str, shares: dict[int, float]) -> Column:
    limit = lambda y: int(shares.get(y, 1.0) * 1_000_000)
    return F.pmod(F.xxhash64(hashed), F.lit(1_000_000)) < F.when(F.col(label).cast("int") == 1, limit(1)).otherwise(limit(0))


def learn_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS,
                  training_texts: int = TRAINING_TEXTS, lexicon_terms: int = LEXICON_TERMS,
                  shares: dict[int, float] | None = None) -> Lexicon:
    """A lexicon from texts labelled 0 or 1, of which about ``training_texts`` are used.

    Both labels are sampled on their own, so rare toxic texts all count; the
    curve is set back to how frequent they are. ``shares`` tells that
    ``labelled`` is such a sample already (see ``label_shares``).

    A term's weight is its log odds less one and a half standard errors, so
    rare terms count little. Two words that hold a term but occur mostly in
    clean texts become an exception. Near copies, known by their smallest and
    largest word hash, count once. Without labels of both kinds the lexicon is empty.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null and label is not null")
    if shares is None:
        shares = label_shares(rows, "label", training_texts)
        rows = rows.where(_sampled("text", "label", shares))
    hashes = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.xxhash64(w))
    one = F.min(F.struct(F.xxhash64("text").alias("hash"), "label", "text")).alias("one")
    picked = written(rows.groupBy(F.array_min(hashes), F.array_max(hashes)).agg(one).select("one.text", "one.label"), "toxicity-training")
    n = {r.label: r.n for r in picked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon({}, exceptions)
    t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds, error = F.log(t / (n[1] + 1)) - F.log(c / (n[0] + 1)), 1.5 * F.sqrt(1 / t + 1 / c)
    count = lambda parts: (picked.mapInArrow(partial(_counts, parts=parts), "part string, toxic long, clean long")
                           .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    terms = count(_terms).where("toxic >= 3").withColumn("weight", odds - error).where("weight > 2").orderBy(F.desc("weight"), "part").limit(lexicon_terms)
    lexicon = Lexicon({r.part: r.weight for r in terms.collect()}, ())
    harmless = count(partial(_phrases, lexicon=lexicon)).where("clean >= 3").where(odds + error < 0).select("part")
    lexicon = Lexicon(lexicon.weights, tuple(sorted({*exceptions, *(r.part for r in harmless.collect())})))
    seen = np.array([tuple(r) for r in picked.mapInArrow(partial(_features, lexicon=lexicon), "label int, total double, by_length double").collect()], float)
    bias, *slopes = fit_curve(seen[:, 1:], seen[:, 0])
    lexicon.curve = (bias - math.log(shares.get(1, 1.0) / shares.get(0, 1.0)), *slopes)
    return lexicon


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [lexicon.score(t) for t in text_list(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])


def score_texts(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every document."""
    return texts_of(docs, id_col, text_col).mapInArrow(partial(_score, lexicon=lexicon), "doc_id long, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, shares: dict[int, float]) -> DataFrame:
    """``text`` and ``toxic`` of these shares of the labelled documents, picked by a hash of their id.

    Only the picked ids are sent to all tasks, and the texts stay where they are.
    """
    return texts_of(docs).join(F.broadcast(labels.where(_sampled("doc_id", "toxic", shares))), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = label_shares(labels)
    lexicon = learn_lexicon(labelled_texts(docs, labels, shares), shares=shares)
    held_out = F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    return score_texts(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
