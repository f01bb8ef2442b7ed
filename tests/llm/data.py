"""Small document tables for the tests of the corpus operators; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_tokens string, score string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, ids=None, langs=None):
    """Documents with two further columns whose names operators also use for their output."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, lang, None, None if t is None else len(t), "x", None) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, one-word, very long, repeated and non-ASCII texts."""
    rng = random.Random(5)
    long = words(rng, 30_000)
    return [None, "", "   \n\t ", "word", "a b c", long, long, "größe ÉTÉ niño 漢字 ok", "größe ÉTÉ niño 漢字 ok", "!!! ... ???", words(rng, 80)]
