"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). It gets what the stage
before it kept, read back from a written table, and returns the columns of
``documents``; the last one returns the pieces of all documents with their
token ids and their place in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.llm import decontamination, language_id, near_duplicates, packing, repeated_text
from cargolens.llm.common import read_corpus_table, written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts without letters and texts that resemble no language of the labelled documents."""
    return language_id.keep_known_languages(docs, language_id.learn_profiles(language_id.texts_and_languages(docs)))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes and more that the documents hold more than once."""
    return repeated_text.without_repeats(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a question of the benchmark."""
    return decontamination.without_benchmark_items(docs, read_corpus_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, keep_ids=True))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("repeated_text", distinct_passages),
    ("decontamination", unseen_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
