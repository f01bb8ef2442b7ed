"""Similar shipment codes for review: sequence-matching ratio >= 0.9, found without comparing all pairs.

A pair with ratio 2M / (la + lb) >= 0.9 has a longest common subsequence
L >= M, so deleting da = la - L characters from a and db = lb - L from b
gives the same string, with da + db <= 0.1 (la + lb). As lb = la - da + db,
that is 1.1 da + 0.9 db <= 0.2 la, so da <= 2 la / 11 (and db <= 2 lb / 11).
Each code emits its deletion variants within that bound; invoice codes key a
variant by each deletion count the case side may have, case codes by their
own. An equi-join on the hash of (variant, deletions) finds every
qualifying pair (no pair is lost), and the exact ratio is then checked on
the candidates only.

A short list of codes has very many variants. Codes are therefore spread over
tasks before they are varied, and both sides of the join are shuffled: judged
by the size of the codes, Spark would send all variants to every executor.
"""

from __future__ import annotations

import difflib
import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

RATIO = 0.9
SLACK = 1e-9

PAIR_SCHEMA = StructType([StructField("invoice_code", StringType()), StructField("case_code", StringType()),
                          StructField("ratio", DoubleType())])
# Variants held in memory at a time.
VARIANTS_PER_BATCH = 50_000
VARIANT_SCHEMA = StructType([StructField("code", StringType()), StructField("variant", StringType()),
                             StructField("need", IntegerType())])


def max_deletions(length: int) -> int:
    return int(2 * length / 11 + SLACK)


def deletion_variants(s: str):
    """(variant, deletions) for every way of deleting up to ``max_deletions`` characters."""
    n = len(s)
    for d in range(max_deletions(n) + 1):
        seen = set()
        for drop in itertools.combinations(range(n), d):
            v, start = "", 0
            for i in drop:
                v += s[start:i]
                start = i + 1
            v += s[start:]
            if v not in seen:
                seen.add(v)
                yield v, d


def _keyed_variants(codes, side: str):
    """(code, variant, deletions the case side makes) of every code."""
    for code in codes:
        la = len(code)
        for v, d in deletion_variants(code):
            if side == "case":
                yield code, v, d
                continue
            # Deletions the case code may need: 1.1 da + 0.9 db <= 0.2 la.
            for db in range(int((0.2 * la - 1.1 * d) / 0.9 + SLACK) + 1):
                yield code, v, db


def _variants(side: str):
    def run(batches):
        for pdf in batches:
            rows = _keyed_variants(pdf["code"], side)
            while block := list(itertools.islice(rows, VARIANTS_PER_BATCH)):
                yield pd.DataFrame(block, columns=["code", "variant", "need"])
    return run


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows spread over all cores for a step that costs far more than their size tells."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * 4, *keys)


def _keys(codes: DataFrame, side: str, name: str) -> DataFrame:
    """(key, code) for every variant of every code, with the code as column ``name``."""
    variants = spread(codes, "code").mapInPandas(_variants(side), VARIANT_SCHEMA)
    return variants.select(F.xxhash64("variant", "need").alias("key"), F.col("code").alias(name))


def of_matching_length(codes: DataFrame, others: DataFrame) -> DataFrame:
    """Codes for which ``others`` has one of a length that allows a ratio of 0.9.

    The ratio is at most 2 * shorter / (shorter + longer), so the shorter has
    at least 9/11 of the longer one's length.
    """
    lengths = others.select(F.length("code").alias("_l")).distinct()
    fits = F.sequence(F.ceil(F.col("_l") * 9 / 11 - SLACK), F.floor(F.col("_l") * 11 / 9 + SLACK))
    fits = lengths.select(F.explode(fits).alias("_fit")).distinct()
    return codes.join(fits, F.length("code") == F.col("_fit"), "left_semi")


def sequence_ratio(a: str, b: str) -> float:
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def _ratios(batches):
    for pdf in batches:
        r = [sequence_ratio(a, b) for a, b in zip(pdf["invoice_code"], pdf["case_code"])]
        yield pdf.assign(ratio=r)


def similar_codes(invoice_codes: DataFrame, case_codes: DataFrame) -> DataFrame:
    """Pairs (invoice_code, case_code) of strict codes with ratio >= 0.9, or equal."""
    a = invoice_codes.select(F.col("strict").alias("code")).where(F.col("code") != "").distinct()
    b = case_codes.select(F.col("strict").alias("code")).where(F.col("code") != "").distinct()
    av = _keys(of_matching_length(a, b), "invoice", "invoice_code")
    bv = _keys(of_matching_length(b, a), "case", "case_code")
    cand = av.hint("merge").join(bv, "key").select("invoice_code", "case_code")
    cand = spread(cand, "invoice_code", "case_code").distinct()
    scored = cand.mapInPandas(_ratios, PAIR_SCHEMA)
    keep = (F.col("invoice_code") == F.col("case_code")) | (F.col("ratio") >= RATIO - 1e-12)
    return scored.where(keep).withColumn("exact", F.col("invoice_code") == F.col("case_code"))
