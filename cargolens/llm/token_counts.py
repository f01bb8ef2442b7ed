"""Token counts by byte-pair merging, without making token ids.

A word is a linked list of symbols, first its bytes, and a heap of its
neighbouring pairs by merge rank. The lowest pair is popped and merged, which
brings two new pairs; stale entries are skipped. When no known pair is left,
the number of tokens is the number of bytes less the number of merges.

Null and empty texts have no tokens. Texts are counted whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus_table, text_list, texts_of
from .text_parts import byte_symbols
from .token_ids import read_tokenizer

TOKEN_LIMIT = 1024
# Distinct words with a known count kept per worker process; beyond it they are counted anew.
KEPT_WORDS = 1_000_000

# How byte-level tokenizers split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_COUNTERS: dict = {}


class _Counts(dict):
    """Token counts of the parts of a text between single spaces, made when first asked for."""

    def __init__(self, counter: "TokenCounter"):
        super().__init__()
        self.counter = counter

    def __missing__(self, part: str) -> int:
        body = part[1:] if part[:1] == "\n" else part
        if not body or body[0].isspace() or body[-1].isspace():
            raise ValueError("white space that is no cut between two parts")
        n = self[part] = self.counter.count_words(part if part[0] == "\n" else " " + part)
        return n


class TokenCounter:
    def __init__(self, definition: str):
        import regex

        parsed = json.loads(definition)
        model, split = parsed["model"], parsed["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or parsed["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.symbols = byte_symbols()
        self.words = regex.compile(WORDS)
        # Strings of special tokens inside a text are one token each.
        special = [regex.escape(t["content"]) for t in parsed["added_tokens"]]
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None
        self.parts = _Counts(self)

    def merged(self, word: str) -> int:
        """Number of tokens of one word."""
        text = [self.symbols[b] for b in word.encode()]
        n = len(text)
        ranks = self.ranks
        heap = [(r, i, text[i], text[i + 1]) for i in range(n - 1) if (r := ranks.get((text[i], text[i + 1]))) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        count = n
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            if text[i] != a or j >= n or text[j] != b:
                continue
            text[i] = a + b
            text[j] = ""
            k = after[i] = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (r := ranks.get((text[i], text[k]))) is not None:
                    heappush(heap, (r, i, text[i], text[k]))
            h = before[i]
            if h >= 0 and (r := ranks.get((text[h], text[i]))) is not None:
                heappush(heap, (r, h, text[h], text[i]))
        return count

    def count_words(self, text: str) -> int:
        total = 0
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            total += 1 if k % 2 else sum(map(self.merged, self.words.findall(part)))
        return total

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        head, *parts = text.replace("\n", " \n").split(" ")
        try:
            if parts and (not head or head[-1].isspace()):
                raise ValueError
            return self.count_words(head) + sum(map(self.parts.__getitem__, parts))
        except ValueError:
            return self.count_words(text)


def counter(definition: str) -> TokenCounter:
    """The worker's counter of a tokenizer definition, made once per process."""
    if definition not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[definition] = TokenCounter(definition)
    return _COUNTERS[definition]


def _count(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokens = counter(definition)
    for batch in batches:
        counts = []
        for text in text_list(batch.column("text")):
            if len(tokens.parts) > KEPT_WORDS:
                tokens.parts.clear()
            counts.append(tokens.count(text))
        size = pc.binary_length(pc.fill_null(batch.column("text"), "")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(counts, pa.int64())],
                                         names=["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document. Needs no shuffle."""
    run = partial(_count, definition=read_tokenizer(tokenizer))
    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed the limit of a training sequence."""
    return token_counts(read_corpus_table(spark, data_dir)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
