"""License notices in texts, by conditional compression.

The words around each mention of licensing, across line ends, are compressed on
their own and again with each license template as a raw dictionary. The
templates that save the most, and those of licenses named there, are compared
word by word. A notice is the stretch of words that agrees best with a template.
It may stand inside other text, but must name its license or be long enough to
be the license's own wording. The version is the one that the notice states,
also if no template has it ("CC-BY-3.0"); without one only the family is known ("GPL").

Null and empty texts hold no notice. A document gives one row per notice found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from .common import read_corpus_table, texts_of
from .license_templates import NAMES, TEMPLATES

# Templates compared word by word, and the largest share of a notice's words that may differ.
COMPARED, MAX_DIFFERENCE = 3, 0.15
# Words of a notice that does not name its license, at least.
WORDING = 10
# Words looked at on either side of a mention, and words of a stretch from which it is cut between two mentions.
AROUND, STRETCH = 120, 700

TRIGGERS = (r"(?i)licen[sc]|copyright|permission is hereby|permission to use|redistribution and use|public domain|without\s+(any\s+)?warrant|spdx"
            r"|\b[al]?gpl|creative commons|\bcc0\b|\bcc[ -]by\b")
_TRIGGERS = re.compile(TRIGGERS)
_WORDS = re.compile(r"[\w.+-]*\w")
_CLOSING = re.compile(r"[^\w\s]*")

# A version behind a license's name, or behind the word itself.
_VERSION = re.compile(r"(?i)(?:\bversion|\bv\.?|licen[sc]e|gpl|mpl|apache|\bcc[ -]by(?:-\w\w)*|attribution(?:-\w+)?|cc0)[\s,(-]*v?(\d+(?:\.\d+)?)")
_VERSIONED = re.compile(r"(.+)-\d+\.\d+")

BLOCKS = "doc_id long, block int, license string, saved double, differing_words int, words int, text string"


class Notice(NamedTuple):
    license: str
    saved: float
    differing_words: int
    words: int
    start: int
    end: int


def _agreeing(same: np.ndarray) -> Iterator[tuple[int, int]]:
    """Disjoint stretches in which at most MAX_DIFFERENCE of the words differ, those with most agreement first in their part."""
    parts = [(0, len(same))]
    gain = np.concatenate([[0], np.cumsum(np.where(same, 1.0, 1 - 1 / MAX_DIFFERENCE))])
    while parts:
        a, b = parts.pop()
        if not same[a:b].any():
            continue
        here = gain[a:b + 1]
        end = int((here - np.minimum.accumulate(here)).argmax())
        start = end - int(here[:end + 1][::-1].argmin())
        yield a + start, a + end
        parts += [(a, a + start), (a + end, b)]


def with_stated_version(name: str, notice: str) -> str:
    """The license of a template with the version that the notice states, or its family if there is none."""
    family = _VERSIONED.fullmatch(name)
    if not family:
        return name
    stated = _VERSION.search(notice)
    if not stated:
        return family[1]
    return f"{family[1]}-{stated[1]}" + ("" if "." in stated[1] else ".0")


class LicenseMatcher:
    """Compares texts with templates; one per worker process and set of templates."""

    def __init__(self, templates: dict[str, str]):
        import zstandard as zstd

        frame = dict(write_content_size=0, write_checksum=0, write_dict_id=0, format=zstd.FORMAT_ZSTD1_MAGICLESS)
        level = lambda: zstd.ZstdCompressionParameters.from_level(9, **frame)
        self.plain = zstd.ZstdCompressor(compression_params=level())
        self.known = {}
        self.words = {}
        for name, text in templates.items():
            content = zstd.ZstdCompressionDict(self._bytes(text), dict_type=zstd.DICT_TYPE_RAWCONTENT)
            self.known[name] = zstd.ZstdCompressor(dict_data=content, compression_params=level())
            self.words[name] = _WORDS.findall(text.lower())

    @staticmethod
    def _bytes(text: str) -> bytes:
        return " ".join(text.lower().split()).encode()

    def _saved(self, text: str, name: str) -> float:
        data = self._bytes(text)
        return 1 - len(self.known[name].compress(data)) / len(self.plain.compress(data))

    def best(self, text: str) -> Notice | None:
        """The notice in ``text`` that agrees with a template in most words, None without one."""
        spans = [m.span() for m in _WORDS.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        saved = sorted(self.known, key=lambda name: (-self._saved(text, name), name))
        flat = " ".join(words)
        named = [name for name in saved[COMPARED:] if name in NAMES and re.search(NAMES[name], flat)]
        ranked = []
        for name in saved[:COMPARED] + named:
            place = np.full(len(words), -1)  # of each word in the template
            for m in SequenceMatcher(None, self.words[name], words, autojunk=False).get_matching_blocks():
                place[m.b:m.b + m.size] = np.arange(m.a, m.a + m.size)
            same = place >= 0
            for a, b in _agreeing(same):
                stretch = " ".join(words[a:b])
                if b - a >= WORDING or (b - a > 1 and name in NAMES and re.search(NAMES[name], stretch) and _TRIGGERS.search(stretch)):
                    differing = int((~same[a:b]).sum())
                    # Of licenses that hold the same words, the one with the fewest others in between.
                    others = int(place[b - 1] - place[a]) - (b - a)
                    ranked.append((differing / MAX_DIFFERENCE - (b - a), others, name, differing, a, b))
        if not ranked:
            return None
        _, _, name, differing, a, b = min(ranked)
        start = spans[a][0]
        end = _CLOSING.match(text, spans[b - 1][1]).end()
        # The version may follow the stretch if no template has it.
        license = with_stated_version(name, text[start:spans[min(b + 2, len(spans)) - 1][1]])
        return Notice(license, self._saved(text[start:end], name), differing, b - a, start, end)

    def notices(self, text: str) -> list[Notice]:
        """All notices of a text in their order."""
        found = []
        parts = stretches(text)
        while parts:
            a, b = parts.pop()
            one = self.best(text[a:b]) if _TRIGGERS.search(text, a, b) else None
            if one:
                found.append(one._replace(start=a + one.start, end=a + one.end))
                parts += [(a, a + one.start), (a + one.end, b)]
        return sorted(found, key=lambda n: n.start)


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text around its mentions of licensing; long ones are cut halfway between two mentions."""
    spans = [m.span() for m in _WORDS.finditer(text)]
    starts = [a for a, _ in spans]
    out: list[list[int]] = []
    last = 0
    for m in _TRIGGERS.finditer(text):
        at = max(0, bisect_right(starts, m.start()) - 1)
        low, high = max(0, at - AROUND), min(len(spans), at + AROUND)
        if out and low <= out[-1][1]:
            if high - out[-1][0] <= STRETCH:
                out[-1][1] = high
                last = at
                continue
            low = out[-1][1] = (last + at + 1) // 2
        out.append([low, high])
        last = at
    return [(starts[a], starts[b] if b < len(starts) else len(text)) for a, b in out if a < b]


_MATCHERS: dict = {}


def _scan(batches: Iterator[pa.RecordBatch], templates: dict[str, str]) -> Iterator[pa.RecordBatch]:
    key = tuple(templates.items())
    if key not in _MATCHERS:
        _MATCHERS.clear()
        _MATCHERS[key] = LicenseMatcher(templates)
    matcher = _MATCHERS[key]
    for batch in batches:
        hits = batch.filter(pc.match_substring_regex(pc.fill_null(batch.column("text"), ""), TRIGGERS))
        rows = []
        for doc, text in zip(hits.column("doc_id").to_pylist(), hits.column("text").to_pylist()):
            for i, n in enumerate(matcher.notices(text)):
                rows.append((doc, i, n.license, n.saved, n.differing_words, n.words, text[n.start:n.end]))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            names = ["doc_id", "block", "license", "saved", "differing_words", "words", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of all documents: ``doc_id, block, license, saved, differing_words, words, text``."""
    return texts_of(docs, id_col, text_col).mapInArrow(partial(_scan, templates=templates or TEMPLATES), BLOCKS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read_corpus_table(spark, data_dir))
