"""Texts cut into parts that byte-level tokenizers treat on their own, and a store of what is known of each part.

Such tokenizers take white space before a word apart from the word, but for a
single space, and letters apart from punctuation. Each distinct part of a batch
is looked up once, and only new ones are worked on.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

# Parts kept per worker process after they were seen in one batch only, and in several.
RECENT, FREQUENT = 200_000, 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


# What a byte of UTF-8 can be to a tokenizer.
_WHITE, _LINE, _PUNCTUATION, _ASCII, _SOLID = 1, 2, 4, 8, 16
# Special strings begin with it; white space before such a string is not parted.
SPECIAL_FIRST = "<"


def _byte_kinds() -> bytes:
    """For each byte: space or line break, line break, ASCII punctuation, visible ASCII, first byte of a solid character.

    Solid characters are no white space and begin no special string. Those that
    begin like U+0080, U+1000, U+2000 or U+3000 may be white space.
    """
    kinds = [0] * 256
    for b in range(33, 127):
        kinds[b] = _ASCII | _PUNCTUATION * (chr(b) in string.punctuation) | _SOLID * (chr(b) != SPECIAL_FIRST)
    for b in (*range(0xC3, 0xE1), *range(0xE4, 0xF5)):
        kinds[b] = _SOLID
    kinds[ord(" ")], kinds[ord("\n")] = _WHITE, _WHITE | _LINE
    return bytes(kinds)


_KINDS = _byte_kinds()


def _after_letter(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before a place is an ASCII, Latin or Cyrillic letter."""
    one, two = raw[at - 1], raw[at - 2]
    ascii_letter = (one | 32) - np.uint8(ord("a")) < 26
    # Two-byte characters that begin so are all letters, but for the signs U+00D7 and U+00F7.
    pair = ((two >= 0xC3) & (two <= 0xC9)) | (two == 0xD0) | (two == 0xD1)
    sign = (two == 0xC3) & ((one == 0x97) | (one == 0xB7))
    return ascii_letter | ((one >= 0x80) & (one < 0xC0) & pair & ~sign)


def _cuts(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Where a part begins, by byte; ``ends`` are the offsets behind each text."""
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    cut = np.zeros(len(data) + 1, bool)
    solid_next = np.zeros(len(data), bool)
    solid_next[:-1] = kinds[1:] & _SOLID
    solid_next[ends[ends > 0] - 1] = False
    # The first and the last character of a run of white space begin a part.
    cut[:-1] = solid_next
    cut[1:-1] |= (kinds[:-1] & _ASCII).astype(bool)
    cut[:-1] &= (kinds & _WHITE).astype(bool)
    # A line break never belongs to the word after it.
    cut[1:] |= solid_next & (kinds & _LINE).astype(bool)
    cut[0] = True
    cut[ends] = True

    # Punctuation at the end of a part, if there is none before it and it follows a letter.
    marks = (kinds & _PUNCTUATION).astype(bool)
    begins, stops = marks & cut[:-1], marks & cut[1:]
    begins[1:] |= marks[1:] & ~marks[:-1]
    stops[:-1] |= marks[:-1] & ~marks[1:]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    borders = np.flatnonzero(cut)
    part = borders[np.searchsorted(borders, begin, "right") - 1]
    alone = cut[stop]
    alone[1:] &= stop[:-1] <= part[1:]
    begin = begin[alone]
    cut[begin[_after_letter(np.frombuffer(data, np.uint8), begin)]] = True
    return np.flatnonzero(cut)


def cut_texts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct parts of a text column without nulls, the part numbers of all texts in order, and each text's offset into them.

    The parts of a text joined are the text.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first, at = int(at[0]), at - at[0]
    if not at[-1]:
        return [], np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    data = data.slice(first, int(at[-1]))
    borders = _cuts(data.to_pybytes(), at[1:])
    parts = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int64)), data)
    coded = parts.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), np.asarray(coded.indices), np.searchsorted(borders, at)


class PartStore:
    """Values of parts, found by ``learn`` when first needed.

    Most parts of a large corpus never come again. When the store is full,
    those seen in one batch only are forgotten first.
    """

    def __init__(self, learn: Callable[[list[str]], list]):
        self.learn = learn
        self.recent: dict = {}
        self.frequent: dict = {}

    def values(self, parts: list[str]) -> list:
        """The value of each part."""
        frequent, recent = self.frequent, self.recent
        if len(frequent) > FREQUENT:
            frequent.clear()
        if len(recent) > RECENT:
            recent.clear()
        out = list(map(frequent.get, parts))
        unknown = [i for i, value in enumerate(out) if value is None]
        again = list(map(recent.pop, [parts[i] for i in unknown], repeat(None)))
        new = []
        for i, value in zip(unknown, again):
            if value is None:
                new.append(i)
            else:
                frequent[parts[i]] = out[i] = value
        words = [parts[i] for i in new]
        found = self.learn(words)
        recent.update(zip(words, found))
        for i, value in zip(new, found):
            out[i] = value
        return out
