"""64-bit hashes of word shingles, computed for a whole Arrow batch of texts at once.

Words are runs of letters, digits and other non-ASCII characters, in lower
case; ASCII punctuation, control characters and white space separate them. A
shingle is five neighbouring words. A text of one to four words has a single
shingle, all of its words; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_RNG = np.random.default_rng(20240229)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = np.where(_IS_WORD, _RNG.integers(1, 2**63, 256, dtype=np.uint64), np.uint64(0))
_PLACES = _RNG.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)]


def _powers_to(n: int) -> list[np.ndarray]:
    if n <= _BLOCK:
        return _POWERS
    return [_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)]


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows (nulls are empty)."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]] if len(at) else raw[:0], at - at[0] if len(at) else np.zeros(1, np.int64)


def words_of(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word of UTF-8 texts, and each text's offset into them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    word = _IS_WORD[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    begins[first] = word[first]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        end = int(starts[j]) if j < len(starts) else len(data)
        if end - starts[i] > _BLOCK and j - i > 1:
            j -= 1
            end = int(starts[j])
        power, inverse = _powers_to(end - int(starts[i]))
        block = _BYTE_VALUES[data[starts[i]:end]] * power[:end - starts[i]]
        at = starts[i:j] - starts[i]
        out[i:j] = np.add.reduceat(block, at) * inverse[at]
        i = j
    return mixed(out), starts, np.searchsorted(starts, rows)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` neighbouring words within a row (shorter rows: of all their words)."""
    n = np.diff(rows)
    counts = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    if not at[-1]:
        return np.zeros(0, np.uint64), at
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    starts = np.repeat(rows[:-1] - at[:-1], counts) + np.arange(at[-1])
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        sums += padded[k:k + len(hashes)] * _PLACES[k]
    out = sums[starts]
    for r in np.flatnonzero((n > 0) & (n < words)):  # short texts: only their own words
        out[at[r]] = (hashes[rows[r]:rows[r + 1]] * _PLACES[:n[r]]).sum(dtype=np.uint64)
    return mixed(out), at


def shingle_hashes(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every shingle of a column in text order, and each row's offset into them."""
    hashes, _, rows = words_of(*utf8_view(pc.utf8_lower(pc.fill_null(texts, ""))))
    return window_hashes(hashes, rows, words)


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of each row."""
    return [np.unique(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
