"""Token ids of many texts by the tokenizers library, with each distinct part of a batch encoded once."""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text_parts import SPECIAL_FIRST, PartStore, byte_symbols, cut_texts

# Texts are encoded in slices of about so many bytes.
SLICE_BYTES = 6 << 20

_BYTE_SYMBOLS = dict(enumerate(byte_symbols()))
_ENCODERS: dict = {}


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; the default is the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(definition: str) -> "TextEncoder":
    """The worker's encoder of a tokenizer definition, made once per process."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = TextEncoder(definition)
    return _ENCODERS[definition]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        split = parsed["pre_tokenizer"] or {}
        # Tokenizers that cut texts in another way, or change them first, get whole texts. So do those with
        # special strings that a cut could part, or that take in white space beside them.
        special = parsed["added_tokens"] or []
        self.cuts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                     and not parsed["normalizer"]
                     and all(t["content"][0] == SPECIAL_FIRST and not any(map(str.isspace, t["content"]))
                             and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in special))
        self.parts = PartStore(self._learn)

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts given to the library as they are."""
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> list[bytes]:
        """Ids of new parts.

        Letters or digits, with or without a space before them, are one word to
        the tokenizer and go straight to the library's merging model. Other
        parts are encoded as texts.
        """
        pack, merge = struct.pack, self.tokenizer.model.tokenize
        out: list = [None] * len(parts)
        others = []
        for k, part in enumerate(parts):
            word = part[1:] if part[0] == " " else part
            if word.isalpha() or (word.isascii() and word.isdigit()):
                if not part.isascii():
                    part = part.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                elif part[0] == " ":
                    part = "Ġ" + part[1:]
                ids = [t.id for t in merge(part)]
                out[k] = pack(f"<{len(ids)}I", *ids)
            else:
                others.append(k)
        for i in range(0, len(others), 1000):
            some = others[i:i + 1000]
            for k, ids in zip(some, self.whole([parts[k] for k in some])):
                out[k] = ids
        return out

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Ids of each text as bytes; nulls count as empty texts."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        if not self.cuts:
            return self.whole(texts.to_pylist())
        ends = np.cumsum(np.asarray(pc.binary_length(texts), np.int64))
        out: list[bytes] = []
        while len(out) < len(texts):
            done = len(out)
            reach = (ends[done - 1] if done else 0) + SLICE_BYTES
            out += self._encode_some(texts.slice(done, max(1, int(np.searchsorted(ends, reach)) - done)))
        return out

    def _encode_some(self, texts: pa.Array) -> list[bytes]:
        parts, numbers, rows = cut_texts(texts)
        values = self.parts.values(parts)
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        pool = np.frombuffer(b"".join(values), "<u4")
        starts = np.cumsum(sizes) - sizes
        n = sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.repeat(starts[numbers] - ends[:-1], n) + np.arange(ends[-1])].tobytes()
        at = (4 * ends[rows]).tolist()
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]
