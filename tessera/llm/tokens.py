"""Token ids of whole texts, from a public tokenizer file and the ``tokenizers`` library.

A byte-level tokenizer never merges across the end of a word, so each different word is encoded once per Python
worker and then looked up. Corpora repeat most of their words; this is several times faster than encoding every text.
"""

from __future__ import annotations

import json
import re
import struct
from functools import cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered in a worker, about 200 bytes each; the half that came last, and those of the other half still in use.
WORDS_KEPT = 1_000_000

# A word with the blank before it, or white space up to the last character before a word.
_WORD = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python counts these four as white space, tokenizers don't: texts with them are encoded whole.
_ODD = "[\x1c-\x1f]"
# The byte-level split of the tokenizer file, for text in the first 256 code points: letters, digits, other signs.
_LETTER, _DIGIT = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
_PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^\s{_LETTER}{_DIGIT}]+|\s+")
_FIRST_256 = re.compile("[\x00-\xff]*")


def _byte_signs() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Encoder(dict):
    """Maps a word to its ids as bytes; ``encode`` gives the ids of a text. A special token in a text gets its own id."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        split = parts["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split["add_prefix_space"] and not parts["normalizer"]
                        and parts["model"]["type"] == "BPE" and not parts["model"].get("ignore_merges"))
        # Texts with these are encoded whole.
        self.odd = re.compile("|".join([_ODD, *(re.escape(t["content"]) for t in parts.get("added_tokens") or [])]))
        self.signs = _byte_signs()
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word) or self._look_at(word)
        if len(self) >= WORDS_KEPT // 2:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def _look_at(self, word: str) -> bytes:
        if not _FIRST_256.fullmatch(word):
            return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        pieces = _PIECE.findall(word)
        if len(pieces) > 1:
            return b"".join([self[p] for p in pieces])
        if word.isascii() and word.isprintable():
            signs = word.replace(" ", self.signs[32])  # the others stand for themselves
        else:
            signs = word.encode().decode("latin-1").translate(self.signs)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(signs)])

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def encode(self, text: str) -> np.ndarray:
        if self.by_word and not self.odd.search(text):
            return np.frombuffer(b"".join(map(self.__getitem__, _WORD.findall(text))), self.dtype)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
