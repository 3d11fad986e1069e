"""Fast token ids of whole texts for a BPE vocabulary that drops white space."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import cache

from tokenizers import Tokenizer

CACHED_WORDS = 400_000
#: The printable stand-in that byte-level vocabularies use for each byte.
STAND_INS = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
STAND_INS |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in STAND_INS)}
#: Latin letters below this one keep their form under canonical composition.
AFTER_LATIN = "ɐ"
MARKS = b".,;:!?"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Found(dict):
    """Values that are worked out when their key is first asked for."""

    def __init__(self, find: Callable[[bytes], bytes]):
        self.find = find

    def __missing__(self, key: bytes) -> bytes:
        value = self[key] = self.find(key)
        return value


class SpacedWordTokenizer:
    """Ids of texts, word by word.

    For a tokenizer that ignores white space and case, a text's ids are those
    of its white-space-separated words, end to end. Most words occur again and
    again, so their ids are kept, up to ``CACHED_WORDS`` words at a time. A
    plain Latin word, also with a mark after it, goes straight to the merge
    table in lower case; any other takes the tokenizer's full path.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.merge = self.full.model.tokenize
        self.words, self.plain = Found(self._word), Found(self._plain)

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a UTF-8 text."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.plain.clear()
        return b"".join(map(self.words.__getitem__, text.split()))

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        low = stem.lower()
        if not stem.isalpha():  # letters beyond a-z, or others
            letters = stem.decode()
            if not (letters.isalpha() and max(letters) < AFTER_LATIN and (lower := letters.lower()).isalpha()):
                return _packed(self.full.encode(word.decode(), add_special_tokens=False).ids)
            low = lower.encode()
        return self.plain[low] + self.plain[word[len(stem):]] if len(stem) < len(word) else self.plain[low]

    def _plain(self, piece: bytes) -> bytes:
        shown = piece.decode() if piece.isascii() else piece.decode("latin-1").translate(STAND_INS)
        return _packed([t.id for t in self.merge(shown)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def spaced_word_tokenizer(path: str) -> SpacedWordTokenizer:
    """The tokenizer of a vocabulary file; tasks that follow each other in one Python process share it and its words."""
    return SpacedWordTokenizer(path)
