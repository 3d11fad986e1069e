"""Words of whole Arrow text columns as NumPy arrays.

Texts are handled as UTF-8 bytes, some hundred kilobytes at a time. Every word class
used here tells ASCII characters apart and treats all others alike, so it can
be read off single bytes. Words, lines and runs of words are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that is handled at a time. Hashes and places take up to fifty times as much memory, which a worker keeps afterwards.
CHUNK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes of words parted by ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII digits and letters and of everything beyond ASCII.
ALNUM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Texts:
    """The words of some texts, in one flat order.

    ``first`` has each text's first word (and the end, as a last entry),
    ``start`` and ``end`` the byte range of each word in ``data``, and
    ``text`` the number of the text it stands in.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, tables: tuple):
        self.data, self.offsets, self._tables = data, offsets, tables
        inside = word_bytes[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edge = offsets[1:-1]  # a word never runs on into the next text
        at = edge[edge < len(data)]
        opens[at] = inside[at]
        at = edge[edge > 0] - 1
        closes[at] = inside[at]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each byte range; equal bytes have equal hashes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * self._tables[0][: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * self._tables[1][start])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def runs(self, n: int, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and where each text's runs begin."""
        words = self.word_hashes() if words is None else words
        size = max(0, len(words) - n + 1)
        out = np.zeros(size, np.uint64)
        for k in range(n):
            out = (out + words[k: k + size]) * BASE
        whole = self.text[: size] == self.text[n - 1:] if size else np.zeros(0, bool)
        counts = np.maximum(self.counts - n + 1, 0)
        return mix(out[whole]), np.concatenate([[0], np.cumsum(counts)])


def text_chunks(batch: pa.RecordBatch, column: str, word_bytes: np.ndarray, lower: bool = False,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batch with about ``chunk_bytes`` of text, and their words.

    A null text has no words. A longer text makes a slice of its own, whole.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    tables = (np.zeros(0, np.uint64),) * 2
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        part = data[offsets[at]: offsets[to]]
        if len(tables[0]) <= len(part):
            tables = powers(BASE, len(part) + 1), powers(BASE_INVERSE, len(part) + 1)
        yield batch.slice(at, to - at), Texts(LOWER[part] if lower else part, offsets[at: to + 1] - offsets[at], word_bytes,
                                              tables)
        at = to
