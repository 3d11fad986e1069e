"""Best-fit packing of tokenised documents into training sequences.

Every task packs the documents it reads in one pass and holds a fixed number
of open sequences. A bitset with one bit per amount of free space finds the
open sequence that a piece fills best; when no more may be open, the fullest
is closed first. Within each batch of documents the longest pieces come
first, which leaves the short ones to fill the gaps. Nothing is shuffled, and
a task that runs again packs the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiloom.llm.tokenizing import spaced_word_tokenizer, tokenizer_file
from entiloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
END_OF_DOCUMENT = 0


class OpenSequences:
    """Places pieces in the open sequence with the least free space that holds them."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        out = sequences.pop()
        if not sequences:
            del self.by_free[free]
            self.free ^= 1 << free
        self.open -= 1
        return out

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and pack them.

    ``tokenizer`` is a vocabulary file. Every document ends with ``end_id``; a
    null text has no other token. Only documents longer than a sequence are
    cut. Returns per piece ``doc_id``, ``piece``, ``start`` (tokens of its
    document before it), ``length``, ``sequence_id``, ``offset`` (its place in
    the sequence) and ``ids``, little-endian unsigned 32-bit token ids.
    """
    names = ["piece", "start", "length", "sequence_id", "offset", "ids"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = spaced_word_tokenizer(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 33)
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = encode(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    pieces.append((-len(part), row, k, at // 4, part))
            pieces.sort(key=lambda p: p[:3])
            for at in range(0, len(pieces), 2000):
                rows = [(row, k, start, -size // 4, *sequences.place(-size // 4), part)
                        for size, row, k, start, part in pieces[at: at + 2000]]
                row, k, start, length, sequence, offset, part = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(k, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                     pa.array(part, pa.binary())], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        fill, f"doc_id {kind}, piece int, start long, length long, sequence_id long, offset long, ids binary")


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences of ``docs``, as packed pieces with their token ids."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, and a checksum of its tokens."""
    return pack_corpus(spark, read_table(spark, data_dir, "documents"), data_dir).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")
