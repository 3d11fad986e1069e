"""Words of large text columns."""

import tracemalloc

import pyarrow as pa

from entiloom.llm import words as W


def test_hashing_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 100] * 4000})
    tracemalloc.start()
    try:
        words = sum(len(x.word_hashes()) for _, x in W.text_chunks(batch, "text", W.SPACED))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 4000 * 500
    assert most < 32 << 20
