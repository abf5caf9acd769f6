"""Python workers hold little memory, however much text a batch brings."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from marketbars.llm import token_files, toxicity


def _peak(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], rows: int) -> float:
    """The most memory, in MB, that ``work`` takes for a batch of ``rows`` texts of 12,000 bytes each."""
    texts = pa.array([f"{i % 100:04d} word " * 1200 for i in range(rows)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), texts], names=["doc_id", "text"])
    for _ in work(iter([batch.slice(0, 1)])):  # what is loaded once does not count
        pass
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in work(iter([batch]))) == rows
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_encoding_takes_little_memory():
    tokenizer = token_files.tokenizer_file()
    assert _peak(lambda batches: token_files._encode(batches, tokenizer), 2000) < 40


def test_scoring_toxicity_takes_little_memory():
    chain = toxicity.Chain(("toxic",), np.arange(1, 101, dtype=np.uint64), [np.zeros(101)])
    assert _peak(lambda batches: toxicity._score(batches, chain), 1000) < 40
