"""Helpers for functions that run in Spark's Python workers."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows that are worked on at once, so that a worker's memory does not grow with the size of its batches.
SLICE_ROWS = 1000


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``SLICE_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def sized_slices(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, about ``size`` bytes of a string column at a time, or one larger row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
        for start, stop in pairwise(cuts):
            if start < stop:
                yield batch.slice(start, stop - start)


def remembered(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key`` before in this Python process, or a new one.

    Spark uses a Python worker for many tasks but sends functions anew for
    each, so what shall outlast a task lives in a module of its own.
    """
    memory = sys.modules.setdefault("marketbars_worker_memory", types.ModuleType("marketbars_worker_memory")).__dict__
    if key not in memory:
        memory[key] = make()
    return memory[key]
