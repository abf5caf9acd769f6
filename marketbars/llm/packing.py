"""Packing documents into training sequences of equal length.

A document fills whole windows by itself as long as it can.  The tails are
packed by a plan made from their lengths alone (see ``packing_plan``), so the
driver only sees how many tails of each length there are.  The tails of one
length are numbered, and the plan says where each number goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.byte_tokens import encode, encoding, rank_file
from marketbars.llm.packing_plan import Placement, plan
from marketbars.llm.shared import store
from marketbars.llm.worker import slices
from marketbars.sources.tables import read_table

#: Tokens in a full sequence.
WINDOW = 2048
#: Appended to every document.
END_ID = 1

_ENCODED = "doc_id long, part int, tail int, tail_number long, windows long, windows_before long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, window: int) -> Iterator[pa.RecordBatch]:
    """Encode whole texts; number the tails of each length and count the full windows within the partition."""
    vocabulary = encoding(ranks)
    part = TaskContext.get().partitionId()
    seen, before = [0] * window, 0
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(encode(text or "", vocabulary), np.uint16(END_ID))
            windows, tail = divmod(len(ids), window)
            rows.append((doc_id, part, tail, seen[tail], windows, before, ids.astype("<u2").tobytes()))
            seen[tail] += 1
            before += windows
        names = [field.split()[0] for field in _ENCODED.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)


class _Places:
    """The placements of a plan, found by a tail's length and number."""

    def __init__(self, placements: list[Placement]):
        rows = np.array([list(vars(p).values()) for p in placements], np.int64).reshape(-1, 7)
        source, low, high, self.start, self.length, sequence, self.offset = rows.T
        # Cut tails are in several placements: split the numbers at every bound, and list what covers each range.
        low_key, high_key = source << 48 | low, source << 48 | high
        self.bounds = np.unique(np.concatenate([low_key, high_key]))
        first, stop = np.searchsorted(self.bounds, low_key), np.searchsorted(self.bounds, high_key)
        owner = np.repeat(np.arange(len(rows)), stop - first)
        ranges = np.arange(len(owner)) - np.repeat(np.cumsum(stop - first) - stop, stop - first)
        order = np.argsort(ranges, kind="stable")
        self.owner = owner[order]
        self.first = np.searchsorted(ranges[order], np.arange(len(self.bounds) + 1))
        self.shift = sequence - low

    def of(self, tail: int, number: int) -> list[tuple[int, int, int, int]]:
        """(start in the tail, length, sequence, offset) of each piece."""
        at = int(np.searchsorted(self.bounds, tail << 48 | number, "right")) - 1
        return [
            (int(self.start[i]), int(self.length[i]), int(self.shift[i]) + number, int(self.offset[i]))
            for i in self.owner[self.first[at] : self.first[at + 1]]
        ]


def _cut(
    batches: Iterator[pa.RecordBatch], placements: list[Placement], sequences: int, window: int
) -> Iterator[pa.RecordBatch]:
    places = _Places(placements)
    names = [field.split()[0] for field in _PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    for batch in slices(batches):
        rows = []
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], "<u2").astype("<u4")
            whole = row["windows"] * window
            pieces = [(i * window, window, sequences + row["first_window"] + i, 0) for i in range(row["windows"])]
            if row["tail"]:
                pieces += [(whole + start, *rest) for start, *rest in places.of(row["tail"], row["first_tail"])]
            for start, length, sequence, offset in pieces:
                rows.append((row["doc_id"], start, length, len(ids), sequence, offset, ids[start : start + length].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) for every piece of every document.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.
    Sequences have ``window`` tokens; a few last ones have a power of two, so
    nothing is padded.  Tails are only cut where no whole ones fill a window.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored.  A null
    or empty text is just the end id.  Rows that share a doc_id, or have none,
    are documents of their own.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = store(docs.mapInArrow(lambda batches: _encode(batches, ranks, window), _ENCODED), "encoded")

    # Numbers within a partition become numbers in the whole table by what earlier partitions hold.
    counted = encoded.groupBy("part", "tail").agg(F.count("*").alias("n"), F.sum("windows").alias("w"))
    counted = store(counted, "tail-counts")
    histogram = np.zeros(window, np.int64)
    for tail, n in counted.groupBy("tail").agg(F.sum("n")).collect():
        histogram[tail] = n
    placements, sequences = plan(histogram, window)

    earlier = "PARTITION BY {} ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    tails = counted.select("part", "tail", F.expr(f"coalesce(sum(n) OVER ({earlier.format('tail')}), 0L)").alias("tails_earlier"))
    windows = counted.groupBy("part").agg(F.sum("w").alias("w"))
    windows = windows.select("part", F.expr(f"coalesce(sum(w) OVER ({earlier.format('1')}), 0L)").alias("windows_earlier"))
    placed = encoded.join(tails.join(windows, "part"), ["part", "tail"]).select(
        "doc_id",
        "ids",
        "tail",
        (F.col("tail_number") + F.col("tails_earlier")).alias("first_tail"),
        "windows",
        (F.col("windows_before") + F.col("windows_earlier")).alias("first_window"),
    )
    return placed.mapInArrow(lambda batches: _cut(batches, placements, sequences, window), _PIECES)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: one row for each piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), rank_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
