"""Benchmark passages in training documents, found by a positional inverted index.

The index is cut by documents: every stored row holds, for a batch of
documents, the positions of each word that the benchmark uses.  A benchmark
window is looked up by intersecting its words' position lists, shifted by the
words' places in the window, from the corpus's rarest word to its commonest.
With a slack of a few places the same search gives proximity matches.

The benchmark itself is read in blocks of bounded size, each searched against
all documents.  Its vocabulary (8 bytes for each distinct word) is held whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.words import LETTERS_DIGITS, split_words
from marketbars.sources.tables import read_table

#: Consecutive benchmark words that make a leak.
WINDOW_WORDS = 10
#: Places that a word may be off in a proximity match.
SLACK = 2
#: Characters of benchmark text searched at a time.
BLOCK_CHARS = 1_000_000

_INDEX = "batch long, doc_ids array<long>, n_words array<long>, terms array<int>, counts array<long>, places array<int>"


def _post(batches: Iterator[pa.RecordBatch], terms: np.ndarray, gap: int) -> Iterator[pa.RecordBatch]:
    """One index row for each batch of documents; ``gap`` places lie between two documents."""
    kind = np.uint16 if len(terms) < 1 << 16 else np.int64  # 16-bit keys are radix-sorted
    for number, batch in enumerate(batches):
        words = split_words(batch.column("text"), LETTERS_DIGITS)
        at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
        known = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.empty(0, np.int64)
        places = (np.arange(len(at)) + gap * np.repeat(np.arange(batch.num_rows), words.counts))[known]
        order = np.argsort(at[known].astype(kind), kind="stable")
        found, counts = np.unique(at[known], return_counts=True)
        lists = [batch.column("doc_id"), words.counts]
        lists += [found.astype(np.int32), counts, places[order].astype(np.int32)]
        arrays = [pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64())]
        for values in lists:
            values = values if isinstance(values, pa.Array) else pa.array(values)
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        yield pa.RecordBatch.from_arrays(arrays, names=["batch", "doc_ids", "n_words", "terms", "counts", "places"])


def aligned(lists: list[np.ndarray], shifts: np.ndarray, slack: int) -> np.ndarray:
    """Places where a window starts: each word's list has its place, give or take ``slack``.

    ``lists`` are sorted and come rarest word first.
    """
    starts = lists[0].astype(np.int64) - shifts[0]
    for places, shift in zip(lists[1:], shifts[1:], strict=True):
        nearest = np.searchsorted(places, starts + (shift - slack))
        inside = nearest < len(places)
        starts, nearest = starts[inside], nearest[inside]
        starts = starts[places[nearest] <= starts + (shift + slack)]
        if not len(starts):
            break
    return starts


def _search(batches: Iterator[pa.RecordBatch], windows: list[tuple], n_terms: int, gap: int) -> Iterator[pa.RecordBatch]:
    """For every document with a match: the places of its hit words, and the exact and near items."""
    for batch in batches:
        for row in range(batch.num_rows):
            n_words, terms, counts, places = (
                batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("n_words", "terms", "counts", "places")
            )
            ends = np.zeros(n_terms + 1, np.int64)
            ends[terms + 1] = counts
            ends = np.cumsum(ends)
            begins = np.concatenate([[0], np.cumsum(n_words + gap)])
            hits, exact, near = defaultdict(list), defaultdict(set), defaultdict(set)
            for own, shifts, items in windows:
                if (ends[own + 1] == ends[own]).any():
                    continue
                lists = [places[ends[t] : ends[t + 1]] for t in own]
                close = aligned(lists, shifts, SLACK)
                if not len(close):
                    continue
                # The window may start before its document, but its rarest word stands inside.
                for doc in np.unique(np.searchsorted(begins, close + shifts[0], "right") - 1).tolist():
                    near[doc].update(items)
                starts = aligned(lists, shifts, 0)
                for doc, start in zip((np.searchsorted(begins, starts, "right") - 1).tolist(), starts.tolist(), strict=True):
                    exact[doc].update(items)
                    hits[doc].append(start - begins[doc] + np.arange(len(own)))
            docs = sorted(near)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("batch")[row].as_py()] * len(docs), pa.int64()),
                    pa.array(docs, pa.int32()),
                    pa.array([np.unique(np.concatenate(hits[d])) if d in hits else [] for d in docs], pa.list_(pa.int32())),
                    pa.array([sorted(exact[d]) for d in docs], pa.list_(pa.string())),
                    pa.array([sorted(near[d]) for d in docs], pa.list_(pa.string())),
                ],
                names=["batch", "row", "hits", "items", "near_items"],
            )


def _windows(items: pa.Table, terms: np.ndarray, frequency: np.ndarray) -> list[tuple]:
    """(terms rarest first, their places in the window, item ids) for each distinct window."""
    words = split_words(items.column("text").combine_chunks(), LETTERS_DIGITS)
    found = defaultdict(set)
    for i, item in enumerate(items.column("item_id").to_pylist()):
        own = np.searchsorted(terms, words.hashes[words.first[i] : words.first[i + 1]])
        length = min(WINDOW_WORDS, len(own))
        for start in range(len(own) - length + 1 if length else 0):
            found[tuple(own[start : start + length].tolist())].add(item)
    out = []
    for window, names in found.items():
        window = np.array(window)
        order = np.argsort(frequency[window], kind="stable")
        out.append((window[order], order, sorted(names)))
    return out


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.unique(split_words(batch.column("text"), LETTERS_DIGITS).hashes)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64))], names=["term"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every row of ``docs`` (doc_id, text) repeats ``benchmark`` (item_id, text).

    A leak is any window of ten consecutive words of an item, or the whole
    item if it is shorter.  Returns doc_id, n_words, n_hit (words inside any
    leaked window), n_items and items (leaked items), items_sha256,
    contaminated, and near_items (items with a window whose words all lie
    within two places of where they should be, exact matches included).

    Null texts have no words, items without words or id never match, repeated
    items count once, repeated documents are judged row by row, and an empty
    table on either side gives no matches.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")
    )
    rows = items.select("text").mapInArrow(_vocabulary, "term long").distinct().toArrow()
    terms = np.sort(rows.column("term").to_numpy().view(np.uint64))
    gap = WINDOW_WORDS + 2 * SLACK
    index = store(docs.mapInArrow(lambda batches: _post(batches, terms, gap), _INDEX), "postings")

    counted = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("p")).groupBy("p.terms")
    frequency = np.zeros(len(terms), np.int64)
    for term, n in counted.agg(F.sum("p.counts")).toLocalIterator():
        frequency[term] = n

    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    matches = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        windows = _windows(own, terms, frequency)
        found = index.mapInArrow(
            lambda batches, windows=windows: _search(batches, windows, len(terms), gap),
            "batch long, row int, hits array<int>, items array<string>, near_items array<string>",
        )
        matches = found if matches is None else matches.unionByName(found)

    whole = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    matches = matches.groupBy("batch", "row").agg(whole("hits"), whole("items"), whole("near_items"))
    every = index.select("batch", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "d"))
    none = F.array().cast("array<string>")
    return (
        every.join(matches, ["batch", "row"], "left")
        .select(
            F.col("d.doc_ids").alias("doc_id"),
            F.col("d.n_words").alias("n_words"),
            F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.coalesce("near_items", none).alias("near_items"),
        )
        .select(
            "doc_id",
            "n_words",
            F.greatest("n_hit", F.lit(0)).alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "items",
            "near_items",
        )
    )


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
