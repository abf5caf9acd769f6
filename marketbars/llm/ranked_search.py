"""The best documents for each query, by best-first search over document intervals.

Documents are indexed in blocks.  A block keeps a posting list for every query
term with the score that the term adds to each document, and above all lists a
sparse table of range maxima.  The maxima of a query's terms within an interval
of documents add up to a bound for all documents there.  The search opens the
intervals with the highest bounds first, scores the documents that hold the
maxima and splits the intervals there, until no bound reaches the best scores.

The weights need the number of documents with each term, so a first pass over
the documents stores the postings and counts, and the search is a second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.words import LETTERS_DIGITS, split_words
from marketbars.llm.worker import slices
from marketbars.sources.tables import read_table

#: Documents returned for each query.
BEST = 50
#: Queries that are searched in one pass over the documents.
QUERY_BLOCK = 20_000
#: Postings in one block of documents, and intervals opened at once.
BLOCK_POSTINGS, OPENED = 1 << 20, 256

_POSTINGS = "doc_id long, n long, terms binary, times binary"


def _distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and frequency of each distinct term of each row, ordered by row; and the terms in each row."""
    words = split_words(column, LETTERS_DIGITS)
    row = np.repeat(np.arange(len(column)), words.counts)
    order = np.lexsort((words.hashes, row))
    row, term = row[order], words.hashes[order]
    opens = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))) if len(row) else row
    return row[opens], term[opens], np.diff(np.append(opens, len(row))), words.counts


def _post(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's size and its query terms, as places in ``vocabulary``, with their frequencies."""
    for batch in slices(batches):
        row, term, times, sizes = _distinct_terms(batch.column("text"))
        place = np.searchsorted(vocabulary, term)
        asked = vocabulary[np.minimum(place, len(vocabulary) - 1)] == term
        row, place, times = row[asked], place[asked].astype("<i4"), times[asked].astype("<i8")
        bounds = np.searchsorted(row, np.arange(len(sizes) + 1)).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array([place[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()),
                pa.array([times[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()),
            ],
            names=["doc_id", "n", "terms", "times"],
        )


def _count_terms(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """The number of documents with each term, for one partition."""
    counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4")
        counts += np.bincount(terms, minlength=n_terms)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "df"])


class DocumentBlock:
    """Posting lists of some documents in ascending order of their ids, with range maxima.

    The lists lie end to end in ``docs`` and ``gains``; term t owns the places
    ``first[t]`` to ``first[t + 1]``.  ``highest[k, i]`` is the place with the
    highest gain among the 2**k places from i on.
    """

    def __init__(self, doc_ids: np.ndarray, term: np.ndarray, doc: np.ndarray, gains: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.doc_ids, self.docs, self.gains = doc_ids, doc[order], gains[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.keys = term[order] * np.int64(len(doc_ids) + 1) + self.docs
        longest = int(np.diff(self.first).max(initial=1))
        self.highest = np.tile(np.arange(len(order), dtype=np.int32), (longest.bit_length(), 1))
        for level in range(1, len(self.highest)):
            below, step = self.highest[level - 1], 1 << (level - 1)
            left, right = below[:-step], below[step:]
            self.highest[level, :-step] = np.where(self.gains[right] > self.gains[left], right, left)

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """For every document and term, the first place in the term's list at or behind the document."""
        return np.searchsorted(self.keys, terms * np.int64(len(self.doc_ids) + 1) + docs[:, None])

    def maxima(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest gain between places of one list, and where it is; 0 and any place if there are none."""
        level = np.maximum(np.frexp(stop - start)[1] - 1, 0)  # the largest power of two that fits
        some = stop > start
        left = self.highest[level, np.where(some, start, 0)]
        right = self.highest[level, np.where(some, stop - (1 << level), 0)]
        place = np.where(self.gains[right] > self.gains[left], right, left)
        return np.where(some, self.gains[place], 0), place

    def search(self, terms: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the ``best`` documents that score at least ``least``, in no order."""
        terms = terms[self.first[terms + 1] > self.first[terms]]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return ids, scores
        start, stop = self.first[terms][None, :], self.first[terms + 1][None, :]
        gain, place = self.maxima(start, stop)
        bound = gain.sum(axis=1)
        while len(bound) and bound.max() >= least:
            chosen = np.argsort(-bound, kind="stable")[:OPENED]
            chosen = chosen[bound[chosen] >= least]
            rest = np.ones(len(bound), bool)
            rest[chosen] = False
            a, b, g, p = start[chosen], stop[chosen], gain[chosen], place[chosen]
            # Split each interval at the document that holds the highest of all maxima, and score that document.
            top = p[np.arange(len(p)), g.argmax(axis=1)]
            doc = self.docs[top]
            middle = self.places(terms, doc)
            inside = np.minimum(middle, len(self.docs) - 1)
            held = (middle < b) & (self.docs[inside] == doc[:, None])
            ids = np.append(ids, self.doc_ids[doc])
            scores = np.append(scores, np.where(held, self.gains[inside], 0).sum(axis=1))
            if len(ids) > best:
                kept = np.lexsort((ids, -scores))[:best]
                ids, scores = ids[kept], scores[kept]
                least = max(least, int(scores[-1]))
            new_start, new_stop = np.concatenate([a, middle + held]), np.concatenate([middle, b])
            new_gain, new_place = self.maxima(new_start, new_stop)
            new_bound = new_gain.sum(axis=1)
            rest &= bound >= least
            good = new_bound >= max(least, 1)
            start, stop = np.concatenate([start[rest], new_start[good]]), np.concatenate([stop[rest], new_stop[good]])
            gain, place = np.concatenate([gain[rest], new_gain[good]]), np.concatenate([place[rest], new_place[good]])
            bound = np.concatenate([bound[rest], new_bound[good]])
        return ids, scores


def gains(times: np.ndarray, sizes: np.ndarray, weights: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a term adds to a document's score, in whole numbers.

    It grows with the term's weight and, ever more slowly, with its frequency;
    documents longer than the mean need more repeats for the same gain.
    """
    length = 50 + (50 * sizes * n_docs) // n_words
    return weights * ((1_000_000_000 * times) // (1000 * times + 20 * length))


def _search(
    batches: Iterator[pa.RecordBatch],
    queries: list[np.ndarray],
    weights: np.ndarray,
    n_docs: int,
    n_words: int,
    best: int,
) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for every query; blocks need to beat what earlier ones brought."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    for doc_ids, sizes, counts, terms, times in _blocks(batches):
        doc = np.repeat(np.arange(len(doc_ids)), counts)
        gain = gains(times, sizes[doc], weights[terms], n_docs, n_words)
        block = DocumentBlock(doc_ids, terms.astype(np.int64), doc, gain, len(weights))
        for i, asked in enumerate(queries):
            ids, scores = found[i]
            more_ids, more_scores = block.search(asked, best, int(scores[-1]) if len(scores) == best else 1)
            ids, scores = np.append(ids, more_ids), np.append(scores, more_scores)
            kept = np.lexsort((ids, -scores))[:best]
            found[i] = ids[kept], scores[kept]
    for i, (ids, scores) in enumerate(found):
        if len(ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"]
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc_ids, sizes, terms in each document, terms, times) of documents with about ``BLOCK_POSTINGS`` postings."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches):
        held.append(batch)
        size += sum(map(len, batch.column("terms").to_pylist())) // 4
        if size >= BLOCK_POSTINGS:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    terms = table.column("terms").to_pylist()
    return (
        table.column("doc_id").to_numpy(),
        table.column("n").to_numpy(),
        np.array([len(t) // 4 for t in terms]),
        np.frombuffer(b"".join(terms), "<i4"),
        np.frombuffer(b"".join(table.column("times").to_pylist()), "<i8"),
    )


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` rows of ``docs`` for each row of ``queries`` (item_id, text).

    Terms are runs of ASCII letters and digits and of anything beyond ASCII,
    with A-Z lower-cased; each of a query's distinct terms counts once.  Only
    documents with a score above 0 are returned, equal scores by ascending doc_id.

    Null and word-less texts match nothing.  Equal queries are answered once.
    Equal documents each take a rank; rows without a doc_id count for the
    weights but are not returned.  An empty table on either side gives an
    empty result.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = store(queries.select("item_id", F.col("text").cast("string").alias("text")).distinct(), "queries")
    id_type = queries.schema["item_id"].dataType.simpleString()
    n_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    answers = None
    for i in range(n_blocks):
        asked = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).toArrow().combine_chunks()
        found = _rank_block(docs, asked, best).select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")
        answers = found if answers is None else answers.unionByName(found)
    return answers


def _rank_block(docs: DataFrame, asked: pa.Table, best: int) -> DataFrame:
    """The answers to some queries, whose terms the driver and the workers hold."""
    spark = docs.sparkSession
    row, term, _, _ = _distinct_terms(asked.column("text"))
    vocabulary, place = np.unique(term, return_inverse=True)
    bounds = np.searchsorted(row, np.arange(len(asked) + 1))
    terms = [place[i:j] for i, j in zip(bounds, bounds[1:])]
    vocabulary = vocabulary if len(vocabulary) else np.zeros(1, np.uint64)

    postings = store(docs.mapInArrow(lambda batches: _post(batches, vocabulary), _POSTINGS), "search-postings")
    n_docs, n_words = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    counted = postings.mapInArrow(lambda batches: _count_terms(batches, len(vocabulary)), "term long, df long")
    df = np.zeros(len(vocabulary), np.int64)
    for t, n in counted.groupBy("term").agg(F.sum("df")).collect():
        df[t] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)

    found = postings.where("doc_id is not null").mapInArrow(
        lambda batches: _search(batches, terms, weights, n_docs, n_words, best), "query long, doc_id long, score long"
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    names = pa.table({"query": pa.array(range(len(asked)), pa.int64()), "item_id": asked.column("item_id")})
    return ranked.where(F.col("rank") <= best).join(spark.createDataFrame(names), "query")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
