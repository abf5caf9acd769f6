"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both token sequences cover the same bytes, so tokens are linked where their
byte ranges overlap.  How often each pair of ids is linked is counted over all
documents in dense vectors: a minimal perfect hash gives every pair that
occurs an index, tasks count into vectors of their own, and a tree of sums
adds them up.  A second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.byte_tokens import encode, encoding, rank_file, token_bytes
from marketbars.llm.perfect_hash import PerfectHash
from marketbars.llm.shared import store
from marketbars.llm.worker import remembered, slices
from marketbars.sources.tables import read_table

#: Pairs in one hash table, which the driver and every worker hold; more pairs take more tables and passes.
TABLE_PAIRS = 1 << 22
#: Entries of a count vector that are summed together, and vectors summed by one task of the tree.
VECTOR_SLICE, TREE_WIDTH = 1 << 16, 16

_TOKENS = "doc_id long, a binary, b binary"
_COUNTED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def piece_file(folder: str | None = None) -> bytes:
    """The model of the 32k piece vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
    ]


class Vocabularies:
    """Both tokenizers, and the number of bytes of every token."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = piece_bytes(self.b)
        by_id = {i: len(token) for token, i in token_bytes(ranks).items()}
        self.a_sizes = np.array([by_id.get(i, 0) for i in range(max(by_id) + 1)])
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])


def _vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    return remembered(("vocabularies", ranks, model), lambda: Vocabularies(ranks, model))


def _encode(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    both = _vocabularies(ranks, model)
    for batch in slices(batches):
        a, b = [], []
        for text in batch.column("text").to_pylist():
            ids = both.b.encode(text) if text else []
            # The byte-level vocabulary always gives a text's own bytes back; the pieces may have normalised it.
            if text and b"".join(map(both.b_bytes.__getitem__, ids)) == b" " + text.encode():
                a.append(encode(" " + text, both.a, special=False).astype("<u2").tobytes())
                b.append(np.array(ids, "<u2").tobytes())
            else:
                a.append(b"")
                b.append(b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["doc_id", "a", "b"]
        )


def _numbers(last: str) -> np.ndarray:
    """Every 16-bit number with a comma behind it, then each with ``last`` behind it."""
    return remembered(
        ("numbers", last), lambda: np.array([f"{i}{sign}" for sign in (",", last) for i in range(1 << 16)], object)
    )


class Alignment:
    """The tokens of some documents, aligned by the bytes that they cover.

    ``a`` and ``b`` hold the ids of all documents end to end; ``link_a`` and
    ``link_b`` say which tokens each link joins, in text order.  The other
    arrays count tokens, groups and links up to the end of each document.
    """

    def __init__(self, batch: pa.RecordBatch, both: Vocabularies):
        a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
        self.a, self.b = np.frombuffer(b"".join(a), "<u2"), np.frombuffer(b"".join(b), "<u2")
        self.until_a = np.cumsum([len(ids) // 2 for ids in a])
        self.until_b = np.cumsum([len(ids) // 2 for ids in b])
        ends_a, ends_b = np.cumsum(both.a_sizes[self.a]), np.cumsum(both.b_sizes[self.b])
        stops_a, stops_b = (np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, bool) for _ in "ab")
        stops_a[ends_a] = stops_b[ends_b] = True
        cuts = np.flatnonzero(stops_a | stops_b)
        at_a, at_b = stops_a[cuts], stops_b[cuts]
        self.link_a, self.link_b = np.cumsum(at_a) - at_a, np.cumsum(at_b) - at_b
        shared = at_a & at_b
        self.group_a, self.group_b = self.link_a[shared], self.link_b[shared]
        bytes_until = np.append(0, ends_a)[self.until_a]
        self.until_links = np.searchsorted(cuts, bytes_until, "right")
        self.until_groups = np.append(0, np.cumsum(shared))[self.until_links]

    def pairs(self) -> np.ndarray:
        """Both ids of every link in one integer."""
        return self.a[self.link_a].astype(np.uint32) << np.uint32(15) | self.b[self.link_b]

    def texts(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = len(self.a), len(self.b)
        last_a, last_b = np.zeros(n_a, bool), np.zeros(n_b, bool)
        last_a[self.group_a] = last_b[self.group_b] = True
        # A token stands behind all earlier ones of its side and behind the other side's tokens of earlier groups.
        group_of_a, group_of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        b_until, a_until = np.append(0, self.group_b + 1), np.append(0, self.group_a + 1)
        parts = np.empty(n_a + n_b, object)
        parts[np.arange(n_a) + b_until[group_of_a]] = _numbers("|")[self.a + last_a * np.int64(1 << 16)]
        parts[np.arange(n_b) + a_until[group_of_b + 1]] = _numbers(";")[self.b + last_b * np.int64(1 << 16)]
        bounds = np.append(0, self.until_a + self.until_b).tolist()
        listed = parts.tolist()
        return ["".join(listed[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]


def _distinct_pairs(batches: Iterator[pa.RecordBatch], ranks: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """The pairs of a partition; passed on early if there are many."""
    both, found = _vocabularies(ranks, model), np.empty(0, np.uint32)
    for batch in slices(batches):
        found = np.union1d(found, pd.unique(Alignment(batch, both).pairs()))
        if len(found) > TABLE_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["pair"])
            found = found[:0]
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], names=["pair"])


def _count(
    batches: Iterator[pa.RecordBatch], table: PerfectHash, ranks: bytes, model: bytes
) -> Iterator[pa.RecordBatch]:
    """How often the pairs of ``table`` are linked in a partition, in slices of the count vector."""
    both, counts = _vocabularies(ranks, model), np.zeros(len(table.keys), np.int64)
    for batch in slices(batches):
        index = table.find(Alignment(batch, both).pairs())
        counts += np.bincount(index[index >= 0], minlength=len(counts))
    node = TaskContext.get().partitionId()
    for part in range(0, len(counts), VECTOR_SLICE):
        values = counts[part : part + VECTOR_SLICE]
        if values.any():
            yield pa.RecordBatch.from_pylist([{"part": part, "node": node, "counts": values.tobytes()}])


def _add_up(vectors: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(v, np.int64) for v in vectors.column("counts").to_pylist())
    first = vectors.slice(0, 1)
    return pa.table({"part": first["part"], "node": first["node"], "counts": pa.array([counts.tobytes()], pa.binary())})


def sum_vectors(tokens: DataFrame, table: PerfectHash, ranks: bytes, model: bytes) -> DataFrame:
    """How often each pair of ``table`` is linked in all documents, as stored slices of one vector."""
    schema = "part long, node long, counts binary"
    vectors = store(tokens.mapInArrow(lambda batches: _count(batches, table, ranks, model), schema), "pair-counts")
    nodes = vectors.agg(F.max("node")).first()[0] or 0
    while nodes:
        nodes //= TREE_WIDTH
        vectors = vectors.withColumn("node", F.expr(f"node div {TREE_WIDTH}"))
        vectors = vectors.groupBy("part", "node").applyInArrow(_add_up, schema)
    return store(vectors, "pair-totals")


def read_vector(vectors: DataFrame, length: int) -> np.ndarray:
    """The vector that ``sum_vectors`` stored, which is as long as its table."""
    counts = np.zeros(length, np.int64)
    for part, _, values in vectors.collect():
        counts[part : part + VECTOR_SLICE] = np.frombuffer(values, np.int64)
    return counts


def _look_up(
    batches: Iterator[pa.RecordBatch],
    table: PerfectHash,
    counts: np.ndarray,
    best: np.ndarray,
    ranks: bytes,
    model: bytes,
) -> Iterator[pa.RecordBatch]:
    """Add what ``table`` knows about the links of each document."""
    both = _vocabularies(ranks, model)
    for batch in slices(batches):
        found = Alignment(batch, both)
        index = table.find(found.pairs())
        known = np.where(index >= 0, counts[index], 0)
        is_best = (index >= 0) & (known == best[found.b[found.link_b]])
        columns = {"doc_id": batch.column("doc_id"), "a": batch.column("a"), "b": batch.column("b")}
        columns |= {
            "n_a": np.diff(found.until_a, prepend=0),
            "n_b": np.diff(found.until_b, prepend=0),
            "n_groups": np.diff(found.until_groups, prepend=0),
            "n_links": np.diff(found.until_links, prepend=0),
        }
        for name, values in {"n_best": is_best, "count_sum": known}.items():
            until = np.append(0, np.cumsum(values, dtype=np.int64))[found.until_links]
            columns[name] = np.diff(until, prepend=0)
            if name in batch.schema.names:
                columns[name] = columns[name] + batch.column(name).to_numpy()
        columns["groups"] = found.texts()
        yield pa.RecordBatch.from_pydict(columns)


def align_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of ``docs``.

    Tokenizer a gives ids of the byte-level vocabulary for a space and the
    text, tokenizer b those of the piece vocabulary, which adds the space
    itself.  Tokens between two places where both end a token are a group;
    ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``.  A link's count says
    how often its pair of ids is linked in all documents; ``n_best`` counts
    the links whose pair is the most frequent one of its b id, ties included.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored.  Null
    and empty texts, and those that the pieces do not give back byte by byte,
    have no tokens: zeros and an empty ``groups``.  Equal rows each count.  An
    empty table gives an empty result.

    Pairs beyond ``TABLE_PAIRS`` go to further tables, which are used one
    after another, so no process holds more than one of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = store(docs.mapInArrow(lambda batches: _encode(batches, ranks, model), _TOKENS), "token-pairs")
    pairs = tokens.mapInArrow(lambda batches: _distinct_pairs(batches, ranks, model), "pair long").distinct()
    pairs = store(pairs, "distinct-pairs")
    tables = -(-pairs.count() // TABLE_PAIRS) or 1
    number = F.pmod(F.xxhash64("pair"), F.lit(tables))

    def table_of(i: int) -> PerfectHash:
        keys = pairs.where(number == i).toArrow().column("pair").to_numpy()
        return PerfectHash(np.sort(keys).astype(np.uint32))

    best, totals = np.zeros(1 << 15, np.int64), []
    for i in range(tables):
        table = table_of(i)
        totals.append(sum_vectors(tokens, table, ranks, model))
        np.maximum.at(best, table.keys & np.uint32(0x7FFF), read_vector(totals[i], len(table.keys)))
    found = tokens
    for i in range(tables):
        table = table_of(i)
        counts = read_vector(totals[i], len(table.keys))
        found = found.mapInArrow(
            lambda batches, table=table, counts=counts: _look_up(batches, table, counts, best, ranks, model),
            f"{_TOKENS}, {_COUNTED}",
        )
        if i < tables - 1:  # so that the next table is not held beside this one
            found = store(found, "looked-up")
    return found.drop("a", "b")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Both tokenizers' tokens of all documents, aligned, with a digest of the groups."""
    found = align_documents(read_table(spark, root, "documents"), rank_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
