"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes yields two signature values, its
minimum and its maximum, so a signature costs half the hash evaluations of
plain MinHash and estimates with less variance.  Values are cut into bands;
documents that share a band are candidates.

Documents with equal shingle sets are one class from the start, and only a
class's smallest document takes part in what follows.  In every band bucket
the members are first held against the bucket's smallest document.  Links are
confirmed on the full shingle sets.  Where this leaves several components, the
members are held against better pivots: for each range of sizes the document
with the fewest shingles of its own, which is closest to what the copies have
in common.  Members of components that are still apart are held against each
other if the shingles that others have, too, are enough for a link and a few
bits cannot tell their sets apart.  Texts are only read for such pairs.  So no
candidate link between components is lost, and large groups of copies do not
expand into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.components import connected_components
from marketbars.llm.shared import store
from marketbars.llm.words import NOT_SPACE, mix, runs_of, split_words
from marketbars.llm.worker import slices
from marketbars.sources.tables import read_table

SHINGLE_WORDS = 5
#: Links need at least this many percent of the union in common, if nothing else is asked for.
LINK_PERCENT = 80
#: The limit for the groups of a whole table.
GROUP_PERCENT = 85
#: 38 bands of 5 values: a pair with 80 percent in common shares no band once in 3.6 million.
BANDS, BAND_VALUES = 38, 5
#: Numbers of 64 bits in the mark of a shingle set, and in its brief form.
MARK_LONGS, BRIEF_LONGS = 32, 8
#: Shingles hashed at once, for very long texts.
BLOCK = 1 << 14

_permutations = np.random.default_rng(5)
_FACTORS = _permutations.integers(0, 1 << 31, BANDS * BAND_VALUES // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _permutations.integers(0, 1 << 32, BANDS * BAND_VALUES // 2, dtype=np.uint32)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct shingle hashes of one document's word hashes."""
    return np.unique(runs_of(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else hashes


def min_max(values: np.ndarray) -> np.ndarray:
    """The minima, then the maxima, of a shingle set under every permutation."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32), np.zeros(len(_FACTORS), np.uint32)
    for i in range(0, len(short), BLOCK):
        hashed = short[i : i + BLOCK, None] * _FACTORS + _SHIFTS
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    return np.concatenate([low, high])


def mark(values: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles falls on each place.

    Shingles that two sets share change the same bits in both, so the sets
    differ in at least as many shingles as their marks in bits.
    """
    odd = np.bincount((values % np.uint64(64 * MARK_LONGS)).astype(np.int64), minlength=64 * MARK_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _can_link(a: str, b: str, percent: int, longs: int = MARK_LONGS) -> Column:
    """False for two documents (structs of n_shingles and mark) whose marks differ too much for a link."""
    bits = " + ".join(f"bit_count({a}.mark[{i}] ^ {b}.mark[{i}])" for i in range(longs))
    return F.expr(f"({100 + percent}) * ({bits}) <= {100 - percent} * ({a}.n_shingles + {b}.n_shingles)")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_SPACE)
        n = batch.num_rows
        sizes, sums, xors = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        signature, marks = np.zeros((n, BANDS * BAND_VALUES), np.uint32), np.zeros((n, MARK_LONGS), np.int64)
        for i in range(n):
            own = shingles(words.hashes[words.first[i] : words.first[i + 1]])
            if len(own):
                sizes[i], sums[i], xors[i] = len(own), own.sum(), np.bitwise_xor.reduce(mix(own))
                signature[i], marks[i] = min_max(own), mark(own)
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
        for values in np.moveaxis(signature.reshape(n, BANDS, BAND_VALUES), 2, 0):
            keys = mix(keys ^ values)
        offsets = np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(sums.view(np.int64)),
                pa.array(xors.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * MARK_LONGS), pa.array(marks.ravel())),
            ],
            names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "mark"],
        )


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        u = batch.column("u").to_numpy()
        opens = np.flatnonzero(np.append(True, u[1:] != u[:-1])) if len(u) else np.empty(0, np.int64)
        left = split_words(batch.column("text_u").take(pa.array(opens)), NOT_SPACE)
        right = split_words(batch.column("text_v"), NOT_SPACE)
        linked = np.zeros(len(u), bool)
        for k, (start, stop) in enumerate(zip(opens, np.append(opens[1:], len(u)), strict=True)):
            a = shingles(left.hashes[left.first[k] : left.first[k + 1]])
            for i in range(start, stop):
                b = shingles(right.hashes[right.first[i] : right.first[i + 1]])
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = common > 0 and 100 * common >= percent * (len(a) + len(b) - common)
        yield batch.select(["u", "v"]).filter(pa.array(linked))


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are alike enough."""
    with_v = pairs.join(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("text_v")), "v")
    with_both = with_v.join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("text_u")), "u")
    return with_both.select("u", "v", "text_u", "text_v").mapInArrow(lambda batches: _confirm(batches, percent), "u long, v long")


def _emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_SPACE)
        own = [shingles(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        doc = np.repeat(np.arange(len(own)), [len(o) for o in own])
        hashes = np.concatenate([np.empty(0, np.uint64), *own]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), pa.array(hashes)], names=["doc_id", "shingle"])


def _own_shingles(texts: DataFrame) -> DataFrame:
    """(doc_id, own): how many shingles of each document no other one of ``texts`` has."""
    emitted = texts.mapInArrow(_emit_shingles, "doc_id long, shingle long")
    held = emitted.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    alone = held.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("own"))
    return texts.select("doc_id").distinct().join(alone, "doc_id", "left").fillna(0, ["own"])


def _loose(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their components, of buckets that hold several components."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "doc_id"))
    several = grouped.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return grouped.join(several.select("band"), "band", "left_semi")


def _brief(marked: DataFrame) -> DataFrame:
    """The marks folded to 512 bits; bits of two sets still differ in no more places than their shingles."""
    folded = (" ^ ".join(f"set.mark[{i}]" for i in range(place, MARK_LONGS, BRIEF_LONGS)) for place in range(BRIEF_LONGS))
    return marked.select("doc_id", F.struct("set.n_shingles", F.expr(f"array({', '.join(folded)})").alias("mark")).alias("set"))


def _linkable(members: DataFrame, percent: int) -> DataFrame:
    """The members whose own shingles are few enough for a link with any size of set in their bucket."""
    least = members.groupBy("band").agg(F.min("n_shingles").alias("least"))
    shared = "(n_shingles - own)"
    return members.join(least, "band").where(f"100 * {shared} >= {percent} * (greatest(least, {shared}) + own)").drop("least")


def _size_range(percent: int) -> Column:
    """A number for documents of like size; those that can be linked are at most one apart."""
    return F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)))


def _possible(pairs: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose marks allow a link."""
    sides = pairs
    for end in "uv":
        sides = sides.join(marked.select(F.col("doc_id").alias(end), F.col("set").alias(f"set_{end}")), end)
    return sides.where(_can_link("set_u", "set_v", percent)).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their shingle sets have at least ``percent``
    percent of their union in common.  The bands are made for limits from 80
    on; below, more links are missed.

    Reads ``doc_id`` (integer) and ``text``; other columns are ignored.  Null
    and word-less texts have no shingles and are linked with nothing.  Rows
    that share a doc_id count as versions of one document.  A row without a
    doc_id keeps a null component unless its text equals that of others, and is not kept.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = store(
        docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, mark array<long>"), "signed"
    )
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    placed = store(signed.drop("bands", "mark").join(classes, same, "left").select("doc_id", "n_shingles", "first"), "placed")

    firsts = classes.select(F.col("first").alias("doc_id"))
    banded = (
        signed.where("n_shingles > 0")
        .join(firsts, "doc_id", "left_semi")
        .select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    )
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    members = store(banded.join(buckets.where("pivot < last").drop("last"), "band"), "members")
    texts = store(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    tried = store(members.where("doc_id <> pivot").select(F.col("pivot").alias("u"), F.col("doc_id").alias("v")).distinct(), "tried")
    marked = signed.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    marked = store(marked.select("doc_id", F.struct("n_shingles", "mark").alias("set")).distinct(), "marked")
    links = store(_links(_possible(tried, marked, percent), texts, percent), "links")
    groups = connected_components(links)

    # Buckets that still hold several components: hold them against better pivots, then against each other.
    own = _own_shingles(texts.join(_loose(members, groups).select("doc_id").distinct(), "doc_id", "left_semi"))
    judged = store(members.drop("pivot").join(own, "doc_id").withColumn("size", _size_range(percent)), "judged")
    pivots = judged.groupBy("band", "size").agg(F.expr("min_by(doc_id, struct(own, doc_id))").alias("pivot"))
    pivots = pivots.select(F.explode(F.array(*(F.col("size") + i for i in (-1, 0, 1)))).alias("size"), "band", "pivot")
    more = judged.join(pivots, ["band", "size"]).where("doc_id <> pivot")
    more = more.select(F.least("pivot", "doc_id").alias("u"), F.greatest("pivot", "doc_id").alias("v"))
    more = store(more.distinct().join(tried, ["u", "v"], "left_anti"), "tried")
    links = store(links.unionByName(_links(_possible(more, marked, percent), texts, percent)), "links")
    groups = connected_components(links)

    loose = _linkable(_loose(judged, groups), percent).join(_brief(marked), "doc_id")
    loose = store(loose.select("band", "doc_id", "n_shingles", "own", "component", "set"), "loose")
    other = loose.select("band", *(F.col(c).alias(f"other_{c}") for c in loose.columns if c != "band"))
    shared = "least(n_shingles - own, other_n_shingles - other_own)"
    across = (
        loose.join(other, "band")
        .where("component < other_component")
        .where(f"100 * {shared} >= {percent} * (n_shingles + other_n_shingles - {shared})")
        .where(_can_link("set", "other_set", percent, BRIEF_LONGS))
        .select(F.least("doc_id", "other_doc_id").alias("u"), F.greatest("doc_id", "other_doc_id").alias("v"))
        .distinct()
        .join(tried.unionByName(more), ["u", "v"], "left_anti")
    )
    groups = connected_components(links.unionByName(_links(_possible(across, marked, percent), texts, percent)))

    found = placed.join(groups.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"), GROUP_PERCENT)
