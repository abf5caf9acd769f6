"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix takes it.  Among all
rates that give every source its target number of words, entropy balancing
picks those closest (in relative entropy) to taking each document once:

    rate = min(max_copies, exp(tilt * size / mean size of the source))

The tilts solve a convex dual problem.  Newton iterations find them; every
iteration is one distributed sum over the documents' sizes.  Rates are then
rounded to whole copies so that each source still meets its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
#: Documents rounded together; rounding errors cancel out within such a group.
GROUP_DOCS = 1000
#: A source has met its target when it is this close, relative to the target.
TOLERANCE = 1e-6
#: Beyond this tilt a rate is at one of its ends.
MAX_TILT = 1e4


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, cap: float = MAX_COPIES) -> dict:
    """Share the words of all sources by weight; what a source cannot take goes to the others.

    Weights go round the sources in code point order, null last.  No target
    exceeds ``cap`` times its source.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, total = {}, list(order), float(sum(sizes.values()))
    while left:
        shares = {s: total * weight[s] / sum(weight[x] for x in left) for s in left}
        full = [s for s in left if shares[s] > cap * sizes[s]]
        if not full:
            return targets | shares
        for s in full:
            targets[s] = float(cap * sizes[s])
            total -= targets[s]
            left.remove(s)
    return targets


def solve_tilts(histogram: DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """``sources`` (number, mean, target, source_size) with each source's tilt.

    ``histogram`` holds (number, size, n): how many documents of a source have
    a size.  A Newton step that leaves the bracket around the root is replaced
    by halving the bracket.
    """
    spark = histogram.sparkSession
    state = sources.assign(tilt=0.0, low=-MAX_TILT, high=MAX_TILT)
    full = state.target >= MAX_COPIES * state.source_size
    state.loc[full, "tilt"] = MAX_TILT
    state.loc[~full & (state.target <= 0), "tilt"] = -MAX_TILT
    open_ = ~full & (state.target > 0)
    x, rate = F.col("size") / F.col("mean"), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0)))
    words = F.col("n") * F.col("size")
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")  # the same in whatever order rows come
    while open_.any():
        now = spark.createDataFrame(state.loc[open_, ["number", "mean", "tilt"]])
        sums = (
            histogram.join(now, "number")
            .groupBy("number")
            .agg(
                exact(words * F.least(rate, F.lit(float(MAX_COPIES)))).alias("taken"),
                exact(F.when(rate < MAX_COPIES, words * x * rate).otherwise(0.0)).alias("slope"),
            )
            .toPandas()
            .set_index("number")
        )
        for i in state.index[open_]:
            tilt, low, high, target = state.loc[i, ["tilt", "low", "high", "target"]]
            taken, slope = sums.loc[state.number[i]]
            if abs(taken - target) <= TOLERANCE * target or high - low < 1e-9:
                open_[i] = False
                continue
            low, high = (tilt, high) if taken < target else (low, tilt)
            step = tilt - (taken - target) / slope if slope > 0 else math.inf
            state.loc[i, ["tilt", "low", "high"]] = step if low < step < high else (low + high) / 2, low, high
    return state.drop(columns=["low", "high"])


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies, largest documents first; the words owed so far decide up or down."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
        owed += size * rate
        n = min(max(round(owed / size), math.floor(rate)), math.ceil(rate)) if size else 1
        owed -= n * size
        copies.append(n)
    return group.assign(copies=copies)


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes every row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target, taken (words the mix
    takes), copies (0 to 3) and rate.  One row for each source is gathered on
    the driver.  Null and empty texts have no words and are taken once; a null
    source is a source of its own; repeated rows count as documents of their
    own; an empty table gives an empty result.  Other columns are ignored.
    Runs over the same documents agree.
    """
    spark = docs.sparkSession
    sized = store(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).collect()
    targets = source_targets({r.source: r.source_size for r in totals})
    sources = pd.DataFrame(
        [(i, r.source, r.source_size, r.docs, targets[r.source]) for i, r in enumerate(sorted(totals, key=str))],
        columns=["number", "source", "source_size", "docs", "target"],
    )
    sources["mean"] = (sources.source_size / sources.docs.clip(lower=1)).clip(lower=1.0)
    # One row for each source: small enough to broadcast, so a large source is not gathered in one task.
    names = spark.createDataFrame(sources[["number", "source"]].itertuples(index=False), "number long, named string")
    numbered = sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")
    histogram = store(numbered.groupBy("number", "size").agg(F.count("*").alias("n")), "size-histogram")

    if sources.empty:
        tilted = spark.createDataFrame([], "number long, source_size long, docs long, target double, mean double, tilt double")
    else:
        tilted = spark.createDataFrame(solve_tilts(histogram, sources.drop(columns="source")))
    tilt = F.col("tilt") * F.col("size") / F.col("mean")
    rated = numbered.join(F.broadcast(tilted), "number").withColumn("rate", F.least(F.exp(F.least(tilt, F.lit(50.0))), F.lit(float(MAX_COPIES))))
    groups = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("docs") / GROUP_DOCS))
    columns = "doc_id long, size long, source_size long, target double, rate double"
    rounded = (
        rated.withColumn("part", groups)
        .groupBy("number", "part")
        .applyInPandas(lambda group: _round(group[[c.split()[0] for c in columns.split(", ")]]), f"{columns}, copies long")
    )
    return rounded.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate"
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, root, "documents"))
