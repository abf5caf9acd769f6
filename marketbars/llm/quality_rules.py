"""Quality rules whose limits follow each language and source.

Every document is measured once.  Mergeable KLL quantile sketches of the
measures, one for each language and source, give that group's usual range;
documents far outside it are dropped by a join with the limits.  Groups of
every size are judged by their own sketch; the least ranges in MEASURES keep
the limits of small ones wide enough.  Two fixed rules hold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.words import NOT_SPACE, runs_of, split_words, text_bytes
from marketbars.llm.worker import slices
from marketbars.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Words of the windows whose repetition is counted.
REPEAT_WINDOW = 3
#: Sketch size; quantiles of groups of up to a few thousand documents are exact.
SKETCH_K = 4096
#: How many interquartile ranges beyond the quartiles a measure may lie.
FENCE = 3.0

#: Measure, its expression, and the least range assumed for groups that hardly vary.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 1.0),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "dup_line_share": ("try_divide(n_dup_lines, n_lines)", 0.1),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.1),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: The first byte of every character that is not white space.
_CHARACTERS = NOT_SPACE.copy()
_CHARACTERS[0x80:0xC0] = False

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray) -> int:
    """Words inside windows that occur at least twice."""
    windows = runs_of(hashes, REPEAT_WINDOW)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        inside[twice + i] = True
    return int(inside.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_SPACE, fold_case=False)
        raw, bounds = text_bytes(batch.column("text"))
        out = np.zeros((len(COUNTS), batch.num_rows), np.int64)
        out[0] = words.counts
        for i in range(batch.num_rows):
            text = raw[bounds[i] : bounds[i + 1]]
            lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
            out[1:, i] = (
                np.count_nonzero(_CHARACTERS[text]),
                np.count_nonzero(_SYMBOLS[text]),
                len(lines),
                len(lines) - len(set(lines)),
                _repeated(words.hashes[words.first[i] : words.first[i + 1]]),
            )
        kept = [batch.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, out)], names=["doc_id", "lang", "source", *COUNTS])


def limits(measured: DataFrame) -> DataFrame:
    """The lowest and highest usual value of every measure for each language and source."""
    sketches = measured.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in MEASURES)
    )
    bounds = []
    for m, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(least))
        bounds += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *bounds)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the counts, ``base_failed`` (too short, or mostly repeated
    word windows) and ``kept``.  Null languages and sources are groups of
    their own; null and word-less texts fail as too short; repeated rows are
    judged one by one; an empty table gives an empty result.  Other columns
    are ignored.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "lang", "source"))
    )
    counted = docs.mapInArrow(_count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counted = store(counted.withColumn("base_failed", F.expr(failed)), "quality")
    measured = counted.withColumns({m: F.expr(e) for m, (e, _) in MEASURES.items()})
    usual = limits(measured.where("not base_failed"))
    same = measured.lang.eqNullSafe(usual.of_lang) & measured.source.eqNullSafe(usual.of_source)
    inside = " and ".join(f"{m} between {m}_low and {m}_high" for m in MEASURES)
    return measured.join(usual, same, "left").select(
        "doc_id", *COUNTS, "base_failed", F.expr(f"not base_failed and coalesce({inside}, false)").alias("kept")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    judged = judge_quality(read_table(spark, root, "documents"))
    return judged.select(*(c for c in judged.columns if c != "n_lines"), "n_lines")
