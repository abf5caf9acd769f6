"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other.  Each logistic model sees
how often a text uses telling words and word stems, and the probabilities of
all earlier categories.  In training these probabilities are out-of-fold
predictions, so later models learn from what they will really be given.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.words import LETTERS_DIGITS, split_words
from marketbars.llm.worker import sized_slices, slices
from marketbars.sources.tables import read_table

#: The classifier is fitted on at most so many labelled documents.
TRAIN_DOCS = 20_000
#: Telling words considered and kept for each category, and the fewest documents a word must be in.
CANDIDATES, WORDS_PER_CATEGORY, MIN_DOCS = 800, 30, 5
#: Bytes of the word stems looked at beside whole words (0), which catch inflected and compound insults.
STEMS = (0, 5, 6, 7, 8)
#: Text split into words at once; long texts hold many words, each of which takes memory for every stem.
TEXT_BYTES = 1 << 20
FOLDS = 5
RIDGE = 1.0
THRESHOLD = 0.6

#: Words that assign a document labelled toxic to a kind of insult.
INSULTS = {
    "stupidity": ["blockhead", "clown", "dimwit", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"],
    "contempt": ["coward", "failure", "loser", "nobody", "pathetic", "useless", "worthless"],
    "disgust": ["disgusting", "filth", "garbage", "repulsive", "scum", "trash", "vermin"],
}
CATEGORIES = (*INSULTS, "toxic")


@dataclass
class Chain:
    """Telling words and stems (sorted hashes) and one weight vector for each category: bias, words, earlier categories."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: list[np.ndarray]

    def predict(self, holds: np.ndarray) -> np.ndarray:
        """Probabilities (row, category) from each row's use of the telling words (row, word)."""
        seen = np.hstack([np.ones((len(holds), 1)), holds])
        for weights in self.weights:
            seen = np.hstack([seen, _sigmoid(seen @ weights)[:, None]])
        return seen[:, 1 + holds.shape[1] :]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the bias (first column) is hardly held back."""
    weights = np.zeros(x.shape[1]) if start is None else start.copy()
    ridge = np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-3
    for _ in range(25):
        p = _sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def fit_chain(holds: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Weights of each category's model; ``folds`` numbers the fold of each row."""
    seen, weights = np.hstack([np.ones((len(holds), 1)), holds]), []
    for y in labels.T.astype(float):
        outside = np.zeros(len(y))
        weights.append(_logistic(seen, y))
        for fold in np.unique(folds):
            within = folds != fold
            outside[~within] = _sigmoid(seen[~within] @ _logistic(seen[within], y[within], weights[-1]))
        seen = np.hstack([seen, outside[:, None]])
    return weights


def _held(column: pa.Array, telling: np.ndarray) -> np.ndarray:
    """How often (log(1 + n)) each text (row) uses each telling word or stem (column)."""
    out = np.zeros((len(column), len(telling)))
    for stem in STEMS if len(telling) else ():
        words = split_words(column, LETTERS_DIGITS, stem_bytes=stem)
        at = np.minimum(np.searchsorted(telling, words.hashes), len(telling) - 1)
        hit = np.flatnonzero(telling[at] == words.hashes)
        np.add.at(out, (np.searchsorted(words.first, hit, "right") - 1, at[hit]), 1)
    return np.log1p(out)


def _count_words(batches: Iterator[pa.RecordBatch], categories: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """For each word and stem of a batch: the documents that use it, in all and in each category."""
    for batch in sized_slices(slices(batches), "text", TEXT_BYTES):
        split = [split_words(batch.column("text"), LETTERS_DIGITS, stem_bytes=stem) for stem in STEMS]
        own = [np.unique(np.concatenate([w.hashes[w.first[i] : w.first[i + 1]] for w in split])) for i in range(batch.num_rows)]
        row = np.repeat(np.arange(len(own)), [len(o) for o in own])
        terms, which = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_inverse=True)
        labels = [np.ones(len(own)), *(batch.column(c).to_numpy() for c in categories)]
        sums = [pa.array(np.bincount(which, y[row], len(terms)).astype(np.int64)) for y in labels]
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *sums], names=["term", "n", *categories])


def _telling_words(labelled: DataFrame, categories: Sequence[str]) -> np.ndarray:
    """The words most associated (by the chi-squared statistic) with each category."""
    columns = ["n", *categories]
    counted = labelled.select("text", *categories).mapInArrow(
        lambda b: _count_words(b, categories), "term long, " + ", ".join(f"{c} long" for c in columns)
    )
    counts = store(counted.groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).where(F.col("n") >= MIN_DOCS), "word-counts")
    total, *positives = labelled.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    found: set[int] = set()
    for category, toxic in zip(categories, positives, strict=True):
        if toxic:
            expected = F.col("n") * F.lit(toxic / total)
            strength = (F.col(category) - expected) / F.sqrt(expected)
            best = counts.where(strength > 3).orderBy(strength.desc(), "term").limit(CANDIDATES)
            found.update(r.term for r in best.select("term").collect())
    return np.sort(np.array(sorted(found), np.int64).view(np.uint64))


@dataclass
class Uses:
    """Which of ``words`` telling words the rows use: one entry in each array for every word of a row."""

    row: np.ndarray
    word: np.ndarray
    use: np.ndarray
    rows: int
    words: int

    def of(self, chosen: Sequence[int]) -> np.ndarray:
        """The use of the ``chosen`` words as a matrix (row, word)."""
        place = np.full(self.words, -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.word] >= 0
        out = np.zeros((self.rows, len(chosen)))
        out[self.row[kept], place[self.word[kept]]] = self.use[kept]
        return out


def _covering(used: Uses, toxic: np.ndarray) -> list[int]:
    """The words that together tell most toxic documents from the others.

    Documents that chosen words already cover count less for the next choice,
    so one language's or topic's words do not crowd out another's.
    """
    is_toxic = toxic[used.row]
    among = np.zeros((np.count_nonzero(toxic), used.words), np.float32)
    among[(np.cumsum(toxic) - 1)[used.row[is_toxic]], used.word[is_toxic]] = 1
    others = np.bincount(used.word[~is_toxic], minlength=used.words)
    open_, chosen = np.ones(len(among), np.float32), []
    while len(chosen) < min(WORDS_PER_CATEGORY, used.words):
        hits = open_ @ among
        expected = (hits + others) * open_.sum() / (open_.sum() + used.rows - len(among))
        strength = (hits - expected) / np.sqrt(expected + 1)
        strength[chosen] = 0
        best = int(strength.argmax())
        if strength[best] < 1:
            break
        chosen.append(best)
        open_[among[:, best] > 0] *= 0.3
    return chosen


def _features(batches: Iterator[pa.RecordBatch], telling: np.ndarray, categories: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in sized_slices(slices(batches), "text", TEXT_BYTES):
        held = _held(batch.column("text"), telling).astype(np.float16).astype(np.float32)
        row, word = np.nonzero(held)
        opens = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(opens, pa.array(values)) for values in (word.astype(np.int32), held[row, word])]
        columns = ["fold", *categories]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *lists], names=[*columns, "word", "use"])


def train(labelled: DataFrame, categories: Sequence[str] = CATEGORIES) -> Chain:
    """Fit the chain on ``labelled`` (text, fold, one 0/1 int column for each category).

    Only folds, labels and the telling words that each row uses come to the driver, so callers bound
    the number of rows.  Without rows, or without any toxic one, the chain
    finds nothing toxic.
    """
    labelled = store(labelled.select("text", "fold", *categories), "labelled")
    telling = _telling_words(labelled, categories)
    columns = ", ".join(f"{c} int" for c in categories)
    rows = labelled.mapInArrow(
        lambda b: _features(b, telling, categories), f"fold int, {columns}, word array<int>, use array<float>"
    )
    table = rows.toArrow()
    labels = np.column_stack([table.column(c).to_numpy() for c in categories]).reshape(-1, len(categories))
    if not labels.any():
        return Chain(tuple(categories), telling[:0], [np.append(-30.0, np.zeros(i)) for i in range(len(categories))])
    lengths = pc.list_value_length(table.column("word")).to_numpy()
    word, use = (pc.list_flatten(table.column(c)).to_numpy() for c in ("word", "use"))
    used = Uses(np.repeat(np.arange(table.num_rows), lengths), word, use, table.num_rows, len(telling))
    chosen = sorted({word for y in labels.T for word in _covering(used, y > 0)})
    return Chain(tuple(categories), telling[chosen], fit_chain(used.of(chosen), labels, table.column("fold").to_numpy()))


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> DataFrame:
    """Up to ``most`` labelled documents (chosen by a hash of their ids) with a 0/1 column for each category."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = texts.join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows of two numbers
    padded = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), "[^a-z]+", " "), F.lit(" "))
    kinds = {
        kind: F.coalesce((F.col("toxic") == 1) & padded.rlike(f" ({'|'.join(words)}) "), F.lit(False)).cast("int")
        for kind, words in INSULTS.items()
    }
    return joined.select("text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "toxic", *(c.alias(k) for k, c in kinds.items()))


def _score(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    for batch in sized_slices(slices(batches), "text", TEXT_BYTES):
        scores = chain.predict(_held(batch.column("text"), chain.words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores.T.copy())], names=["doc_id", *chain.categories])


def judge_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, toxic (the verdict), toxicity (its probability) and a probability for each kind, per row of ``docs``.

    Null and empty texts hold no words and get the probability of such a text;
    repeated rows are judged one by one; an empty table gives an empty result.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    columns = ", ".join(f"{c} double" for c in chain.categories)
    scored = docs.mapInArrow(lambda b: _score(b, chain), f"doc_id long, {columns}")
    last = chain.categories[-1]
    return scored.select("doc_id", (F.col(last) >= THRESHOLD).alias("toxic"), F.col(last).alias("toxicity"), *chain.categories[:-1])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return judge_toxicity(docs, train(labelled_documents(docs, read_table(spark, root, "labels"))))
