"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from marketbars.llm import ranked_search
from marketbars.llm.ranked_search import rank_documents
from tests.llm.rows import WORDS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def score_all(docs, queries, best):
    """(item, rank, doc_id, score) from every document's score."""
    terms = [(i, Counter(TERM.findall((text or "").lower()))) for i, text in docs]
    terms = [(i, held, held.total()) for i, held in terms if held]
    n_docs, n_words = len(terms), sum(n for _, _, n in terms)
    df = Counter(t for _, held, _ in terms for t in held)
    out = []
    for item, text in queries:
        scored = []
        for i, held, n in terms:
            length = 50 + 50 * n * n_docs // n_words
            score = 0
            for t in set(TERM.findall((text or "").lower())) & set(held):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * held[t] // (1000 * held[t] + 20 * length))
            if score:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("postings", [1 << 20, 300])
def test_search_equals_scoring_all(spark, monkeypatch, postings):
    """Also with small blocks, where later ones must beat the documents of earlier ones."""
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "OPENED", 4)
    monkeypatch.setattr("marketbars.llm.worker.SLICE_ROWS", 50)
    rng = random.Random(8)
    texts = [" ".join([*prose(i, rng.randint(1, 60)), f"rare{rng.randint(0, 90)}"]) for i in range(400)]
    texts[7] = texts[3] = "same text, SAME text"
    texts[9], texts[11] = None, "..."
    queries = [(i, " ".join([*rng.sample(WORDS, 6), f"RARE{i}", "rare1"])) for i in range(12)] + [(50, "same"), (51, None), (52, "nowhere")]
    docs = list(enumerate(texts))
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"),
        best=10,
    )
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == score_all(docs, queries, 10)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    queries = spark.createDataFrame([("a", "two words"), ("a", "two words"), (None, "two"), ("b", "")], "item_id string, text string")
    found = sorted((str(r.item_id), r["rank"], r.doc_id) for r in rank_documents(docs, queries).collect())
    assert found == [("None", 1, 6), ("None", 2, 7), ("a", 1, 6), ("a", 2, 7)]
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []
