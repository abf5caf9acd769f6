"""Every document operator gives each odd row a result and accepts an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketbars.llm.benchmark_leaks import benchmark_leaks
from marketbars.llm.licences import scan_licences
from marketbars.llm.near_duplicates import near_duplicates
from marketbars.llm.quality_rules import judge_quality
from marketbars.llm.secrets import find_secrets
from marketbars.llm.source_mix import mix_sources
from marketbars.llm.token_files import encoded_layout
from marketbars.llm.toxicity import judge_toxicity, labelled_documents, train
from tests.llm.rows import documents


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), F.lit(1).alias("text"))
    return judge_toxicity(docs, train(labelled_documents(docs, labels)))


OPERATORS = {
    "leaks": lambda docs: benchmark_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 1")),
    "licences": lambda docs: scan_licences(docs.withColumn("path", F.concat(F.lit("a/b/"), "doc_id"))),
    "near duplicates": near_duplicates,
    "quality": judge_quality,
    "secrets": find_secrets,
    "mix": mix_sources,
    "tokens": encoded_layout,
    "toxicity": _toxicity,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(spark, name):
    docs = documents(spark)
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    assert ids(OPERATORS[name](docs)) == ids(docs)
    assert OPERATORS[name](docs.limit(0)).collect() == []
