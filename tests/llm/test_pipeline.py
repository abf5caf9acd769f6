"""The pipeline's stages on rows that lack a doc_id or share one."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from marketbars.llm.source_mix import mix_sources
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Labels, and a benchmark whose one item is the text of the row without a doc_id."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, 0), (9, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    leaked = spark.createDataFrame([(1, " ".join(prose(4, 70)))], "item_id long, text string")
    leaked.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_rows_without_insults_all_pass(spark, root):
    docs = documents(spark)
    assert _ids(corpus_pipeline.drop_toxic(spark, docs, root)) == _ids(docs)


def test_one_of_equal_rows_is_kept(spark, root):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), root)
    # Row 7 differs from row 6 only in case; row 2 is a near copy of rows 0 and 1.
    assert _ids(kept) == Counter([0, 3, 4, 5, 6, 8, 9, None])


def test_a_leak_costs_only_its_own_row(spark, root):
    docs = documents(spark)
    clean = docs.where("doc_id = 8").selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs.unionByName(clean), root)
    assert _ids(kept) == _ids(docs)  # one of the two rows without a doc_id has gone


def test_mix_takes_every_row_by_its_own_copies(spark, root):
    docs = corpus_pipeline.number_rows(documents(spark))
    taken = mix_sources(docs.withColumn("doc_id", docs[corpus_pipeline.ROW])).collect()
    mixed = corpus_pipeline.mix(spark, docs, root)
    assert mixed.columns == documents(spark).columns
    names = {r[corpus_pipeline.ROW]: r.doc_id for r in docs.collect()}
    expected = Counter()
    for r in taken:
        expected[names[r.doc_id]] += r.copies
    assert _ids(mixed) == +expected
    assert expected[None] > 0
