"""From raw documents to token files: clean, de-duplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, root), where ``root`` holds the other tables,
and works on all documents that the stage before it kept.

Documents may lack a doc_id or share one, so each row gets a number of its own
before the first stage.  Verdicts are joined with the rows by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.benchmark_leaks import benchmark_leaks
from marketbars.llm.near_duplicates import near_duplicates
from marketbars.llm.shared import store
from marketbars.llm.source_mix import mix_sources
from marketbars.llm.token_files import encoded_layout
from marketbars.llm.toxicity import judge_toxicity, labelled_documents, train
from marketbars.sources.tables import read_table


#: The column with each row's number.
ROW = "pipeline_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that it stays the same; rows that have one keep it."""
    return docs if ROW in docs.columns else store(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row numbers as ids, for operators that tell documents apart by doc_id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are the doc_ids of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    docs = number_rows(docs)
    chain = train(labelled_documents(docs, read_table(spark, root, "labels")))
    return _without(docs, store(judge_toxicity(_by_row(docs), chain).where("toxic"), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, equal rows included."""
    docs = number_rows(docs)
    return _without(docs, near_duplicates(_by_row(docs)).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    docs = number_rows(docs)
    return _without(docs, benchmark_leaks(_by_row(docs), read_table(spark, root, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the source mix takes it, without the row numbers, which copies would share."""
    docs = number_rows(docs)
    taken = mix_sources(_by_row(docs)).where("copies > 0")
    copies = taken.select(F.col("doc_id").alias(ROW), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies.select(ROW), ROW).drop(ROW)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, described as read back."""
    return encoded_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each stage's result is stored before the next reads it."""
    docs = number_rows(read_table(spark, root, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
