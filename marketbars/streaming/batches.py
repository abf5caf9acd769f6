"""Tables that micro-batches add to, each batch counted exactly once.

Every try at a batch writes a folder of its own and then a commit marker
beside the table.  Readers take one committed try per batch, so a batch that
Spark replays after a failure changes nothing and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.sources.storage import read_or_empty

COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


def committed_attempts(spark: SparkSession, commits: str) -> DataFrame:
    """One committed attempt per batch (the smallest id if a replay committed twice)."""
    return read_or_empty(spark, commits, COMMITS).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def commit(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Mark an attempt at a batch as complete."""
    spark.createDataFrame([(batch_id, attempt)], COMMITS).write.mode("append").parquet(commits)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to ``table``."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{table}/batch_id={batch_id}/attempt={attempt}")
    commit(rows.sparkSession, f"{table}_commits", batch_id, attempt)


def read_batches(
    spark: SparkSession, table: str, schema: T.StructType, before: int | None = None, commits: str | None = None
) -> DataFrame:
    """The committed rows of ``table``, optionally only those of batches before ``before``."""
    rows = read_or_empty(spark, table, T.StructType([*schema.fields, *COMMITS.fields]))
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    kept = committed_attempts(spark, commits or f"{table}_commits")
    return rows.join(kept, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())
