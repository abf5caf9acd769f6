"""The daily load as a stream over landed daily answers.

Run with ``availableNow`` after each day's fetch, it processes every answer
landed since the last run and stops.  Each micro-batch writes its raw, clean
and rejected rows into new folders of its own (``batch_id=N/attempt=A``) and
then a commit marker.  A batch that Spark replays after a failure writes a
new attempt; readers take one committed attempt per batch, so nothing is
overwritten and nothing is counted twice.  Keys are checked against the
clean table and against earlier committed batches.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbars import schemas
from marketbars.plans.daily import daily_answer_bars, new_daily_bars
from marketbars.streaming.batches import commit, read_batches


@dataclass
class DailyLoadTables:
    """Output folders of the daily load (partitioned by batch and attempt) and its commit log."""

    raw: str
    clean: str
    rejects: str
    commits: str


def daily_load_tables(root: str) -> DailyLoadTables:
    """The daily load's folders under ``root``."""
    return DailyLoadTables(*(f"{root}/{name}" for name in ("raw", "clean", "rejects", "commits")))


def loaded_bars(
    spark: SparkSession,
    tables: DailyLoadTables,
    folder: str | None = None,
    schema: T.StructType = schemas.CLEAN_BAR,
    before: int | None = None,
) -> DataFrame:
    """Committed rows of one output folder (clean by default), optionally from batches before ``before``."""
    return read_batches(spark, folder or tables.clean, schema, before, tables.commits)


def stream_daily_load(
    answers: DataFrame,
    clean_table: DataFrame,
    tables: DailyLoadTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load each landed daily answer once: raw first, then clean, rejects aside.

    ``clean_table`` is the existing clean daily table; bars whose key it or
    an earlier batch already holds are skipped.
    """
    spark = answers.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        bars = daily_answer_bars(batch).persist()
        earlier = loaded_bars(spark, tables, before=batch_id)
        known = clean_table.select("ticker", "date").unionByName(earlier.select("ticker", "date"))
        fresh, rejected = new_daily_bars(bars, known)
        fresh = fresh.persist()
        part = f"batch_id={batch_id}/attempt={attempt}"
        fresh.drop("transaction_id").write.parquet(f"{tables.raw}/{part}")
        fresh.write.parquet(f"{tables.clean}/{part}")
        rejected.write.parquet(f"{tables.rejects}/{part}")
        commit(spark, tables.commits, batch_id, attempt)
        fresh.unpersist()
        bars.unpersist()

    return (
        answers.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
