"""History backfill: every listed company's daily history into the raw table.

The job builds one request per company, fetches them on the executors,
lands every raw answer, and only then parses: the landed answers are the
record, so a rerun or a repair never calls the API again.  Each request's
bars come from its latest usable attempt; requests without one are
quarantined with the reason of their latest attempt.

Each load run writes its bars into a folder of its own (``load=<run>``),
then the urls it loaded to the ledger, then a commit marker.  Readers and
the next run trust only committed runs, so a run that stops half-way is
ignored and its requests are loaded again; nothing is ever overwritten or
deleted, and a rerun over the same landed answers appends nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.sources import payloads, requests
from marketbars.sources.fetch import Transport, fetch_payloads
from marketbars.sources.storage import read_or_empty

LEDGER = T.StructType([T.StructField("url", T.StringType()), T.StructField("load", T.StringType())])
LANDED = T.StructType([*schemas.BAR_RESPONSE.fields, T.StructField("attempt", T.IntegerType())])
COMMITS = T.StructType([T.StructField("load", T.StringType())])


@dataclass
class BackfillTables:
    """Folders the backfill writes: landed answers, raw bars, quarantine, ledger, commits."""

    landed: str
    raw: str
    quarantine: str
    ledger: str
    commits: str


def backfill_tables(root: str) -> BackfillTables:
    """The backfill's folders under ``root``."""
    return BackfillTables(*(f"{root}/{name}" for name in ("landed", "raw", "quarantine", "ledger", "commits")))


def land_answers(attempts: DataFrame, landed: str) -> None:
    """Append fetched attempts to the landed-answer table, each with a stable id."""
    rid = F.xxhash64("url", "attempt", "fetched_at", "status", "body", "error")
    attempts.select(
        rid.alias("response_id"), "ticker", "url", "status", "body", "error", "fetched_at", "attempt"
    ).write.mode("append").parquet(landed)


def failed_requests(answers: DataFrame) -> DataFrame:
    """Backfill requests without any usable attempt, with their latest attempt's reason."""
    backfill = answers.filter(payloads.is_backfill(F.col("url")))
    usable_urls = payloads.usable_answers(backfill).select("url").distinct()
    failed = backfill.join(usable_urls, "url", "left_anti")
    reasons = payloads.quarantine_payloads(failed)
    latest = failed.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("k"))
    return reasons.join(latest.select(F.col("k.response_id").alias("response_id")), "response_id", "left_semi")


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """All landed attempts, each with its number."""
    return read_or_empty(spark, landed, LANDED)


def committed_loads(spark: SparkSession, tables: BackfillTables) -> DataFrame:
    """Ids of the load runs that finished."""
    return read_or_empty(spark, tables.commits, COMMITS).distinct()


def loaded_urls(spark: SparkSession, tables: BackfillTables) -> DataFrame:
    """Request urls whose bars a finished run appended."""
    ledger = read_or_empty(spark, tables.ledger, LEDGER)
    return ledger.join(committed_loads(spark, tables), "load", "left_semi").select("url")


def read_backfilled(spark: SparkSession, tables: BackfillTables) -> DataFrame:
    """The raw bars of finished load runs, with the bar columns."""
    raw_schema = T.StructType(schemas.BAR.fields + [T.StructField("load", T.StringType())])
    raw = read_or_empty(spark, tables.raw, raw_schema)
    return schemas.as_bars(raw.join(committed_loads(spark, tables), "load", "left_semi"))


def write_load(bars: DataFrame, tables: BackfillTables, load: str) -> None:
    """Write ``bars`` as load ``load`` of the raw table, then its commit marker.

    The rows' own folder name is new at every try, so a try that stopped
    half-way is never counted, even when the same load is written again.
    """
    attempt = f"{load}.{uuid.uuid4().hex}"
    bars.withColumn("load", F.lit(attempt)).write.mode("append").partitionBy("load").parquet(tables.raw)
    bars.sparkSession.createDataFrame([(attempt,)], COMMITS).write.mode("append").parquet(tables.commits)


def load_backfill(answers: DataFrame, tables: BackfillTables) -> str:
    """Parse landed backfill answers not loaded before and append their bars; return the run id.

    Quarantined requests are not marked loaded, so answers landed for them
    later are picked up by the next run.
    """
    spark = answers.sparkSession
    run = uuid.uuid4().hex
    pending = answers.filter(payloads.is_backfill(F.col("url"))).join(loaded_urls(spark, tables), "url", "left_anti")
    chosen = payloads.latest_successful_attempts(pending).persist()
    bars = schemas.as_bars(payloads.explode_bars(chosen)).withColumn("load", F.lit(run))
    bars.write.mode("append").partitionBy("load").parquet(tables.raw)
    failed_requests(pending).withColumn("load", F.lit(run)).write.mode("append").parquet(tables.quarantine)
    chosen.select("url").distinct().withColumn("load", F.lit(run)).write.mode("append").parquet(tables.ledger)
    spark.createDataFrame([(run,)], COMMITS).write.mode("append").parquet(tables.commits)
    chosen.unpersist()
    return run


def run_backfill(
    companies: DataFrame,
    base_url: str,
    end,
    tables: BackfillTables,
    transport: Transport | None = None,
    count_back: int = 365,
    max_attempts: int = 5,
    rate: float = 10.0,
    as_of=None,
) -> DataFrame:
    """Request, fetch, land and load the daily history up to ``end`` of every company not loaded before."""
    spark = companies.sparkSession
    reqs = requests.history_requests(companies, base_url, "D", end, count_back, as_of)
    reqs = reqs.join(loaded_urls(spark, tables), "url", "left_anti")
    land_answers(fetch_payloads(reqs, transport, max_attempts=max_attempts, rate=rate), tables.landed)
    load_backfill(spark.read.schema(schemas.BAR_RESPONSE).parquet(tables.landed), tables)
    return read_backfilled(spark, tables)


# Reference SQL (DuckDB) for the bars a backfill appends from landed answers.
BACKFILL_HISTORY_SQL = f"""
WITH usable AS (
  SELECT * FROM {payloads.answers_with_data_sql("(SELECT * FROM bar_responses WHERE url LIKE '%countBack=365%')")}
  WHERE json_extract_string(body, '$.ticker') IS NOT NULL
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM usable) WHERE rn = 1
)
SELECT ticker, open, high, low, close, volume, date FROM ({payloads.explode_bars_sql("chosen")})
"""
