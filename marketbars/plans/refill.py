"""Filling gaps in the stored daily history from start to finish.

The trading days that a ticker lacks are found, requested as one run each,
and every bar of the answers that lies in its gap is stored.  A rerun finds
only what the price service itself lacks, gets nothing new for it and adds
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.plans import bar_store
from marketbars.plans.backfill import BackfillTables, read_backfilled
from marketbars.plans.ingest import deciding_answers, fetch_and_land
from marketbars.operators.coverage import history_gaps
from marketbars.schemas import BAR_COLUMNS
from marketbars.sources import payloads, requests, storage
from marketbars.sources.fetch import Transport


def refill_request_list(stored: DataFrame, base_url: str, trading_days: DataFrame | None = None) -> DataFrame:
    """One request for each gap in the ``stored`` bars: ticker, first_day, last_day, n_days, url."""
    return requests.refill_requests(history_gaps(stored, trading_days=trading_days), base_url)


def refill_history(
    request_list: DataFrame, tables: BackfillTables, transport: Transport | None = None, rate: float = 10.0
) -> DataFrame:
    """Send the requests, store the bars that fill their gaps in the raw table, and return these with their url.

    Every raw answer is landed before it is parsed.  Requests whose answer
    gives no bars at all go to the quarantine with the reason.  Bars of other
    days, and days that the raw table holds by now, are left out.

    The gaps behind the requests are searched once and each answer is parsed
    once, as both are kept while the steps that follow read them.
    """
    spark = request_list.sparkSession
    request_list = request_list.persist()
    landed = fetch_and_land(request_list, tables.landed, transport, rate)
    judged = deciding_answers(request_list.select("ticker", "url", "first_day", "last_day"), landed).drop("body").persist()
    storage.append_new(judged.where("reason IS NOT NULL").select("ticker", "url", "reason"), tables.quarantine, ["url"])

    bars = payloads.with_every_bar(judged.where("reason IS NULL AND payload.ticker = ticker"))
    bars = bars.select("ticker", "url", "first_day", "last_day", "bar.*")
    day = F.col("date").cast("date")
    filling = bars.where(day.between(F.col("first_day"), F.col("last_day"))).select(*BAR_COLUMNS, "url").distinct()
    held = read_backfilled(spark, tables).select("ticker", F.col("date").cast("date").alias("day")).distinct()
    new = filling.withColumn("day", day).join(held, ["ticker", "day"], "left_anti").drop("day")

    run = f"{tables.raw}_refilled/{uuid.uuid4().hex}"
    new.write.parquet(run)
    judged.unpersist()
    request_list.unpersist()
    added = spark.read.schema(new.schema).parquet(run)
    bar_store.append_load(added, tables)
    return added


def missing_days(tables: BackfillTables, stored: DataFrame, trading_days: DataFrame | None = None) -> DataFrame:
    """The gaps that are left once the raw table's bars are added to ``stored``."""
    return history_gaps(stored, read_backfilled(stored.sparkSession, tables), trading_days=trading_days)
