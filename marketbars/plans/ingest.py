"""The scheduled jobs from start to finish: request, fetch, land, judge, store.

Every raw answer is landed before anything is parsed.  A request carries the
time it is made for (a load day or a poll); several can run in one go, which
is how a missed day is caught up.  A request that already has an answer is
not sent again, and stores skip what they hold, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.functions.timecols import bucket_start, epoch_seconds_local
from marketbars.plans import backfill, bar_store
from marketbars.plans.backfill import BackfillTables, land_answers
from marketbars.plans.daily import new_daily_bars
from marketbars.sources import directory, payloads, requests, storage
from marketbars.sources.fetch import Transport, fetch_payloads

POLLED_BAR = T.StructType([T.StructField("poll", T.TimestampNTZType()), *schemas.BAR.fields])


def daily_request_list(companies: DataFrame, base_url: str, load_days: Sequence[dt.date]) -> DataFrame:
    """One daily-bar request per company and load day: load_day, ticker, url."""
    days = F.explode(F.array(*(F.lit(day) for day in load_days))).alias("load_day")
    cutoff = F.col("load_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(requests.DAILY_CUTOFF.hour))
    url = requests.request_url(base_url, requests.LONG_TERM_ENDPOINT, "D", F.col("ticker"), epoch_seconds_local(cutoff), 1)
    listed = companies.where("ticker IS NOT NULL").select("ticker").distinct()
    return listed.select(days, "ticker").withColumn("url", url)


def minute_request_list(snapshots: DataFrame, base_url: str, polls: Sequence[dt.datetime]) -> DataFrame:
    """One minute-bar request per poll and index member of that time: poll, ticker, url.

    A poll's members come from the latest usable membership answer fetched at
    or before it.  Answers are reduced to the last one before each poll; the
    window then runs over the polls, not over the answers.
    """
    spark = snapshots.sparkSession
    all_polls = F.array(*(F.lit(str(poll)).cast("timestamp_ntz") for poll in polls))
    usable = directory.usable_snapshots(snapshots)
    reached = F.array_min(F.filter(all_polls, lambda poll: poll >= F.col("fetched_at")))
    newest = usable.groupBy(reached.alias("poll")).agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("newest"))
    times = spark.range(1).select(F.explode(all_polls).alias("poll"))
    in_force = F.expr("max(newest) OVER (ORDER BY poll)").getField("snapshot_id").alias("snapshot_id")
    chosen = times.join(newest, "poll", "left").select("poll", in_force)
    members = usable.select("snapshot_id", F.explode("members.symbol").alias("ticker")).where("ticker IS NOT NULL")
    to = epoch_seconds_local(bucket_start(F.col("poll"), "1m")) + requests.POLL_SECOND
    url = requests.request_url(base_url, requests.INTRADAY_ENDPOINT, "1", F.col("ticker"), to, 1)
    return chosen.join(members.distinct(), "snapshot_id").select("poll", "ticker").withColumn("url", url)


def fetch_and_land(request_list: DataFrame, landed: str, transport: Transport | None = None, rate: float = 10.0) -> DataFrame:
    """Fetch the requests that have no answer yet, land every attempt, and return all landed attempts.

    ``rate`` is the number of requests per second over all tasks.
    """
    spark = request_list.sparkSession
    earlier = backfill.read_landed(spark, landed)
    answered = earlier.where("status = 200 AND body IS NOT NULL").select("url")  # error pages have bodies too
    land_answers(fetch_payloads(request_list.join(answered, "url", "left_anti"), transport, rate=rate), landed)
    return backfill.read_landed(spark, landed)


def deciding_answers(request_list: DataFrame, landed: DataFrame) -> DataFrame:
    """Each request with the body of its latest attempt, parsed, and the ``reason`` it gives no bar (else null)."""
    latest = F.struct("fetched_at", "attempt")
    bodies = landed.groupBy("url").agg(F.max_by("body", latest).alias("body"))
    return payloads.with_reason(request_list.join(bodies, "url", "left"))


def ingest_daily(
    request_list: DataFrame, tables: BackfillTables, clean_table: str, transport: Transport | None = None, rate: float = 10.0
) -> DataFrame:
    """Run the daily job for ``request_list`` and return how each request went.

    New bars go to the raw table and to ``clean_table``, each without the keys
    it already holds.  The result has load_day, ticker, ``reason`` and the
    bar's columns; requests with a reason are also written to the quarantine.
    """
    spark = request_list.sparkSession
    landed = fetch_and_land(request_list, tables.landed, transport, rate)
    answers = deciding_answers(request_list.select("load_day", "ticker", "url"), landed)
    judged = payloads.with_first_bar(answers).select(
        "load_day", "ticker", "url", "reason", F.col("payload.ticker").alias("body_ticker"), *payloads.bar_fields(F.col("bar"))
    )
    reason = F.coalesce("reason", F.when(F.col("date").isNull(), "no_bar"))
    judged = judged.withColumn("reason", reason).persist()  # parsed once for both tables, the quarantine and the result
    bars = schemas.as_bars(judged.where("reason IS NULL").withColumn("ticker", F.col("body_ticker")))
    bar_store.append_load(new_daily_bars(bars, backfill.read_backfilled(spark, tables))[0], tables)
    stored = storage.read_or_empty(spark, clean_table, schemas.CLEAN_BAR)
    storage.table_append(new_daily_bars(bars, stored)[0], clean_table, schemas.CLEAN_BAR)
    storage.append_new(judged.where("reason IS NOT NULL").select("load_day", "ticker", "url", "reason"), tables.quarantine, ["url"])
    values = (F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in schemas.BAR_COLUMNS[1:])
    return judged.select("load_day", "ticker", "reason", *values)


def ingest_minutes(
    request_list: DataFrame, landed: str, table: str, quarantine: str, transport: Transport | None = None, rate: float = 10.0
) -> DataFrame:
    """Run the minute job for ``request_list`` and return the minute table: poll and bar columns.

    An empty answer is stored as a placeholder with only poll and ticker.
    Polls and tickers that the table already holds are not added again.
    """
    spark = request_list.sparkSession
    answers = fetch_and_land(request_list, landed, transport, rate)
    judged = deciding_answers(request_list.select("poll", "ticker", "url"), answers)
    storage.append_new(judged.where("reason IS NOT NULL").select("poll", "ticker", "url", "reason"), quarantine, ["url"])
    bars = payloads.with_first_bar(judged.where("reason IS NULL"))
    storage.append_new(bars.select("poll", "ticker", *payloads.bar_fields(F.col("bar"))), table, ["poll", "ticker"])
    return storage.read_bar_table(spark, table, POLLED_BAR)
