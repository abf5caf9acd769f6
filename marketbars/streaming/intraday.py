"""Streaming the minute bars.

* ``stream_intraday``: landed minute answers -> the intraday table.  Each
  answer of a current index member gives its first bar, or a placeholder
  when the answer was empty, exactly as the poller stores them.
* ``stream_dedup``: the intraday table -> its exact repeats removed as they
  arrive, by comparing each batch with what is stored for its days.
* ``stream_bars``: the intraday table -> 5-minute (or other) bars, each
  bucket emitted once, when the watermark passes its end.

All sinks are Parquet folders with a checkpoint, so a restarted query
resumes where it stopped and neither loses nor repeats output.  The first is
read with ``streaming.batches.read_batches``, the second is a ``DayStore``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars import schemas
from marketbars.operators.resample import normalize_interval, ohlcv_of_bars, resample_bars
from marketbars.sources import directory, payloads
from marketbars.streaming.batches import write_batch
from marketbars.streaming.day_store import DayStore
from marketbars.streaming.sources import event_time, wall_clock

BAR_COLUMNS = list(schemas.BAR_COLUMNS)

#: How long after the latest bar an older one may still come and be checked for repeats.
DEDUP_DELAY = dt.timedelta(days=2)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_WINDOW_LENGTH = {"1m": "1 minute", "5m": "5 minutes", "10m": "10 minutes", "15m": "15 minutes",
                  "30m": "30 minutes", "60m": "1 hour", "1h": "1 hour"}


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink)
    )


def _start_batches(
    df: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def member_minute_bars(answers: DataFrame, members: DataFrame) -> DataFrame:
    """First bars (or placeholders) of minute answers whose body ticker is an index member.

    ``members`` is a small static table (the index has a fixed number of
    members); a ``left_semi`` join keeps only their answers.
    """
    minute = answers.filter(payloads.is_minute_poll(F.col("url")))
    usable = payloads.with_first_bar(payloads.usable_answers(minute))
    bars = usable.select(F.col("payload.ticker").alias("ticker"), *payloads.bar_fields(F.col("bar")))
    current = members.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return bars.join(current, "ticker", "left_semi").select(*BAR_COLUMNS)


def stream_intraday(
    answers: DataFrame,
    members: Callable[[], DataFrame],
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each member's polled minute bar to the intraday table at ``sink``.

    ``answers`` is a stream of landed answers; placeholders are appended too,
    as the intraday table keeps every stored poll answer.  ``members`` reads
    the current members and is called for every micro-batch, so a change of
    the index counts without a restart.  The default trigger polls once a minute.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(member_minute_bars(batch, members()), sink, batch_id)

    return _start_batches(answers, add, checkpoint, trigger)


def split_late(bars: DataFrame, latest: dt.datetime | None, delay: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """The distinct dated ``bars``: those in time, and those more than ``delay`` older than ``latest``."""
    distinct = schemas.as_bars(bars).where("date IS NOT NULL").distinct()
    if latest is None:
        return distinct, distinct.limit(0)
    oldest = F.lit((latest - delay).isoformat()).cast("timestamp_ntz")
    return distinct.where(F.col("date") >= oldest), distinct.where(F.col("date") < oldest)


def stream_dedup(
    bars: DataFrame, store: DayStore, late: str, checkpoint: str, delay: dt.timedelta = DEDUP_DELAY, trigger: dict | None = None
) -> StreamingQuery:
    """Add the bars of a stream to ``store`` without exact repeats.

    What has been seen is the store itself.  A batch is compared with the
    days of its own bars, and bars that come more than ``delay`` after the
    latest one of earlier batches go to ``late`` (read with ``read_batches``),
    so days that lie further back are never read again.  Repeats within a
    batch collapse inside each task before the shuffle.  A revision (same
    ticker and minute, another close or volume) is a separate row.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        in_time, too_late = split_late(batch.persist(), store.latest(before=batch_id), delay)
        days = [r.day for r in in_time.select(F.col("date").cast("date").alias("day")).distinct().collect()]
        store.add(in_time.subtract(store.bars(days, before=batch_id)), batch_id)
        if not too_late.isEmpty():
            write_batch(too_late, late, batch_id)
        batch.unpersist()

    return _start_batches(bars, add, checkpoint, trigger)


def stream_undated(bars: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set aside the rows of a bar stream that have no date, appended to ``sink`` as they come.

    They cannot be placed in event time, so the de-duplication skips them;
    this keeps them for inspection instead of losing them.
    """
    undated = bars.filter(F.col("date").isNull()).select(*BAR_COLUMNS)
    return _start(undated, sink, checkpoint, trigger or {"processingTime": "1 minute"})


def bars_stream(bars: DataFrame, interval: str = "5m", delay: str = "1 hour") -> DataFrame:
    """Minute bars rolled up to ``interval`` buckets as they stream in.

    Exact repeats count once and rows without ticker or date are dropped, as
    in the batch roll-up.  The state holds one row per open bucket with the set
    of its distinct bars, at most a few per minute; copies collapse inside each
    task before the shuffle (a bar stored thousands of times costs one entry
    per task).  In append mode each bucket is emitted once, after the
    watermark (latest event time minus ``delay``) passes its end.
    """
    timed = (
        bars.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .withColumn("_event", event_time(F.col("date")))
        .withWatermark("_event", delay)
    )
    # Adding 0.0 turns -0.0 into 0.0, so that the two count as one value in a set, too.
    prices = ((F.col(c) + F.lit(0.0)).alias(c) for c in ("open", "high", "low", "close"))
    length = _WINDOW_LENGTH[normalize_interval(interval)]
    buckets = timed.groupBy("ticker", F.window("_event", length).alias("w")).agg(
        F.collect_set(F.struct(*prices, "volume", "date")).alias("bars")
    )
    return buckets.select("ticker", *ohlcv_of_bars(F.col("bars")), wall_clock(F.col("w.start")).alias("date"))


def stream_bars(
    bars: DataFrame, sink: str, checkpoint: str, interval: str = "5m", delay: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Write ``bars_stream`` to ``sink``; each bucket is written once, when final.

    Open buckets are kept in RocksDB on the executors' disks, not in their memory.
    """
    spark = bars.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return _start(bars_stream(bars, interval, delay), sink, checkpoint, trigger or {"processingTime": "1 minute"})
    finally:
        spark.conf.set(_STATE_STORE, before)


def current_bars(
    emitted: DataFrame, source: DataFrame, watermark, interval: str = "5m", delay: str = "1 hour"
) -> DataFrame:
    """Final buckets from the stream's sink plus the still-open ones, computed on demand.

    Buckets the stream already emitted are final.  Buckets it has not yet
    emitted can only hold bars at or after the watermark minus the delay, so
    they are rolled up from that recent slice of ``source`` only (the bound
    reaches the Parquet scan) and added where the sink has no row yet.
    """
    recent = source
    if watermark is not None:
        bound = F.lit(watermark).cast("timestamp_ntz") - F.expr(f"INTERVAL {_delay_seconds(delay) * 2} SECONDS")
        recent = source.filter(F.col("date") >= bound)
    open_buckets = resample_bars(recent, interval).join(emitted.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return emitted.select(*BAR_COLUMNS).unionByName(open_buckets)


def _delay_seconds(delay: str) -> int:
    amount, unit = delay.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(amount) * scale[unit.rstrip("s")]


# Reference SQL (DuckDB) for the final contents of each stream's sink.
INTRADAY_STREAM_SQL = f"""
WITH minute AS (
  SELECT * FROM {payloads.answers_with_data_sql("(SELECT * FROM bar_responses WHERE regexp_matches(url, '[?&]resolution=1(&|#|$)'))")}
)
SELECT ticker, open, high, low, close, volume, date FROM ({payloads.first_bar_sql("minute")})
WHERE ticker IN (SELECT ticker FROM ({directory.INDEX_REFRESH_SQL}))
"""

INTRADAY_DEDUP_STREAM_SQL = """
SELECT DISTINCT ticker, open, high, low, close, volume, date FROM intraday_bars WHERE date IS NOT NULL
"""
