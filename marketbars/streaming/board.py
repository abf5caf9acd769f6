"""The live board of the index: each member's day so far against its previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars import schemas
from marketbars.streaming.day_store import DayStore

_VALUES = ["volume", "close", "high", "low", "open"]


def latest_day_minutes(bars: DataFrame) -> DataFrame:
    """One row per ticker and minute of each ticker's latest day: the one with the largest volume.

    Applying it again to its own output, alone or with other bars, gives the same rows.
    """
    known = bars.where("ticker IS NOT NULL AND date IS NOT NULL")
    minutes = known.groupBy("ticker", "date").agg(F.max(F.struct(*_VALUES)).alias("bar")).select("ticker", "date", "bar.*")
    latest = known.groupBy("ticker").agg(F.max("date").cast("date").alias("day"))
    return schemas.as_bars(minutes.join(latest, "ticker").where(F.col("date").cast("date") == F.col("day")))


def stream_board(bars: DataFrame, store: DayStore, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the minutes that the board needs in ``store`` as bars stream in."""

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(latest_day_minutes(batch), batch_id)

    return (
        bars.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def board_minutes(store: DayStore, members: DataFrame) -> DataFrame:
    """The stored minutes from the newest day back to one at which every member has a bar.

    The number of days read doubles until all members are found, so a look at
    the board reads the last day as a rule, and all days only for a member
    that has never traded.
    """
    wanted, days, read = members.select("ticker").distinct(), store.days(), 1
    while read < len(days) and not wanted.join(store.bars(days[:read]), "ticker", "left_anti").isEmpty():
        read *= 2
    return store.bars(days[:read])


def index_board(minutes: DataFrame, daily: DataFrame, members: DataFrame) -> DataFrame:
    """One row per index member: its latest day's open, high, low, last price and volume, and the change in percent.

    The previous close is the member's latest known daily close before that
    day.  Members without minute bars have only their ticker.
    """
    current = members.select("ticker").distinct()
    so_far = latest_day_minutes(minutes.join(current, "ticker", "left_semi")).groupBy("ticker").agg(
        F.max("date").cast("date").alias("day"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("last_price"),
        F.sum("volume").alias("volume"),
    )
    closes = (
        daily.where("close IS NOT NULL")
        .select("ticker", "date", "volume", "close")
        .join(so_far.select("ticker", "day"), "ticker")
        .where(F.col("date").cast("date") < F.col("day"))
        .groupBy("ticker")
        .agg(F.max(F.struct("date", "volume", "close")).getField("close").alias("previous_close"))
    )
    change = F.when(F.col("previous_close") != 0, (F.col("last_price") / F.col("previous_close") - 1) * 100)
    return current.join(so_far, "ticker", "left").join(closes, "ticker", "left").withColumn("change_pct", change)


# Reference SQL (DuckDB), given the SQL of the current members.
def index_board_sql(members_sql: str) -> str:
    """Reference SQL (DuckDB) for the board of the members that ``members_sql`` returns."""
    return f"""
WITH members AS ({members_sql}), minutes AS (
  SELECT * FROM (
    SELECT *, CAST(date AS DATE) AS day, max(CAST(date AS DATE)) OVER (PARTITION BY ticker) AS last_day,
           row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST,
                              high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS rn
    FROM intraday_bars WHERE ticker IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1 AND day = last_day
), so_far AS (
  SELECT ticker, day, first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY date DESC) AS last_price, CAST(sum(volume) AS BIGINT) AS volume
  FROM minutes GROUP BY ticker, day
), closes AS (
  SELECT * FROM (
    SELECT d.ticker, d.close AS previous_close, row_number() OVER (
             PARTITION BY d.ticker ORDER BY d.date DESC, d.volume DESC NULLS LAST, d.close DESC) AS rn
    FROM daily_bars d JOIN so_far s ON s.ticker = d.ticker AND CAST(d.date AS DATE) < s.day
    WHERE d.close IS NOT NULL)
  WHERE rn = 1
)
SELECT ticker, day, open, high, low, last_price, volume, previous_close,
       CASE WHEN previous_close <> 0 THEN (last_price / previous_close - 1) * 100 END AS change_pct
FROM members LEFT JOIN so_far USING (ticker) LEFT JOIN closes USING (ticker)
"""
