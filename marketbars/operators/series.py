"""Per-ticker time-series analyses: moving averages, crossovers, returns, lags.

Each is a window over one ticker's bars in a total order (date, nulls last,
then the values) with a frame counted in rows.  A series is windowed
in chunks of ``chunk_rows`` rows plus the look-back the frames need (see
``layout``), so a ticker holding a large share of all rows is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions import percent_text, round2, safe_ratio
from marketbars.operators.layout import HALO, PART, SEQ, series_layout

# Sort keys that make the order of distinct bars total within a ticker.
_SERIES_KEYS = ["date", "close", "volume", "open", "high", "low"]
# Means of equal prices may differ by this share through rounding.
MEAN_TOLERANCE = 1e-10


def _series_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in _SERIES_KEYS]


def _for_ticker(bars: DataFrame, ticker: str | None) -> DataFrame:
    """``bars`` of one ticker when given; the filter reaches the scan, below the window."""
    return bars if ticker is None else bars.filter(F.col("ticker") == ticker)


def moving_average(
    bars: DataFrame, n: int = 30, chunk_rows: int | None = None, ticker: str | None = None
) -> DataFrame:
    """Mean close of each bar and up to ``n - 1`` bars before it, unrounded.

    Frames count rows, not days; early rows average what exists.
    """
    layout = series_layout(_for_ticker(bars, ticker), _series_order(), n - 1, chunk_rows)
    frame = layout.window().rowsBetween(1 - n, 0)
    out = layout.rows.select("ticker", "date", HALO, F.avg("close").over(frame).alias(f"sma_{n}"))
    return layout.finish(out)


def _crossover(bars: DataFrame, fast: int, slow: int, chunk_rows: int | None) -> DataFrame:
    """Both averages, ``position`` and the ``position_before`` of the row before, for every bar."""
    layout = series_layout(bars, _series_order(), max(fast, slow), chunk_rows)
    w = layout.window()
    fast_col, slow_col = f"sma_{fast}_days", f"sma_{slow}_days"
    out = layout.rows.select(
        "ticker",
        "close",
        "date",
        *_SERIES_KEYS[2:],
        PART,
        SEQ,
        HALO,
        F.avg("close").over(w.rowsBetween(1 - fast, 0)).alias(fast_col),
        F.avg("close").over(w.rowsBetween(1 - slow, 0)).alias(slow_col),
    )
    above = F.col(fast_col) - F.col(slow_col) > MEAN_TOLERANCE * F.abs(slow_col)
    placed = out.withColumn("position", F.when(above, 1).otherwise(0).cast("int"))
    return layout.finish(placed.withColumn("position_before", F.lag("position").over(w)))


def sma_crossover(
    bars: DataFrame, fast: int = 43, slow: int = 130, chunk_rows: int | None = None, ticker: str | None = None
) -> DataFrame:
    """Fast and slow moving averages of close and a position flag for every bar.

    ``position`` is 1 when the fast mean is above the slow one by more than
    floating-point error, else 0 (also while either is null).
    """
    out = _crossover(_for_ticker(bars, ticker), fast, slow, chunk_rows)
    return out.select("ticker", "close", "date", f"sma_{fast}_days", f"sma_{slow}_days", "position")


def sma_crossover_latest(
    bars: DataFrame,
    fast: int = 43,
    slow: int = 130,
    n: int = 15,
    chunk_rows: int | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Each ticker's ``n`` latest rows of ``sma_crossover``.

    The averages are computed over the whole history first, so kept rows use
    all earlier bars.  The newest-``n`` filter runs as a per-ticker limit
    before and after the shuffle.
    """
    out = _crossover(_for_ticker(bars, ticker), fast, slow, chunk_rows)
    newest_first = Window.partitionBy("ticker").orderBy(*[F.col(c).desc_nulls_first() for c in _SERIES_KEYS])
    return (
        out.withColumn("_rn", F.row_number().over(newest_first))
        .filter(F.col("_rn") <= n)
        .select("ticker", "close", "date", f"sma_{fast}_days", f"sma_{slow}_days", "position")
    )


def crossover_signals(bars: DataFrame, fast: int = 43, slow: int = 130, chunk_rows: int | None = None) -> DataFrame:
    """The bars where a ticker's crossover position changes, as ``buy`` or ``sell`` signals.

    A ticker's first bar gives no signal, so signals alternate and start with ``buy``.
    """
    changed = _crossover(bars, fast, slow, chunk_rows).where("position <> position_before")
    signal = F.when(F.col("position") == 1, "buy").otherwise("sell").alias("signal")
    return changed.select("ticker", "date", "close", f"sma_{fast}_days", f"sma_{slow}_days", signal)


def crossover_backtest(bars: DataFrame, fast: int = 43, slow: int = 130, chunk_rows: int | None = None) -> DataFrame:
    """What trading on the crossover would have earned per ticker, against holding the share.

    A trade buys at a ``buy`` signal's close and sells at the next signal's,
    or at the ticker's last close.  Growth is selling over buying price,
    multiplied over all trades (1 without trades); costs are ignored.  Bars
    without ticker, date or a positive close are left out.
    """
    priced = schemas.as_bars(bars).where("ticker IS NOT NULL AND date IS NOT NULL AND close > 0")
    signals = _crossover(priced, fast, slow, chunk_rows).where("position <> position_before")
    layout = series_layout(signals.select("ticker", *_SERIES_KEYS, "position"), _series_order(), 1, chunk_rows)
    bought = F.lag("close").over(layout.window())
    numbered = F.col(SEQ).alias("number")
    paired = layout.finish(layout.rows.select("ticker", "close", "position", HALO, numbered, bought.alias("bought")))
    gain = F.when(F.col("position") == 0, F.col("close") / F.col("bought"))
    trades = paired.groupBy("ticker").agg(
        F.count(gain).alias("closed"),
        F.count_if((F.col("position") == 0) & (F.col("close") > F.col("bought"))).alias("won"),
        F.product(gain).alias("growth"),
        F.max(F.struct("number", "position", "close")).alias("latest"),
    )
    ends = priced.groupBy("ticker").agg(
        F.min(F.struct("date", "close")).alias("first"), F.max(F.struct("date", "close")).alias("last")
    )
    is_open = F.coalesce(F.col("latest.position") == 1, F.lit(False))
    open_gain = F.when(is_open, F.col("last.close") / F.col("latest.close"))
    return ends.join(trades, "ticker", "left").select(
        "ticker",
        (F.coalesce("closed", F.lit(0)) + is_open.cast("bigint")).alias("trades"),
        (F.coalesce("won", F.lit(0)) + (is_open & (F.col("last.close") > F.col("latest.close"))).cast("bigint")).alias("wins"),
        (F.coalesce("growth", F.lit(1.0)) * F.coalesce(open_gain, F.lit(1.0))).alias("strategy_growth"),
        (F.col("last.close") / F.col("first.close")).alias("hold_growth"),
    )


def daily_returns(
    bars: DataFrame, chunk_rows: int | None = None, ticker: str | None = None, log_base: float = 10
) -> DataFrame:
    """Per bar: previous close, log return (base 10 by default) and percent change as text.

    The ratio is undefined when either close is null, the previous close is
    0 or the ratio is not positive; the log return is then null and the text
    a bare ``%``.
    """
    layout = series_layout(_for_ticker(bars, ticker), _series_order(), 1, chunk_rows)
    prev = F.lag("close").over(layout.window())
    lagged = layout.finish(layout.rows.select("ticker", "date", "close", HALO, prev.alias("previous_close")))
    ratio = safe_ratio(F.col("close"), F.col("previous_close"))
    return (
        lagged.withColumn("_r", F.when(ratio > 0, ratio))
        .withColumn("log_returns", round2(F.log10("_r") if log_base == 10 else F.log(float(log_base), "_r")))
        .withColumn("percentage_diff", percent_text((F.col("_r") - 1) * 100))
        .drop("_r")
    )


def month_major_lag(bars: DataFrame, chunk_rows: int | None = None, ticker: str | None = None) -> DataFrame:
    """Previous close when bars are ordered by month first and year second.

    This keeps the legacy report's odd order (all Januaries, then all
    Februaries, ...) and adds date and the values as final keys so the lag
    is deterministic.
    """
    order = [F.month("date").asc_nulls_last(), F.year("date").asc_nulls_last()] + _series_order()
    month_major = F.month("date") * 100_000 + F.year("date")
    layout = series_layout(_for_ticker(bars, ticker), order, 1, chunk_rows, month_major)
    out = layout.rows.select(
        "ticker",
        "close",
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        HALO,
        F.lag("close").over(layout.window()).alias("lag"),
    )
    return layout.finish(out)


def session_filter(bars: DataFrame) -> DataFrame:
    """Minute bars inside trading sessions.

    Monday to Friday, 09:00:00-11:59:59 and 13:00:00-14:59:59 local time.  A
    null date is dropped; repeats and revisions are kept.
    """
    hour = F.hour("date")
    weekday = F.weekday("date")  # 0 = Monday
    in_session = (weekday <= 4) & (hour.isin(9, 10, 11) | hour.isin(13, 14))
    return bars.filter(F.col("date").isNotNull() & in_session)


_DISTINCT = "(SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)"
_SERIES_ORDER_SQL = (
    "date ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST, open ASC NULLS LAST, "
    "high ASC NULLS LAST, low ASC NULLS LAST"
)
_NEWEST_FIRST_SQL = (
    "date DESC NULLS FIRST, close DESC NULLS FIRST, volume DESC NULLS FIRST, open DESC NULLS FIRST, "
    "high DESC NULLS FIRST, low DESC NULLS FIRST"
)


def _round2_sql(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,8)), 2) AS DOUBLE)"


# Reference SQL (DuckDB) over the raw tables.
MOVING_AVERAGE_30_SQL = f"""
SELECT ticker, date,
       avg(close) OVER (PARTITION BY ticker ORDER BY {_SERIES_ORDER_SQL} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS sma_30
FROM {_DISTINCT}
"""

_CROSSOVER_SQL = f"""
SELECT ticker, close, date, volume, open, high, low,
       avg(close) OVER (PARTITION BY ticker ORDER BY {_SERIES_ORDER_SQL} ROWS BETWEEN 42 PRECEDING AND CURRENT ROW)
         AS sma_43_days,
       avg(close) OVER (PARTITION BY ticker ORDER BY {_SERIES_ORDER_SQL} ROWS BETWEEN 129 PRECEDING AND CURRENT ROW)
         AS sma_130_days
FROM {_DISTINCT}
"""

_ABOVE_SQL = f"sma_43_days - sma_130_days > {MEAN_TOLERANCE} * abs(sma_130_days)"

SMA_CROSSOVER_SQL = f"""
SELECT ticker, close, date, sma_43_days, sma_130_days,
       CAST(CASE WHEN {_ABOVE_SQL} THEN 1 ELSE 0 END AS INTEGER) AS position
FROM ({_CROSSOVER_SQL})
"""

SMA_CROSSOVER_LATEST_SQL = f"""
SELECT ticker, close, date, sma_43_days, sma_130_days, position FROM (
  SELECT *, CAST(CASE WHEN {_ABOVE_SQL} THEN 1 ELSE 0 END AS INTEGER) AS position,
         row_number() OVER (PARTITION BY ticker ORDER BY {_NEWEST_FIRST_SQL}) AS rn
  FROM ({_CROSSOVER_SQL}))
WHERE rn <= 15
"""

CROSSOVER_SIGNALS_SQL = f"""
SELECT ticker, date, close, sma_43_days, sma_130_days, CASE WHEN position = 1 THEN 'buy' ELSE 'sell' END AS signal
FROM (SELECT *, lag(position) OVER (PARTITION BY ticker ORDER BY {_SERIES_ORDER_SQL}) AS before
      FROM (SELECT *, CASE WHEN {_ABOVE_SQL} THEN 1 ELSE 0 END AS position FROM ({_CROSSOVER_SQL})))
WHERE position <> before
"""

DAILY_RETURNS_SQL = f"""
SELECT ticker, date, close, previous_close,
       {_round2_sql('log10(r)')} AS log_returns,
       coalesce(CAST(round(CAST((r - 1) * 100 AS DECIMAL(28,8)), 2) AS VARCHAR), '') || '%' AS percentage_diff
FROM (
  SELECT *, CASE WHEN previous_close <> 0 AND close / previous_close > 0 THEN close / previous_close END AS r
  FROM (SELECT ticker, date, close,
               lag(close) OVER (PARTITION BY ticker ORDER BY {_SERIES_ORDER_SQL}) AS previous_close
        FROM {_DISTINCT}))
"""

MONTH_MAJOR_LAG_SQL = f"""
SELECT ticker, close, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       lag(close) OVER (PARTITION BY ticker ORDER BY month(date) ASC NULLS LAST, year(date) ASC NULLS LAST,
                        {_SERIES_ORDER_SQL}) AS lag
FROM {_DISTINCT}
"""

SESSION_FILTER_SQL = """
SELECT ticker, open, high, low, close, volume, date FROM intraday_bars
WHERE date IS NOT NULL AND isodow(date) <= 5 AND hour(date) IN (9, 10, 11, 13, 14)
"""
