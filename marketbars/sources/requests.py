"""Building request lists for the price API.

A request is a ticker and a url: the base url, the endpoint, then
``resolution``, ``ticker``, ``type=stock``, ``to`` (epoch seconds of the last
bar wanted) and ``countBack`` (how many bars), in that order.  Cut-off times
are parameters in the market's wall-clock time (UTC+7); no builder reads the
clock, so a request list can be rebuilt exactly for any past run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.timecols import MARKET_UTC_OFFSET_HOURS, epoch_seconds_local

# Resolutions served by the intraday endpoint; every other one by the long-term endpoint.
INTRADAY_RESOLUTIONS = ("1", "5", "10", "30", "60")
INTRADAY_ENDPOINT = "bars"
LONG_TERM_ENDPOINT = "bars-long-term"

# Time of day at which the daily bar of a session is requested.
DAILY_CUTOFF = dt.time(21, 0)
# Second of the minute at which a minute poll's bar is requested.
POLL_SECOND = 49


def local_epoch_seconds(wall_clock: dt.datetime, offset_hours: int = MARKET_UTC_OFFSET_HOURS) -> int:
    """Unix epoch seconds of a market wall-clock time."""
    utc = wall_clock.replace(tzinfo=dt.timezone(dt.timedelta(hours=offset_hours)))
    return int(utc.timestamp())


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def request_url(base_url: str, endpoint: str, resolution: str, ticker: Column, to: Column | int, count_back: Column | int) -> Column:
    """The url column for ``ticker``; ``to`` and ``count_back`` are columns or fixed numbers."""
    prefix = f"{base_url.rstrip('/')}/{endpoint}?resolution={resolution}&ticker="
    to, count_back = (v.cast("string") if isinstance(v, Column) else F.lit(str(v)) for v in (to, count_back))
    return F.concat(F.lit(prefix), ticker, F.lit("&type=stock&to="), to, F.lit("&countBack="), count_back)


def _distinct_tickers(df: DataFrame) -> DataFrame:
    return df.select("ticker").filter(F.col("ticker").isNotNull()).distinct()


def history_end(end, as_of=None) -> dt.datetime:
    """Midnight of the history's last day.

    ``end`` is a date, or a negative whole number of days before ``as_of``'s
    day (``-7`` is a week before it); ``None`` means ``as_of``'s day itself.
    """
    if end is None or isinstance(end, int):
        if as_of is None:
            raise ValueError("a relative or missing end needs as_of")
        days = 0 if end is None else abs(end)
        day = _as_datetime(as_of) - dt.timedelta(days=days)
    else:
        day = _as_datetime(end)
    return day.replace(hour=0, minute=0, second=0, microsecond=0)


def history_requests(
    tickers: DataFrame, base_url: str, interval: str, end, count_back: int = 365, as_of=None
) -> DataFrame:
    """One history request per distinct non-null ticker.

    The request ends at midnight (market time) of ``history_end(end, as_of)``.
    Resolutions 1, 5, 10, 30 and 60 go to the intraday endpoint, any other
    (``D``, ``W``, ``15`` ...) to the long-term one.
    """
    endpoint = INTRADAY_ENDPOINT if str(interval) in INTRADAY_RESOLUTIONS else LONG_TERM_ENDPOINT
    to = local_epoch_seconds(history_end(end, as_of))
    return _distinct_tickers(tickers).select(
        "ticker", request_url(base_url, endpoint, str(interval), F.col("ticker"), to, count_back).alias("url")
    )


def daily_cutoff(as_of) -> dt.datetime:
    """21:00 of ``as_of``'s day, or of the next day when ``as_of`` is later than 21:00."""
    moment = _as_datetime(as_of)
    cutoff = dt.datetime.combine(moment.date(), DAILY_CUTOFF)
    return cutoff + dt.timedelta(days=1) if moment > cutoff else cutoff


def daily_requests(companies: DataFrame, base_url: str, as_of) -> DataFrame:
    """One daily-bar request per listed company, ending at the load day's 21:00."""
    to = local_epoch_seconds(daily_cutoff(as_of))
    return _distinct_tickers(companies).select(
        "ticker", request_url(base_url, LONG_TERM_ENDPOINT, "D", F.col("ticker"), to, 1).alias("url")
    )


def refill_requests(gaps: DataFrame, base_url: str) -> DataFrame:
    """``gaps`` (ticker, first_day, last_day, n_days) with the request that fetches each gap's bars."""
    cutoff = F.col("last_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(DAILY_CUTOFF.hour))
    url = request_url(base_url, LONG_TERM_ENDPOINT, "D", F.col("ticker"), epoch_seconds_local(cutoff), F.col("n_days"))
    return gaps.withColumn("url", url)


def poll_time(as_of) -> dt.datetime:
    """The poll's cut-off: ``as_of`` with its seconds set to 49."""
    return _as_datetime(as_of).replace(second=POLL_SECOND, microsecond=0)


def intraday_requests(members: DataFrame, base_url: str, as_of) -> DataFrame:
    """One one-minute-bar request per index member for the poll at ``as_of``."""
    to = local_epoch_seconds(poll_time(as_of))
    return _distinct_tickers(members).select(
        "ticker", request_url(base_url, INTRADAY_ENDPOINT, "1", F.col("ticker"), to, 1).alias("url")
    )


def requests_sql(tickers_sql: str, base_url: str, endpoint: str, resolution: str, to: int, count_back: int) -> str:
    """Reference SQL (DuckDB) for a request list over the tickers ``tickers_sql`` returns."""
    prefix = f"{base_url.rstrip('/')}/{endpoint}?resolution={resolution}&ticker="
    return f"""
SELECT ticker, '{prefix}' || ticker || '&type=stock&to={to}&countBack={count_back}' AS url
FROM (SELECT DISTINCT ticker FROM ({tickers_sql}) WHERE ticker IS NOT NULL)
"""


def history_requests_sql(base_url: str, interval: str, end, count_back: int = 365) -> str:
    """Reference SQL (DuckDB) for ``history_requests`` over the raw daily table's tickers."""
    endpoint = INTRADAY_ENDPOINT if str(interval) in INTRADAY_RESOLUTIONS else LONG_TERM_ENDPOINT
    return requests_sql("SELECT ticker FROM daily_bars", base_url, endpoint, str(interval),
                        local_epoch_seconds(history_end(end)), count_back)


def daily_requests_sql(companies_sql: str, base_url: str, as_of) -> str:
    """Reference SQL (DuckDB) for ``daily_requests`` over the companies ``companies_sql`` returns."""
    return requests_sql(companies_sql, base_url, LONG_TERM_ENDPOINT, "D", local_epoch_seconds(daily_cutoff(as_of)), 1)


def intraday_requests_sql(members_sql: str, base_url: str, as_of) -> str:
    """Reference SQL (DuckDB) for ``intraday_requests`` over the members ``members_sql`` returns."""
    return requests_sql(members_sql, base_url, INTRADAY_ENDPOINT, "1", local_epoch_seconds(poll_time(as_of)), 1)
