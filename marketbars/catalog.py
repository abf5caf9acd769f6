"""Every named job as a function of ``(spark, root)``.

``root`` is a folder that holds one Parquet dataset per table
(``daily_bars.parquet``, ``intraday_bars.parquet``, ``bar_responses.parquet``,
``directory_pages.parquet``, ``index_snapshots.parquet``,
``price_fixes.parquet``).  Each function reads the tables it needs, runs the
job over all of their rows and returns a lazy DataFrame.  Jobs that write
(loads, snapshots, layouts, streams) write into a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.operators import clean, coverage, liquidity, resample, series, stats
from marketbars.plans import backfill, bar_store, history, listings, views
from marketbars.plans import daily as daily_plan
from marketbars.session import work_dir
from marketbars.sources import directory, payloads, requests, storage
from marketbars.sources.tables import daily_bars, intraday_bars, read_table, table_path
from marketbars.streaming import daily as daily_stream
from marketbars.streaming import board, intraday
from marketbars.streaming.batches import read_batches
from marketbars.streaming.day_store import DayStore
from marketbars.streaming.sources import read_stream


def _clean(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows of the raw daily table, which the analyses read."""
    return clean.dedup_bars(daily_bars(spark, root))


def companies(spark: SparkSession, root: str) -> DataFrame:
    """The current company list."""
    return directory.directory_refresh(read_table(spark, root, "directory_pages"))


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_responses")


# Liquidity -----------------------------------------------------------------


def top_liquidity(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most traded tickers of each year since 2016, ranked."""
    return liquidity.top_liquidity(_clean(spark, root))


def top_liquidity_named(spark: SparkSession, root: str) -> DataFrame:
    """``top_liquidity`` with company names from the latest directory pages."""
    return liquidity.top_liquidity_named(_clean(spark, root), companies(spark, root))


def inactive_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose last bar is before the table's latest date."""
    return liquidity.inactive_tickers(_clean(spark, root))


def illiquid_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with at least 20 zero-volume bars in the last 30 days."""
    return liquidity.illiquid_tickers(_clean(spark, root), 30, 20)


def illiquid_tickers_10(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with at least 10 zero-volume bars in the last 30 days."""
    return liquidity.illiquid_tickers(_clean(spark, root), 30, 10)


def bad_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """Inactive and illiquid tickers in one list with the reason."""
    return liquidity.bad_companies_report(_clean(spark, root))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total volume per ticker and calendar month."""
    return liquidity.monthly_volume(_clean(spark, root))


def monthly_volume_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of monthly volume from the previous observed month."""
    return liquidity.monthly_volume_change(_clean(spark, root))


# Statistics ----------------------------------------------------------------


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, ticker count and date extent of the clean daily table."""
    return stats.dataset_profile(_clean(spark, root))


def dataset_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Row count, estimated ticker count and date extent of the raw minute table."""
    return stats.dataset_profile_approx(intraday_bars(spark, root))


def ticker_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker mean prices and volume, and total volume."""
    return stats.ticker_averages(_clean(spark, root))


def top_tickers(spark: SparkSession, root: str) -> DataFrame:
    """The ten tickers with the largest total volume."""
    return stats.top_tickers(_clean(spark, root))


def close_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker close range, mean and sample standard deviation."""
    return stats.close_volatility(_clean(spark, root))


def yearly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean and total daily volume per calendar year."""
    return stats.yearly_volume(_clean(spark, root))


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Close of every bar on the table's latest date."""
    return stats.latest_close(_clean(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Close statistics with the current close, for tickers trading on the latest date."""
    return stats.price_summary(_clean(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five clean bars by ticker and date."""
    return stats.preview(_clean(spark, root))


def recent_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's 15 latest clean bars."""
    return stats.recent_bars(_clean(spark, root))


# Series --------------------------------------------------------------------


def moving_average_30(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bar moving average of close for every clean bar."""
    return series.moving_average(_clean(spark, root), 30)


def sma_crossover(spark: SparkSession, root: str) -> DataFrame:
    """43- and 130-bar moving averages and the crossover flag for every clean bar."""
    return series.sma_crossover(_clean(spark, root))


def sma_crossover_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's 15 latest crossover rows."""
    return series.sma_crossover_latest(_clean(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Previous close, log return and percent change for every clean bar."""
    return series.daily_returns(_clean(spark, root))


def month_major_lag(spark: SparkSession, root: str) -> DataFrame:
    """Previous close in month-major order, as the legacy report lists it."""
    return series.month_major_lag(_clean(spark, root))


def crossover_signals(spark: SparkSession, root: str) -> DataFrame:
    """The bars where a ticker's crossover turns to buy or sell."""
    return series.crossover_signals(_clean(spark, root))


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Growth from trading on the crossover against holding, per ticker, over the repaired history."""
    return series.crossover_backtest(clean_history_rows(spark, root))


def volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Volume from minute bars against the daily bar, per ticker and day."""
    return coverage.volume_check(intraday_bars(spark, root), daily_bars(spark, root))


def session_filter(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars inside the trading sessions."""
    return series.session_filter(intraday_bars(spark, root))


# Resampling ----------------------------------------------------------------


def resample_intraday_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "5m")


def resample_intraday_15m(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute bars from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "15m")


def resample_intraday_10m(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute bars from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "10m")


def resample_intraday_30m(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-minute bars from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "30m")


def resample_intraday_60m(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "60m")


def resample_intraday_daily(spark: SparkSession, root: str) -> DataFrame:
    """One bar per ticker and day from minute bars."""
    return resample.resample_bars(intraday_bars(spark, root), "D")


def resample_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly bars from daily bars."""
    return resample.resample_bars(daily_bars(spark, root), "W")


def resample_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars from daily bars."""
    return resample.resample_bars(daily_bars(spark, root), "M")


def intraday_session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars built only from minute bars inside trading sessions."""
    return resample.resample_bars(series.session_filter(intraday_bars(spark, root)), "5m")


# Cleaning ------------------------------------------------------------------


def dedup_bars(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily bars."""
    return _clean(spark, root)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date) keys holding more than one distinct daily bar."""
    return clean.duplicate_keys(_clean(spark, root))


def delete_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily bars without those a fix marks as wrong."""
    return clean.delete_bad_bars(_clean(spark, root), read_table(spark, root, "price_fixes"))


def update_close(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily bars with fixed closes."""
    return clean.update_close(_clean(spark, root), read_table(spark, root, "price_fixes"))


def ticker_range(spark: SparkSession, root: str) -> DataFrame:
    """The distinct daily bars each fix covers."""
    return clean.ticker_range(_clean(spark, root), read_table(spark, root, "price_fixes"))


def transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every raw daily bar with its zero-padded transaction id."""
    return clean.with_transaction_id(schemas.as_bars(daily_bars(spark, root)))


def transaction_ids_unpadded(spark: SparkSession, root: str) -> DataFrame:
    """Every raw daily bar with the legacy unpadded id."""
    return clean.with_transaction_id(schemas.as_bars(daily_bars(spark, root)), padded=False)


# Landed answers --------------------------------------------------------------


def explode_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every bar of every parsable landed price answer."""
    return payloads.explode_bars(_responses(spark, root))


def first_bar(spark: SparkSession, root: str) -> DataFrame:
    """The first bar (or a placeholder) of every parsable landed price answer."""
    return payloads.first_bar(_responses(spark, root))


def quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed price answers that cannot give bars, with the reason."""
    return payloads.quarantine_payloads(_responses(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed price answers per day, kind of request and reason, with their share of all answers."""
    return payloads.quarantine_summary(_responses(spark, root))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each landed request went: attempts, rate limits, last status, loaded, reason."""
    return payloads.request_outcomes(_responses(spark, root))


def localize_time(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's UTC trading time text and its local wall-clock time."""
    return payloads.localize_time(_responses(spark, root))


def company_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every listed entry of every parsable directory page."""
    return directory.company_directory(read_table(spark, root, "directory_pages")).drop("fetched_at")


def index_members(spark: SparkSession, root: str) -> DataFrame:
    """Every listed symbol of every parsable membership snapshot."""
    return directory.index_members(read_table(spark, root, "index_snapshots"))


# Clean table rebuild and loads ---------------------------------------------


def clean_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows a clean-table rebuild stores: distinct bars, fixes applied, ids added."""
    return clean.clean_bars(daily_bars(spark, root), read_table(spark, root, "price_fixes"))


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clean daily table by year and return what was written."""
    out = work_dir(spark, "clean_history")
    raw = daily_bars(spark, root)
    outputs = history.rebuild_clean_history(raw, read_table(spark, root, "price_fixes"), out)
    return history.read_clean_history(raw, outputs)


def clean_history_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(ticker, date) keys still holding several rows after the rebuild."""
    return clean.duplicate_keys(clean_history_rows(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily rows a load rejects, with the reason."""
    return clean.split_rejects(daily_bars(spark, root))[1]


def load_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw daily row with its id; return the rejected rows as written."""
    out = work_dir(spark, "load_with_rejects")
    outputs = history.load_with_rejects(daily_bars(spark, root), f"{out}/clean", f"{out}/rejects")
    return storage.read_bar_table(spark, outputs.rejected, history.REJECT_SCHEMA)


def cluster_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the distinct daily bars by year, clustered by ticker and date; read them back."""
    path = f"{work_dir(spark, 'cluster_bar_table')}/bars"
    storage.write_clustered(_clean(spark, root), path)
    return storage.read_clustered(spark, path)


def bar_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Create a typed bar table and append every raw daily row to it twice."""
    path = f"{work_dir(spark, 'bar_table_append')}/bars"
    raw = daily_bars(spark, root)
    storage.table_append(raw, path)
    storage.table_append(raw, path)
    return storage.read_bar_table(spark, path)


def csv_bar_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the bars of landed backfill answers as CSV per end date, twice; read them back."""
    path = f"{work_dir(spark, 'csv_bar_append')}/bars"
    answers = _responses(spark, root).filter(payloads.is_backfill(F.col("url")))
    end = F.regexp_extract(F.col("url"), r"[?&]to=(\d+)", 1).cast("bigint").alias("end")
    bars = payloads.explode_bars(answers.select("response_id", "body", end)).join(
        answers.select("response_id", end), "response_id"
    )
    storage.csv_append(bars, path, "end")
    storage.csv_append(bars, path, "end")
    back = storage.read_csv_bars(spark, path, "end", T.LongType())
    return back.select("end", *schemas.BAR_COLUMNS)


def directory_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The current company list, saved as a CSV snapshot and read back through the header check."""
    path = f"{work_dir(spark, 'directory_refresh')}/companies"
    storage.csv_overwrite(companies(spark, root), path)
    return storage.csv_scan(spark, path, schemas.COMPANY, required=("ticker",))


def csv_snapshot_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the company snapshot twice to one folder; only the latest write remains."""
    path = f"{work_dir(spark, 'csv_snapshot_overwrite')}/companies"
    listed = companies(spark, root)
    storage.csv_overwrite(listed, path)
    storage.csv_overwrite(listed, path)
    return storage.csv_scan(spark, path, schemas.COMPANY, required=("ticker",))


def index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The current index members, saved as the member list CSV and read back."""
    path = f"{work_dir(spark, 'index_refresh')}/members"
    members = directory.index_refresh(read_table(spark, root, "index_snapshots"))
    storage.csv_overwrite(members, path)
    return storage.csv_scan(spark, path, T.StructType([T.StructField("ticker", T.StringType())]))


def request_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed (ticker, url) pairs as a request-list CSV and scan it back."""
    path = f"{work_dir(spark, 'request_list_scan')}/requests"
    pairs = _responses(spark, root).select("ticker", "url").distinct()
    storage.csv_overwrite(pairs, path)
    return storage.csv_scan(spark, path, schemas.REQUEST, required=("ticker",))


# Request lists ---------------------------------------------------------------

# Base url of the price API the request lists point at.
API_BASE_URL = "https://quotes.example.net/market/v2/stock"
# Parameters of the request-list jobs: history up to a day, a daily load, a minute poll.
HISTORY_END = "2024-12-24"
DAILY_LOAD_AS_OF = "2025-01-03 22:15:00"
POLL_AS_OF = "2025-01-02 09:15:30"


def history_requests(
    spark: SparkSession, root: str, base_url: str = API_BASE_URL, interval: str = "D",
    end: str = HISTORY_END, count_back: int = 365,
) -> DataFrame:
    """One history request per ticker of the raw daily table."""
    return requests.history_requests(daily_bars(spark, root), base_url, interval, end, count_back)


def daily_requests(
    spark: SparkSession, root: str, base_url: str = API_BASE_URL, as_of: str = DAILY_LOAD_AS_OF
) -> DataFrame:
    """One daily-bar request per listed company for the load at ``as_of``."""
    return requests.daily_requests(companies(spark, root), base_url, as_of)


def intraday_requests(
    spark: SparkSession, root: str, base_url: str = API_BASE_URL, as_of: str = POLL_AS_OF
) -> DataFrame:
    """One minute-bar request per current index member for the poll at ``as_of``."""
    members = directory.index_refresh(read_table(spark, root, "index_snapshots"))
    return requests.intraday_requests(members, base_url, as_of)


def refill_requests(spark: SparkSession, root: str, base_url: str = API_BASE_URL) -> DataFrame:
    """The gaps in each ticker's daily history after all loads, with the request that fills each."""
    answers = _responses(spark, root)
    loads = (payloads.backfill_bars(answers), daily_plan.daily_answer_bars(answers))
    return requests.refill_requests(coverage.history_gaps(daily_bars(spark, root), *loads), base_url)


# Reference SQL (DuckDB) for ``refill_requests``.
REFILL_REQUESTS_SQL = f"""
SELECT *, '{API_BASE_URL}/bars-long-term?resolution=D&ticker=' || ticker || '&type=stock&to='
          || CAST(epoch(CAST(last_day AS TIMESTAMP) + INTERVAL 14 HOUR) AS BIGINT) || '&countBack=' || n_days AS url
FROM ({coverage.history_gaps_sql(f"""
  SELECT ticker, date FROM daily_bars UNION ALL SELECT ticker, date FROM ({backfill.BACKFILL_HISTORY_SQL})
  UNION ALL SELECT ticker, date FROM ({daily_plan.DAILY_LOAD_SQL})""")})
"""


# Backfill and daily load -------------------------------------------------------


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Load landed backfill answers into a raw table, twice; the rerun appends nothing."""
    tables = backfill.backfill_tables(work_dir(spark, "backfill_history"))
    answers = _responses(spark, root)
    backfill.load_backfill(answers, tables)
    backfill.load_backfill(answers, tables)
    return backfill.read_backfilled(spark, tables)


def daily_load_rows(spark: SparkSession, root: str) -> DataFrame:
    """The bars a daily load adds, computed in one batch."""
    bars = daily_plan.daily_answer_bars(_responses(spark, root))
    return daily_plan.new_daily_bars(bars, daily_bars(spark, root))[0]


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landed daily answer into the clean table; return the added bars."""
    out = work_dir(spark, "daily_load")
    tables = daily_stream.daily_load_tables(out)
    answers = read_stream(spark, table_path(root, "bar_responses"), schemas.BAR_RESPONSE)
    query = daily_stream.stream_daily_load(answers, daily_bars(spark, root), tables, f"{out}/checkpoint")
    query.awaitTermination()
    return daily_stream.loaded_bars(spark, tables)


def history_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Bring stored bars, backfill and daily answers into one raw table and rebuild the clean table from it."""
    out = work_dir(spark, "history_upkeep")
    tables = backfill.backfill_tables(out)
    answers = _responses(spark, root)
    bar_store.append_load(daily_bars(spark, root), tables, "stored")
    backfill.load_backfill(answers, tables)
    bar_store.load_daily_answers(answers, tables)
    return bar_store.rebuild(spark, tables, read_table(spark, root, "price_fixes"), f"{out}/clean", "marketbars_upkeep_")


def listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the answers of both listing services, refresh both lists and return every change to them."""
    pages, snapshots = (read_table(spark, root, name) for name in ("directory_pages", "index_snapshots"))
    return listings.ingest_listings(pages, snapshots, work_dir(spark, "listing_ingest"))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily rows stacked with the bars of a daily load, matched by column name."""
    return clean.union_batches(daily_bars(spark, root), daily_load_rows(spark, root))


# Streams -----------------------------------------------------------------------


def intraday_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed minute answers of current index members into the intraday table."""
    out = work_dir(spark, "intraday_stream")
    answers = read_stream(spark, table_path(root, "bar_responses"), schemas.BAR_RESPONSE)

    def members() -> DataFrame:
        return directory.index_refresh(read_table(spark, root, "index_snapshots"))

    query = intraday.stream_intraday(answers, members, f"{out}/table", f"{out}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return read_batches(spark, f"{out}/table", schemas.BAR)


def intraday_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the intraday table with exact repeats removed as they arrive."""
    out = work_dir(spark, "intraday_dedup_stream")
    bars = read_stream(spark, table_path(root, "intraday_bars"), schemas.BAR)
    once = {"availableNow": True}
    undated = intraday.stream_undated(bars, f"{out}/undated", f"{out}/checkpoint_undated", trigger=once)
    store = DayStore(spark, f"{out}/table")
    query = intraday.stream_dedup(bars, store, f"{out}/late", f"{out}/checkpoint", trigger=once)
    undated.awaitTermination()
    query.awaitTermination()
    return store.bars()


def intraday_stream_bars_5m(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars kept up to date from the intraday stream.

    Buckets the stream has closed come from its sink; buckets still open at
    the end of the available input are rolled up from the recent slice of
    the table.
    """
    out = work_dir(spark, "intraday_stream_bars_5m")
    source = table_path(root, "intraday_bars")
    bars = read_stream(spark, source, schemas.BAR)
    query = intraday.stream_bars(bars, f"{out}/table", f"{out}/checkpoint", trigger={"availableNow": True})
    query.awaitTermination()
    progress = query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    emitted = storage.read_bar_table(spark, f"{out}/table")
    return intraday.current_bars(emitted, intraday_bars(spark, root), watermark)


def index_board(spark: SparkSession, root: str) -> DataFrame:
    """Stream the minute bars into the board's store and show the board."""
    out = work_dir(spark, "index_board")
    bars = read_stream(spark, table_path(root, "intraday_bars"), schemas.BAR)
    store = DayStore(spark, f"{out}/minutes")
    board.stream_board(bars, store, f"{out}/checkpoint", {"availableNow": True}).awaitTermination()
    members = directory.index_refresh(read_table(spark, root, "index_snapshots"))
    return board.index_board(board.board_minutes(store, members), daily_bars(spark, root), members)


def publish_liquidity_views(spark: SparkSession, root: str) -> DataFrame:
    """Save the clean table and publish the three liquidity views over it; return the top-30 view."""
    path = f"{work_dir(spark, 'publish_liquidity_views')}/clean"
    _clean(spark, root).write.parquet(path)
    names = views.publish_liquidity_views(spark, path, prefix="marketbars_")
    return spark.table(names.top_liquidity)
