"""Each analysis job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketbars import catalog
from marketbars.operators import clean, coverage, liquidity, resample, series, stats
from marketbars.plans import backfill, bar_store, daily, views
from marketbars.sources import directory, payloads, requests, storage
from marketbars.streaming import board, intraday
from tests.support import assert_same_rows, duckdb_result

ORACLES = {
    "yearly_volume": (catalog.yearly_volume, stats.YEARLY_VOLUME_SQL),
    "monthly_volume": (catalog.monthly_volume, liquidity.MONTHLY_VOLUME_SQL),
    "inactive_tickers": (catalog.inactive_tickers, liquidity.INACTIVE_TICKERS_SQL),
    "illiquid_tickers": (catalog.illiquid_tickers, liquidity.ILLIQUID_TICKERS_SQL),
    "illiquid_tickers_10": (catalog.illiquid_tickers_10, liquidity.ILLIQUID_TICKERS_10_SQL),
    "resample_intraday_5m": (catalog.resample_intraday_5m, resample.RESAMPLE_INTRADAY_5M_SQL),
    "resample_intraday_15m": (catalog.resample_intraday_15m, resample.RESAMPLE_INTRADAY_15M_SQL),
    "resample_intraday_60m": (catalog.resample_intraday_60m, resample.RESAMPLE_INTRADAY_60M_SQL),
    "resample_intraday_daily": (catalog.resample_intraday_daily, resample.RESAMPLE_INTRADAY_DAILY_SQL),
    "resample_weekly": (catalog.resample_weekly, resample.RESAMPLE_WEEKLY_SQL),
    "resample_monthly": (catalog.resample_monthly, resample.RESAMPLE_MONTHLY_SQL),
    "top_tickers": (catalog.top_tickers, stats.TOP_TICKERS_SQL),
    "bad_companies_report": (catalog.bad_companies_report, liquidity.BAD_COMPANIES_REPORT_SQL),
    "intraday_session_bars": (catalog.intraday_session_bars, resample.INTRADAY_SESSION_BARS_SQL),
    "delete_bad_bars": (catalog.delete_bad_bars, clean.DELETE_BAD_BARS_SQL),
    "update_close": (catalog.update_close, clean.UPDATE_CLOSE_SQL),
    "latest_close": (catalog.latest_close, stats.LATEST_CLOSE_SQL),
    "price_summary": (catalog.price_summary, stats.PRICE_SUMMARY_SQL),
    "top_liquidity_named": (
        catalog.top_liquidity_named,
        liquidity.top_liquidity_named_sql(directory.DIRECTORY_REFRESH_SQL),
    ),
    "dedup_bars": (catalog.dedup_bars, clean.DEDUP_BARS_SQL),
    "duplicate_keys": (catalog.duplicate_keys, clean.DUPLICATE_KEYS_SQL),
    "dataset_profile": (catalog.dataset_profile, stats.DATASET_PROFILE_SQL),
    "ticker_averages": (catalog.ticker_averages, stats.TICKER_AVERAGES_SQL),
    "close_volatility": (catalog.close_volatility, stats.CLOSE_VOLATILITY_SQL),
    "transaction_ids": (catalog.transaction_ids, clean.TRANSACTION_IDS_SQL),
    "transaction_ids_unpadded": (catalog.transaction_ids_unpadded, clean.TRANSACTION_IDS_UNPADDED_SQL),
    "ticker_range": (catalog.ticker_range, clean.TICKER_RANGE_SQL),
    "session_filter": (catalog.session_filter, series.SESSION_FILTER_SQL),
    "company_directory": (catalog.company_directory, directory.COMPANY_DIRECTORY_SQL),
    "index_members": (catalog.index_members, directory.INDEX_MEMBERS_SQL),
    "quarantine_payloads": (catalog.quarantine_payloads, payloads.QUARANTINE_PAYLOADS_SQL),
    "top_liquidity": (catalog.top_liquidity, liquidity.TOP_LIQUIDITY_SQL),
    "monthly_volume_change": (catalog.monthly_volume_change, liquidity.MONTHLY_VOLUME_CHANGE_SQL),
    "moving_average_30": (catalog.moving_average_30, series.MOVING_AVERAGE_30_SQL),
    "sma_crossover": (catalog.sma_crossover, series.SMA_CROSSOVER_SQL),
    "sma_crossover_latest": (catalog.sma_crossover_latest, series.SMA_CROSSOVER_LATEST_SQL),
    "daily_returns": (catalog.daily_returns, series.DAILY_RETURNS_SQL),
    "month_major_lag": (catalog.month_major_lag, series.MONTH_MAJOR_LAG_SQL),
    "preview": (catalog.preview, stats.PREVIEW_SQL),
    "recent_bars": (catalog.recent_bars, stats.RECENT_BARS_SQL),
    "clean_history_rows": (catalog.clean_history_rows, clean.CLEAN_HISTORY_SQL),
    "clean_history_conflicts": (catalog.clean_history_conflicts, clean.CLEAN_HISTORY_CONFLICTS_SQL),
    "load_with_rejects_rows": (catalog.rejected_rows, clean.LOAD_WITH_REJECTS_SQL),
    "clean_history": (catalog.clean_history, clean.CLEAN_HISTORY_SQL),
    "load_with_rejects": (catalog.load_with_rejects, clean.LOAD_WITH_REJECTS_SQL),
    "cluster_bar_table": (catalog.cluster_bar_table, storage.CLUSTER_BAR_TABLE_SQL),
    "bar_table_append": (catalog.bar_table_append, storage.BAR_TABLE_APPEND_SQL),
    "csv_bar_append": (catalog.csv_bar_append, payloads.CSV_BAR_APPEND_SQL),
    "directory_refresh": (catalog.directory_refresh, directory.DIRECTORY_REFRESH_SQL),
    "csv_snapshot_overwrite": (catalog.csv_snapshot_overwrite, directory.DIRECTORY_REFRESH_SQL),
    "index_refresh": (catalog.index_refresh, directory.INDEX_REFRESH_SQL),
    "request_list_scan": (catalog.request_list_scan, storage.REQUEST_LIST_SCAN_SQL),
    "history_requests": (
        catalog.history_requests,
        requests.history_requests_sql(catalog.API_BASE_URL, "D", catalog.HISTORY_END),
    ),
    "daily_requests": (
        catalog.daily_requests,
        requests.daily_requests_sql(directory.DIRECTORY_REFRESH_SQL, catalog.API_BASE_URL, catalog.DAILY_LOAD_AS_OF),
    ),
    "intraday_requests": (
        catalog.intraday_requests,
        requests.intraday_requests_sql(directory.INDEX_REFRESH_SQL, catalog.API_BASE_URL, catalog.POLL_AS_OF),
    ),
    "backfill_history": (catalog.backfill_history, backfill.BACKFILL_HISTORY_SQL),
    "daily_load": (catalog.daily_load, daily.DAILY_LOAD_SQL),
    "daily_load_rows": (catalog.daily_load_rows, daily.DAILY_LOAD_SQL),
    "union_batches": (catalog.union_batches, daily.UNION_BATCHES_SQL),
    "explode_bars": (catalog.explode_bars, payloads.EXPLODE_BARS_SQL),
    "first_bar": (catalog.first_bar, payloads.FIRST_BAR_SQL),
    "localize_time": (catalog.localize_time, payloads.LOCALIZE_TIME_SQL),
    "intraday_stream": (catalog.intraday_stream, intraday.INTRADAY_STREAM_SQL),
    "intraday_dedup_stream": (catalog.intraday_dedup_stream, intraday.INTRADAY_DEDUP_STREAM_SQL),
    "intraday_stream_bars_5m": (catalog.intraday_stream_bars_5m, resample.RESAMPLE_INTRADAY_5M_SQL),
    "publish_liquidity_views": (catalog.publish_liquidity_views, views.TOP_LIQUIDITY_VIEW_SQL),
    "crossover_signals": (catalog.crossover_signals, series.CROSSOVER_SIGNALS_SQL),
    "quarantine_summary": (catalog.quarantine_summary, payloads.QUARANTINE_SUMMARY_SQL),
    "volume_check": (catalog.volume_check, coverage.VOLUME_CHECK_SQL),
    "refill_requests": (catalog.refill_requests, catalog.REFILL_REQUESTS_SQL),
    "history_upkeep": (catalog.history_upkeep, bar_store.HISTORY_UPKEEP_SQL),
    "index_board": (catalog.index_board, board.index_board_sql(directory.INDEX_REFRESH_SQL)),
    "request_outcomes": (catalog.request_outcomes, payloads.REQUEST_OUTCOMES_SQL),
    "resample_intraday_10m": (catalog.resample_intraday_10m, resample.RESAMPLE_INTRADAY_10M_SQL),
    "resample_intraday_30m": (catalog.resample_intraday_30m, resample.RESAMPLE_INTRADAY_30M_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, name):
    from tests.conftest import data_dir

    root = data_dir(scale)
    job, sql = ORACLES[name]
    actual = job(spark, root).toPandas()
    expected = duckdb_result(root, sql)
    assert len(expected) > 0 or scale == "odd"
    assert_same_rows(actual, expected)
