"""Small hand-built inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import clean, liquidity, resample, series, stats
from marketbars.sources import directory, payloads, requests
from marketbars.sources.fetch import fetch_payloads

# The scripted transports below run on the executors; ship them by value so
# the tests pass from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _bars(spark, rows):
    """Bars from (ticker, date, close, volume) with open = high = low = close, at 07:00."""
    data = [
        (t, c, c, c, c, v, dt.datetime.fromisoformat(d).replace(hour=7) if d else None) for t, d, c, v in rows
    ]
    return spark.createDataFrame(data, schemas.BAR)


@pytest.fixture()
def sample(spark):
    return _bars(
        spark,
        [
            ("AAA", "2024-01-11", 8000.0, 100),
            ("AAA", "2024-01-12", 8010.0, 200),
            ("AAA", "2024-02-01", 16020.0, 0),
            ("AAA", "2024-04-01", 8010.0, 50),
            ("AAA", "2024-11-01", 8010.0, 75),
            ("BBB", "2023-12-29", 500.0, 10),
        ],
    )


def test_close_volatility(sample):
    rows = {r.ticker: r for r in stats.close_volatility(sample).collect()}
    assert (rows["AAA"].min_close, rows["AAA"].avg_close, rows["AAA"].max_close) == (8000.0, 9610.0, 16020.0)
    assert rows["AAA"].volatility == 3583.30
    assert rows["BBB"].volatility is None


def test_inactive_and_latest_close(sample):
    assert [r.ticker for r in liquidity.inactive_tickers(sample).collect()] == ["BBB"]
    assert [(r.ticker, r.current_close) for r in stats.price_summary(sample).collect()] == [("AAA", 8010.0)]


def test_monthly_volume_change(sample):
    rows = liquidity.monthly_volume_change(sample).filter("ticker = 'AAA'").orderBy("year", "month").collect()
    assert [r.percentage_diff for r in rows] == [0.0, -100.0, 0.0, 50.0]


def test_moving_average(sample):
    rows = series.moving_average(sample, 3).filter("ticker = 'AAA'").orderBy("date").collect()
    assert [round(r.sma_3, 6) for r in rows] == [8000.0, 8005.0, round(32030 / 3, 6), 10680.0, 10680.0]


def test_daily_returns_text_and_log(sample):
    rows = series.daily_returns(sample).filter("ticker = 'AAA'").orderBy("date").collect()
    assert [r.log_returns for r in rows] == [None, 0.0, 0.3, -0.3, 0.0]
    # 8010 / 8000 - 1 is an exact tie at 0.125%, rounded half away from zero.
    assert [r.percentage_diff for r in rows] == ["%", "0.13%", "100.00%", "-50.00%", "0.00%"]


def test_daily_returns_zero_close_is_undefined(spark):
    bars = _bars(spark, [("ZZZ", "2024-01-02", 0.0, 1), ("ZZZ", "2024-01-03", 10.0, 1), ("ZZZ", "2024-01-04", None, 1)])
    rows = series.daily_returns(bars).orderBy(F.col("date")).collect()
    assert [(r.log_returns, r.percentage_diff) for r in rows] == [(None, "%"), (None, "%"), (None, "%")]


def test_single_ticker_forms(sample):
    one = series.daily_returns(sample, ticker="AAA").count()
    assert one == 5
    natural = series.daily_returns(sample, ticker="AAA", log_base=2.718281828459045).orderBy("date").collect()
    assert natural[2].log_returns == 0.69
    assert series.sma_crossover(sample, 2, 3, ticker="BBB").count() == 1
    assert stats.recent_bars(sample, 2, ticker="AAA").count() == 2
    assert stats.price_summary(sample, limit=1).count() == 1
    inside = clean.bars_between(sample, "AAA", "2024-01-11", "2024-02-01").collect()
    assert [r.close for r in inside] == [8000.0, 8010.0]


def test_unpadded_ids_collide(sample):
    ids = clean.with_transaction_id(sample, padded=False).filter("ticker = 'AAA'").collect()
    assert sum(r.transaction_id == "AAA2024111" for r in ids) == 2
    padded = {r.transaction_id for r in clean.with_transaction_id(sample).collect()}
    assert "AAA20240111" in padded and "AAA20241101" in padded


def test_null_ticker_or_date_gives_null_id(spark):
    bars = _bars(spark, [(None, "2024-01-02", 1.0, 1), ("AAA", None, 1.0, 1)])
    assert [r.transaction_id for r in clean.with_transaction_id(bars).collect()] == [None, None]


def test_dedup_keeps_conflicting_rows_and_is_idempotent(spark):
    bars = _bars(
        spark,
        [("AAA", "2024-01-02", 1.0, 1), ("AAA", "2024-01-02", 1.0, 1), ("AAA", "2024-01-02", 2.0, 1),
         (None, None, None, None), (None, None, None, None)],
    )
    once = clean.dedup_bars(bars)
    assert once.count() == 3
    assert clean.dedup_bars(once).count() == 3
    assert [(r.ticker, r.date) for r in clean.duplicate_keys(once).collect()] == [
        ("AAA", dt.datetime(2024, 1, 2, 7))
    ]


def _fixes(spark, rows):
    return spark.createDataFrame(
        [(t, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e), c) for t, s, e, c in rows], schemas.PRICE_FIX
    )


def test_clean_rebuild_keeps_the_right_close_and_is_rerun_safe(spark):
    raw = _bars(spark, [("AAA", "2024-01-02", 700.0, 1), ("AAA", "2024-01-02", 710.0, 9)])
    fixes = _fixes(spark, [("AAA", "2024-01-02", "2024-01-03", 700.0)])
    first = clean.clean_bars(raw, fixes).collect()
    assert [(r.close, r.volume) for r in first] == [(700.0, 9)]
    again = clean.clean_bars(raw, fixes).collect()
    assert again == first


def test_fix_range_ends_at_midnight_and_overlaps_are_rejected(spark):
    raw = _bars(spark, [("AAA", "2024-01-03", 5.0, 1), ("BBB", "2024-01-02", 5.0, 1)])
    fixes = _fixes(
        spark,
        [
            ("AAA", "2024-01-01", "2024-01-03", 9.0),  # 07:00 on the end date is outside
            ("BBB", "2024-01-01", "2024-01-03", 9.0),
            ("BBB", "2024-01-03", "2024-01-05", 8.0),  # touches the first BBB fix: both rejected
        ],
    )
    updated = {r.ticker: r.close for r in clean.update_close(raw, fixes).collect()}
    assert updated == {"AAA": 5.0, "BBB": 5.0}
    assert clean.rejected_fixes(fixes).count() == 2
    assert clean.ticker_range(raw, fixes).count() == 1


def test_resample_picks_completed_revision_and_keeps_volume(spark):
    t = dt.datetime(2024, 12, 2, 9, 0)
    rows = [
        ("AAA", 10.0, 12.0, 9.0, 11.0, 100, t),
        ("AAA", 10.0, 12.0, 9.0, 11.5, 150, t),  # later revision of the same minute
        ("AAA", 11.0, 13.0, 10.0, 12.0, 50, t + dt.timedelta(minutes=4)),
        ("AAA", 12.0, 12.0, 12.0, 12.0, 10, t + dt.timedelta(minutes=5)),
        ("AAA", None, None, None, None, None, None),
    ]
    bars = spark.createDataFrame(rows, schemas.BAR)
    out = resample.resample_bars(bars, "5m").orderBy("date").collect()
    assert [(r.date, r.open, r.high, r.low, r.close, r.volume) for r in out] == [
        (t, 10.0, 13.0, 9.0, 12.0, 300),
        (t + dt.timedelta(minutes=5), 12.0, 12.0, 12.0, 12.0, 10),
    ]
    weekly = resample.resample_bars(bars, "W").collect()
    assert weekly[0].date == dt.datetime(2024, 12, 2)


def test_session_filter_bounds(spark):
    def at(h, m, s=0, day=2):
        return ("AAA", 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 12, day, h, m, s))

    rows = [at(8, 59, 59), at(9, 0), at(11, 59, 59), at(12, 0), at(13, 0), at(14, 59, 59), at(15, 0), at(10, 0, day=7)]
    kept = series.session_filter(spark.createDataFrame(rows, schemas.BAR)).count()
    assert kept == 4


# Bodies below are made up for the test.
_TWO_BARS = (
    '{"ticker":"AAA","data":[{"open":1,"high":2,"low":0.5,"close":1.5,"volume":12300.0,'
    '"tradingDate":"2024-12-31T18:30:00.000Z"},{"open":2,"high":3,"low":1,"close":2,"volume":10.5,'
    '"tradingDate":"N/A"}]}'
)
_BODIES = [_TWO_BARS, '{"ticker":"AAA","data":[]}', '{"message":"busy"}', "<html>", None]


@pytest.fixture()
def answers(spark):
    rows = [(i, "AAA", f"u{i}", 200, b, None, dt.datetime(2025, 1, 2)) for i, b in enumerate(_BODIES)]
    return spark.createDataFrame(rows, schemas.BAR_RESPONSE)


def test_explode_bars(answers):
    rows = payloads.explode_bars(answers).orderBy("position").collect()
    assert len(rows) == 2
    assert rows[0].volume == 12300 and rows[0].date == dt.datetime(2025, 1, 1, 1, 30)
    assert rows[1].volume is None and rows[1].date is None


def test_trading_time_formats(spark):
    from marketbars.functions import localize_utc_text

    texts = [
        ("2024-12-31T18:30:00.000Z", dt.datetime(2025, 1, 1, 1, 30)),
        ("2024-12-31T18:30:00Z", dt.datetime(2025, 1, 1, 1, 30)),
        ("2024-12-31T18:30:00.123456Z", dt.datetime(2025, 1, 1, 1, 30, 0, 123456)),
        ("2024-12-31T18:30:00.5Z", dt.datetime(2025, 1, 1, 1, 30, 0, 500000)),
        ("2025-01-01T01:30:00+07:00", dt.datetime(2025, 1, 1, 1, 30)),
        ("N/A", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(localize_utc_text(F.col("t"))).collect()]
    assert got == [want for _, want in texts]


def test_first_bar_placeholder(answers):
    rows = {r.response_id: r for r in payloads.first_bar(answers).collect()}
    assert set(rows) == {0, 1}
    assert rows[1].ticker == "AAA" and rows[1].close is None and rows[1].date is None


def test_quarantine_reasons(answers):
    rows = {r.response_id: r.reason for r in payloads.quarantine_payloads(answers).collect()}
    assert rows == {2: "missing_field", 3: "malformed_json", 4: "fetch_failed"}


def test_odd_bodies(spark):
    # Bodies made up for the test, one per odd shape.
    bodies = {
        10: '{"ticker":null,"data":[{"open":1,"volume":5,"tradingDate":"2024-12-31T00:00:00Z"}]}',
        11: '{"ticker":"AAA","data":null}',
        12: '{"ticker":"AAA","data":{"open":1}}',
        13: '[{"ticker":"AAA"}]',
        14: '"just text"',
        15: "",
        16: '{"ticker":"AAA","data":[{"open":1,"volume":1.5e3,"tradingDate":"2024-12-31T00:00:00Z"},'
            '{"open":2,"volume":7.25,"tradingDate":"2024-12-31T00:01:00Z"}]}',
    }
    rows = [(i, "AAA", f"u{i}", 200, b, None, dt.datetime(2025, 1, 2)) for i, b in bodies.items()]
    answers = spark.createDataFrame(rows, schemas.BAR_RESPONSE)
    reasons = {r.response_id: r.reason for r in payloads.quarantine_payloads(answers).collect()}
    assert reasons == {10: "missing_field", 11: "missing_field", 12: "missing_field",
                       13: "malformed_json", 14: "malformed_json", 15: "malformed_json"}
    exploded = {(r.response_id, r.position): r for r in payloads.explode_bars(answers).collect()}
    assert set(exploded) == {(10, 0), (16, 0), (16, 1)}
    assert exploded[(10, 0)].ticker is None
    assert exploded[(16, 0)].volume == 1500 and exploded[(16, 1)].volume is None
    assert payloads.usable_answers(answers).count() == 1


def test_directory_counts_first_entry_and_record_count(spark):
    # Made-up directory pages: the second lists one entry past its record count.
    pages = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), '{"record_count":"2","ticker_info":[{"ticker":"AAA","organ_name":" A "},'
             '{"ticker":"BBB","organ_name":null}]}'),
            (2, dt.datetime(2025, 1, 2), '{"record_count":"1","ticker_info":[{"ticker":"AAA","organ_name":"A2"},'
             '{"ticker":"CCC","organ_name":"C"}]}'),
            (3, dt.datetime(2025, 1, 3), "<html>error</html>"),
        ],
        schemas.DIRECTORY_PAGE,
    )
    assert directory.company_directory(pages).count() == 3
    current = {r.ticker: r.company for r in directory.directory_refresh(pages).collect()}
    assert current == {"AAA": "A2", "BBB": None}


def test_index_refresh_uses_latest_parsable_snapshot(spark):
    snaps = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), '[{"symbol":"AAA"},{"symbol":"BBB"}]'),
            (2, dt.datetime(2025, 1, 2), '[{"symbol":"CCC"},{"symbol":"CCC"}]'),
            (3, dt.datetime(2025, 1, 3), "<html>"),
        ],
        schemas.INDEX_SNAPSHOT,
    )
    assert [r.ticker for r in directory.index_refresh(snaps).collect()] == ["CCC"]
    assert directory.index_members(snaps).count() == 4


def test_request_epochs(spark):
    tickers = spark.createDataFrame([("AAA",), (None,), ("AAA",)], "ticker string")
    base = "https://example.invalid/api"
    hist = requests.history_requests(tickers, base, "D", "2024-12-24").collect()
    assert [r.url for r in hist] == [f"{base}/bars-long-term?resolution=D&ticker=AAA&type=stock&to=1734973200&countBack=365"]
    assert "/bars?" in requests.history_requests(tickers, base, "5", "2024-12-24").first().url
    assert "/bars-long-term?" in requests.history_requests(tickers, base, "15", "2024-12-24").first().url
    assert "to=1735048800" in requests.daily_requests(tickers, base, "2024-12-24 21:00:00").first().url
    assert "to=1735135200" in requests.daily_requests(tickers, base, "2024-12-24 21:00:01").first().url
    assert "to=1733820649" in requests.intraday_requests(tickers, base, "2024-12-10 15:50:05").first().url


def test_relative_history_end_and_interval_aliases(spark):
    tickers = spark.createDataFrame([("AAA",)], "ticker string")
    base = "https://example.invalid/api"
    week_before = requests.history_requests(tickers, base, "D", -7, as_of="2024-12-31 10:00:00").first().url
    assert "to=1734973200" in week_before
    with pytest.raises(ValueError):
        requests.history_requests(tickers, base, "D", None)
    assert resample.normalize_interval("1H") == "60m" and resample.normalize_interval("15") == "15m"
    with pytest.raises(ValueError):
        resample.normalize_interval("7m")


class _ScriptedTransport:
    """Answers each url from a fixed script of statuses; made up for the test."""

    def __init__(self, script):
        self.script = script

    def __call__(self, request, attempt):
        status = self.script[min(attempt, len(self.script)) - 1]
        body = '{"ticker":"AAA","data":[]}' if status == 200 else None
        return status, body, None if status == 200 else f"HTTP {status}"


def test_fetch_retries_rate_limited_requests(spark):
    reqs = spark.createDataFrame([("AAA", "u1"), ("BBB", "u2")], schemas.REQUEST)
    landed = fetch_payloads(
        reqs, _ScriptedTransport([429, 429, 200]), max_attempts=5, rate=0, partitions=2, sleep=lambda s: None
    ).collect()
    assert len(landed) == 6
    assert sorted(r.status for r in landed) == [200, 200, 429, 429, 429, 429]


def test_fetch_stops_after_max_attempts(spark):
    reqs = spark.createDataFrame([("AAA", "u1")], schemas.REQUEST)
    landed = fetch_payloads(
        reqs, _ScriptedTransport([429]), max_attempts=3, rate=0, partitions=1, sleep=lambda s: None, deadline=0
    ).collect()
    assert [r.attempt for r in landed] == [1, 2, 3]
    assert all(r.body is None for r in landed)


@pytest.mark.parametrize("chunk_rows", [7, 40])
def test_chunked_series_equal_per_ticker_windows(spark, chunk_rows):
    from tests.conftest import data_dir
    from tests.support import assert_same_rows

    raw = spark.read.parquet(f"{data_dir('odd')}/daily_bars.parquet")
    bars = clean.dedup_bars(raw).filter(F.col("ticker").isin("AGG", "FJY", "GNP") | F.col("ticker").isNull())
    pairs = [
        (series.moving_average(bars, 5), series.moving_average(bars, 5, chunk_rows)),
        (series.sma_crossover(bars, 3, 6), series.sma_crossover(bars, 3, 6, chunk_rows)),
        (series.sma_crossover_latest(bars, 3, 6), series.sma_crossover_latest(bars, 3, 6, chunk_rows=chunk_rows)),
        (series.daily_returns(bars), series.daily_returns(bars, chunk_rows)),
        (series.month_major_lag(bars), series.month_major_lag(bars, chunk_rows)),
    ]
    for direct, chunked in pairs:
        assert_same_rows(chunked.toPandas(), direct.toPandas())
