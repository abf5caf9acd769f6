"""Properties over generated bars: idempotence, order independence, conservation, round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import clean, liquidity, resample, series, stats
from marketbars.sources import payloads
from tests.support import assert_same_rows

_START = dt.datetime(2024, 12, 2, 9, 0)

bar_rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "CCC", None]),
        st.one_of(st.none(), st.integers(1, 50).map(float)),
        st.one_of(st.none(), st.integers(1, 50).map(float)),
        st.one_of(st.none(), st.integers(1, 50).map(float)),
        st.one_of(st.none(), st.integers(1, 50).map(float)),
        st.one_of(st.none(), st.integers(0, 500)),
        st.one_of(st.none(), st.integers(0, 600).map(lambda m: _START + dt.timedelta(minutes=m))),
    ),
    min_size=1,
    max_size=40,
)

_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_SETTINGS
@given(rows=bar_rows)
def test_dedup_is_idempotent(spark, rows):
    bars = spark.createDataFrame(rows, schemas.BAR)
    once = clean.dedup_bars(bars)
    assert_same_rows(clean.dedup_bars(once).toPandas(), once.toPandas())
    assert once.count() == len(set(rows))


@_SETTINGS
@given(rows=bar_rows)
def test_results_ignore_order_and_partitioning(spark, rows):
    forward = clean.dedup_bars(spark.createDataFrame(rows, schemas.BAR))
    shuffled = clean.dedup_bars(spark.createDataFrame(list(reversed(rows)), schemas.BAR).repartition(5))
    for op in (stats.ticker_averages, liquidity.monthly_volume_change, series.daily_returns,
               lambda b: series.moving_average(b, 3), lambda b: resample.resample_bars(b, "5m")):
        assert_same_rows(op(shuffled).toPandas(), op(forward).toPandas())


@_SETTINGS
@given(rows=bar_rows, interval=st.sampled_from(["5m", "15m", "60m", "D", "W", "M"]))
def test_rollup_keeps_total_volume(spark, rows, interval):
    bars = spark.createDataFrame(rows, schemas.BAR)
    kept = clean.dedup_bars(bars).filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    rolled = resample.resample_bars(bars, interval)
    assert rolled.agg(F.sum("volume")).first()[0] == kept.agg(F.sum("volume")).first()[0]
    assert rolled.count() <= kept.count()


@_SETTINGS
@given(rows=bar_rows, chunk_rows=st.integers(5, 25))
def test_chunked_series_windows_equal_per_ticker_windows(spark, rows, chunk_rows):
    bars = clean.dedup_bars(spark.createDataFrame(rows, schemas.BAR))
    pairs = [
        (series.moving_average(bars, 4), series.moving_average(bars, 4, chunk_rows)),
        (series.sma_crossover(bars, 2, 5), series.sma_crossover(bars, 2, 5, chunk_rows)),
        (series.daily_returns(bars), series.daily_returns(bars, chunk_rows)),
        (series.month_major_lag(bars), series.month_major_lag(bars, chunk_rows)),
    ]
    for direct, chunked in pairs:
        assert_same_rows(chunked.toPandas(), direct.toPandas())


@_SETTINGS
@given(rows=bar_rows)
def test_bars_survive_a_json_round_trip(spark, rows):
    bars = spark.createDataFrame(rows, schemas.BAR).filter(F.col("ticker").isNotNull())
    # Serialise each ticker's bars as an API answer, with UTC times.
    utc = F.date_format(F.col("date") - F.expr("INTERVAL 7 HOURS"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    element = F.struct("open", "high", "low", "close", "volume", utc.alias("tradingDate"))
    answers = (
        bars.groupBy("ticker")
        .agg(F.collect_list(element).alias("data"))
        .select(
            F.monotonically_increasing_id().alias("response_id"),
            "ticker",
            F.lit("u").alias("url"),
            F.lit(200).alias("status"),
            F.to_json(F.struct("ticker", "data")).alias("body"),
            F.lit(None).cast("string").alias("error"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        )
    )
    back = schemas.as_bars(payloads.explode_bars(answers))
    assert_same_rows(back.toPandas(), schemas.as_bars(bars).toPandas())
