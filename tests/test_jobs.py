"""Streams, loads, file round trips and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketbars import catalog, schemas
from marketbars.operators import clean, resample
from marketbars.sources import storage
from marketbars.sources.tables import read_table
from marketbars.streaming import daily as daily_stream
from marketbars.streaming import board, intraday
from marketbars.streaming.batches import COMMITS, read_batches
from marketbars.streaming.day_store import DayStore
from marketbars.streaming.sources import read_stream
from tests.conftest import data_dir
from tests.support import assert_same_rows

# The made-up transport below runs on the executors; ship it by value so the
# tests pass from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marketbars-job-")


def _write(df, path):
    df.write.mode("append").parquet(path)


def test_intraday_stream_restart_adds_nothing(spark, scratch):
    root = data_dir("sf0.001")
    responses = read_table(spark, root, "bar_responses")
    members = catalog.directory.index_refresh(read_table(spark, root, "index_snapshots"))
    landing = f"{scratch}/landing"
    _write(responses.filter("response_id % 2 = 0"), landing)
    sink, cp = f"{scratch}/sink", f"{scratch}/cp"

    def run():
        q = intraday.stream_intraday(read_stream(spark, landing, schemas.BAR_RESPONSE), lambda: members, sink, cp,
                                     {"availableNow": True})
        q.awaitTermination()
        return read_batches(spark, sink, schemas.BAR)

    first = run().count()
    _write(responses.filter("response_id % 2 = 1"), landing)
    both = run().toPandas()
    again = run().toPandas()
    assert first <= len(both) == len(again)
    batch = intraday.member_minute_bars(responses, members).toPandas()
    assert_same_rows(both, batch)


def test_running_stream_follows_the_index(spark, scratch):
    # Made-up answers of two tickers in two batches; the index changes in between.
    url = "https://example.invalid/bars?resolution=1&ticker=X&type=stock&to=1&countBack=1"
    for rid in (1, 2):
        rows = [(rid * 10 + n, t, url, 200, f'{{"ticker":"{t}","data":[]}}', None, dt.datetime(2025, 1, 2)) for n, t in enumerate("AB")]
        _write(spark.createDataFrame(rows, schemas.BAR_RESPONSE).coalesce(1), f"{scratch}/landing")
    lists = iter(["A", "B"])
    q = intraday.stream_intraday(read_stream(spark, f"{scratch}/landing", schemas.BAR_RESPONSE, max_files=1),
                                 lambda: spark.createDataFrame([(next(lists),)], "ticker string"),
                                 f"{scratch}/sink", f"{scratch}/cp", {"availableNow": True})
    q.awaitTermination()
    assert sorted(r.ticker for r in read_batches(spark, f"{scratch}/sink", schemas.BAR).collect()) == ["A", "B"]


def test_dedup_stream_keeps_revisions(spark, scratch):
    t = dt.datetime(2024, 12, 2, 9, 0)
    bar = ("AAA", 10.0, 11.0, 9.0, 10.5, 100, t)
    revision = ("AAA", 10.0, 11.5, 9.0, 11.0, 180, t)
    landing = f"{scratch}/bars"
    _write(spark.createDataFrame([bar, bar], schemas.BAR), landing)
    _write(spark.createDataFrame([bar, revision, ("AAA", None, None, None, None, None, None)], schemas.BAR), landing)
    store = DayStore(spark, f"{scratch}/out")
    q = intraday.stream_dedup(read_stream(spark, landing, schemas.BAR, max_files=1), store, f"{scratch}/late",
                              f"{scratch}/cp", trigger={"availableNow": True})
    q.awaitTermination()
    rows = store.bars().collect()
    assert sorted(r.close for r in rows) == [10.5, 11.0]
    aside = intraday.stream_undated(read_stream(spark, landing, schemas.BAR), f"{scratch}/undated",
                                    f"{scratch}/cp_undated", trigger={"availableNow": True})
    aside.awaitTermination()
    assert spark.read.schema(schemas.BAR).parquet(f"{scratch}/undated").count() == 1


def _spoil(folder):
    """Replace the Parquet files under ``folder`` by text (made up for the test), so that reading them fails."""
    for file in Path(folder).rglob("*.parquet"):
        file.write_text("not parquet")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_dedup_stream_reads_only_the_days_it_needs(spark, scratch):
    at = lambda day, close: ("AAA", 10.0, 11.0, 9.0, close, 100, dt.datetime(2024, 12, day, 9, 0))
    landing, store = f"{scratch}/bars", DayStore(spark, f"{scratch}/out")

    def load(*bars):
        _write(spark.createDataFrame(list(bars), schemas.BAR).coalesce(1), landing)
        stream = read_stream(spark, landing, schemas.BAR, max_files=1)
        intraday.stream_dedup(stream, store, f"{scratch}/late", f"{scratch}/cp", dt.timedelta(days=4),
                              {"availableNow": True}).awaitTermination()

    load(*(at(day, 1.0) for day in (2, 3, 4, 5, 6)))
    for day in (2, 3, 5):
        _spoil(f"{scratch}/out/bars/day=2024-12-0{day}")
    load(at(6, 1.0), at(4, 1.0), at(4, 2.0), at(9, 1.0))  # one old day among new ones, a repeat and a revision
    assert sorted((r.date.day, r.close) for r in store.bars([dt.date(2024, 12, d) for d in (4, 6, 9)]).collect()) == [
        (4, 1.0), (4, 2.0), (6, 1.0), (9, 1.0)]
    load(at(2, 7.0), at(9, 1.0))  # the 2nd lies more than four days back: set aside without reading that day
    assert [r.close for r in read_batches(spark, f"{scratch}/late", schemas.BAR).collect()] == [7.0]
    load(at(9, 1.0))
    assert len(store.bars([dt.date(2024, 12, 9)]).collect()) == 1


def test_day_store_counts_a_replayed_batch_once(spark, scratch):
    bars = spark.createDataFrame([("AAA", 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 12, d, 9)) for d in (2, 3)], schemas.BAR)
    store = DayStore(spark, scratch)
    assert store.bars().collect() == [] and store.latest() is None
    for _ in "ab":
        store.add(bars, 0)
    store.add(bars.limit(0), 1)
    assert store.bars().count() == 2 and store.bars(before=0).count() == 0
    assert store.days() == [dt.date(2024, 12, 3), dt.date(2024, 12, 2)] and store.latest().day == 3


def test_board_reads_back_until_every_member_has_a_bar(spark, scratch):
    store = DayStore(spark, scratch)
    day = lambda ticker, d: (ticker, 1.0, 1.0, 1.0, float(d), 1, dt.datetime(2024, 12, d, 9))
    store.add(spark.createDataFrame([day("AAA", d) for d in range(1, 10)] + [day("BBB", 8)], schemas.BAR), 0)
    _spoil(f"{scratch}/bars/day=2024-12-01")
    members = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    assert {r.date.day for r in board.board_minutes(store, members).collect()} == {8, 9}


def test_bars_stream_matches_batch_rollup(spark, scratch):
    bars = read_table(spark, data_dir("sf0.001"), "intraday_bars")
    landing = f"{scratch}/bars"
    # Files arrive in time order, so every row is on time.
    cuts = bars.select(F.percentile_approx("date", [0.33, 0.66])).first()[0]
    slices = [F.col("date") < cuts[0], (F.col("date") >= cuts[0]) & (F.col("date") < cuts[1]), F.col("date") >= cuts[1]]
    _write(bars.filter(F.col("date").isNull()), landing)
    for cond in slices:
        _write(bars.filter(cond), landing)
    sink, cp = f"{scratch}/out", f"{scratch}/cp"
    q = intraday.stream_bars(read_stream(spark, landing, schemas.BAR, max_files=1), sink, cp,
                             trigger={"availableNow": True})
    q.awaitTermination()
    watermark = (q.lastProgress or {}).get("eventTime", {}).get("watermark")
    emitted = spark.read.schema(schemas.BAR).parquet(sink)
    current = intraday.current_bars(emitted, bars, watermark).toPandas()
    assert_same_rows(current, resample.resample_bars(bars, "5m").toPandas())


def test_daily_load_stores_a_repeated_answer_once(spark, scratch):
    # A made-up daily answer landed in two batches.
    body = '{"ticker":"AAA","data":[{"open":1,"high":2,"low":0.5,"close":1.5,"volume":100,"tradingDate":"2025-01-03T00:00:00.000Z"}]}'
    url = "https://example.invalid/bars-long-term?resolution=D&ticker=AAA&type=stock&to=1&countBack=1"
    landing = f"{scratch}/answers"
    for rid in (1, 2):
        _write(spark.createDataFrame([(rid, "AAA", url, 200, body, None, dt.datetime(2025, 1, 3, 22))],
                                     schemas.BAR_RESPONSE), landing)
    tables = daily_stream.daily_load_tables(scratch)
    existing = spark.createDataFrame([], schemas.BAR)
    q = daily_stream.stream_daily_load(read_stream(spark, landing, schemas.BAR_RESPONSE, max_files=1), existing,
                                       tables, f"{scratch}/cp")
    q.awaitTermination()
    rows = daily_stream.loaded_bars(spark, tables).collect()
    assert [(r.ticker, r.high, r.low, r.transaction_id) for r in rows] == [("AAA", 2.0, 0.5, "AAA20250103")]
    raw = daily_stream.loaded_bars(spark, tables, tables.raw, schemas.BAR).count()
    assert raw == 1


def test_daily_load_ignores_an_uncommitted_attempt(spark, scratch):
    tables = daily_stream.daily_load_tables(scratch)
    bar = ("AAA", 1.0, 2.0, 0.5, 1.5, 100, dt.datetime(2025, 1, 3, 7), "AAA20250103")
    # Output of an attempt that stopped before its commit marker.
    spark.createDataFrame([bar], schemas.CLEAN_BAR).write.parquet(f"{tables.clean}/batch_id=0/attempt=stopped")
    assert daily_stream.loaded_bars(spark, tables).count() == 0
    spark.createDataFrame([bar], schemas.CLEAN_BAR).write.parquet(f"{tables.clean}/batch_id=0/attempt=done")
    spark.createDataFrame([(0, "done")], COMMITS).write.parquet(tables.commits)
    assert daily_stream.loaded_bars(spark, tables).count() == 1


def test_csv_scan_refuses_file_without_ticker(spark, scratch):
    path = f"{scratch}/list"
    spark.createDataFrame([("AAA", "u1")], "symbol string, url string").coalesce(1).write.option("header", True).csv(path)
    with pytest.raises(ValueError):
        storage.csv_scan(spark, path, schemas.REQUEST)


def test_csv_snapshot_round_trip_keeps_text(spark, scratch):
    # Made-up names with spaces, quotes, commas, Unicode, empty text and null.
    rows = [("AAA", "  Công ty Cổ phần, \"Bảo\"  "), ("BBB", None), ("CCC", "")]
    df = spark.createDataFrame(rows, schemas.COMPANY)
    path = f"{scratch}/snap"
    storage.csv_overwrite(df, path)
    storage.csv_overwrite(df, path)
    back = {r.ticker: r.company for r in storage.csv_scan(spark, path, schemas.COMPANY).collect()}
    assert back == dict(rows)


def test_approximate_profile_is_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = catalog.dataset_profile_approx(spark, root).first()
    bars = read_table(spark, root, "intraday_bars")
    exact = bars.agg(F.count_distinct("ticker"), F.count(F.lit(1))).first()
    assert approx.n_rows == exact[1]
    assert abs(approx.n_tickers - exact[0]) <= 0.05 * exact[0]


def test_clustered_layout_prunes_years(spark, scratch):
    bars = clean.dedup_bars(read_table(spark, data_dir("sf0.01"), "daily_bars"))
    path = f"{scratch}/clustered"
    storage.write_clustered(bars, path)
    assert any(name.startswith("year=") for name in os.listdir(path))
    scan = storage.read_clustered(spark, path, tickers=["AAA"], start=dt.datetime(2024, 1, 1))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters" in plan


ANALYSES = [
    "top_liquidity_named", "price_summary", "daily_returns", "sma_crossover_latest", "resample_intraday_5m",
    "bad_companies_report", "clean_history_rows", "explode_bars", "directory_refresh",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    job = getattr(catalog, name)
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_year_bound_reaches_the_scan(spark):
    df = catalog.top_liquidity(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2016-01-01T00:00)" in plan


def test_published_views_follow_the_table(spark, scratch):
    from marketbars.plans import views

    path = f"{scratch}/clean"
    day = dt.datetime(2024, 12, 30, 7)
    base = [("AAA", 1.0, 1.0, 1.0, 1.0, 100, day), ("BBB", 1.0, 1.0, 1.0, 1.0, 50, day - dt.timedelta(days=1))]
    spark.createDataFrame(base, schemas.BAR).write.parquet(path)
    names = views.publish_liquidity_views(spark, path, prefix="test_")
    assert {r.ticker for r in spark.table(names.top_liquidity).collect()} == {"AAA", "BBB"}
    assert [r.ticker for r in spark.table(names.inactive_tickers).collect()] == ["BBB"]
    # A later load adds a bar for BBB on the latest day and a new ticker.
    later = [("BBB", 1.0, 1.0, 1.0, 1.0, 70, day), ("CCC", 1.0, 1.0, 1.0, 1.0, 0, day)]
    spark.createDataFrame(later, schemas.BAR).write.mode("append").parquet(path)
    assert {r.ticker for r in spark.table(names.top_liquidity).collect()} == {"AAA", "BBB", "CCC"}
    assert spark.table(names.inactive_tickers).count() == 0


class _HistoryTransport:
    """Answers made up for the test: AAA has two bars, BBB is rate limited once, CCC times out."""

    def __call__(self, request, attempt):
        ticker = request["ticker"]
        if ticker == "AAA":
            bars = ",".join(
                f'{{"open":{p},"high":{p},"low":{p},"close":{p},"volume":{p}00,"tradingDate":"2024-12-2{d}T00:00:00.000Z"}}'
                for d, p in ((2, 10), (3, 11))
            )
            return 200, f'{{"ticker":"AAA","data":[{bars}]}}', None
        if ticker == "BBB":
            return (429, None, "HTTP 429") if attempt == 1 else (200, '{"ticker":"BBB","data":[]}', None)
        return None, None, "ConnectTimeoutError"


def test_backfill_end_to_end_and_rerun(spark, scratch):
    from marketbars.plans import backfill

    companies = spark.createDataFrame([("AAA", "A"), ("BBB", "B"), ("CCC", "C")], schemas.COMPANY)
    tables = backfill.backfill_tables(scratch)
    raw = backfill.run_backfill(companies, "https://example.invalid/api", "2024-12-24", tables,
                                transport=_HistoryTransport(), rate=0)
    rows = sorted((r.ticker, r.close, r.date) for r in raw.collect())
    assert rows == [("AAA", 10.0, dt.datetime(2024, 12, 22, 7)), ("AAA", 11.0, dt.datetime(2024, 12, 23, 7))]
    landed = spark.read.parquet(tables.landed)
    assert landed.count() == 4
    quarantined = spark.read.parquet(tables.quarantine).collect()
    assert [(r.ticker, r.reason) for r in quarantined] == [("CCC", "fetch_failed")]
    backfill.load_backfill(landed, tables)
    assert backfill.read_backfilled(spark, tables).count() == 2


def test_backfill_ignores_a_run_that_stopped_half_way(spark, scratch):
    from marketbars.plans import backfill

    # A made-up landed backfill answer with one bar.
    body = '{"ticker":"DDD","data":[{"open":5,"high":5,"low":5,"close":5,"volume":1,"tradingDate":"2024-12-20T00:00:00.000Z"}]}'
    url = "https://example.invalid/bars-long-term?resolution=D&ticker=DDD&type=stock&to=1&countBack=365"
    answers = spark.createDataFrame([(1, "DDD", url, 200, body, None, dt.datetime(2024, 12, 24))], schemas.BAR_RESPONSE)
    tables = backfill.backfill_tables(scratch)
    # A run that wrote its bars and ledger rows but stopped before committing.
    bar = ("DDD", 5.0, 5.0, 5.0, 5.0, 1, dt.datetime(2024, 12, 20, 7), "stopped")
    spark.createDataFrame([bar], "ticker string, open double, high double, low double, close double, "
                          "volume bigint, date timestamp_ntz, load string").write.partitionBy("load").parquet(tables.raw)
    spark.createDataFrame([(url, "stopped")], backfill.LEDGER).write.parquet(tables.ledger)
    assert backfill.read_backfilled(spark, tables).count() == 0
    backfill.load_backfill(answers, tables)
    backfill.load_backfill(answers, tables)
    assert [(r.ticker, r.close) for r in backfill.read_backfilled(spark, tables).collect()] == [("DDD", 5.0)]


def test_bars_stream_keeps_one_state_row_per_bucket(spark, scratch):
    bar = lambda minute, price, volume: ("AAA", price, 9.0, -9.0, price, volume, dt.datetime(2024, 12, 2, 9, minute))
    bars = [bar(0, 0.0, 5), bar(0, -0.0, 5), bar(0, 3.0, None), bar(1, 2.0, 7), bar(1, 2.0, 7), bar(4, 4.0, 1), bar(4, None, 2)]
    late = ("AAA", 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 12, 2, 12, 0))
    rows = spark.createDataFrame([*bars, late], schemas.BAR)
    _write(rows, f"{scratch}/bars")
    q = intraday.stream_bars(read_stream(spark, f"{scratch}/bars", schemas.BAR), f"{scratch}/out", f"{scratch}/cp",
                             trigger={"availableNow": True})
    q.awaitTermination()
    assert sum(state["numRowsUpdated"] for p in q.recentProgress for state in p["stateOperators"]) == 2
    emitted = spark.read.schema(schemas.BAR).parquet(f"{scratch}/out").toPandas()
    assert_same_rows(emitted, resample.resample_bars(rows.where("hour(date) = 9"), "5m").toPandas())
    assert emitted.volume.tolist() == [15]


def test_bars_stream_restart_repeats_nothing(spark, scratch):
    bars = read_table(spark, data_dir("sf0.001"), "intraday_bars")
    landing = f"{scratch}/bars"
    _write(bars, landing)
    sink, cp = f"{scratch}/out", f"{scratch}/cp"
    counts = []
    for _ in range(2):
        q = intraday.stream_bars(read_stream(spark, landing, schemas.BAR), sink, cp, trigger={"availableNow": True})
        q.awaitTermination()
        counts.append(spark.read.schema(schemas.BAR).parquet(sink).count())
    assert counts[0] == counts[1] > 0
