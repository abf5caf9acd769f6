"""The scheduled jobs from request to stored bars, driven by scripted transports over made-up answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketbars import schemas
from marketbars.operators import series
from marketbars.plans import backfill, bar_store, ingest, listings
from marketbars.sources import storage

BASE = "https://api.example/stock"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def scripted(bodies):
    """Answers attempt n of a request with the n-th (status, body) listed for its ticker."""

    def transport(request, attempt):
        answers = bodies.get(request["ticker"], [])
        return (*answers[attempt - 1], None) if attempt <= len(answers) else (None, None, "no answer")

    return transport


def body(ticker, *days):
    data = [{"open": 1, "high": 3, "low": 1, "close": 2, "volume": 10, "tradingDate": f"{day}T00:00:00.000Z"} for day in days]
    return json.dumps({"ticker": ticker, "data": data})


def test_daily_ingest_stores_once_and_names_each_failure(spark, scratch):
    answers = {
        "AAA": [(429, "slow down"), (200, body("AAA", "2025-01-02"))],
        "BBB": [(200, body("BBB"))],
        "CCC": [(200, "<html>")],
        "DDD": [(200, '{"ticker": "DDD"}')],
    }
    companies = spark.createDataFrame([(t, None) for t in ("AAA", "BBB", "CCC", "DDD", "EEE", None)], schemas.COMPANY)
    requests = ingest.daily_request_list(companies, BASE, [dt.date(2025, 1, 2)])
    tables = backfill.backfill_tables(scratch)
    for _ in range(2):
        rows = ingest.ingest_daily(requests, tables, f"{scratch}/clean", scripted(answers), 1e6).collect()
        assert {r.ticker: r.reason for r in rows} == {
            "AAA": None, "BBB": "no_bar", "CCC": "malformed_json", "DDD": "missing_field", "EEE": "fetch_failed",
        }
        assert backfill.read_backfilled(spark, tables).count() == 1
        assert [r.transaction_id for r in spark.read.parquet(f"{scratch}/clean").collect()] == ["AAA20250102"]
        assert spark.read.parquet(tables.quarantine).count() == 4


def test_minute_ingest_reads_the_members_of_each_poll(spark, scratch):
    at = dt.datetime(2025, 1, 2, 9, 0)
    snapshots = spark.createDataFrame(
        [
            (1, at - dt.timedelta(hours=1), '[{"symbol": "AAA"}, {"symbol": "AAA"}, {"symbol": null}]'),
            (2, at + dt.timedelta(seconds=30), '[{"symbol": "BBB"}]'),
            (3, at + dt.timedelta(seconds=31), "not json"),
        ],
        schemas.INDEX_SNAPSHOT,
    )
    polls = [at + dt.timedelta(minutes=n) for n in range(3)]
    requests = ingest.minute_request_list(snapshots, BASE, polls)
    assert {(r.poll, r.ticker) for r in requests.collect()} == {(polls[0], "AAA"), (polls[1], "BBB"), (polls[2], "BBB")}
    answers = {"AAA": [(200, body("AAA", "2025-01-02"))], "BBB": [(None, body("BBB"))]}
    for _ in range(2):
        rows = ingest.ingest_minutes(
            requests, f"{scratch}/landed", f"{scratch}/bars", f"{scratch}/bad", scripted(answers), 1e6
        ).collect()
        assert sorted((r.poll, r.ticker, r.close) for r in rows) == [(polls[0], "AAA", 2.0), (polls[1], "BBB", None), (polls[2], "BBB", None)]


def test_answers_are_numbered_across_days_without_one_task_for_all(spark, capsys):
    times = ["2024-01-02 09:00:00", "2024-01-01 10:00:00", "2024-01-01 09:00:00", "2024-01-04 00:00:00", None, "2024-01-02 09:00:00"]
    usable = spark.createDataFrame(list(enumerate(times)), "snapshot_id long, at string").selectExpr(
        "snapshot_id", "cast(at as timestamp_ntz) fetched_at"
    )
    found = listings.answers_in_time(usable)
    rows = [(r.snapshot_id, r.number, r.next and r.next.answer_id) for r in found.orderBy("number").collect()]
    assert rows == [(4, 1, 2), (2, 2, 1), (1, 3, 0), (0, 4, 5), (5, 5, 3), (3, 6, None)]
    snapshots = usable.selectExpr("snapshot_id", "fetched_at", "'[]' body")
    listings.member_changes(snapshots).explain()
    assert "windowspecdefinition(fetched_at" not in capsys.readouterr().out


def test_listing_changes(spark, scratch):
    at = [dt.datetime(2025, 1, 2, hour) for hour in range(5)]

    def page(*entries):
        return json.dumps({"record_count": len(entries), "ticker_info": [{"ticker": t, "organ_name": c} for t, c in entries]})

    pages = spark.createDataFrame(
        [
            (1, at[0], page(("A", "Alpha"), ("A", "Other"), ("B", None))),
            (2, at[1], "broken"),
            (3, at[2], page(("A", "Alpha"), ("B", "Beta"), (None, "Nobody"))),
        ],
        schemas.DIRECTORY_PAGE,
    )
    members = ['[{"symbol": "A"}, {"symbol": "B"}]', '{"symbol": "A"}', '[{"symbol": "B"}]', "[]", '[{"symbol": "A"}]']
    snapshots = spark.createDataFrame([(n, at[n], text) for n, text in enumerate(members)], schemas.INDEX_SNAPSHOT)
    expected = {
        ("companies", 1, "A", "added", "Alpha"), ("companies", 1, "B", "added", None), ("companies", 3, "B", "renamed", "Beta"),
        ("members", 0, "A", "added", None), ("members", 0, "B", "added", None), ("members", 2, "A", "removed", None),
        ("members", 3, "B", "removed", None), ("members", 4, "A", "added", None),
    }
    for _ in range(2):
        rows = listings.ingest_listings(pages, snapshots, scratch).collect()
        assert len(rows) == len(expected)
        assert {(r["list"], r.answer_id, r.ticker, r.change, r.company) for r in rows} == expected
        assert spark.read.parquet(f"{scratch}/unusable").count() == 2
    assert [r.ticker for r in storage.csv_scan(spark, f"{scratch}/members", schemas.COMPANY).collect()] == ["A"]


def test_daily_bars_reach_the_clean_table_and_the_views(spark, scratch):
    tables = backfill.backfill_tables(scratch)
    day = dt.datetime(2025, 1, 2, 7)
    stored = spark.createDataFrame([("OLD", 1.0, 1.0, 1.0, 1.0, 5, day - dt.timedelta(days=1))], schemas.BAR)
    fixes = spark.createDataFrame([], schemas.PRICE_FIX)
    url = f"{BASE}/bars-long-term?resolution=D&ticker=NEW&type=stock&to=1&countBack=1"
    answers = spark.createDataFrame([(1, "NEW", url, 200, body("NEW", "2025-01-02"), None, day)], schemas.BAR_RESPONSE)
    bar_store.append_load(stored, tables, "stored")
    bar_store.rebuild(spark, tables, fixes, f"{scratch}/clean", "store_test_")
    assert {r.ticker for r in spark.table("store_test_top_liquidity").collect()} == {"OLD"}
    for _ in range(2):
        bar_store.append_load(stored, tables, "stored")
        bar_store.load_daily_answers(answers, tables)
        clean = bar_store.rebuild(spark, tables, fixes, f"{scratch}/clean", "store_test_")
        assert sorted(r.ticker for r in clean.collect()) == ["NEW", "OLD"]
        assert {r.ticker for r in spark.newSession().table("store_test_top_liquidity").collect()} == {"NEW", "OLD"}


@pytest.mark.parametrize("chunk_rows", [None, 4])
def test_crossover_backtest(spark, chunk_rows):
    closes = {"UP": [4, 4, 2, 3, 6, 6, 6, 3, 2, 4, 5], "FLAT": [2.1] * 9, "ONE": [5]}
    start = dt.datetime(2024, 12, 28, 7)
    rows = [(t, 1.0, 1.0, 1.0, float(c), 1, start + dt.timedelta(days=n)) for t, all_ in closes.items() for n, c in enumerate(all_)]
    bars = spark.createDataFrame([*rows, ("UP", 1.0, 1.0, 1.0, 0.0, 1, start), (None, 1.0, 1.0, 1.0, 9.0, 1, start)], schemas.BAR)

    expected = {}
    for ticker, prices in closes.items():
        trades, bought, before = [], None, 0
        for n, price in enumerate(prices):
            fast, slow = (prices[max(0, n + 1 - k) : n + 1] for k in (2, 4))
            position = int(sum(fast) / len(fast) > sum(slow) / len(slow) + 1e-9)
            if position > before:
                bought = price
            elif position < before:
                trades.append(price / bought)
                bought = None
            before = position
        if bought is not None:
            trades.append(prices[-1] / bought)
        growth = 1.0
        for gain in trades:
            growth *= gain
        expected[ticker] = (len(trades), sum(g > 1 for g in trades), pytest.approx(growth), pytest.approx(prices[-1] / prices[0]))
    assert expected["UP"][0] == 2
    found = series.crossover_backtest(bars, 2, 4, chunk_rows).collect()
    assert {r.ticker: (r.trades, r.wins, r.strategy_growth, r.hold_growth) for r in found} == expected
