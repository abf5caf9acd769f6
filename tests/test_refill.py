"""A gap in the daily history from finding it to having it filled."""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
import tempfile

from pyspark import cloudpickle

from marketbars import schemas
from marketbars.plans import bar_store, refill
from marketbars.plans.backfill import backfill_tables, read_backfilled

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS = [dt.datetime(2024, 3, 1, 7) + dt.timedelta(days=n) for n in range(20)]


class _Service:
    """A made-up price service that has every day but the 10th of March, and fails for ticker BAD."""

    def __call__(self, request, attempt):
        if request["ticker"] == "BAD":
            return 502, "<html>bad gateway</html>", "HTTP 502"
        count = int(re.search(r"countBack=(\d+)", request["url"])[1])
        until = dt.datetime.fromtimestamp(int(re.search(r"to=(\d+)", request["url"])[1]), dt.timezone.utc)
        utc = [day - dt.timedelta(hours=7) for day in DAYS if day.day != 10]
        data = [{"close": t.day, "tradingDate": t.strftime("%Y-%m-%dT%H:%M:%S.000Z")} for t in utc if t <= until.replace(tzinfo=None)]
        return 200, json.dumps({"ticker": request["ticker"], "data": data[-count:]}), None


def test_a_gap_is_filled_and_a_rerun_adds_nothing(spark):
    tables = backfill_tables(tempfile.mkdtemp(prefix="marketbars-refill-"))
    bar = lambda ticker, day: (ticker, 1.0, 1.0, 1.0, 1.0, 1, day)
    stored = [bar("ALL", day) for day in DAYS] + [bar(t, day) for t in ("AAA", "BAD") for day in (*DAYS[:4], *DAYS[16:])]
    bar_store.append_load(spark.createDataFrame(stored, schemas.BAR), tables)

    def run():
        gaps = refill.refill_request_list(read_backfilled(spark, tables), "http://prices.example/stock")
        found = sorted((g.ticker, g.first_day.day, g.last_day.day, g.n_days) for g in gaps.collect())
        return found, sorted(r.date.day for r in refill.refill_history(gaps, tables, _Service(), rate=0).collect())

    assert run() == ([("AAA", 5, 16, 12), ("BAD", 5, 16, 12)], [5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16])
    assert run() == ([("AAA", 10, 10, 1), ("BAD", 5, 16, 12)], [])
    assert run()[1] == []
    assert read_backfilled(spark, tables).count() == len(stored) + 11
    assert {r.reason for r in spark.read.parquet(tables.quarantine).collect()} == {"malformed_json"}
    left = refill.missing_days(tables, spark.createDataFrame([], schemas.BAR))
    assert sorted((g.ticker, g.n_days) for g in left.collect()) == [("AAA", 1), ("BAD", 12)]


def test_the_request_list_is_built_once(spark):
    tables = backfill_tables(tempfile.mkdtemp(prefix="marketbars-refill-"))
    stored = [("AAA", 1.0, 1.0, 1.0, 1.0, 1, day) for day in (*DAYS[:4], *DAYS[16:])]
    stored += [("ALL", 1.0, 1.0, 1.0, 1.0, 1, day) for day in DAYS]
    bar_store.append_load(spark.createDataFrame(stored, schemas.BAR), tables)
    gaps = refill.refill_request_list(read_backfilled(spark, tables), "http://prices.example/stock")
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    assert refill.refill_history(gaps.mapInPandas(count, gaps.schema), tables, _Service(), rate=0).count() == 11
    assert built.value == 1
