"""Made-up odd answers and requests, with their rows worked out by hand."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.plans import views
from marketbars.sources import directory, payloads, storage
from marketbars.sources.fetch import fetch_payloads

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _answers(spark, *bodies):
    rows = [(i, "AAA", "u", 200, body, None, None) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.BAR_RESPONSE)


def test_odd_elements_keep_the_answer(spark):
    answers = _answers(spark, '{"ticker":"A","data":[7,{"open":"12.5","volume":"3","tradingDate":"2024"}]}')
    rows = payloads.explode_bars(answers).orderBy("position").collect()
    assert [(r.position, r.ticker, r.open, r.volume, r.date) for r in rows] == [(0, "A", None, None, None), (1, "A", 12.5, 3, None)]
    assert payloads.quarantine_payloads(answers).count() == 0


def test_text_after_the_json_spoils_a_body(spark):
    answers = _answers(spark, '{"ticker":"A","data":[]}<html>')
    assert [r.reason for r in payloads.quarantine_payloads(answers).collect()] == ["malformed_json"]
    page = '{"record_count":"1","ticker_info":[{"ticker":"A","organ_name":"B"}]}'
    pages = spark.createDataFrame([(1, None, page), (2, None, page + "x")], schemas.DIRECTORY_PAGE)
    assert [r.page_id for r in directory.company_directory(pages).collect()] == [1]


@pytest.mark.parametrize("tail", ["]", "] text", "] [1", ",0] text", ",{}", "}", " {}"])
def test_only_one_json_value_counts(spark, tail):
    body = '{"ticker":"A","data":[{"close":1,"tradingDate":"2024-12-02T02:00:00.000Z"}]}'
    answers = _answers(spark, body, body + tail, f" {body}\n")
    assert [r.response_id for r in payloads.explode_bars(answers).collect()] == [0, 2]
    assert [r.response_id for r in payloads.first_bar(answers).collect()] == [0, 2]
    assert [(r.response_id, r.reason) for r in payloads.quarantine_payloads(answers).collect()] == [(1, "malformed_json")]
    members = spark.createDataFrame([(1, None, '[{"symbol":"A"}]' + tail)], schemas.INDEX_SNAPSHOT)
    assert directory.index_members(members).collect() == []


def test_each_bar_is_parsed_once(spark):
    plan = payloads.explode_bars(_answers(spark, "{}"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(open") == 1


def test_request_kinds_go_by_whole_parameters(spark):
    urls = ["b?resolution=1", "b?ticker=A&resolution=1", "b?resolution=15&x=1", "b?resolution=D&countBack=12", "b?resolution=D&countBack=1"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(
        payloads.is_minute_poll(F.col("url")), payloads.is_daily_load(F.col("url"))
    )
    assert [tuple(r) for r in found.collect()] == [(True, False), (True, False), (False, False), (False, False), (False, True)]


def test_membership_needs_an_array_of_objects(spark):
    bodies = ['[{"symbol":"A"}]', "[null]", '[{"symbol":"B"}] more', "[1]"]
    snapshots = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], schemas.INDEX_SNAPSHOT)
    assert [r.ticker for r in directory.index_members(snapshots).collect()] == ["A"]


def test_files_with_another_header_are_refused(spark, tmp_path):
    for name, header in (("a", "url,ticker"), ("b", "ticker,url")):
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{name}1,{name}2\n")
    with pytest.raises(Exception, match="(?i)header"):
        storage.csv_scan(spark, str(tmp_path), schemas.REQUEST).collect()


class _Busy:
    """Rate limits every request twelve times."""

    def __call__(self, request, attempt):
        return (429, None, "busy") if attempt <= 12 else (200, "{}", None)


def test_busy_requests_are_fetched_until_answered(spark):
    requests = spark.createDataFrame([("AAA", "u1"), ("BBB", "u2")], schemas.REQUEST)
    landed = fetch_payloads(requests, _Busy(), max_attempts=5, rate=0, partitions=1, sleep=lambda s: None).collect()
    assert sorted(r.attempt for r in landed if r.status == 200) == [13, 13]
    assert len(landed) == 26


def test_views_are_seen_by_other_sessions(spark, tmp_path):
    path = str(tmp_path / "bars")
    spark.createDataFrame([], schemas.BAR).write.parquet(path)
    names = views.publish_liquidity_views(spark, path, prefix="shared_")
    for name in (names.top_liquidity, names.inactive_tickers, names.illiquid_tickers):
        assert spark.newSession().table(name).count() == 0
