"""Parsing landed answers of the price API into bars.

A landed answer is one row per fetch attempt: the request's ticker and url,
the HTTP status, the raw body and a transport error.  A good body is
``{"ticker": T, "data": [{open, high, low, close, volume, tradingDate}, ...]}``
with ``tradingDate`` in UTC.  Bodies are parsed once with a declared schema
by Spark's JSON reader; nothing is parsed in Python.

Three outcomes are kept apart: an empty ``data`` array (a valid answer
without bars), an object without ``data`` or ``ticker``, and text that is not
a JSON object at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions import localize_utc_text, one_json_value

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD}

# What the url of a history backfill holds.
BACKFILL_MARKER = "countBack=365"


def parse_price_answers(responses: DataFrame) -> DataFrame:
    """``responses`` plus ``payload`` (the parsed body) and ``is_object``.

    ``is_object`` is true when the body is a JSON object, even one whose
    fields have unexpected types; the object check re-reads only bodies the
    typed parse flagged as corrupt.
    """
    payload = F.from_json(F.when(one_json_value("body"), F.col("body")), schemas.PRICE_PAYLOAD, _JSON_OPTIONS)
    parsed = responses.withColumn("payload", payload)
    corrupt = F.col("payload").getField(schemas.CORRUPT_FIELD)
    is_object = (
        F.when(F.col("payload").isNull(), F.lit(False))
        .when(corrupt.isNull(), F.lit(True))
        .otherwise(F.json_object_keys("body").isNotNull())
    )
    return parsed.withColumn("is_object", is_object)


def whole_number(text: Column) -> Column:
    """A JSON number's text as BIGINT when it is whole (``12300.0`` gives 12300), else null."""
    value = text.try_cast("decimal(38,10)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def _parsed(elements: Column) -> Column:
    """The elements' texts parsed as bars.

    Exploding the result makes Spark parse each bar once; parsing behind the
    explosion would be repeated for every column.
    """
    return F.transform(elements, lambda element: F.from_json(element, schemas.PRICE_BAR))


def with_first_bar(answers: DataFrame) -> DataFrame:
    """Parsed ``answers`` plus ``bar``, the first element of ``data``; null if there is none."""
    return answers.withColumn("bar", F.explode_outer(_parsed(F.slice("payload.data", 1, 1))))


def with_every_bar(answers: DataFrame) -> DataFrame:
    """Parsed ``answers`` with a row for each element of ``data``, its typed columns as ``bar``.

    They are typed before the explosion, so filters on them do not repeat the work.
    """
    typed = F.transform(_parsed(F.col("payload.data")), lambda bar: F.struct(*bar_fields(bar)))
    return answers.withColumn("bar", F.explode(typed))


def bar_fields(bar: Column) -> list[Column]:
    """The typed columns of one parsed element; null for one that is no object."""
    return [
        *(bar.getField(price).try_cast("double").alias(price) for price in ("open", "high", "low", "close")),
        whole_number(bar.getField("volume")).alias("volume"),
        localize_utc_text(bar.getField("tradingDate")).alias("date"),
    ]


def _has_data(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("payload.data").isNotNull())


def explode_bars(responses: DataFrame) -> DataFrame:
    """Every bar inside every answer whose body is an object with a ``data`` array.

    One row per element with its 0-based ``position``; the ticker comes from
    the body, not the request.  An empty array gives no row, and an answer
    landed twice gives its bars twice.
    """
    parsed = _has_data(parse_price_answers(responses))
    exploded = parsed.select(
        "response_id",
        F.col("payload.ticker").alias("ticker"),
        F.posexplode(_parsed(F.col("payload.data"))).alias("position", "bar"),
    )
    return exploded.select(
        "response_id", F.col("position").cast("int"), "ticker", *bar_fields(F.col("bar"))
    )


def first_bar(responses: DataFrame) -> DataFrame:
    """Element 0 of each answer's ``data``; an empty array gives the ticker and six nulls.

    The scheduled loaders store only the first bar, and an empty answer as a
    placeholder row.
    """
    parsed = with_first_bar(_has_data(parse_price_answers(responses)))
    return parsed.select("response_id", F.col("payload.ticker").alias("ticker"), *bar_fields(F.col("bar")))


def quarantine_payloads(responses: DataFrame) -> DataFrame:
    """Answers that cannot give bars, with the first reason that applies.

    ``fetch_failed`` (no body), ``malformed_json`` (not a JSON object) or
    ``missing_field`` (no ticker or no ``data`` array).  Status is ignored.
    """
    return (
        with_reason(responses)
        .filter(F.col("reason").isNotNull())
        .select("response_id", "ticker", "url", "reason")
    )


def with_reason(responses: DataFrame) -> DataFrame:
    """``parse_price_answers`` plus the ``reason`` an answer gives no bars, null for a usable one."""
    return parse_price_answers(responses).withColumn("reason", _failure_reason())


def _failure_reason() -> Column:
    return (
        F.when(F.col("body").isNull(), F.lit("fetch_failed"))
        .when(~F.col("is_object"), F.lit("malformed_json"))
        .when(
            F.col("payload.ticker").isNull() | F.col("payload.data").isNull(),
            F.lit("missing_field"),
        )
    )


def request_kind(url: Column) -> Column:
    """``minute``, ``daily``, ``history`` or ``other``, by the url's resolution and bar count."""
    resolution, count_back = (F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1) for name in ("resolution", "countBack"))
    return (
        F.when(resolution == "1", "minute")
        .when((resolution == "D") & (count_back == "1"), "daily")
        .when(resolution == "D", "history")
        .otherwise("other")
    )


def quarantine_summary(responses: DataFrame) -> DataFrame:
    """Failed answers per day, kind of request and reason, with their share of all answers.

    Every landed attempt counts.  All answers are counted once per day, kind
    and reason; the totals are then summed over those few groups.
    """
    day = F.col("fetched_at").cast("date").alias("day")
    counts = (
        parse_price_answers(responses)
        .groupBy(day, request_kind(F.col("url")).alias("kind"), _failure_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("failed"))
    )
    answers = F.sum("failed").over(Window.partitionBy("day", "kind"))
    return (
        counts.withColumn("answers", answers)
        .where("reason IS NOT NULL")
        .withColumn("error_rate", F.col("failed") / F.col("answers"))
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request (ticker, url): how its fetch went.

    ``attempts`` and ``rate_limited`` (HTTP 429) count its landed attempts;
    ``last_status`` is the status of the attempt that landed last (ties:
    larger id); ``loaded`` tells whether any attempt gave a usable answer,
    and ``reason`` is the latest attempt's failure reason when none did.
    This is the load log of the fetch, as a table: one grouped aggregation
    that combines map-side.
    """
    latest = F.struct("fetched_at", "response_id")
    parsed = parse_price_answers(responses).withColumn("_reason", _failure_reason())
    outcomes = parsed.groupBy("ticker", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == 429, F.lit(1))).alias("rate_limited"),
        F.max_by("status", latest).alias("last_status"),
        F.max(F.col("_reason").isNull()).alias("loaded"),
        F.max_by("_reason", latest).alias("_last_reason"),
    )
    return outcomes.withColumn("reason", F.when(~F.col("loaded"), F.col("_last_reason"))).drop("_last_reason")


def localize_time(responses: DataFrame) -> DataFrame:
    """Each bar's ISO UTC ``tradingDate`` text and its UTC+7 wall-clock time."""
    parsed = _has_data(parse_price_answers(responses))
    exploded = parsed.select("response_id", F.posexplode(_parsed(F.col("payload.data"))).alias("position", "bar"))
    trading_date = F.col("bar.tradingDate").alias("trading_date")
    return exploded.select("response_id", F.col("position").cast("int"), trading_date).withColumn(
        "date", localize_utc_text(F.col("trading_date"))
    )


def is_backfill(url: Column) -> Column:
    """Whether a request url asks for a 365-bar history."""
    return url.contains(BACKFILL_MARKER)


def is_daily_load(url: Column) -> Column:
    """Whether a request url asks for one daily bar."""
    return request_kind(url) == "daily"


def is_minute_poll(url: Column) -> Column:
    """Whether a request url asks for one-minute bars."""
    return request_kind(url) == "minute"


def usable_answers(responses: DataFrame) -> DataFrame:
    """Answers whose body is an object with a ticker and a ``data`` array, parsed."""
    parsed = parse_price_answers(responses)
    return parsed.filter(F.col("payload.ticker").isNotNull() & F.col("payload.data").isNotNull())


def latest_successful_attempts(responses: DataFrame) -> DataFrame:
    """Per request url, the usable attempt that landed last (ties: larger id).

    Retries of one request share a url; the winner's bars are the request's.
    Only ids and times move through the aggregation, never bodies.
    """
    winners = (
        usable_answers(responses.select("response_id", "url", "body", "fetched_at"))
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("w"))
        .select(F.col("w.response_id").alias("response_id"))
    )
    return responses.join(winners, "response_id", "left_semi")


def backfill_bars(responses: DataFrame) -> DataFrame:
    """The bars a history backfill appends to the raw daily table.

    Backfill answers are grouped by request url; each request contributes the
    bars of its latest usable attempt.  Requests without one contribute
    nothing (they are quarantined), and repeated bars inside a body are kept.
    """
    backfill = responses.filter(is_backfill(F.col("url")))
    chosen = latest_successful_attempts(backfill)
    return schemas.as_bars(explode_bars(chosen))


# Reference SQL (DuckDB) for the answer parsers.
QUARANTINE_PAYLOADS_SQL = """
WITH a AS (
  SELECT response_id, ticker, url, body,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM bar_responses
), b AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' THEN json_extract_string(body, '$.ticker') END AS body_ticker,
         CASE WHEN kind = 'OBJECT' THEN json_type(body, '$.data') END AS data_kind
  FROM a
)
SELECT response_id, ticker, url,
  CASE WHEN body IS NULL THEN 'fetch_failed'
       WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
       ELSE 'missing_field' END AS reason
FROM b
WHERE body IS NULL OR kind IS DISTINCT FROM 'OBJECT' OR body_ticker IS NULL
   OR data_kind IS DISTINCT FROM 'ARRAY'
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH kinds AS (
  SELECT response_id, CAST(fetched_at AS DATE) AS day,
         CASE WHEN regexp_matches(url, '[?&]resolution=1(&|#|$)') THEN 'minute'
              WHEN NOT regexp_matches(url, '[?&]resolution=D(&|#|$)') THEN 'other'
              WHEN regexp_matches(url, '[?&]countBack=1(&|#|$)') THEN 'daily' ELSE 'history' END AS kind
  FROM bar_responses
), totals AS (SELECT day, kind, count(*) AS answers FROM kinds GROUP BY ALL)
SELECT day, kind, reason, count(*) AS failed, answers, count(*) / answers AS error_rate
FROM ({QUARANTINE_PAYLOADS_SQL}) JOIN kinds USING (response_id) JOIN totals USING (day, kind)
GROUP BY day, kind, reason, answers
"""

REQUEST_OUTCOMES_SQL = f"""
WITH reasons AS (
  SELECT r.*, q.reason FROM bar_responses r
  LEFT JOIN ({QUARANTINE_PAYLOADS_SQL}) q USING (response_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, url ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM reasons
)
SELECT ticker, url, count(*) AS attempts, count(*) FILTER (WHERE status = 429) AS rate_limited,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       bool_or(reason IS NULL) AS loaded,
       CASE WHEN NOT bool_or(reason IS NULL) THEN max(CASE WHEN rn = 1 THEN reason END) END AS reason
FROM ranked GROUP BY ticker, url
"""


def _element_sql(elem: str) -> str:
    """DuckDB columns of one bar element at JSON path ``elem`` of ``body``."""

    def number(field: str) -> str:
        return f"TRY_CAST(json_extract(body, '{elem}.{field}') AS DOUBLE)"

    volume = f"TRY_CAST(json_extract_string(body, '{elem}.volume') AS DECIMAL(38,10))"
    trading = f"json_extract_string(body, '{elem}.tradingDate')"
    return f"""{number('open')} AS open, {number('high')} AS high, {number('low')} AS low,
       {number('close')} AS close,
       CASE WHEN {volume} = floor({volume}) THEN CAST({volume} AS BIGINT) END AS volume,
       TRY_CAST(replace(trim({trading}), 'Z', '') AS TIMESTAMP) + INTERVAL 7 HOUR AS date"""


def answers_with_data_sql(source: str = "bar_responses") -> str:
    """DuckDB rows of ``source`` whose body is an object with a ``data`` array."""
    return f"""(SELECT * FROM (
  SELECT *, CASE WHEN json_valid(body) THEN
              CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.data') END END AS data_kind
  FROM {source})
  WHERE data_kind = 'ARRAY')"""


def explode_bars_sql(source: str = "bar_responses") -> str:
    """Reference SQL (DuckDB) for ``explode_bars`` over the answers in ``source``."""
    elem = "$.data[' || pos || ']"
    return f"""
SELECT response_id, CAST(pos AS INTEGER) AS position, json_extract_string(body, '$.ticker') AS ticker,
       {_element_sql(elem)}
FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
      FROM {answers_with_data_sql(source)})
"""


def first_bar_sql(source: str = "bar_responses") -> str:
    """Reference SQL (DuckDB) for ``first_bar`` over the answers in ``source``."""
    return f"""
SELECT response_id, json_extract_string(body, '$.ticker') AS ticker, {_element_sql('$.data[0]')}
FROM {answers_with_data_sql(source)}
"""


EXPLODE_BARS_SQL = explode_bars_sql()
FIRST_BAR_SQL = first_bar_sql()

LOCALIZE_TIME_SQL = f"""
SELECT response_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(body, '$.data[' || pos || '].tradingDate') AS trading_date,
       TRY_CAST(replace(trim(json_extract_string(body, '$.data[' || pos || '].tradingDate')), 'Z', '') AS TIMESTAMP)
         + INTERVAL 7 HOUR AS date
FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
      FROM {answers_with_data_sql()})
"""

CSV_BAR_APPEND_SQL = f"""
WITH backfill AS (SELECT * FROM bar_responses WHERE url LIKE '%countBack=365%'),
bars AS (
  SELECT CAST(regexp_extract(b.url, '[?&]to=([0-9]+)', 1) AS BIGINT) AS "end",
         e.ticker, e.open, e.high, e.low, e.close, e.volume, e.date
  FROM ({explode_bars_sql("backfill")}) e JOIN backfill b USING (response_id)
)
SELECT * FROM bars UNION ALL SELECT * FROM bars
"""
