"""Company directory pages and index-membership snapshots.

A directory page is ``{"record_count": "N", "ticker_info": [{ticker,
organ_name}, ...]}``; entries past ``record_count`` are not part of the
answer.  A membership snapshot is a top-level JSON array ``[{"symbol": ...}]``.
Both are landed as text, one row per fetch, and parsed here by Spark's JSON
reader with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions import one_json_value

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_FIELD}


def usable_pages(pages: DataFrame) -> DataFrame:
    """Directory pages with a list of companies: page_id, fetched_at and the parsed body ``p``."""
    body = F.from_json("body", schemas.DIRECTORY_PAYLOAD, _JSON_OPTIONS).alias("p")
    return pages.where(one_json_value("body")).select("page_id", "fetched_at", body).where("p.ticker_info IS NOT NULL")


def company_directory(pages: DataFrame) -> DataFrame:
    """One row per listed entry of every parsable page: page_id, position, ticker, company.

    Entries at 0-based positions below ``record_count`` are kept (all of them
    when it is not an integer); the first entry counts.  Tickers and names
    are kept exactly as given, null included.
    """
    listed = usable_pages(pages).select(
        "page_id",
        "fetched_at",
        F.trim(F.col("p.record_count")).try_cast("int").alias("record_count"),
        F.posexplode("p.ticker_info").alias("position", "entry"),
    )
    kept = listed.filter(F.col("record_count").isNull() | (F.col("position") < F.col("record_count")))
    return kept.select(
        "page_id",
        "fetched_at",
        F.col("position").cast("int"),
        F.col("entry.ticker").alias("ticker"),
        F.col("entry.organ_name").alias("company"),
    )


def directory_refresh(pages: DataFrame) -> DataFrame:
    """The current company list: one name per non-null ticker.

    A ticker's name comes from the page that landed last (ties: larger
    page_id), and within a page from its lowest position.  The choice is a
    ``max_by`` aggregate, combined map-side, so no page is held whole.
    """
    entries = company_directory(pages).filter(F.col("ticker").isNotNull())
    latest = F.struct("fetched_at", "page_id", (-F.col("position")).alias("neg_position"))
    return entries.groupBy("ticker").agg(F.max_by("company", latest).alias("company"))


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Membership answers that are an array of objects: snapshot_id, fetched_at, members."""
    is_array = F.json_array_length("body").isNotNull() & one_json_value("body")
    elements = F.from_json("body", "array<string>")
    no_objects = F.exists(elements, lambda e: e.isNull() | ~F.coalesce(e.startswith("{"), F.lit(False)))
    return snapshots.filter(is_array & ~no_objects).select(
        "snapshot_id", "fetched_at", F.from_json("body", schemas.MEMBERSHIP_PAYLOAD).alias("members")
    ).filter(F.col("members").isNotNull())


def index_members(snapshots: DataFrame) -> DataFrame:
    """One row per listed symbol of every parsable snapshot, with its position."""
    exploded = usable_snapshots(snapshots).select(
        "snapshot_id", F.posexplode("members").alias("position", "m")
    )
    return exploded.select("snapshot_id", F.col("position").cast("int"), F.col("m.symbol").alias("ticker"))


def index_refresh(snapshots: DataFrame) -> DataFrame:
    """The current index members: distinct non-null symbols of the latest parsable snapshot.

    The latest snapshot (by fetch time, then id) is found by a scalar
    aggregate, so only that snapshot's members are expanded.
    """
    parsed = usable_snapshots(snapshots)
    latest = parsed.agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("k")).select("k.snapshot_id").scalar()
    members = parsed.filter(F.col("snapshot_id") == latest).select(F.explode("members").alias("m"))
    return members.select(F.col("m.symbol").alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()


# Reference SQL (DuckDB) for the directory and membership readers.
COMPANY_DIRECTORY_SQL = """
WITH pages AS (
  SELECT page_id, fetched_at, body FROM directory_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.ticker_info') = 'ARRAY'
), entries AS (
  SELECT page_id, fetched_at,
         TRY_CAST(trim(json_extract_string(body, '$.record_count')) AS INTEGER) AS record_count,
         unnest(range(CAST(json_array_length(body, '$.ticker_info') AS BIGINT))) AS position, body
  FROM pages
)
SELECT page_id, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$.ticker_info[' || position || '].ticker') AS ticker,
       json_extract_string(body, '$.ticker_info[' || position || '].organ_name') AS company
FROM entries WHERE record_count IS NULL OR position < record_count
"""

DIRECTORY_REFRESH_SQL = """
WITH pages AS (
  SELECT page_id, fetched_at, body FROM directory_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.ticker_info') = 'ARRAY'
), entries AS (
  SELECT page_id, fetched_at,
         TRY_CAST(trim(json_extract_string(body, '$.record_count')) AS INTEGER) AS record_count,
         unnest(range(CAST(json_array_length(body, '$.ticker_info') AS BIGINT))) AS position, body
  FROM pages
), listed AS (
  SELECT page_id, fetched_at, position,
         json_extract_string(body, '$.ticker_info[' || position || '].ticker') AS ticker,
         json_extract_string(body, '$.ticker_info[' || position || '].organ_name') AS company
  FROM entries WHERE record_count IS NULL OR position < record_count
)
SELECT ticker, company FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, page_id DESC, position ASC) AS rn
  FROM listed WHERE ticker IS NOT NULL)
WHERE rn = 1
"""

INDEX_MEMBERS_SQL = """
WITH snaps AS (
  SELECT snapshot_id, body FROM index_snapshots WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT snapshot_id, CAST(position AS INTEGER) AS position,
       json_extract_string(body, '$[' || position || '].symbol') AS ticker
FROM (SELECT snapshot_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM snaps)
"""

INDEX_REFRESH_SQL = """
WITH snaps AS (
  SELECT snapshot_id, fetched_at, body FROM index_snapshots WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), latest AS (
  SELECT * FROM snaps ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
)
SELECT DISTINCT json_extract_string(body, '$[' || position || '].symbol') AS ticker
FROM (SELECT body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM latest)
WHERE json_extract_string(body, '$[' || position || '].symbol') IS NOT NULL
"""
