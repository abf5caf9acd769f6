"""Declared schemas for every table and payload the jobs read or write.

Columns are always bound by name: the raw daily table stores ``low`` before
``high`` while the bar order used everywhere else is open, high, low, close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_COLUMNS = ("ticker", "open", "high", "low", "close", "volume", "date")

BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

CLEAN_BAR = T.StructType(BAR.fields + [T.StructField("transaction_id", T.StringType())])

PRICE_FIX = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
    ]
)

COMPANY = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("company", T.StringType())])

REQUEST = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("url", T.StringType())])

BAR_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

DIRECTORY_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

INDEX_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# JSON payload shapes.  Bars and their numbers are read as raw text first, so
# one odd element does not spoil an answer, and a volume written as 12300.0 can
# be checked for being whole before it becomes BIGINT.
CORRUPT_FIELD = "_corrupt_record"

PRICE_PAYLOAD = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("data", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

PRICE_BAR = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("open", "high", "low", "close", "volume", "tradingDate")]
)

DIRECTORY_PAYLOAD = T.StructType(
    [
        T.StructField("record_count", T.StringType()),
        T.StructField(
            "ticker_info",
            T.ArrayType(
                T.StructType([T.StructField("ticker", T.StringType()), T.StructField("organ_name", T.StringType())])
            ),
        ),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ]
)

MEMBERSHIP_PAYLOAD = T.ArrayType(T.StructType([T.StructField("symbol", T.StringType())]))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to the declared types.

    Columns missing from ``df`` become typed nulls, so batches with and without
    an id column line up.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def as_bars(df: DataFrame) -> DataFrame:
    """The seven bar columns of ``df``, in bar order and declared types."""
    return conform(df, BAR)
