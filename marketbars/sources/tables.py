"""Reading the landed tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read declares its schema, so a file with drifted column order or types
is bound by name and cast, never re-inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas

TABLE_SCHEMAS = {
    "daily_bars": schemas.BAR,
    "intraday_bars": schemas.BAR,
    "bar_responses": schemas.BAR_RESPONSE,
    "directory_pages": schemas.DIRECTORY_PAGE,
    "index_snapshots": schemas.INDEX_SNAPSHOT,
    "price_fixes": schemas.PRICE_FIX,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` from folder ``root`` with its declared columns and types."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    return schemas.conform(df, schema) if schema is not None else df


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The raw daily bar table."""
    return read_table(spark, root, "daily_bars")


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """The raw minute bar table."""
    return read_table(spark, root, "intraday_bars")
