"""Publishing the saved liquidity views over the clean daily table.

The views are saved in the session's catalog, so other sessions see them too.
They read the ``clean_bars`` view, which names the folder of the current clean
table, so every query on them reads the files that are there at that time.
After a rebuild in another folder, publishing again moves all of them to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketbars import schemas


@dataclass
class LiquidityViews:
    """Names of the published views."""

    top_liquidity: str
    inactive_tickers: str
    illiquid_tickers: str


def _source(path: str) -> str:
    escaped = path.replace("`", "``")
    return f"parquet.`{escaped}`"


def has_ids(spark: SparkSession, clean_table: str) -> bool:
    """Whether the bars at ``clean_table`` carry transaction ids."""
    return "transaction_id" in spark.read.parquet(clean_table).columns


def publish_liquidity_views(
    spark: SparkSession,
    clean_table: str,
    prefix: str = "",
    since: int = 2016,
    n: int = 30,
    days: int = 30,
    min_days: int = 20,
) -> LiquidityViews:
    """Create or replace the three liquidity views over the clean table at ``clean_table``.

    * top liquidity: the ``n`` most traded tickers of each year from ``since``
      (year and ticker only), ranked by total volume, a null total first,
      ties by ticker;
    * inactive tickers: tickers whose last bar is before the table's latest date;
    * illiquid tickers: at least ``min_days`` zero-volume bars within ``days``
      of the latest date.
    """
    src = f"{prefix}clean_bars"
    columns = ", ".join(schemas.CLEAN_BAR.fieldNames() if has_ids(spark, clean_table) else schemas.BAR_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {src} AS SELECT {columns} FROM {_source(clean_table)}")
    names = LiquidityViews(f"{prefix}top_liquidity", f"{prefix}inactive_tickers", f"{prefix}illiquid_tickers")
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {names.top_liquidity} AS
        SELECT year, ticker FROM (
          SELECT year, ticker,
                 row_number() OVER (PARTITION BY year ORDER BY volume DESC NULLS FIRST, ticker ASC NULLS LAST) AS rank
          FROM (SELECT year(date) AS year, ticker, sum(volume) AS volume
                FROM {src} WHERE date >= make_timestamp_ntz({since}, 1, 1, 0, 0, 0)
                GROUP BY year(date), ticker))
        WHERE rank <= {n}
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {names.inactive_tickers} AS
        SELECT ticker, max(date) AS date FROM {src} GROUP BY ticker
        HAVING max(date) IS NOT NULL AND max(date) <> (SELECT max(date) FROM {src})
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {names.illiquid_tickers} AS
        SELECT ticker, count(*) AS zero_volume_days FROM {src}
        WHERE volume = 0 AND date >= (SELECT max(date) FROM {src}) - INTERVAL {days} DAYS
        GROUP BY ticker HAVING count(*) >= {min_days}
        """
    )
    return names


# Reference SQL (DuckDB) for the top-liquidity view over the distinct raw daily rows.
TOP_LIQUIDITY_VIEW_SQL = """
SELECT year, ticker FROM (
  SELECT year, ticker,
         row_number() OVER (PARTITION BY year ORDER BY volume DESC NULLS FIRST, ticker ASC NULLS LAST) AS rn
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, ticker, sum(volume) AS volume
        FROM (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)
        WHERE year(date) >= 2016 GROUP BY 1, 2))
WHERE rn <= 30
"""
