"""Writing and reading bar tables and CSV files.

Tables are Parquet folders addressed by path.  Writes bind columns by name
against a declared schema, so an input with columns in another order (the
raw table stores ``low`` before ``high``) can never shift values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas

# CSV options that keep text exactly as written: no trimming, quoted empties.
_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}
_CSV_READ = {
    # An unquoted empty field is null and a quoted "" is empty text: the null
    # marker must differ from the empty string for the two to stay apart.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

CLUSTERED_BAR = T.StructType(schemas.BAR.fields + [T.StructField("year", T.IntegerType())])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_append(bars: DataFrame, path: str, schema: T.StructType = schemas.BAR) -> None:
    """Append ``bars`` to the typed table at ``path``, creating it if needed.

    Columns are bound by name and cast to ``schema``; repeats and nulls are
    kept.  Creating writes an empty typed dataset first, so readers see the
    declared schema even before the first rows arrive.
    """
    spark = bars.sparkSession
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    schemas.conform(bars, schema).write.mode("append").parquet(path)


def read_bar_table(spark: SparkSession, path: str, schema: T.StructType = schemas.BAR) -> DataFrame:
    """A bar table written by ``table_append``, with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows when nothing was written there yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the ``rows`` whose ``keys`` the table at ``path`` does not hold yet."""
    stored = read_or_empty(rows.sparkSession, path, rows.schema).select(*keys)
    table_append(rows.join(stored, keys, "left_anti"), path, rows.schema)


def write_clustered(bars: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write bars partitioned by year and clustered by ticker and date.

    Rows are range-partitioned on (year, ticker, date) before the write, so
    one ticker's history is split across tasks by date however large it is,
    and each file covers a narrow ticker and date range: Parquet min/max
    statistics then skip row groups for ticker or date filters, and the
    ``year`` folders prune whole partitions.  A null date lands in the null
    year partition.
    """
    with_year = bars.withColumn("year", F.year("date"))
    extra = [c for c in with_year.columns if c not in CLUSTERED_BAR.fieldNames()]
    (
        with_year.repartitionByRange("year", "ticker", "date")
        .sortWithinPartitions("year", "ticker", "date")
        .select(*CLUSTERED_BAR.fieldNames(), *extra)
        .write.mode(mode)
        .partitionBy("year")
        .parquet(path)
    )


def read_clustered(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CLUSTERED_BAR,
    tickers: Iterable[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Read a table written by ``write_clustered``, optionally for tickers and a date range.

    A date range is also written as a bound on ``year`` so that only the
    matching year folders are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.filter((F.col("date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("year") >= start.year))
    if end is not None:
        df = df.filter((F.col("date") <= F.lit(end).cast("timestamp_ntz")) & (F.col("year") <= end.year))
    return df


def csv_overwrite(df: DataFrame, path: str) -> None:
    """Replace the CSV snapshot at ``path`` with ``df``, with a header line.

    Text is written exactly: no trimming of leading or trailing spaces, and
    an empty string stays distinct from null.
    """
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def csv_append(bars: DataFrame, root: str, partition: str) -> None:
    """Append bars as header-less CSV under ``root``, one folder per value of ``partition``.

    Columns are written in bar order (ticker, open, high, low, close, volume,
    date) with timestamps to the second.  Every appended row is kept.
    """
    options = dict(_CSV_WRITE, header="false")
    typed = bars.select(*[F.col(f.name).cast(f.dataType) for f in schemas.BAR.fields], partition)
    typed.write.mode("append").options(**options).partitionBy(partition).csv(root)


def read_csv_bars(spark: SparkSession, root: str, partition: str, partition_type: T.DataType) -> DataFrame:
    """Bars appended by ``csv_append``, with the partition value as a column."""
    schema = T.StructType(schemas.BAR.fields + [T.StructField(partition, partition_type)])
    options = dict(_CSV_READ, header="false")
    return spark.read.schema(schema).options(**options).csv(root)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, required: Iterable[str] = ("ticker",)) -> DataFrame:
    """Read a CSV file with a header into ``schema``'s typed columns.

    The header is checked first: a file without every ``required`` column is
    refused with an error.  Columns are bound by header name, in any order, and
    reading fails if another file of the folder has a different header.
    """
    header = spark.read.options(**_CSV_READ, header="true").csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"{path}: header {header} lacks required column(s) {missing}")
    raw = spark.read.options(**_CSV_READ, header="true", enforceSchema="false").schema(
        T.StructType([T.StructField(c, T.StringType()) for c in header])
    ).csv(path)
    return schemas.conform(raw, schema)


# Reference SQL (DuckDB) for what the file jobs read back.
BAR_TABLE_APPEND_SQL = """
SELECT ticker, open, high, low, close, volume, date FROM daily_bars
UNION ALL
SELECT ticker, open, high, low, close, volume, date FROM daily_bars
"""

CLUSTER_BAR_TABLE_SQL = """
SELECT *, CAST(year(date) AS INTEGER) AS year
FROM (SELECT DISTINCT ticker, open, high, low, close, volume, date FROM daily_bars)
"""

REQUEST_LIST_SCAN_SQL = "SELECT DISTINCT ticker, url FROM bar_responses"
