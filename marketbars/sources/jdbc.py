"""Exchanging bars with a relational database over JDBC.

Appends bind columns by name to the typed bar schema and write in batches;
scans split the table into ranges of a numeric or date column so that many
tasks read in parallel, and keep timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas


def jdbc_append(bars: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append bars to ``table`` at ``url``, repeats and nulls included."""
    props = dict(properties or {}, batchsize=str(batch_size))
    schemas.as_bars(bars).write.mode("append").jdbc(url, table, properties=props)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read bars from ``table``, split on ``partition_column`` between the bounds when given."""
    reader = spark.read.option("preferTimestampNTZ", "true")
    props = dict(properties or {})
    if partition_column is None:
        df = reader.jdbc(url, table, properties=props)
    else:
        df = reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return schemas.as_bars(df)
