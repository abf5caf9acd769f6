"""Laying out per-ticker series for row-frame windows.

A window partitioned by ticker would sort each ticker's whole series in one
task, however long it is.  Series are therefore cut into chunks of a fixed
number of rows, and each chunk also receives the ``halo`` rows that precede
it (the longest frame's look-back), so every window partition holds at most
``chunk_rows + halo`` rows and the results are exactly those of a per-ticker
window.

A row's number in its series is its number within its period (such as the
year) plus the rows of the ticker's earlier periods, which come from a table
with one row per ticker and period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a series windowed together; a daily series of some 40 years fits one chunk.
CHUNK_ROWS = 10_000

PART = "_series_part"
HALO = "_series_halo"
SEQ = "_series_seq"


@dataclass
class SeriesLayout:
    """Rows with a window partition column and their numbers within the series."""

    rows: DataFrame

    def window(self):
        """The per-ticker window of this layout, before any frame is set."""
        return Window.partitionBy("ticker", PART).orderBy(SEQ)

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop halo copies and the layout's helper columns from a windowed result."""
        helpers = [c for c in (PART, HALO, SEQ) if c in df.columns]
        return df.filter(~F.col(HALO)).drop(*helpers)


def series_layout(
    bars: DataFrame, order: list[Column], halo: int, chunk_rows: int | None = None, period: Column | None = None
) -> SeriesLayout:
    """Series cut into ``chunk_rows``-row chunks, each with ``halo`` preceding rows.

    ``period`` (the year of ``date`` by default) must not decrease along
    ``order``, with nulls last.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    if halo > chunk_rows:
        raise ValueError("halo must not exceed chunk_rows")
    dated = bars.withColumn("_period", F.year("date") if period is None else period)
    earlier = Window.partitionBy("ticker").orderBy(F.col("_period").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dated.groupBy("ticker", "_period")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("ticker").alias("_of_ticker"),
            F.col("_period").alias("_of_period"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
        )
    )
    within = F.row_number().over(Window.partitionBy("ticker", "_period").orderBy(*order))
    numbered = dated.withColumn("_within", within).join(
        starts, F.col("ticker").eqNullSafe(F.col("_of_ticker")) & F.col("_period").eqNullSafe(F.col("_of_period"))
    )
    seq = numbered.withColumn(SEQ, F.col("_start") + F.col("_within") - 1).drop(
        "_period", "_within", "_of_ticker", "_of_period", "_start"
    )
    chunk = F.floor(F.col(SEQ) / chunk_rows)
    in_tail = F.pmod(F.col(SEQ), F.lit(chunk_rows)) >= chunk_rows - halo
    parts_col = F.when(in_tail & F.lit(halo > 0), F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    return SeriesLayout(seq.withColumn(PART, F.explode(parts_col)).withColumn(HALO, F.col(PART) != chunk))
