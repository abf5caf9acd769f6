"""Bars kept by day, so that a stream reads only the days that it needs.

Each batch writes its rows into a folder for each of their days and then a
marker for each of these days.  Rows without a marker are ignored, so a batch
that Spark replays after a failure counts once.  A batch reads only the
folders of the days that it asks for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas

_PLACE = [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
_MARKER = T.StructType([T.StructField("latest", T.TimestampNTZType()), *_PLACE])
_ROW = T.StructType([*schemas.BAR.fields, *_PLACE])


@dataclass
class DayStore:
    """The bars stored under ``path``, all with a date."""

    spark: SparkSession
    path: str

    def days(self) -> list[dt.date]:
        """The days with stored bars, newest first."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/markers")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted((dt.date.fromisoformat(name[4:]) for name in names if name.startswith("day=")), reverse=True)

    def _read(self, kind: str, schema: T.StructType, days: Iterable[dt.date]) -> DataFrame:
        folders = [f"{self.path}/{kind}/day={day.isoformat()}" for day in sorted(days)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*folders)

    def _markers(self, days: Iterable[dt.date], before: int | None) -> DataFrame:
        markers = self._read("markers", _MARKER, days)
        return markers if before is None else markers.where(F.col("batch_id") < before)

    def bars(self, days: Iterable[dt.date] | None = None, before: int | None = None) -> DataFrame:
        """The bars of ``days`` (all by default), optionally only those of batches before ``before``."""
        stored = self.days()
        chosen = stored if days is None else set(days).intersection(stored)
        committed = self._markers(chosen, before).groupBy("day", "batch_id").agg(F.min("attempt").alias("attempt"))
        rows = self._read("bars", _ROW, chosen)
        return rows.join(committed, ["day", "batch_id", "attempt"], "left_semi").select(*schemas.BAR_COLUMNS)

    def latest(self, before: int | None = None) -> dt.datetime | None:
        """The latest date of all bars, or of those of batches before ``before``."""
        for day in self.days():
            if found := self._markers([day], before).agg(F.max("latest")).first()[0]:
                return found
        return None

    def add(self, bars: DataFrame, batch_id: int) -> None:
        """Store the dated ``bars`` of one batch, a day's rows together in few files."""
        attempt = uuid.uuid4().hex
        rows = schemas.as_bars(bars).where("date IS NOT NULL").withColumn("day", F.col("date").cast("date")).persist()
        markers = [(r.latest, r.day, batch_id, attempt) for r in rows.groupBy("day").agg(F.max("date").alias("latest")).collect()]
        if markers:
            parts = [field.name for field in _PLACE]
            placed = rows.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}).hint("rebalance", "day")
            placed.write.mode("append").partitionBy(*parts).parquet(f"{self.path}/bars")
            marked = self.spark.createDataFrame(markers, _MARKER).coalesce(1)
            marked.write.mode("append").partitionBy(*parts).parquet(f"{self.path}/markers")
        rows.unpersist()
