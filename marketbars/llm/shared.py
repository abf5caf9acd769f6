"""Tables that several steps read, kept where every executor can see them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketbars.session import work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    The files cut the lineage and survive lost executors.  They stay until the
    owner of the shared folder clears it, since the result is read lazily.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
