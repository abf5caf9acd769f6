"""Rebuilding the clean daily table, and loading bars with rejects.

The clean table is always rebuilt from the raw table: exact repeats are
removed, applicable close fixes applied, ids added, and the result written
partitioned by year and clustered by ticker and date.  Fixing in place would
be unsafe to rerun (a second run deletes the bars the first one corrected);
rebuilding makes every run give the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.operators import clean
from marketbars.sources import storage

CLEAN_TABLE_SCHEMA = T.StructType(storage.CLUSTERED_BAR.fields + [T.StructField("transaction_id", T.StringType())])
REJECT_SCHEMA = T.StructType(schemas.BAR.fields + [T.StructField("reason", T.StringType())])


@dataclass
class CleanHistoryOutputs:
    """Where a rebuild wrote its outputs."""

    table: str
    rejected_fixes: str
    conflicts: str


def rebuild_clean_history(raw: DataFrame, fixes: DataFrame, out: str) -> CleanHistoryOutputs:
    """Rebuild the clean daily table from ``raw`` and ``fixes`` under the new folder ``out``.

    Nothing existing is replaced: each rebuild goes to a folder of its own,
    and readers switch to it once it is complete.  Writes ``table`` (the
    clean bars by year), ``rejected_fixes`` (fixes that
    overlap another fix of their ticker and were not applied) and
    ``conflicts`` (keys still holding several rows, read from the written
    table so the report describes exactly what was stored).
    """
    spark = raw.sparkSession
    outputs = CleanHistoryOutputs(f"{out}/table", f"{out}/rejected_fixes", f"{out}/conflicts")
    clean.rejected_fixes(fixes).write.mode("errorifexists").parquet(outputs.rejected_fixes)
    storage.write_clustered(clean.clean_bars(raw, fixes), outputs.table)
    table = storage.read_clustered(spark, outputs.table, CLEAN_TABLE_SCHEMA)
    clean.duplicate_keys(table).write.mode("errorifexists").parquet(outputs.conflicts)
    return outputs


def read_clean_history(raw_session_df: DataFrame, outputs: CleanHistoryOutputs) -> DataFrame:
    """The clean bars a rebuild wrote, without the partition column."""
    spark = raw_session_df.sparkSession
    table = storage.read_clustered(spark, outputs.table, CLEAN_TABLE_SCHEMA)
    return table.select(*schemas.CLEAN_BAR.fieldNames())


@dataclass
class LoadOutputs:
    """Where a load wrote accepted and rejected rows."""

    accepted: str
    rejected: str


def load_with_rejects(bars: DataFrame, clean_table: str, rejects_table: str) -> LoadOutputs:
    """Load bars with their ids into ``clean_table``; report bad rows in ``rejects_table``.

    Rows without a ticker or date are written to ``rejects_table`` with their
    reason instead of failing the load; every other row is appended with its
    transaction id, repeats included.
    """
    accepted, rejected = clean.split_rejects(bars)
    storage.table_append(accepted, clean_table, schemas.CLEAN_BAR)
    storage.table_append(rejected, rejects_table, REJECT_SCHEMA)
    return LoadOutputs(clean_table, rejects_table)
