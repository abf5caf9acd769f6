"""One raw and one clean daily table that every load adds to.

The raw table is append-only: each load writes a folder of its own and then a
commit marker, and readers see committed loads only.  The clean table is
rebuilt from the whole raw table into a new folder; the ``clean_bars`` view
and the liquidity views over it switch to that folder once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import clean
from marketbars.plans import backfill, history, views
from marketbars.plans.backfill import BACKFILL_HISTORY_SQL, BackfillTables
from marketbars.plans.daily import DAILY_LOAD_SQL, daily_answer_bars, new_daily_bars


def append_load(bars: DataFrame, tables: BackfillTables, load: str | None = None) -> None:
    """Append ``bars`` to the raw table as one load; a named load that is already there is skipped."""
    spark = bars.sparkSession
    if load is not None and backfill.committed_loads(spark, tables).where(F.col("load").startswith(f"{load}.")).count():
        return
    backfill.write_load(schemas.as_bars(bars), tables, load or "load")


def load_daily_answers(answers: DataFrame, tables: BackfillTables) -> None:
    """Add the daily answers' bars to the raw table, without those whose ticker and date it holds."""
    known = backfill.read_backfilled(answers.sparkSession, tables)
    append_load(new_daily_bars(daily_answer_bars(answers), known)[0], tables)


def rebuild(spark: SparkSession, tables: BackfillTables, fixes: DataFrame, clean_root: str, prefix: str = "") -> DataFrame:
    """Rebuild the clean table from all raw bars, switch the views to it and return its bars."""
    raw = backfill.read_backfilled(spark, tables)
    outputs = history.rebuild_clean_history(raw, fixes, f"{clean_root}/{uuid.uuid4().hex}")
    views.publish_liquidity_views(spark, outputs.table, prefix)
    return history.read_clean_history(raw, outputs)


# Reference SQL (DuckDB): stored bars, backfilled bars and new daily bars, cleaned together.
HISTORY_UPKEEP_SQL = clean.clean_history_sql(f"""(
  SELECT ticker, open, high, low, close, volume, date FROM daily_bars
  UNION ALL SELECT ticker, open, high, low, close, volume, date FROM ({BACKFILL_HISTORY_SQL})
  UNION ALL SELECT ticker, open, high, low, close, volume, date FROM ({DAILY_LOAD_SQL}) d
  WHERE NOT EXISTS (SELECT 1 FROM ({BACKFILL_HISTORY_SQL}) b WHERE b.ticker = d.ticker AND b.date = d.date))""")
