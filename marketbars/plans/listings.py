"""Keeping the company list and the index membership current, with a log of changes.

Answers of both services are landed first.  Each usable one is then compared
with the list as the answers before it had left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources import directory, storage


def company_changes(pages: DataFrame) -> DataFrame:
    """Companies added and renamed by each directory page; a page removes nobody."""
    entries = directory.company_directory(pages).where("ticker IS NOT NULL")
    listed = entries.groupBy("page_id", "fetched_at", "ticker").agg(F.min_by("company", "position").alias("company"))
    in_time = Window.partitionBy("ticker").orderBy("fetched_at", "page_id")
    before = F.lag(F.struct("company")).over(in_time)
    change = F.when(F.col("before").isNull(), "added").when(~F.col("before.company").eqNullSafe(F.col("company")), "renamed")
    return (
        listed.withColumn("before", before)
        .select(F.lit("companies").alias("list"), F.col("page_id").alias("answer_id"), "fetched_at", "ticker", change.alias("change"), "company")
        .where("change IS NOT NULL")
    )


def answers_in_time(usable: DataFrame) -> DataFrame:
    """(snapshot_id, number, this, next): each answer's number in order of time, and the answer after it.

    Answers are numbered within their day; only the days' counts meet in one task.
    """
    answer = F.struct(F.col("snapshot_id").alias("answer_id"), "fetched_at")
    dated = usable.select("snapshot_id", "fetched_at", F.to_date("fetched_at").alias("day"))
    earlier = Window.orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(F.col("day").alias("of_day")).agg(F.count("*").alias("n"))
    starts = days.select("of_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("day").orderBy("fetched_at", "snapshot_id"))
    numbered = (
        dated.withColumn("within", within)
        .join(starts, F.col("day").eqNullSafe(F.col("of_day")))
        .select("snapshot_id", (F.col("start") + F.col("within")).alias("number"), answer.alias("this"))
    )
    following = numbered.select((F.col("number") - 1).alias("number"), F.col("this").alias("next"))
    return numbered.join(following, "number", "left").select("snapshot_id", "number", "this", "next")


def member_changes(snapshots: DataFrame) -> DataFrame:
    """Members added and removed by each membership answer, which replaces the whole list."""
    usable = directory.usable_snapshots(snapshots)
    answers = answers_in_time(usable)
    members = usable.select("snapshot_id", F.explode("members.symbol").alias("ticker")).where("ticker IS NOT NULL").distinct()
    per_ticker = Window.partitionBy("ticker").orderBy("number")
    stays = members.join(answers, "snapshot_id").select(
        "ticker",
        "this",
        "next",
        (F.col("number") - F.lag("number").over(per_ticker)).alias("since"),
        (F.lead("number").over(per_ticker) - F.col("number")).alias("until"),
    )
    added = stays.where("since IS NULL OR since > 1").select("ticker", "this.*", F.lit("added").alias("change"))
    removed = stays.where("next IS NOT NULL AND (until IS NULL OR until > 1)").select(
        "ticker", "next.*", F.lit("removed").alias("change")
    )
    return added.unionByName(removed).select(
        F.lit("members").alias("list"), "answer_id", "fetched_at", "ticker", "change", F.lit(None).cast("string").alias("company")
    )


def ingest_listings(pages: DataFrame, snapshots: DataFrame, root: str) -> DataFrame:
    """Land new answers under ``root``, replace both CSV lists and return every change so far.

    Answers whose id is already landed are skipped.  Those that cannot be
    used change nothing and are listed in ``root``/unusable.
    """
    spark = pages.sparkSession
    landed = {}
    for name, answers, key in (("pages", pages, "page_id"), ("snapshots", snapshots, "snapshot_id")):
        storage.append_new(answers, f"{root}/{name}", [key])
        landed[name] = storage.read_bar_table(spark, f"{root}/{name}", answers.schema)
    storage.csv_overwrite(directory.directory_refresh(landed["pages"]), f"{root}/companies")
    storage.csv_overwrite(directory.index_refresh(landed["snapshots"]), f"{root}/members")
    bad_pages = landed["pages"].join(directory.usable_pages(landed["pages"]), "page_id", "left_anti")
    bad_snapshots = landed["snapshots"].join(directory.usable_snapshots(landed["snapshots"]), "snapshot_id", "left_anti")
    unusable = bad_pages.select(F.lit("companies").alias("list"), F.col("page_id").alias("answer_id"), "fetched_at").unionByName(
        bad_snapshots.select(F.lit("members").alias("list"), F.col("snapshot_id").alias("answer_id"), "fetched_at")
    )
    storage.append_new(unusable, f"{root}/unusable", ["list", "answer_id"])
    return company_changes(landed["pages"]).unionByName(member_changes(landed["snapshots"]))
