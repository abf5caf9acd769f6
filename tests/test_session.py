"""Shared work folders and session settings."""

from __future__ import annotations

import os

from marketbars import session


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    first = session.work_dir(spark, "job")
    second = session.work_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and not os.path.exists(first)
    spark.range(1).write.parquet(first)
    assert os.path.isdir(first)


def test_command_line_lists_every_job():
    from marketbars.__main__ import jobs

    names = jobs()
    assert {"top_liquidity_named", "clean_history", "intraday_stream_bars_5m", "request_outcomes"} <= set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_configure_sets_runtime_settings(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        session.configure(spark, {"spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024)})
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(64 * 1024 * 1024)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
