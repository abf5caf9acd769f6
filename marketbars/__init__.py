"""Spark jobs for stock-market price bars.

The package turns landed JSON answers of a market-data API into typed bar
tables, cleans them (exact repeats, hand-entered close fixes, ids), keeps them
up to date with batch and Structured Streaming loads, and answers liquidity,
volatility and trend questions for every ticker at once.

Layout:

* ``functions``  - column expressions shared by the jobs (rounding, time, ids)
* ``sources``    - readers and writers: landed answers, directories, request
                   lists, CSV and Parquet tables, JDBC, the HTTP fetcher
* ``operators``  - DataFrame-to-DataFrame analyses and repairs
* ``plans``      - end-to-end batch jobs that read, transform and write
* ``streaming``  - Structured Streaming versions of the loads
* ``catalog``    - every named job as a function of ``(spark, root)``, where
                   ``root`` is a folder holding one Parquet file per table
"""

__version__ = "0.1.0"
