"""Run one catalog job from the command line.

    python -m marketbars JOB ROOT [--out PATH] [--show N]

``ROOT`` is a folder with one Parquet dataset per table.  With ``--out`` the
result is written there as Parquet (the folder must not exist yet);
otherwise its first ``--show`` rows are printed.  ``python -m marketbars
--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketbars import catalog


def jobs() -> dict:
    """Public catalog functions of ``(spark, root)``, by name."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == catalog.__name__ and params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketbars", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error("give a job from --list and a table folder")
    from pyspark.sql import SparkSession

    from marketbars.session import configure

    spark = configure(SparkSession.builder.appName(f"marketbars-{args.job}").getOrCreate())
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
