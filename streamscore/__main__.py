"""Run one job over a folder of tables.

    python -m streamscore JOB TABLES [--out PATH] [--format parquet|json|csv] [--show N]
    python -m streamscore --list
    spark-submit --py-files streamscore.zip streamscore/__main__.py JOB TABLES --out PATH

With ``--out`` the result is written there (overwriting); otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamscore.plans import archive, learned, paid, posts, replies, scored, sends, stored, streams, windows


def jobs() -> dict:
    """Every job of the plans modules that takes ``(spark, tables folder)``."""
    found = {}
    for module in (scored, posts, replies, learned, paid, sends, stored, archive, windows, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamscore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the log tables")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("give a job name from --list and the tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"streamscore-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
