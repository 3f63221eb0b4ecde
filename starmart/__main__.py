"""Command line: ``python -m starmart <command> ...``; on a cluster
``spark-submit --py-files starmart.zip starmart/__main__.py <command> ...``.

Commands:

* ``build-star RAW OUT``: nightly full rebuild of the staged tables and the
  star under OUT; prints the table sizes and fails if a quality check fails.
* ``load-days RAW STAR [DAY ...]``: add the given landing days (all days
  when none are given) to the star under STAR, in ascending order.
  With ``--corrections`` a re-sent record replaces its earlier version.
* ``query STAR SQL OUT``: answer SQL text from the star stored under STAR and
  write the result as Parquet to OUT; the tables are ``immigration``,
  ``person``, ``destination``, ``flight`` and ``airport``.
* ``compact STAR``: merge the small files that daily loads leave.
* ``run JOB RAW OUT``: run any job of ``starmart.plans.jobs`` over RAW and
  write its result as Parquet to OUT.

RAW is a folder holding ``<name>.parquet`` for each input table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from starmart.plans import build, jobs
from starmart.sources.files import sink_parquet_overwrite


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-star")
    b.add_argument("raw")
    b.add_argument("out")
    d = sub.add_parser("load-days")
    d.add_argument("raw")
    d.add_argument("star")
    d.add_argument("days", nargs="*")
    d.add_argument("--corrections", action="store_true")
    q = sub.add_parser("query")
    q.add_argument("star")
    q.add_argument("sql")
    q.add_argument("out")
    sub.add_parser("compact").add_argument("star")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("raw")
    r.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starmart {args.command}").getOrCreate()
    if args.command == "query":
        sink_parquet_overwrite(jobs.query_stored_star(spark, "", args.sql, star=args.star), args.out)
        return 0
    if args.command == "compact":
        for row in build.compact_star(spark, args.star).collect():
            print("\t".join(map(str, row)))
        return 0
    inp = jobs.Inputs(spark, args.raw)
    if args.command == "build-star":
        sizes = build.build_star_tables(spark, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"),
                                        inp.raw("airport_codes"), args.out)
        for row in sizes.collect():
            print(f"{row['table_name']}\t{row['total']}")
    elif args.command == "load-days":
        days = [dt.date.fromisoformat(d) for d in args.days] or None
        build.load_days(spark, inp.arrival_records, inp.code_labels, inp.raw("city_demographics"),
                        inp.raw("airport_codes"), args.star, days, corrections=args.corrections)
    else:
        job = getattr(jobs, args.job, None)
        if job is None or not callable(job):
            parser.error(f"unknown job {args.job!r}")
        sink_parquet_overwrite(job(spark, args.raw), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
