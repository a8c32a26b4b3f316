"""Command line: run a job with spark-submit or ``python -m vitalstats``.

    python -m vitalstats prepare   --input TABLES  --output PREPARED
    python -m vitalstats aggregate --input PREPARED --output TARGET [--table] [--format F]
    python -m vitalstats archives  --input RAW_PREFIX --work WORK [--output TARGET]
    python -m vitalstats run QUERY --input TABLES --output PATH

``prepare`` reads the wide tables of a folder and writes the prepared table;
``aggregate`` publishes the rates of a prepared table to a path or, with
``--table``, a catalog table; ``archives`` runs the whole path from ZIP
archives under a raw prefix; ``run`` writes the result of any job in
``vitalstats.plans.queries`` as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalstats")
    sub = parser.add_subparsers(dest="command", required=True)
    prepare = sub.add_parser("prepare", help="wide tables to the prepared table")
    prepare.add_argument("--input", required=True)
    prepare.add_argument("--output", required=True)
    prepare.add_argument("--files", type=int, default=4)
    aggregate = sub.add_parser("aggregate", help="prepared table to published rates")
    aggregate.add_argument("--input", required=True)
    aggregate.add_argument("--output", required=True)
    aggregate.add_argument("--table", action="store_true")
    aggregate.add_argument("--format", default="parquet")
    archives = sub.add_parser("archives", help="ZIP archives to published rates")
    archives.add_argument("--input", required=True)
    archives.add_argument("--work", required=True)
    archives.add_argument("--output")
    run = sub.add_parser("run", help="run a named job over a folder of tables")
    run.add_argument("query")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"vitalstats-{args.command}").getOrCreate()
    if args.command == "prepare":
        from vitalstats.plans.prepare import prepare_mortality, require_input_files, run_prepare
        from vitalstats.sources.tables import read_mortality

        tables = read_mortality(spark, args.input)
        require_input_files(*tables)
        run_prepare(prepare_mortality(*tables, parts=args.files), args.output, files=None)
    elif args.command == "aggregate":
        from vitalstats.plans.aggregate import run_aggregate

        run_aggregate(spark, args.input, args.output, format=args.format, as_table=args.table)
    elif args.command == "archives":
        from vitalstats.plans.archives import archives_to_rates
        from vitalstats.sources.archives import scan_archives

        archives_to_rates(scan_archives(spark, args.input), args.work, args.output)
    else:
        from vitalstats.plans import queries

        job = getattr(queries, args.query, None)
        if (job is None or args.query.startswith("_") or not callable(job)
                or getattr(job, "__module__", None) != queries.__name__):
            print(f"unknown job {args.query!r}", file=sys.stderr)
            return 2
        job(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
