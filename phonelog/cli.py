"""Command line for the batch jobs, for ``spark-submit`` or ``python -m phonelog``.

Examples::

    spark-submit -m phonelog tel-report logs/2025-03-01 logs/2025-03-02 reports/tel --partitions 64
    python -m phonelog day-report "logs/2025-03-0*" reports/day
    python -m phonelog load-history logs/2025-03-01,logs/2025-03-02 tables/history --zone UTC
    python -m phonelog dump-history tables/history --max-versions 100 --out dumps/history

Each command prints one summary line; failures raise and end the process
with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from phonelog.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="phonelog", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    for name, help_text in (
        ("tel-report", "rank phone identifiers by record count and write the report"),
        ("day-report", "rank record days (as text) by record count and write the report"),
    ):
        report = commands.add_parser(name, help=help_text)
        report.add_argument("inputs", nargs="+", help="log files, directories or globs")
        report.add_argument("out", help="report path; must not exist")
        report.add_argument("--partitions", type=int, help="partitions of the count table")
        report.add_argument(
            "--multipart", action="store_true", help="write ordered part files instead of one file"
        )

    load = commands.add_parser("load-history", help="bulk-load log records into the history table")
    load.add_argument("inputs", nargs="+", help="log paths, or one comma-separated string")
    load.add_argument("table", help="history table path; created on the first load")
    load.add_argument("--zone", help="zone of the table's epoch milliseconds (first load only)")

    dump = commands.add_parser("dump-history", help="newest versions of every key, in scan order")
    dump.add_argument("table")
    dump.add_argument("--max-versions", type=int, default=100)
    dump.add_argument("--out", help="write the two-line text dump here instead of printing a count")

    compact = commands.add_parser("compact-history", help="rewrite all loads as one load")
    compact.add_argument("table")

    trim = commands.add_parser("trim-history", help="keep the newest versions of every key for good")
    trim.add_argument("table")
    trim.add_argument("--max-versions", type=int, default=100)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command; returns (and prints) its summary line."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"phonelog {args.command}").getOrCreate()
    if args.command in ("tel-report", "day-report"):
        job = jobs.tel_report if args.command == "tel-report" else jobs.day_report
        job(spark, args.inputs, args.out, partitions=args.partitions, single_file=not args.multipart)
        summary = f"{args.command}: wrote {args.out}"
    elif args.command == "load-history":
        result = jobs.load_history(spark, args.inputs, args.table, zone=args.zone)
        summary = (
            f"load-history: load {result.load_id} with {result.cells.count()} cells, "
            f"{result.rejected.count()} rejected records"
        )
    elif args.command == "dump-history":
        if args.out:
            jobs.write_text_dump(spark, args.table, args.out, args.max_versions)
            summary = f"dump-history: wrote {args.out}"
        else:
            n = jobs.dump_history(spark, args.table, args.max_versions).count()
            summary = f"dump-history: {n} cells"
    elif args.command == "compact-history":
        n = jobs.compact_history(spark, args.table).count()
        summary = f"compact-history: {n} cells in one load"
    else:
        n = jobs.trim_history(spark, args.table, args.max_versions).count()
        summary = f"trim-history: {n} cells kept"
    print(summary)
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
