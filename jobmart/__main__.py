"""Command line: run a job, load a warehouse, or keep it loaded from landing files.

    python -m jobmart list
    python -m jobmart run report_company_engagement --input IN [--output OUT --format parquet]
    python -m jobmart load (--input IN | --csv DATASET) --warehouse WH [--daily-at 09:00]
    python -m jobmart stream-load --landing LAND --lookups IN --warehouse WH --checkpoint CK [--trigger "1 minute"]
    python -m jobmart stream-load --landing DATASET --csv ... (CSV files, lookups among them)
    python -m jobmart sql --warehouse WH --statement NAME=SQL [--statement ...] [--output OUT]
    python -m jobmart compact --warehouse WH
    python -m jobmart monitor --audit-log WH/ETLLog --out OUT --checkpoint CK

Use with spark-submit on a cluster; the session must set spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="jobmart")
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over an input folder")
    run.add_argument("job")
    run.add_argument("--input", required=True)
    run.add_argument("--output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20)
    load = sub.add_parser("load", help="load the star built from an input folder into a warehouse")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of Parquet inputs")
    source.add_argument("--csv", help="dataset folder of CSV landing files and lookups, at any depth")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--daily-at", help="keep running, once a day at HH:MM UTC")
    stream = sub.add_parser("stream-load", help="load landing posting files as they arrive")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--lookups", help="folder with companies and company_industries")
    stream.add_argument("--csv", action="store_true", help="landing files and lookups are CSV files")
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", help="processing-time interval; default: process what is there and stop")
    sql = sub.add_parser("sql", help="run SQL statements over the warehouse tables")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--statement", action="append", required=True, metavar="NAME=SQL")
    sql.add_argument("--output", help="folder for the results, one Parquet table for each name; default: print them")
    merge = sub.add_parser("compact", help="merge the small files that loads leave")
    merge.add_argument("--warehouse", required=True)
    mon = sub.add_parser("monitor", help="keep the audit-log counts current in a table")
    mon.add_argument("--audit-log", required=True)
    mon.add_argument("--out", required=True)
    mon.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from jobmart.jobs import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"jobmart-{args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.input)
        if args.output:
            writer = df.write.mode("errorifexists")
            (writer.option("header", True).csv(args.output) if args.format == "csv" else writer.parquet(args.output))
        else:
            df.show(args.show, truncate=False)
    elif args.command == "load":
        from jobmart.plans.csv_landing import star_from_csv
        from jobmart.plans.star import Star
        from jobmart.plans.warehouse import Warehouse, load_star, run_daily

        def once() -> None:
            star = star_from_csv(spark, args.csv) if args.csv else Star.from_root(spark, args.input)
            load_star(star, Warehouse(spark, args.warehouse)).show()

        if args.daily_at:
            run_daily(once, at=args.daily_at)
        else:
            once()
    elif args.command == "stream-load":
        from jobmart.plans.warehouse import Warehouse
        from jobmart.sources import tables
        from jobmart.streaming.common import postings_stream, run_foreach_batch
        from jobmart.streaming.loads import CsvFileLoad, FileByFileLoad

        wh = Warehouse(spark, args.warehouse).create_tables()
        if args.csv:
            from jobmart.plans.csv_landing import read_lookups

            step = CsvFileLoad(args.landing, wh, lambda: read_lookups(spark, args.lookups or args.landing))
            step.start("postings.csv", args.checkpoint, args.trigger).awaitTermination()
            return 0
        if not args.lookups:
            raise SystemExit("--lookups is needed for landing files in Parquet")
        step = FileByFileLoad(
            wh, lambda: (tables.read_companies(spark, args.lookups), tables.read_company_industries(spark, args.lookups))
        )
        stream = postings_stream(spark, args.landing, max_files_per_trigger=1)
        run_foreach_batch(stream, step, args.checkpoint, args.trigger).awaitTermination()
    elif args.command == "sql":
        from jobmart.plans.sql_access import run_statements, warehouse_tables
        from jobmart.plans.warehouse import Warehouse

        statements = dict(x.split("=", 1) for x in args.statement)
        for name, rows in run_statements(spark, warehouse_tables(Warehouse(spark, args.warehouse)), statements).items():
            if args.output:
                rows.write.mode("errorifexists").parquet(f"{args.output}/{name}")
            else:
                print(name)
                rows.show(truncate=False)
    elif args.command == "compact":
        from jobmart.plans.warehouse import Warehouse

        for name, (before, after) in Warehouse(spark, args.warehouse).compact().items():
            print(f"{name}: {before} files before, {after} after")
    elif args.command == "monitor":
        from jobmart.streaming.loads import start_load_monitor

        start_load_monitor(spark, args.audit_log, args.out, args.checkpoint).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
