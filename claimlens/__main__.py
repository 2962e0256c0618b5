"""Command line: run a report, the full mart refresh, landing or snapshots.

Examples (with ``spark-submit`` or plain ``python -m``)::

    python -m claimlens report job_financials --input /data/claims --output /lake/job_financials
    python -m claimlens refresh --input /data/claims --target /lake/marts --as-of 2024-07-03T12:00:00
    python -m claimlens ingest --input /raw/claims --target /lake/landed
    python -m claimlens catalog-ingest --input /raw/claims --database landed --target /lake/landed_tables
    python -m claimlens refresh --database landed --target /lake/marts
    python -m claimlens snapshot --input /data/claims --target /lake/snapshots --as-of 2024-07-03T12:00:00

``--input`` is a folder of ``<table>.parquet`` raw tables; ``--database``
reads catalog tables instead (for example the claim-bucketed copies written
by ``catalog-ingest``).  Reports write
Parquet through the staging-then-swap writer; the refresh and snapshot print
the rows they wrote.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from claimlens import jobs
from claimlens.config import DEFAULT_AS_OF
from claimlens.plans import marts, operations, refresh
from claimlens.sources import landing, snapshots, storage
from claimlens.sources.tables import Tables

WRITING_JOBS = {"ingest_landing", "validate_landed", "compact_landed", "refresh_marts", "snapshot_marts"}


def report_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in WRITING_JOBS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--input", required=True)
    rep.add_argument("--output", required=True)
    for name in ("refresh", "snapshot"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--input")
        source.add_argument("--database")
        p.add_argument("--target", required=True)
        p.add_argument("--as-of", type=dt.datetime.fromisoformat, default=DEFAULT_AS_OF)
    ing = sub.add_parser("ingest", help="full refresh of the landed copies")
    ing.add_argument("--input", required=True)
    ing.add_argument("--target", required=True)
    cat = sub.add_parser("catalog-ingest", help="land claim-scoped tables bucketed by claim id")
    cat.add_argument("--input", required=True)
    cat.add_argument("--database", required=True)
    cat.add_argument("--target", required=True)
    cat.add_argument("--buckets", type=int, default=64)
    args = parser.parse_args(argv)

    def source(spark: SparkSession) -> Tables:
        return Tables(spark, database=args.database) if args.database else Tables(spark, args.input)


    spark = SparkSession.builder.appName(f"claimlens-{args.command}").getOrCreate()
    if args.command == "report":
        rows = storage.materialize(getattr(jobs, args.name)(spark, args.input), args.output)
        print(f"{args.name}: {rows} rows")
    elif args.command == "refresh":
        refresh.refresh_marts(source(spark), args.target, as_of=args.as_of).show(truncate=False)
    elif args.command == "snapshot":
        src = source(spark)
        todays = {
            "claim_summary": marts.claim_summary(src, args.as_of),
            "complaints_report": operations.complaints_report(src, args.as_of),
        }
        snapshots.snapshot_marts(spark, todays, args.target, args.as_of.date()).show(truncate=False)
    elif args.command == "ingest":
        landing.ingest_tables(spark, landing.parquet_reader(spark, args.input), args.target).show(truncate=False)
    elif args.command == "catalog-ingest":
        landing.ingest_to_catalog(
            spark, landing.parquet_reader(spark, args.input), args.database, args.target, buckets=args.buckets
        ).show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
