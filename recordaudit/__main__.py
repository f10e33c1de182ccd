"""Run one audit job from the command line.

    python -m recordaudit JOB TABLES_DIR [--show N] [--write PATH] [--format parquet|csv]

JOB is any job of ``recordaudit.plans`` (for example department_risk,
audit_run or extract_stream_upsert); TABLES_DIR holds the Parquet tables.
Without --write the first N rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recordaudit.plans import audit_run, exports, ingest, jobs, sql_suite, streams, synthetic

MODULES = (jobs, ingest, streams, exports, audit_run, sql_suite, synthetic)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m recordaudit", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"recordaudit {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.write:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
