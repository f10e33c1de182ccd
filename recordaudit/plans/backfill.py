"""Rebuild the audits of past run dates from the extract lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.operators.extracts import accepted_lines
from recordaudit.operators.rules import ROW_LEVEL_FLAGS, row_flags
from recordaudit.operators.scoring import audit_within
from recordaudit.operators.versions import daily_records, staff_on, standing_records, with_lone_emails
from recordaudit.plans.ingest import read_extract_lines
from recordaudit.schema import FLAG_COLUMNS
from recordaudit.session import job_folder, shared_folder
from recordaudit.sources.tables import audit_history

BACKFILL_COLUMNS = ["run_date", "employee_id", *FLAG_COLUMNS, "risk_score", "risk_level", "total_issues"]


def backfill_audits(typed: DataFrame, run_dates: DataFrame, path: str) -> DataFrame:
    """Audit the staff as it stood on each of ``run_dates``; return all audits stored at ``path``.

    Duplicates and outliers are judged within a run date. The table is
    partitioned by run date, and only the given ones are replaced. A date before
    the first line has no rows. Lines change no run date on or before their own
    extract_date, so the earlier ones need not be repeated when lines arrive.
    The checks that need no other rows are made once per line; beside them only
    e-mail and salary are copied to the run dates. There, only e-mails that
    several employees had are compared.
    """
    spark = typed.sparkSession
    shared_folder(spark)
    flags = row_flags()
    checked = typed.select("*", *[flags[f].alias(f) for f in ROW_LEVEL_FLAGS])
    standing = standing_records(daily_records(checked, ["email", "salary", *ROW_LEVEL_FLAGS])).checkpoint()
    results = audit_within(staff_on(with_lone_emails(standing), run_dates), ["run_date"]).select(*BACKFILL_COLUMNS)
    writer = results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").parquet(path)
    return spark.read.schema(results.schema).parquet(path).select(*BACKFILL_COLUMNS)


def audit_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every run date in audit_history, rebuilt from staff_extract_lines."""
    run_dates = audit_history(spark, tables_dir).select(F.to_date("audit_date").alias("run_date")).distinct()
    path = os.path.join(job_folder(spark, "audit_backfill"), "audits")
    return backfill_audits(accepted_lines(read_extract_lines(spark, tables_dir)), run_dates, path)
