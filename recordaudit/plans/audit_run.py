"""The whole audit as one job, and its append to the stored audit history.

An audit run checks and scores every employee record over the whole table,
stores one result row per record stamped with the audit time, reports key
and required-field violations without stopping, and writes the report
bundle. Results are stored partitioned by run date; a rerun with the same
audit time replaces exactly that run's rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.functions.time import wall_clock
from recordaudit.operators.constraints import not_null_violations, primary_key_violations
from recordaudit.operators.scoring import audit
from recordaudit.plans.exports import audited_rows, write_report_bundle
from recordaudit.schema import RESULT_COLUMNS
from recordaudit.session import job_folder, path_exists, shared_folder
from recordaudit.sources.tables import audit_history, staff_records


def now_to_second() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def results_of(audited: DataFrame, audit_ts: dt.datetime) -> DataFrame:
    """Stored result rows: id, score, level, flags, issue count and the audit time."""
    return audited.withColumn("audit_date", wall_clock(audit_ts)).select(
        *RESULT_COLUMNS
    )


def _replace_run(history_path: str, run: DataFrame, audit_ts: dt.datetime) -> None:
    """Replace the rows of one audit time in a history table partitioned by run_date.

    Only the partition of the run's date is rewritten: its rows of other
    audit times are kept, the run's rows are replaced.
    """
    spark = run.sparkSession
    day = audit_ts.date()
    ts = wall_clock(audit_ts)
    parts = [run.withColumn("run_date", F.lit(day))]
    stored = path_exists(spark, history_path)
    existing = spark.read.schema(parts[0].schema).parquet(history_path) if stored else None
    if existing is not None:
        kept = existing.where((F.col("run_date") == F.lit(day)) & (F.col("audit_date") != ts))
        parts.append(kept.select(*RESULT_COLUMNS, "run_date"))
    new_partition = parts[0]
    for p in parts[1:]:
        new_partition = new_partition.unionByName(p)
    new_partition = new_partition.checkpoint()
    writer = new_partition.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").parquet(history_path)


def run_audit(records: DataFrame, out_dir: str, audit_ts: dt.datetime) -> DataFrame:
    """Run the whole audit; write violations, results and reports under ``out_dir``.

    Returns the stored result rows of this run, read back.
    """
    spark = records.sparkSession
    shared_folder(spark)
    reports = os.path.join(out_dir, "reports")
    write_report_bundle(audit(records), reports, audit_ts.date())
    audited = audited_rows(spark, reports, audit_ts.date())
    primary_key_violations(records).write.mode("overwrite").parquet(
        os.path.join(out_dir, "violations", "primary_key")
    )
    not_null_violations(records).write.mode("overwrite").parquet(
        os.path.join(out_dir, "violations", "not_null")
    )
    results_path = os.path.join(out_dir, "audit_results")
    results = results_of(audited, audit_ts)
    _replace_run(results_path, results, audit_ts)
    stored = spark.read.schema(results.schema).parquet(results_path)
    return stored.where(F.col("audit_date") == wall_clock(audit_ts)).select(
        *RESULT_COLUMNS
    )


def append_to_history(history_path: str, records: DataFrame, audit_ts: dt.datetime) -> DataFrame:
    """Append the audit of ``records`` at ``audit_ts`` to the history table; rerunning replaces it."""
    run = results_of(audit(records), audit_ts)
    _replace_run(history_path, run, audit_ts)
    return records.sparkSession.read.schema(run.schema).parquet(history_path).select(*RESULT_COLUMNS)


def audit_run(spark: SparkSession, tables_dir: str, audit_ts: dt.datetime | None = None) -> DataFrame:
    """Stored results of a whole audit of staff_records, written under a new job folder."""
    ts = audit_ts or now_to_second()
    return run_audit(staff_records(spark, tables_dir), job_folder(spark, "audit_run"), ts)


def audit_history_append(
    spark: SparkSession, tables_dir: str, audit_ts: dt.datetime | None = None
) -> DataFrame:
    """audit_history with the current audit run appended (its copy lives in a new job folder)."""
    ts = audit_ts or now_to_second()
    path = os.path.join(job_folder(spark, "audit_history_append"), "audit_history")
    audit_history(spark, tables_dir).withColumn("run_date", F.to_date("audit_date")).write.partitionBy(
        "run_date"
    ).parquet(path)
    return append_to_history(path, staff_records(spark, tables_dir), ts)
