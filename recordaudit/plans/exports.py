"""Exports: the employee table as CSV, and the audit's report tables as one bundle."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordaudit.operators import reports
from recordaudit.operators.scoring import audit
from recordaudit.session import job_folder
from recordaudit.sources.csv import read_csv, write_csv
from recordaudit.sources.tables import staff_records

# The report tables of a bundle, in write order.
REPORT_TABLES = (
    ("audit_summary", reports.audit_summary),
    ("department_summary", reports.department_summary),
    ("issue_counts", reports.issue_counts),
    ("issue_breakdown", reports.issue_breakdown),
    ("department_dashboard", reports.department_dashboard),
    ("kpi_cards", reports.kpi_cards),
    ("audit_log", reports.audit_log),
    ("high_risk_records", reports.high_risk_records),
    ("clean_records", reports.clean_records),
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def export_csv(records: DataFrame, path: str) -> DataFrame:
    """Write records as a headered CSV folder and return them read back."""
    write_csv(records, path)
    return read_csv(records.sparkSession, path)


def write_report_bundle(audited: DataFrame, folder: str, run_date: dt.date) -> DataFrame:
    """Write the nine report tables of one run under ``folder/run_date=<date>`` and a manifest.

    The audited rows are stored once beside the tables (see ``audited_rows``), and
    each table reads the columns it needs from there. Row counts are observed
    while a table is written, so no table is read twice. Writing the same run
    again replaces that run's bundle.
    """
    spark = audited.sparkSession
    run_dir = os.path.join(folder, f"run_date={run_date.isoformat()}")
    audited.write.mode("overwrite").parquet(os.path.join(run_dir, "_audited"))
    rows = audited_rows(spark, folder, run_date)
    manifest = []
    for name, build in REPORT_TABLES:
        obs = Observation(name)
        build(rows).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            os.path.join(run_dir, name)
        )
        manifest.append((name, int(obs.get["rows"]), run_date))
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(run_dir, "_manifest")
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(run_dir, "_manifest"))


def audited_rows(spark: SparkSession, folder: str, run_date: dt.date) -> DataFrame:
    """The audited records from which the bundle of a run was made."""
    return spark.read.parquet(os.path.join(folder, f"run_date={run_date.isoformat()}", "_audited"))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records written as headered CSV files and read back."""
    return export_csv(staff_records(spark, tables_dir), os.path.join(job_folder(spark, "csv_export"), "staff"))


def report_bundle(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Manifest of the report tables written for one run of the audit."""
    day = run_date or dt.date.today()
    folder = job_folder(spark, "report_bundle")
    return write_report_bundle(audit(staff_records(spark, tables_dir)), folder, day)
