"""Audit employee CSV files one by one, before anything is loaded from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.operators.extracts import first_deliveries, lenient_records
from recordaudit.operators.scoring import audit_within
from recordaudit.plans.ingest import read_extract_lines
from recordaudit.schema import EMPLOYEE_COLUMNS, FLAG_COLUMNS
from recordaudit.session import job_folder
from recordaudit.sources.csv import read_csv_files, write_csv

FILE_AUDIT_COLUMNS = [
    "extract_id", "line_no", *EMPLOYEE_COLUMNS, *FLAG_COLUMNS, "risk_score", "risk_level", "total_issues",
]


def write_extract_files(lines: DataFrame, folder: str) -> None:
    """Extract lines as headered CSV files, one folder per extract_id; each line as first delivered."""
    kept = first_deliveries(lines).select("extract_id", "line_no", *EMPLOYEE_COLUMNS)
    write_csv(kept.hint("rebalance", "extract_id"), folder, partition_by=["extract_id"])


def audit_csv_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Audit every file below ``files`` (folders extract_id=...) on its own.

    Duplicate e-mails and salary outliers are judged within a file. Under
    ``out_dir`` the typed records are stored, and in ``bad_values`` every value
    that did not fit its type, with its column and raw text. ``bad_fields`` in
    the result counts them per line.
    """
    lines = read_csv_files(spark, files, ["line_no", *EMPLOYEE_COLUMNS])
    records = lenient_records(lines.withColumns({c: F.col(c).cast(t) for c, t in (("extract_id", "long"), ("line_no", "int"))}))
    records.write.parquet(os.path.join(out_dir, "records"))
    records = spark.read.parquet(os.path.join(out_dir, "records"))
    bad = records.where(F.size("bad_values") > 0).select("extract_id", "line_no", F.inline("bad_values"))
    bad.write.parquet(os.path.join(out_dir, "bad_values"))
    audited = audit_within(records.withColumn("bad_fields", F.size("bad_values")).drop("bad_values"), ["extract_id"])
    return audited.select(*FILE_AUDIT_COLUMNS, "bad_fields")


def csv_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracts of staff_extract_lines as CSV files again, each read by column name and audited on its own."""
    out_dir = job_folder(spark, "csv_file_audit")
    write_extract_files(read_extract_lines(spark, tables_dir), os.path.join(out_dir, "files"))
    return audit_csv_files(spark, os.path.join(out_dir, "files"), out_dir)
