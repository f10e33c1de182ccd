"""Batch ingest of raw extract lines and the merge into the employee master.

Writes go to folders the caller names. Running a job again with the same input
leaves the same tables: lines are merged into the line registry (see
``sources.line_registry``); the master and the version table are written as new
generations (see ``sources.generations``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordaudit.operators.master import apply_versions, current_versions
from recordaudit.operators.versions import daily_records, record_versions
from recordaudit.schema import EXTRACT_SCHEMA
from recordaudit.session import job_folder
from recordaudit.sources.generations import Generations
from recordaudit.sources.line_registry import (
    FILES_PER_BUCKET,
    merge_lines,
    read_typed,
    touched_employees,
    typed_lines_of,
)
from recordaudit.sources.tables import staff_records


def read_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_extract_lines with the all-text record schema fixed up front."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(os.path.join(tables_dir, "staff_extract_lines.parquet"))


def ingest_extract_lines(lines: DataFrame, out_dir: str, files_per_bucket: int = FILES_PER_BUCKET) -> DataFrame:
    """Check, type and store extract lines under ``out_dir``; return the accepted typed lines.

    The line registry keeps each line as first delivered; the typed table and
    the quarantine (one row per problem of each rejected line) are written
    beside it. Loading the same files again adds nothing.
    """
    merge_lines(lines, out_dir, files_per_bucket)
    return read_typed(lines.sparkSession, out_dir)


def upsert_master(store: Generations, typed: DataFrame) -> DataFrame:
    """Merge typed lines into the stored master as its next generation.

    A run that dies leaves the last master as it was. Running it again with the
    same lines gives the same master.
    """
    store.write(master=apply_versions(store.read("master"), current_versions(typed)))
    return store.read("master")


def extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, typed extract lines, written with their quarantine under a new job folder."""
    return ingest_extract_lines(read_extract_lines(spark, tables_dir), job_folder(spark, "extract_ingest"))


def employee_master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records with every employee that has accepted lines replaced by its latest version.

    The master is first copied to a new job folder, then merged there.
    """
    out_dir = job_folder(spark, "employee_master_upsert")
    store = Generations(spark, os.path.join(out_dir, "master"))
    store.write(master=staff_records(spark, tables_dir))
    typed = ingest_extract_lines(read_extract_lines(spark, tables_dir), os.path.join(out_dir, "extract"))
    return upsert_master(store, typed)


def employee_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every employee's record in staff_extract_lines, with the dates it was valid."""
    return update_version_history(read_extract_lines(spark, tables_dir), job_folder(spark, "employee_version_history"))


def update_version_history(lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge extract lines into the version table stored under ``out_dir`` and return that table.

    Only employees in the lines get new versions, worked out from all their
    lines so far; a late file thus corrects the versions around its date. The
    versions of all others are copied.
    """
    spark = lines.sparkSession
    store = Generations(spark, os.path.join(out_dir, "versions"))
    employees = touched_employees(lines, out_dir, os.path.join(out_dir, "touched", str(store.number)))
    merge_lines(lines, out_dir)
    versions = record_versions(daily_records(typed_lines_of(employees, out_dir)))
    if store.number:
        versions = store.read("versions").join(employees, "employee_id", "left_anti").unionByName(versions)
    store.write(versions=versions)
    return store.read("versions")
