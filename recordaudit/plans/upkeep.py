"""Jobs that look after the employee tables: repair, completion, clean-up, and a preview of the next merge.

Each job writes a new table and leaves those it read as they are.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordaudit.operators.clusters import identity_clusters as clusters_of
from recordaudit.operators.extracts import accepted_lines
from recordaudit.operators.file_gate import file_fault_shares
from recordaudit.operators.loading import loadable_records, records_aside, split_results, unclear_ids
from recordaudit.operators.master import changed_fields, current_versions
from recordaudit.operators.matching import same_person_candidates
from recordaudit.operators.pseudonyms import with_pseudonyms
from recordaudit.operators.repair import recover_values, repair_records
from recordaudit.operators.retention import due_leavers, with_leaver_mark
from recordaudit.plans.ingest import read_extract_lines
from recordaudit.schema import EMPLOYEE_COLUMNS
from recordaudit.session import job_folder, shared_folder
from recordaudit.sources.tables import audit_history, staff_records


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records with tidy texts and one spelling per category."""
    path = job_folder(spark, "record_repair")
    return _stored(repair_records(staff_records(spark, tables_dir)), path)


def missing_value_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records with missing fields filled from the extracts; the stored table names the line behind each value."""
    path = job_folder(spark, "missing_value_recovery")
    typed = accepted_lines(read_extract_lines(spark, tables_dir))
    return _stored(recover_values(staff_records(spark, tables_dir), typed), path).select(*EMPLOYEE_COLUMNS, "filled")


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field value that merging staff_extract_lines would change in staff_records."""
    versions = current_versions(accepted_lines(read_extract_lines(spark, tables_dir)))
    return changed_fields(staff_records(spark, tables_dir), versions)


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of staff_records ids linked through shared tax ids and e-mails."""
    return clusters_of(staff_records(spark, tables_dir))


def purge_leavers(
    tables: dict[str, DataFrame], leavers: DataFrame, folder: str
) -> DataFrame:
    """Store each table without the rows of ``leavers`` under ``folder``; return removed and kept rows per table.

    Rows are counted while they are written, so each table is read once.
    """
    spark = leavers.sparkSession
    shared_folder(spark)
    due, counts = leavers.checkpoint(), []
    for name, table in tables.items():
        seen = Observation(name)
        marked = with_leaver_mark(table, due).observe(
            seen, F.count_if("is_leaver").alias("removed"), F.count_if(~F.col("is_leaver")).alias("kept")
        )
        marked.where(~F.col("is_leaver")).drop("is_leaver").write.parquet(os.path.join(folder, name))
        counts.append((name, seen.get["removed"], seen.get["kept"]))
    return spark.createDataFrame(counts, "table_name string, removed_rows bigint, kept_rows bigint")


def leaver_purge(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, retention_days: int = 1095
) -> DataFrame:
    """Remove employees past the retention period from copies of all three tables that hold them."""
    records = staff_records(spark, tables_dir)
    tables = {
        "staff_records": records,
        "staff_extract_lines": read_extract_lines(spark, tables_dir),
        "audit_history": audit_history(spark, tables_dir),
    }
    return purge_leavers(tables, due_leavers(records, as_of, retention_days), job_folder(spark, "leaver_purge"))


def new_hire_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each employee id that only the extracts have, staff_records ids that may be the same person."""
    staff = staff_records(spark, tables_dir)
    current = current_versions(accepted_lines(read_extract_lines(spark, tables_dir))).select("employee_id", "v.*")
    new = current.join(staff.select("employee_id"), "employee_id", "left_anti").select(*EMPLOYEE_COLUMNS).checkpoint()
    return same_person_candidates(new, staff)


def gate_files(lines: DataFrame, folder: str) -> DataFrame:
    """Judge all extract files by their faulty lines; return the judgement per file and check.

    Under ``folder``, ``accepted`` holds the typed lines of the files that may pass,
    and ``held`` names the others with their unusual checks.
    """
    shares = _stored(file_fault_shares(lines), os.path.join(folder, "shares"))
    held = shares.where("held")
    held.where("unusual").write.parquet(os.path.join(folder, "held"))
    passed = accepted_lines(lines).join(held.select("extract_id").distinct(), "extract_id", "left_anti")
    passed.write.parquet(os.path.join(folder, "accepted"))
    return shares


def extract_file_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of staff_extract_lines against the earlier files of its source."""
    shared_folder(spark)
    return gate_files(read_extract_lines(spark, tables_dir), job_folder(spark, "extract_file_gate"))


def load_constrained(records: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Load both tables under ``folder`` with every constraint kept; return the employees with their latest result.

    What breaks a constraint is stored beside them with the constraint's name.
    """
    employees = _stored(loadable_records(records), os.path.join(folder, "employees"))
    # Stored, the few ids have a known size, and the records need no shuffle to meet them.
    unclear = _stored(unclear_ids(records, employees), os.path.join(folder, "unclear_ids"))
    records_aside(records, unclear).write.parquet(os.path.join(folder, "employees_aside"))
    results, aside = split_results(history, employees)
    results = _stored(results, os.path.join(folder, "results"))
    aside.write.parquet(os.path.join(folder, "results_aside"))
    return employees.join(results.select("employee_id", "audit_date", "risk_score", "risk_level"), "employee_id", "left")


def constrained_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records and audit_history as two tables that keep the schema's constraints."""
    folder = job_folder(spark, "constrained_load")
    return load_constrained(staff_records(spark, tables_dir), audit_history(spark, tables_dir), folder)


def shareable_copy(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Copies of staff_records and audit_history without names or ids; returns the records.

    Without a ``secret``, a random one is used and forgotten.
    """
    secret, folder = secret or secrets.token_hex(32), job_folder(spark, "shareable_copy")
    with_pseudonyms(audit_history(spark, tables_dir), secret).write.parquet(os.path.join(folder, "audit_history"))
    return _stored(with_pseudonyms(staff_records(spark, tables_dir), secret), os.path.join(folder, "staff_records"))
