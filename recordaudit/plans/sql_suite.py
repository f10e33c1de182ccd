"""The SQL half of the audit end to end, in Spark SQL.

Creates a database with an employee table and an audit results table,
bulk-loads the employee CSV file, stores one audit result per loaded row, runs
the twelve audit queries as SQL text and stores what each returns as a table of
its own. Every run has a database to itself. The results table carries the
loaded row's record_key, so each result meets exactly its own row (ids may
repeat, so they never serve as the join key).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.functions.time import wall_clock
from recordaudit.functions.text import ASCII_EMAIL
from recordaudit.operators.scoring import audit
from recordaudit.plans.ingest import employee_master_upsert
from recordaudit.schema import EMPLOYEE_COLUMNS, FLAG_COLUMNS
from recordaudit.session import job_folder
from recordaudit.sources.csv import read_csv, write_csv

EMPLOYEES_DDL = """CREATE TABLE {db}.employees (
  record_key BIGINT,
  employee_id STRING, full_name STRING, age INT, date_of_birth DATE, gender STRING,
  email STRING, phone STRING, department STRING, job_role STRING, join_date DATE,
  salary DECIMAL(12,2), employment_status STRING, manager_id STRING, pan_number STRING,
  contract_expiry DATE
) USING parquet"""

RESULTS_DDL = """CREATE TABLE {db}.audit_results (
  record_key BIGINT,
  employee_id STRING,
  risk_score INT,
  risk_level STRING,
  missing_email BOOLEAN, invalid_email BOOLEAN, missing_salary BOOLEAN,
  negative_salary BOOLEAN, missing_dept BOOLEAN, underage_risk BOOLEAN,
  missing_dob BOOLEAN, missing_phone BOOLEAN, missing_pan BOOLEAN,
  duplicate_email BOOLEAN, salary_outlier BOOLEAN,
  total_issues INT,
  audit_date TIMESTAMP_NTZ
) USING parquet"""

# The twelve audit queries over {db}.employees (e) and {db}.audit_results (r).
AUDIT_QUERIES = {
    "headcount_share": """
      WITH g AS (SELECT department, count(*) AS n FROM {db}.employees GROUP BY department)
      SELECT CASE WHEN coalesce(department, '') = '' THEN '⚠ MISSING' ELSE department END AS department,
        n AS total_employees,
        CAST(round(CAST(n * 100 AS DECIMAL(20,0)) / CAST((SELECT sum(n) FROM g) AS DECIMAL(20,0)), 1) AS DOUBLE) AS pct_share
      FROM g ORDER BY total_employees DESC""",
    "missing_field_summary": """
      SELECT CAST(sum(CASE WHEN coalesce(email, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_email,
        CAST(sum(CASE WHEN coalesce(phone, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_phone,
        CAST(sum(CASE WHEN salary IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_salary,
        CAST(sum(CASE WHEN coalesce(department, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_dept,
        CAST(sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_dob,
        CAST(sum(CASE WHEN coalesce(pan_number, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_pan
      FROM {db}.employees""",
    "invalid_email_records": """
      SELECT employee_id, full_name, email, department FROM {db}.employees
      WHERE email <> '' AND NOT email RLIKE '{ascii_email}'""",
    "nonpositive_salaries": """
      SELECT employee_id, full_name, department, salary,
        CASE WHEN salary < 0 THEN '❌ Negative' ELSE '⚠ Zero' END AS issue
      FROM {db}.employees WHERE salary <= 0 ORDER BY salary""",
    "underage_compliance": """
      SELECT employee_id, full_name, age, department, join_date, 'UNDERAGE - LEGAL RISK' AS risk_flag
      FROM {db}.employees WHERE age < 18 ORDER BY age""",
    "salary_zscores": """
      WITH p AS (SELECT * FROM {db}.employees WHERE salary > 0),
      z AS (
        SELECT employee_id, full_name, department, salary,
          CAST(round((SELECT sum(salary) / CAST(count(*) AS DECIMAL(20,0)) FROM p), 2) AS DOUBLE)
            AS avg_salary,
          round(try_divide(
            abs(CAST(salary AS DOUBLE)
                - CAST((SELECT sum(salary) / CAST(count(*) AS DECIMAL(20,0)) FROM p) AS DOUBLE)),
            (SELECT stddev_pop(CAST(salary AS DOUBLE)) FROM p)), 2) AS z_score
        FROM p
      )
      SELECT * FROM z WHERE z_score > 2 ORDER BY z_score DESC""",
    "duplicate_email_groups": """
      WITH pieces AS (
        SELECT email,
          substring(employee_id, 1,
            (SELECT greatest(max(char_length(employee_id)) - 4, 1) FROM {db}.employees)) AS prefix,
          count(*) AS n, array_join(array_sort(collect_list(employee_id)), ', ') AS ids
        FROM {db}.employees WHERE email <> '' GROUP BY 1, 2
      )
      SELECT email, sum(n) AS duplicate_count,
        array_join(transform(array_sort(collect_list(struct(prefix, ids))), x -> x.ids), ', ')
          AS affected_employees
      FROM pieces GROUP BY email HAVING sum(n) >= 2 ORDER BY duplicate_count DESC""",
    "risk_distribution": """
      WITH g AS (SELECT risk_level, count(*) AS n, sum(risk_score) AS s, max(risk_score) AS mx
                 FROM {db}.audit_results GROUP BY risk_level)
      SELECT risk_level, n AS employee_count,
        CAST(round(CAST(n * 100 AS DECIMAL(20,0)) / CAST((SELECT sum(n) FROM g) AS DECIMAL(20,0)), 1) AS DOUBLE) AS percentage,
        CAST(round(CAST(s AS DECIMAL(20,0)) / CAST(n AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_risk_score,
        mx AS max_risk_score
      FROM g ORDER BY array_position(array('HIGH', 'MEDIUM', 'LOW', 'CLEAN'), risk_level)""",
    "department_risk": """
      SELECT e.department, count(*) AS total_employees,
        count_if(r.risk_level = 'HIGH') AS high_risk,
        count_if(r.risk_level = 'MEDIUM') AS medium_risk,
        CAST(round(CAST(sum(r.risk_score) AS DECIMAL(20,0)) / CAST(count(*) AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_risk_score,
        CAST(round(sum(CASE WHEN e.salary > 0 THEN e.salary END)
          / CAST(count(CASE WHEN e.salary > 0 THEN e.salary END) AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_salary
      FROM {db}.employees e JOIN {db}.audit_results r ON e.record_key = r.record_key
      WHERE e.department <> ''
      GROUP BY e.department ORDER BY high_risk DESC, avg_risk_score DESC""",
    "top_risk_records": """
      SELECT e.employee_id, e.full_name, e.department, e.age, e.salary, r.risk_score, r.risk_level,
        r.total_issues,
        concat_ws(', ',
          CASE WHEN r.underage_risk THEN 'UNDERAGE' END,
          CASE WHEN r.negative_salary THEN 'NEG SALARY' END,
          CASE WHEN r.missing_dept THEN 'NO DEPT' END,
          CASE WHEN r.invalid_email THEN 'BAD EMAIL' END,
          CASE WHEN r.missing_pan THEN 'NO PAN' END) AS issues_detail
      FROM {db}.employees e JOIN {db}.audit_results r ON e.record_key = r.record_key
      WHERE r.risk_level = 'HIGH'
      ORDER BY r.risk_score DESC, e.employee_id, e.full_name, e.department, e.age, e.salary,
        r.risk_level, r.total_issues, issues_detail
      LIMIT 10""",
    "hiring_trend": """
      SELECT year(join_date) AS year, month(join_date) AS month, count(*) AS new_hires,
        CAST(round(sum(salary) / CAST(count(salary) AS DECIMAL(20,0)), 0) AS DOUBLE) AS avg_salary
      FROM {db}.employees WHERE join_date IS NOT NULL
      GROUP BY year(join_date), month(join_date) ORDER BY year, month""",
    "expired_contracts": """
      SELECT employee_id, full_name, department, employment_status, contract_expiry,
        datediff(DATE '{as_of}', contract_expiry) AS days_since_expiry
      FROM {db}.employees
      WHERE employment_status = 'Inactive' AND contract_expiry < DATE '{as_of}'
      ORDER BY days_since_expiry DESC""",
}

SUITE_SCHEMA = "query_no int, query_name string, row_count long"
#: Stands for null in the employee file, so that empty texts stay apart from it.
NULL_MARK = "\\N"


def create_audit_tables(spark: SparkSession, db: str, location: str) -> None:
    """Create a new database with empty employee and audit results tables."""
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")
    spark.sql(EMPLOYEES_DDL.format(db=db))
    spark.sql(RESULTS_DDL.format(db=db))


def run_sql_suite(
    spark: SparkSession,
    employee_csv: str,
    location: str,
    audit_ts: dt.datetime,
    as_of: dt.date,
) -> tuple[str, dict[str, DataFrame]]:
    """Create the tables, load the CSV by column position, store one result per row and each query's rows.

    Returns the database and the stored rows of the twelve queries by name.
    """
    db = f"hr_audit_{uuid.uuid4().hex}"
    create_audit_tables(spark, db, location)
    loaded = read_csv(spark, employee_csv, null_value=NULL_MARK).withColumn("record_key", F.monotonically_increasing_id())
    loaded.select("record_key", *EMPLOYEE_COLUMNS).write.insertInto(f"{db}.employees")
    employees = spark.table(f"{db}.employees")
    results = audit(employees).select(
        "record_key", "employee_id", "risk_score", "risk_level", *FLAG_COLUMNS, "total_issues",
        wall_clock(audit_ts).alias("audit_date"),
    )
    results.write.insertInto(f"{db}.audit_results")
    for name, sql in AUDIT_QUERIES.items():
        text = sql.format(db=db, ascii_email=ASCII_EMAIL.replace("\\", "\\\\"), as_of=as_of.isoformat())
        spark.sql(text).write.saveAsTable(f"{db}.{name}")
    return db, {name: spark.table(f"{db}.{name}") for name in AUDIT_QUERIES}


def sql_audit_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored by each of the twelve SQL audit queries, after a full load of the current employee master."""
    folder = job_folder(spark, "sql_audit_suite")
    csv_path = os.path.join(folder, "employees_csv")
    write_csv(employee_master_upsert(spark, tables_dir), csv_path, null_value=NULL_MARK, compression="gzip")
    now = dt.datetime.now().replace(microsecond=0)
    _, stored = run_sql_suite(spark, csv_path, os.path.join(folder, "warehouse"), now, now.date())
    counts = [(i, name, rows.count()) for i, (name, rows) in enumerate(stored.items(), 1)]
    return spark.createDataFrame(counts, SUITE_SCHEMA)
