"""Schemas and column facts of the employee tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen employee columns in file order, with the types the audit reads.
EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("salary", T.DecimalType(12, 2)),
        T.StructField("employment_status", T.StringType()),
        T.StructField("manager_id", T.StringType()),
        T.StructField("pan_number", T.StringType()),
        T.StructField("contract_expiry", T.DateType()),
    ]
)
EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
DATE_COLUMNS = ["date_of_birth", "join_date", "contract_expiry"]

# Declared text lengths of the employee table, in characters.
TEXT_LIMITS = {
    "employee_id": 10,
    "full_name": 100,
    "gender": 10,
    "email": 100,
    "phone": 20,
    "department": 50,
    "job_role": 80,
    "employment_status": 20,
    "manager_id": 10,
    "pan_number": 20,
}

# Raw extract lines: file bookkeeping columns, then every record field as text.
EXTRACT_META_COLUMNS = ["extract_id", "line_no", "file_name", "extract_date", "received_at"]
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EMPLOYEE_COLUMNS]
)

# Text values that mean "no value" in delivered files (the common CSV reader
# defaults): they are read as null before any typing.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

FLAG_COLUMNS = [
    "missing_email",
    "invalid_email",
    "missing_salary",
    "negative_salary",
    "missing_dept",
    "underage_risk",
    "missing_dob",
    "missing_phone",
    "missing_pan",
    "duplicate_email",
    "salary_outlier",
]

# Stored audit results: one row per audited record and run.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_COLUMNS]
    + [
        T.StructField("total_issues", T.IntegerType()),
        T.StructField("audit_date", T.TimestampNTZType()),
    ]
)
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

RISK_LEVELS = ("HIGH", "MEDIUM", "LOW", "CLEAN")
