"""Table constraints as violation reports.

Parquet tables accept repeated keys, nulls in required columns and dangling
references, so each constraint of the employee table is a query that returns
its offenders instead of rejecting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import is_blank
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join


def primary_key_violations(records: DataFrame, key: str = "employee_id") -> DataFrame:
    """Key values that are null or held by two or more rows, with their row count."""
    return (
        records.groupBy(key)
        .agg(F.count("*").alias("n"))
        .where((F.col("n") > 1) | F.col(key).isNull())
    )


def not_null_violations(records: DataFrame, column: str = "full_name", key: str = "employee_id") -> DataFrame:
    """Rows whose required column is null (an empty value is not a violation)."""
    return records.where(F.col(column).isNull()).select(key, F.lit(column).alias("column_name"))


def manager_reference_violations(
    records: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION
) -> DataFrame:
    """Rows whose manager_id is present but names no employee_id of the table.

    A few managers hold most reports, so their rows are checked against a
    broadcast of the (bounded) heavy managers and only the rest shuffle.
    """
    known = records.groupBy("employee_id").agg(F.lit(True).alias("_known")).withColumnRenamed(
        "employee_id", "manager_id"
    )
    referring = records.where(~is_blank("manager_id")).select("employee_id", "manager_id")
    counts = referring.groupBy("manager_id").agg(F.count("*").alias("_n"))
    heavy = heavy_keys(counts, ["manager_id"], "_n", heavy_fraction)
    joined = lookup_join(referring, known, ["manager_id"], heavy)
    return joined.where(F.col("_known").isNull()).select("employee_id", "manager_id")
