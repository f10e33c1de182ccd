"""Split records and audit results into rows that keep every constraint of the schema and rows that break one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.schema import EMPLOYEE_COLUMNS, TEXT_LIMITS

#: Characters that the results table holds for a risk level.
LEVEL_LENGTH = 10


def _judged(records: DataFrame) -> DataFrame:
    """Records with the ``constraint`` that they break on their own; null for none."""
    broken = F.when(F.col("full_name").isNull(), "full_name not null")
    for column, limit in TEXT_LIMITS.items():
        broken = broken.when(F.char_length(column) > limit, f"{column} up to {limit} characters")
    return records.select(*EMPLOYEE_COLUMNS, broken.alias("constraint"))


def loadable_records(records: DataFrame) -> DataFrame:
    """Records that keep every constraint, with unique ids.

    Copies of a row count once. If an id is left with different rows, none of them
    is loaded, since nothing tells which is right. Rows of an id differ if the
    smallest is not the largest, so they are shuffled once.
    """
    row = F.struct(*EMPLOYEE_COLUMNS)
    by_id = _judged(records).where(F.col("constraint").isNull()).groupBy("employee_id").agg(F.min(row).alias("r"), F.max(row).alias("last"))
    return by_id.where(F.col("r").eqNullSafe(F.col("last"))).select("r.*")


def unclear_ids(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Ids of records that break no constraint on their own, but are not among the loaded ``employees``.

    Each is shared by different records.
    """
    ids = _judged(records).where(F.col("constraint").isNull()).select("employee_id").distinct()
    loaded = employees.select(F.col("employee_id").alias("loaded_id"))
    return ids.join(loaded, F.col("employee_id").eqNullSafe(F.col("loaded_id")), "left_anti")


def records_aside(records: DataFrame, unclear: DataFrame) -> DataFrame:
    """Records that are not loaded, with the ``constraint`` they break; different ones of an ``unclear`` id once each."""
    judged, ids = _judged(records), unclear.select(F.col("employee_id").alias("unclear_id"))
    rest = judged.where(F.col("constraint").isNull()).select(*EMPLOYEE_COLUMNS)
    shared = rest.join(ids, F.col("employee_id").eqNullSafe(F.col("unclear_id")), "left_semi").distinct()
    return judged.where(F.col("constraint").isNotNull()).unionByName(shared.withColumn("constraint", F.lit("unique employee_id")))


def split_results(history: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the latest result of every loaded employee, results set aside with the ``constraint`` they break)."""
    fits = F.char_length("risk_level") <= LEVEL_LENGTH
    known = history.join(employees.select("employee_id"), "employee_id", "left_semi")
    latest = known.where(fits).groupBy("employee_id").agg(
        F.max(F.struct("audit_date", *[c for c in history.columns if c not in ("employee_id", "audit_date")])).alias("r")
    )
    unknown = history.join(employees.select("employee_id"), "employee_id", "left_anti")
    aside = unknown.withColumn("constraint", F.lit("employee_id in employees")).unionByName(
        known.where(~fits).withColumn("constraint", F.lit(f"risk_level up to {LEVEL_LENGTH} characters"))
    )
    return latest.select("employee_id", "r.*").select(*history.columns), aside
