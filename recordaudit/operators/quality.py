"""Further record checks the employee data calls for: contradictory ages, future dates, spelling variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _day(as_of: dt.date | None) -> Column:
    return F.lit(as_of) if as_of is not None else F.current_date()


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``: the year difference, less one before the birthday."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_birth_date_mismatch(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Rows whose stored age differs from the whole years between birth date and as_of (default today)."""
    implied = completed_years(F.col("date_of_birth"), _day(as_of))
    return (
        records.where(F.col("age").isNotNull() & F.col("date_of_birth").isNotNull())
        .select("employee_id", "full_name", "age", "date_of_birth", implied.alias("implied_age"))
        .where(F.col("age") != F.col("implied_age"))
        .withColumn("age_gap", (F.col("age") - F.col("implied_age")).cast("int"))
    )


def future_join_dates(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Rows whose join_date lies after as_of (default today), with the days ahead."""
    day = _day(as_of)
    return records.where(F.col("join_date") > day).select(
        "employee_id", "full_name", "join_date", F.datediff(F.col("join_date"), day).alias("days_ahead")
    )


VARIANT_COLUMNS = ("department", "gender", "employment_status")


def category_spelling_variants(records: DataFrame, columns: tuple[str, ...] = VARIANT_COLUMNS) -> DataFrame:
    """Category values written several ways that differ only in case or surrounding spaces.

    Distinct (column, value) pairs are counted first with partial aggregation,
    so a category held by most rows costs one partial count per task; the
    variants of one normalised value are then few.
    """
    stacked = records.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("v")
    ).select("v.*")
    spellings = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    grouped = spellings.groupBy("column_name", F.lower(F.trim("value")).alias("normalized")).agg(
        F.count("*").alias("spellings"),
        F.sum("n").alias("rows"),
        F.array_join(F.array_sort(F.collect_list("value")), " | ").alias("variants"),
    )
    return grouped.where(F.col("spellings") >= 2)


# Expected written forms of identifiers: tax id (PAN) is five capital letters,
# four digits and a capital letter; a phone number is ten digits.
PAN_FORM = r"^[A-Z]{5}[0-9]{4}[A-Z]\z"
PHONE_FORM = r"^[0-9]{10}\z"


def identifier_format_violations(records: DataFrame) -> DataFrame:
    """Present tax ids and phone numbers that are not written in their expected form.

    One row per offending value (a row can offend twice), with the column and
    the raw value; blank values are left to the missing-value checks.
    """
    checks = F.array(
        F.struct(
            F.lit("pan_number").alias("column_name"),
            F.col("pan_number").alias("value"),
            (~F.col("pan_number").rlike(PAN_FORM)).alias("bad"),
        ),
        F.struct(
            F.lit("phone").alias("column_name"),
            F.col("phone").alias("value"),
            (~F.col("phone").rlike(PHONE_FORM)).alias("bad"),
        ),
    )
    return (
        records.select("employee_id", F.explode(checks).alias("c"))
        .where((F.col("c.value") != "") & F.col("c.bad"))
        .select("employee_id", "c.column_name", "c.value")
    )
