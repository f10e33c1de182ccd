"""The employee rule set: eleven record checks, their weights and labels.

A rule is data: the flag column it produces, its display spelling in reports,
its score weight, the short label used in issue-detail text, and its place in
the report's flag order. The predicates live in ``employee_flags``; two of them
(duplicate e-mail, salary outlier) need statistics over the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import SINGLE_DOT_EMAIL, has_visible_char, is_blank, matches
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join
from recordaudit.schema import FLAG_COLUMNS


@dataclass(frozen=True)
class Rule:
    name: str
    display_name: str
    weight: int
    detail_label: str | None


# The employee checks in report order: flag, display name, weight, detail label.
EMPLOYEE_RULES = (
    Rule("underage_risk", "Underage_Risk", 5, "UNDERAGE"),
    Rule("negative_salary", "Negative_Salary", 4, "NEG SALARY"),
    Rule("missing_salary", "Missing_Salary", 3, None),
    Rule("missing_dept", "Missing_Dept", 2, "NO DEPT"),
    Rule("invalid_email", "Invalid_Email", 2, "BAD EMAIL"),
    Rule("duplicate_email", "Duplicate_Email", 2, None),
    Rule("missing_pan", "Missing_PAN", 1, "NO PAN"),
    Rule("missing_email", "Missing_Email", 1, None),
    Rule("missing_dob", "Missing_DOB", 1, None),
    Rule("missing_phone", "Missing_Phone", 1, None),
    Rule("salary_outlier", "Salary_Outlier", 2, None),
)
WEIGHTS = {r.name: r.weight for r in EMPLOYEE_RULES}

# Risk bands on the score: 7 and up HIGH, 3-6 MEDIUM, 1-2 LOW, 0 CLEAN.
HIGH_FROM = 7
MEDIUM_FROM = 3
OUTLIER_DEVIATIONS = 3
MIN_AGE = 18

# Checks that look at one record alone, and their weights.
ROW_LEVEL_FLAGS = [
    "missing_email",
    "invalid_email",
    "missing_salary",
    "negative_salary",
    "missing_dept",
    "underage_risk",
    "missing_dob",
    "missing_phone",
    "missing_pan",
]


def never_null(c: Column) -> Column:
    """A comparison with a missing value counts as false."""
    return F.coalesce(c, F.lit(False))


def row_flags() -> dict[str, Column]:
    """The nine checks that need no other rows."""
    email = F.col("email")
    salary = F.col("salary")
    return {
        "missing_email": is_blank(email),
        "invalid_email": email.isNull()
        | never_null(has_visible_char(email) & ~matches(email, SINGLE_DOT_EMAIL)),
        "missing_salary": salary.isNull(),
        "negative_salary": never_null(salary < 0),
        "missing_dept": is_blank("department"),
        "underage_risk": never_null(F.col("age") < MIN_AGE),
        "missing_dob": F.col("date_of_birth").isNull(),
        "missing_phone": is_blank("phone"),
        "missing_pan": is_blank("pan_number"),
    }


def salary_outlier(records: DataFrame) -> Column:
    """Positive salary farther than 3 sample deviations from the mean of all salaries.

    The mean and deviation are one-row scalar subqueries over the same table,
    which Catalyst merges into one aggregate.
    """
    salary = F.col("salary").cast("double")
    stats = records.select(
        F.avg(salary).alias("m"), F.stddev_samp(salary).alias("s")
    )
    return far_above_zero(stats.select("m").scalar(), stats.select("s").scalar())


def far_above_zero(mean: Column, dev: Column) -> Column:
    """Positive salary farther than 3 deviations from the mean; false where either is missing."""
    distance = F.abs(F.col("salary").cast("double") - mean)
    return never_null((F.col("salary") > 0) & (distance > F.lit(OUTLIER_DEVIATIONS) * dev))


def flags_within(
    records: DataFrame, by: list[str], heavy_fraction: float = DEFAULT_HEAVY_FRACTION
) -> DataFrame:
    """All eleven flags on every row, judging duplicates and outliers among the rows that share ``by``.

    E-mails are counted per group; a value that fills a large share of the table
    is looked up in a broadcast (see ``lookup_join``). The salary figures of the
    groups are a table with one row per group, joined back as adaptive execution
    sees fit for its size. Row-level flags that ``records`` already has are kept.
    Rows with a true ``lone_email``, if there is such a column, are known to share theirs with no other row.
    """
    cols, key = [c for c in records.columns if c != "lone_email"], [*by, "email"]
    lone = records.where("lone_email").select(*cols) if "lone_email" in records.columns else None
    everyone, records = records, records if lone is None else records.where("NOT lone_email").select(*cols)
    counts = records.where(F.col("email").isNotNull()).groupBy(*key).agg(F.count("*").alias("_n"))
    repeated = counts.where(F.col("_n") >= 2).select(*key, F.lit(True).alias("duplicate_email"))
    total = records.select(F.count("email")).scalar()
    flagged = lookup_join(records, repeated, key, heavy_keys(counts, key, "_n", heavy_fraction, total))
    if lone is not None:
        flagged = flagged.unionByName(lone.withColumn("duplicate_email", F.lit(False)))
    salary = F.col("salary").cast("double")
    usual = everyone.groupBy(*by).agg(F.avg(salary).alias("_mean"), F.stddev_samp(salary).alias("_dev"))
    flags = {f: F.col(f) if f in cols else c for f, c in row_flags().items()}
    cols = [c for c in cols if c not in flags]
    flags["duplicate_email"] = never_null(F.col("duplicate_email"))
    flags["salary_outlier"] = far_above_zero(F.col("_mean"), F.col("_dev"))
    return flagged.join(usual, by, "left").select(*cols, *[flags[f].alias(f) for f in FLAG_COLUMNS])


def with_duplicate_flag(
    records: DataFrame, column: str = "email", flag: str = "duplicate_email",
    heavy_fraction: float = DEFAULT_HEAVY_FRACTION,
) -> DataFrame:
    """Flag rows whose non-null value occurs in two or more rows, compared exactly.

    Counting uses partial aggregation; the join back splits heavy values (a
    placeholder held by a large share of rows) onto a broadcast.
    """
    counts = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    repeated = counts.where(F.col("_n") >= 2).select(column, F.lit(True).alias(flag))
    # The non-null count is a scalar over the records themselves, so Catalyst
    # can merge it with the salary statistics into one aggregate.
    total = records.select(F.count(column)).scalar()
    heavy = heavy_keys(counts, [column], "_n", heavy_fraction, total)
    joined = lookup_join(records, repeated, [column], heavy)
    return joined.withColumn(flag, never_null(F.col(flag)))


def employee_flags(records: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """All eleven flags on every row, input columns first, repeated rows kept.

    Row-level flags that ``records`` already has are kept.
    """
    cols = [c for c in records.columns if c not in FLAG_COLUMNS]
    flagged = with_duplicate_flag(records, heavy_fraction=heavy_fraction)
    flags = {f: c for f, c in row_flags().items() if f not in records.columns}
    flags["salary_outlier"] = salary_outlier(records)
    return flagged.select(
        *cols, *[flags[f].alias(f) if f in flags else F.col(f) for f in FLAG_COLUMNS]
    )
