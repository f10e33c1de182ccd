"""Audit queries over the employee table and its audit results.

These answer the questions of the database half of the audit: headcounts,
missing fields, invalid addresses, bad salaries, minors, salary z-scores,
duplicate addresses, risk by level and department, top risks, hiring by
month and expired contracts. Global statistics are scalar subqueries (one
merged aggregate), never a collect or an unpartitioned window over records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.numeric import exact_int_mean, exact_mean, exact_ratio
from recordaudit.functions.text import ASCII_EMAIL, is_blank, matches
from recordaudit.operators.rules import EMPLOYEE_RULES
from recordaudit.schema import RISK_LEVELS

MISSING_LABEL = "⚠ MISSING"


def _share_of_all(grouped: DataFrame, count_col: str, places: int) -> Column:
    """count * 100 / all rows, half away from zero; the total is a scalar subquery."""
    total = grouped.select(F.sum(count_col)).scalar()
    return F.round(exact_ratio(F.col(count_col) * 100, total), places).cast("double")


def headcount_share(records: DataFrame) -> DataFrame:
    """Rows and share per raw department; null and '' stay apart, both labelled missing."""
    grouped = records.groupBy("department").agg(F.count("*").alias("total_employees"))
    return grouped.select(
        F.when(is_blank("department"), F.lit(MISSING_LABEL))
        .otherwise(F.col("department"))
        .alias("department"),
        "total_employees",
        _share_of_all(grouped, "total_employees", 1).alias("pct_share"),
    ).orderBy(F.desc("total_employees"))


def missing_field_summary(records: DataFrame) -> DataFrame:
    """One row counting rows missing each of six fields; nulls on an empty table."""

    def n(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return records.agg(
        n(is_blank("email")).alias("missing_email"),
        n(is_blank("phone")).alias("missing_phone"),
        n(F.col("salary").isNull()).alias("missing_salary"),
        n(is_blank("department")).alias("missing_dept"),
        n(F.col("date_of_birth").isNull()).alias("missing_dob"),
        n(is_blank("pan_number")).alias("missing_pan"),
    )


def invalid_email_records(records: DataFrame) -> DataFrame:
    """Present e-mails that fail the ASCII address pattern (null and '' are not listed)."""
    email = F.col("email")
    return records.where((email != "") & ~matches(email, ASCII_EMAIL)).select(
        "employee_id", "full_name", "email", "department"
    )


def nonpositive_salaries(records: DataFrame) -> DataFrame:
    """Salaries at or below zero, labelled negative or zero, lowest first."""
    salary = F.col("salary")
    return (
        records.where(salary <= 0)
        .select(
            "employee_id", "full_name", "department", "salary",
            F.when(salary < 0, "❌ Negative").otherwise("⚠ Zero").alias("issue"),
        )
        .orderBy("salary")
    )


def underage_compliance(records: DataFrame) -> DataFrame:
    """Stored age under 18 with a legal-risk label, youngest first."""
    return (
        records.where(F.col("age") < 18)
        .select(
            "employee_id", "full_name", "age", "department", "join_date",
            F.lit("UNDERAGE - LEGAL RISK").alias("risk_flag"),
        )
        .orderBy("age")
    )


def salary_zscores(records: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Positive salaries whose z-score (population deviation, rounded to 2 places) exceeds 2."""
    positive = records.where(F.col("salary") > 0)
    stats = positive.select(
        exact_mean("salary").alias("m"),
        F.stddev_pop(F.col("salary").cast("double")).alias("s"),
    )
    mean = stats.select("m").scalar()
    dev = stats.select("s").scalar()
    z = F.round(F.try_divide(F.abs(F.col("salary").cast("double") - mean.cast("double")), dev), 2)
    return (
        positive.select(
            "employee_id", "full_name", "department", "salary",
            F.round(mean, 2).cast("double").alias("avg_salary"),
            z.alias("z_score"),
        )
        .where(F.col("z_score") > threshold)
        .orderBy(F.desc("z_score"))
    )


PIECE_SUFFIX = 4


def sorted_id_lists(rows: DataFrame, key: str | list[str], id_col: str) -> DataFrame:
    """Per key: row count and the ids of its rows sorted by code point, joined with ', '.

    The ids of one key are first sorted in pieces grouped by (key, id prefix),
    so a key held by a large share of rows is sorted by many tasks. Every
    prefix has the same length, the usual id's length less four, so the
    order of prefixes is the order of ids and the pieces only need
    concatenating in prefix order (a piece holds ids that mostly differ in
    their last four characters only; a few very long ids do not matter).
    """
    keys = [key] if isinstance(key, str) else list(key)
    usual = rows.select(F.percentile_approx(F.char_length(id_col), 0.5)).scalar()
    prefix_len = F.greatest(usual - PIECE_SUFFIX, F.lit(1))
    prefix = F.substring(F.col(id_col), F.lit(1), prefix_len)
    pieces = rows.groupBy(*keys, prefix.alias("_prefix")).agg(
        F.count("*").alias("_n"),
        F.array_join(F.array_sort(F.collect_list(id_col)), ", ").alias("_ids"),
    )
    return pieces.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_prefix", "_ids"))), lambda p: p["_ids"]
            ),
            ", ",
        ).alias("ids"),
    )


def duplicate_email_groups(records: DataFrame) -> DataFrame:
    """E-mails held by two or more rows, with their count and full sorted id list."""
    present = records.where(F.col("email") != "").select("email", "employee_id")
    groups = sorted_id_lists(present, "email", "employee_id")
    return (
        groups.where(F.col("n") >= 2)
        .select(
            "email",
            F.col("n").alias("duplicate_count"),
            F.col("ids").alias("affected_employees"),
        )
        .orderBy(F.desc("duplicate_count"))
    )


def level_order(level: Column) -> Column:
    """Sort key HIGH, MEDIUM, LOW, CLEAN."""
    return F.array_position(F.array(*[F.lit(x) for x in RISK_LEVELS]), level)


def risk_distribution(audited: DataFrame) -> DataFrame:
    """Per risk level present: rows, share, mean and highest score; HIGH first."""
    grouped = audited.groupBy("risk_level").agg(
        F.count("*").alias("employee_count"),
        F.round(exact_int_mean("risk_score"), 2).cast("double").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return grouped.select(
        "risk_level",
        "employee_count",
        _share_of_all(grouped, "employee_count", 1).alias("percentage"),
        "avg_risk_score",
        "max_risk_score",
    ).orderBy(level_order(F.col("risk_level")))


def department_risk(audited: DataFrame) -> DataFrame:
    """Per department neither null nor '': rows, HIGH and MEDIUM rows, mean score, mean positive salary."""
    salary = F.col("salary")
    return (
        audited.where(F.col("department") != "")
        .groupBy("department")
        .agg(
            F.count("*").alias("total_employees"),
            F.count_if(F.col("risk_level") == "HIGH").alias("high_risk"),
            F.count_if(F.col("risk_level") == "MEDIUM").alias("medium_risk"),
            F.round(exact_int_mean("risk_score"), 2).cast("double").alias("avg_risk_score"),
            F.round(exact_mean(F.when(salary > 0, salary)), 2).cast("double").alias("avg_salary"),
        )
        .orderBy(F.desc("high_risk"), F.desc("avg_risk_score"))
    )


def issues_detail(rules=EMPLOYEE_RULES) -> Column:
    """Labels of the true serious flags in rule order, joined with ', '; '' if none."""
    labelled = [r for r in rules if r.detail_label]
    return F.concat_ws(", ", *[F.when(F.col(r.name), F.lit(r.detail_label)) for r in labelled])


def top_risk_records(audited: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-scoring HIGH rows (ties by id, then the other columns), with issue text."""
    cols = [
        "employee_id", "full_name", "department", "age", "salary", "risk_score",
        "risk_level", "total_issues",
    ]
    rows = audited.where(F.col("risk_level") == "HIGH").select(
        *cols, issues_detail().alias("issues_detail")
    )
    order = [F.desc("risk_score"), F.asc("employee_id")] + [
        F.asc_nulls_first(c) for c in cols + ["issues_detail"] if c not in ("risk_score", "employee_id")
    ]
    return rows.orderBy(*order).limit(n)


def hiring_trend(records: DataFrame) -> DataFrame:
    """Hires and mean salary (whole number, negatives kept) per join year and month."""
    return (
        records.where(F.col("join_date").isNotNull())
        .groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month"))
        .agg(
            F.count("*").alias("new_hires"),
            F.round(exact_mean("salary"), 0).cast("double").alias("avg_salary"),
        )
        .orderBy("year", "month")
    )


def expired_contracts(records: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Inactive rows whose contract ended strictly before as_of (default today), longest overdue first."""
    day = F.lit(as_of) if as_of is not None else F.current_date()
    expiry = F.col("contract_expiry")
    return (
        records.where((F.col("employment_status") == "Inactive") & (expiry < day))
        .select(
            "employee_id", "full_name", "department", "employment_status", "contract_expiry",
            F.datediff(day, expiry).alias("days_since_expiry"),
        )
        .orderBy(F.desc("days_since_expiry"))
    )


def headcount(records: DataFrame) -> DataFrame:
    """Rows per raw department value, null and '' as their own groups, largest first."""
    return (
        records.groupBy("department")
        .agg(F.count("*").alias("total_employees"))
        .orderBy(F.desc("total_employees"))
    )


def missing_email_records(records: DataFrame) -> DataFrame:
    return records.where(is_blank("email")).select("employee_id", "full_name", "department")


def null_or_negative_salaries(records: DataFrame) -> DataFrame:
    salary = F.col("salary")
    return records.where(salary.isNull() | (salary < 0)).select("employee_id", "full_name", "salary")


def underage_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("age") < 18).select("employee_id", "full_name", "age", "department")


def department_high_risk(audited: DataFrame) -> DataFrame:
    """Per raw department value, blanks included: rows, HIGH rows, mean score (2 places, half up)."""
    return audited.groupBy("department").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk"),
        F.round(exact_int_mean("risk_score"), 2).cast("double").alias("avg_risk"),
    )


def duplicate_email_counts(records: DataFrame) -> DataFrame:
    """Rows per present e-mail held by two or more rows."""
    return (
        records.where(F.col("email") != "")
        .groupBy("email")
        .agg(F.count("*").alias("dup_count"))
        .where(F.col("dup_count") > 1)
    )


def missing_pan_records(records: DataFrame) -> DataFrame:
    return records.where(is_blank("pan_number")).select("employee_id", "full_name")


def salary_above_multiple(records: DataFrame, factor: int = 2) -> DataFrame:
    """Salaries above factor times the mean positive salary, with that mean unrounded."""
    mean = records.where(F.col("salary") > 0).select(exact_mean("salary")).scalar()
    return records.where(F.col("salary") > F.lit(factor) * mean).select(
        "employee_id", "full_name", "salary", mean.cast("double").alias("avg_salary")
    )
