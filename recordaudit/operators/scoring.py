"""Risk scoring: weighted score, risk level and issue count per record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.operators.rules import (
    HIGH_FROM,
    MEDIUM_FROM,
    WEIGHTS,
    employee_flags,
    flags_within,
)
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION
from recordaudit.schema import FLAG_COLUMNS


def weighted_score(weights: Mapping[str, int | Column]) -> Column:
    """Sum of the weights of the true flags, as int."""
    total = F.lit(0)
    for flag, weight in weights.items():
        total = total + F.when(F.col(flag), weight).otherwise(0)
    return total.cast("int")


def risk_level(score: Column) -> Column:
    """HIGH from 7, MEDIUM 3-6, LOW 1-2, CLEAN otherwise."""
    return (
        F.when(score >= HIGH_FROM, "HIGH")
        .when(score >= MEDIUM_FROM, "MEDIUM")
        .when(score >= 1, "LOW")
        .otherwise("CLEAN")
    )


def issue_count(flags: list[str]) -> Column:
    total = F.lit(0)
    for flag in flags:
        total = total + F.col(flag).cast("int")
    return total.cast("int")


def audit(records: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """Attach the eleven flags, risk_score, risk_level and total_issues to every row.

    Rows are never joined on employee_id, so repeated ids and repeated rows
    each keep their own result.
    """
    return scored(employee_flags(records, heavy_fraction))


def audit_within(records: DataFrame, by: list[str], heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """Like ``audit``, for several tables in one: each group of rows that share ``by`` is judged on its own."""
    return scored(flags_within(records, by, heavy_fraction))


def scored(flagged: DataFrame) -> DataFrame:
    """Flagged rows with risk_score, risk_level and total_issues."""
    score = weighted_score({f: WEIGHTS[f] for f in FLAG_COLUMNS})
    return flagged.withColumn("risk_score", score).select(
        *flagged.columns,
        "risk_score",
        risk_level(F.col("risk_score")).alias("risk_level"),
        issue_count(FLAG_COLUMNS).alias("total_issues"),
    )


def score_with_rule_table(flagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Score flagged rows with the weights of a rule table (rule_name, weight).

    The rule table is pivoted to one row of weights per flag; each weight is
    a scalar subquery over that row (Catalyst merges them into one small
    aggregate), so no join touches the records. A flag without a rule row
    adds nothing and is not counted as an issue; rule rows naming no flag
    are ignored.
    """
    pivoted = rules.groupBy().pivot("rule_name", FLAG_COLUMNS).agg(F.sum("weight"))
    weights = {f: pivoted.select(f).scalar() for f in FLAG_COLUMNS}
    score = F.lit(0)
    issues = F.lit(0)
    for f, w in weights.items():
        score = score + F.when(F.col(f), F.coalesce(w, F.lit(0))).otherwise(0)
        issues = issues + F.when(F.col(f) & w.isNotNull(), 1).otherwise(0)
    return flagged.withColumn("risk_score", score.cast("int")).select(
        "employee_id",
        "risk_score",
        risk_level(F.col("risk_score")).alias("risk_level"),
        issues.cast("int").alias("total_issues"),
    )
