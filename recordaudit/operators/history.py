"""Analyses of stored audit results over time (the audit_history table).

Stored rows that agree in (employee_id, audit_date) are copies, so every
analysis first keeps one of them; partial aggregation collapses copies before
any shuffle. A run is the calendar date of audit_date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.operators.rules import WEIGHTS
from recordaudit.operators.scoring import issue_count, risk_level, weighted_score
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join
from recordaudit.schema import FLAG_COLUMNS

KEY = ["employee_id", "audit_date"]


def distinct_results(history: DataFrame) -> DataFrame:
    """One row per (employee_id, audit_date)."""
    return history.dropDuplicates(KEY)


def run_date(c: str = "audit_date") -> Column:
    return F.to_date(F.col(c))


def audit_trend(history: DataFrame) -> DataFrame:
    """Per run: distinct employees, rows per risk level and the unrounded mean score."""
    level = F.col("risk_level")
    return (
        distinct_results(history)
        .groupBy(run_date().alias("run_date"))
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            F.count_if(level == "CLEAN").alias("clean"),
            F.count_if(level == "LOW").alias("low"),
            F.count_if(level == "MEDIUM").alias("medium"),
            F.count_if(level == "HIGH").alias("high"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )


def risk_level_changes(history: DataFrame) -> DataFrame:
    """Each change of level between consecutive audits of one employee.

    The window is partitioned by employee, whose rows are bounded by the
    number of runs once copies are removed.
    """
    by_employee = Window.partitionBy("employee_id").orderBy("audit_date")
    prev = distinct_results(history).select(
        "employee_id",
        F.lag("audit_date").over(by_employee).alias("previous_audit_date"),
        "audit_date",
        F.lag("risk_level").over(by_employee).alias("previous_level"),
        "risk_level",
        (F.col("risk_score") - F.lag("risk_score").over(by_employee)).alias("score_change"),
    )
    return prev.where(
        F.col("previous_audit_date").isNotNull()
        & ~F.col("previous_level").eqNullSafe(F.col("risk_level"))
    )


def latest_audit_status(history: DataFrame) -> DataFrame:
    """Each employee's most recent stored result (a max over a struct led by audit_date)."""
    latest = history.groupBy("employee_id").agg(
        F.max(F.struct("audit_date", "risk_score", "risk_level", "total_issues")).alias("r")
    )
    return latest.select("employee_id", "r.audit_date", "r.risk_score", "r.risk_level", "r.total_issues")


def new_high_risk(audited: DataFrame, history: DataFrame) -> DataFrame:
    """Ids HIGH now whose latest stored result is not HIGH or does not exist."""
    current = (
        audited.where(F.col("risk_level") == "HIGH")
        .groupBy("employee_id")
        .agg(F.max("risk_score").alias("risk_score"))
    )
    latest = latest_audit_status(history).select(
        "employee_id",
        F.col("risk_level").alias("previous_level"),
        F.col("audit_date").alias("previous_audit_date"),
    )
    joined = current.join(latest, "employee_id", "left")
    return joined.where(~F.col("previous_level").eqNullSafe(F.lit("HIGH"))).select(
        "employee_id", "risk_score", "previous_level", "previous_audit_date"
    )


def latest_runs(history: DataFrame, k: int) -> DataFrame:
    """The k latest run dates: at most k rows, safe to broadcast."""
    return (
        history.select(run_date().alias("run_date"))
        .distinct()
        .orderBy(F.desc("run_date"))
        .limit(k)
    )


def persistent_high_risk(history: DataFrame, k: int = 3) -> DataFrame:
    """Ids with a row in each of the k latest runs and HIGH in all of them."""
    runs = latest_runs(history, k)
    rows = distinct_results(history).withColumn("run_date", run_date()).join(
        F.broadcast(runs), "run_date", "left_semi"
    )
    per_employee = rows.groupBy("employee_id").agg(
        F.count_distinct("run_date").alias("_runs"),
        F.count_if(F.col("risk_level") != "HIGH").alias("_not_high"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )
    return per_employee.where((F.col("_runs") == k) & (F.col("_not_high") == 0)).select(
        "employee_id", "min_score", "max_score"
    )


def risk_transition_matrix(history: DataFrame) -> DataFrame:
    """Employees per (from_level, to_level) between the two latest runs.

    An employee audited twice within one run keeps that run's last result.
    """
    runs = latest_runs(history, 2)
    earlier = runs.select(F.min("run_date")).scalar()
    rows = history.withColumn("run_date", run_date()).join(F.broadcast(runs), "run_date", "left_semi")
    per_employee = rows.groupBy("employee_id").agg(
        F.max(F.when(F.col("run_date") == earlier, F.struct("audit_date", "risk_level"))).alias("a"),
        F.max(F.when(F.col("run_date") > earlier, F.struct("audit_date", "risk_level"))).alias("b"),
    )
    return (
        per_employee.where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy(F.col("a.risk_level").alias("from_level"), F.col("b.risk_level").alias("to_level"))
        .agg(F.count("*").alias("employees"))
    )


def stored_result_consistency(history: DataFrame) -> DataFrame:
    """Stored rows whose score, level or issue count disagree with their own flags."""
    rows = distinct_results(history)
    expected = rows.select(
        "employee_id",
        "audit_date",
        "risk_score",
        weighted_score({f: WEIGHTS[f] for f in FLAG_COLUMNS}).alias("expected_score"),
        "risk_level",
        "total_issues",
        issue_count(FLAG_COLUMNS).alias("expected_issues"),
    ).withColumn("expected_level", risk_level(F.col("expected_score")))
    return expected.where(
        ~F.col("risk_score").eqNullSafe(F.col("expected_score"))
        | ~F.col("risk_level").eqNullSafe(F.col("expected_level"))
        | ~F.col("total_issues").eqNullSafe(F.col("expected_issues"))
    ).select(
        "employee_id", "audit_date", "risk_score", "expected_score", "risk_level",
        "expected_level", "total_issues", "expected_issues",
    )


def history_repeated_rows(history: DataFrame) -> DataFrame:
    """(employee_id, audit_date) pairs stored two or more times."""
    return history.groupBy(*KEY).agg(F.count("*").alias("n")).where(F.col("n") >= 2)


def foreign_key_violations(
    history: DataFrame, records: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION
) -> DataFrame:
    """Stored results whose employee_id matches no employee record.

    Employee ids are pre-aggregated to one row each before the join, and
    heavy ids of the history side are answered from a broadcast.
    """
    known = records.groupBy("employee_id").agg(F.lit(True).alias("_known"))
    counts = history.groupBy("employee_id").agg(F.count("*").alias("_n"))
    heavy = heavy_keys(counts, ["employee_id"], "_n", heavy_fraction)
    joined = lookup_join(history.select("employee_id", "audit_date", "risk_level"), known, ["employee_id"], heavy)
    return joined.where(F.col("_known").isNull()).select("employee_id", "audit_date", "risk_level")


def issue_episodes(history: DataFrame) -> DataFrame:
    """When each issue of an employee was first found, last seen and found resolved.

    An episode is a run of consecutive audits of the employee that raise the
    flag; resolved_at is the employee's next audit, null while the issue is
    open. Only raised flags are expanded to rows.
    """
    audits = Window.partitionBy("employee_id").orderBy("audit_date")
    flags = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in FLAG_COLUMNS]))
    # Audits are numbered before their flags become rows, so this takes two steps.
    numbered = history.distinct().select(
        "employee_id", "audit_date", flags.alias("_flags"),
        F.row_number().over(audits).alias("_n"), F.lead("audit_date").over(audits).alias("_next"),
    )
    issues = numbered.select("employee_id", "audit_date", "_n", "_next", F.explode("_flags").alias("rule_name"))
    raised = Window.partitionBy("employee_id", "rule_name").orderBy("_n")
    runs = issues.withColumn("_run", F.col("_n") - F.row_number().over(raised))
    return runs.groupBy("employee_id", "rule_name", "_run").agg(
        F.min("audit_date").alias("opened_at"),
        F.max("audit_date").alias("last_seen_at"),
        F.max_by("_next", "_n").alias("resolved_at"),
        F.count("*").alias("audits"),
    ).drop("_run")
