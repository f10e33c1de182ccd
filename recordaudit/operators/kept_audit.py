"""An audit that is kept current: what changed in the records decides which results change.

Beside the audited records stand two small summaries: how many rows hold each
e-mail, and count, sum and sum of squares of the salaries, all exact. When some
employees' rows are replaced, the summaries move by the difference. A row that
was not replaced can then change for two reasons only: its e-mail became or
ceased to be a duplicate, or the limits for salaries moved across its own.

So beside its row-level flags, a record's e-mail and salary are all that later
changes need: ``judged`` rows are enough, and far narrower than whole records.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.operators.rules import ROW_LEVEL_FLAGS, far_above_zero, never_null, row_flags
from recordaudit.operators.scoring import audit, scored
from recordaudit.schema import FLAG_COLUMNS

SCORE_COLUMNS = ["risk_score", "risk_level", "total_issues"]


def judged(records: DataFrame) -> DataFrame:
    """What the audit needs of each record: employee_id, e-mail, salary and the flags that need no other rows."""
    flags = row_flags()
    return records.select("employee_id", "email", "salary", *[flags[f].alias(f) for f in ROW_LEVEL_FLAGS])


def _email_counts(rows: DataFrame, n: Column) -> DataFrame:
    return rows.where(F.col("email").isNotNull()).groupBy("email").agg(F.sum(n).alias("n"))


def _salary_totals(rows: DataFrame, sign: Column) -> DataFrame:
    salary = F.col("salary").cast("decimal(12,2)")
    sums = {"n": F.when(salary.isNotNull(), sign), "total": sign * salary, "squares": sign * salary * salary}
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(name) for name, c in sums.items()])


def first_state(records: DataFrame) -> dict[str, DataFrame]:
    """The audited records (whole or ``judged``) and both summaries, from scratch."""
    one = F.lit(1)
    return {"email_counts": _email_counts(records, one), "salary_totals": _salary_totals(records, one), "master": audit(records)}


def salary_figures(totals: DataFrame) -> tuple[Column, Column]:
    """Mean and sample deviation of the salaries from the one row of their exact totals."""
    n, total, squares = (Fraction(x) for x in totals.first())
    mean = float(total / n) if n else None
    dev = math.sqrt((squares - total * total / n) / (n - 1)) if n > 1 else None
    return F.lit(mean).cast("double"), F.lit(dev).cast("double")


def next_state(state: dict[str, DataFrame], employees: DataFrame, fresh: DataFrame) -> dict[str, DataFrame]:
    """The state after all rows of ``employees`` were replaced by the records ``fresh``, which have the state's columns."""
    master, counts = state["master"], state["email_counts"]
    kept = master.join(employees, "employee_id", "left_anti")
    gone = master.join(employees, "employee_id", "left_semi")
    moved = fresh.select("email", "salary", F.lit(1).alias("sign")).union(gone.select("email", "salary", F.lit(-1))).checkpoint()
    change = _email_counts(moved, F.col("sign"))
    counts_now = counts.union(change).groupBy("email").agg(F.sum("n").alias("n")).where("n > 0")
    totals = state["salary_totals"].union(_salary_totals(moved, F.col("sign")))
    totals = totals.agg(*[F.sum(c).cast("decimal(38,4)").alias(c) for c in totals.columns]).checkpoint()

    # Every moved e-mail with its count before and now; all other counts are as they were.
    before = F.coalesce(F.col("before"), F.lit(0))
    moved_emails = change.join(counts.withColumnRenamed("n", "before"), "email", "left").select(
        "email", (before >= 2).alias("_was"), (before + F.col("n") >= 2).alias("_is")
    ).checkpoint()
    outlier = far_above_zero(*salary_figures(totals))
    columns = [c for c in master.columns if c not in (*FLAG_COLUMNS, *SCORE_COLUMNS)]

    def flagged(rows: DataFrame, duplicate: Column) -> DataFrame:
        flags = {f: F.col(f) if f in rows.columns else c for f, c in row_flags().items()}
        flags |= {"duplicate_email": duplicate, "salary_outlier": outlier}
        return rows.select(*columns, *[flags[f].alias(f) for f in FLAG_COLUMNS])

    new = flagged(fresh.join(moved_emails, "email", "left"), never_null(F.col("_is")))
    turned = moved_emails.where("_was <> _is").select("email", "_is")
    seen = flagged(kept.join(turned, "email", "left"), F.coalesce("_is", "duplicate_email"))
    after = scored(seen.unionByName(new)).select(*master.columns)
    return {"email_counts": counts_now, "salary_totals": totals, "master": after}
