"""How every employee's record stood on every day, from the accepted extract lines.

One row per employee and business date is enough to tell: the last line of
that date. Every result here starts from these daily rows, which do not depend
on the order in which files arrived, and an employee has at most one of them
per date, so windows over an employee stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from recordaudit.operators.master import FIELDS, version_order
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join


def _by_date() -> WindowSpec:
    return Window.partitionBy("employee_id").orderBy("extract_date")


def daily_records(typed: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Per non-null employee_id and extract_date, the record with the highest line_no, then highest extract_id.

    A max over a struct, so the lines of a day collapse before the shuffle. Only ``fields`` of the record are kept.
    """
    dated = typed.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "extract_date")
    return dated.agg(F.max(version_order(fields)).alias("_v")).select("employee_id", "extract_date", *[f"_v.{c}" for c in fields])


def standing_records(daily: DataFrame) -> DataFrame:
    """Daily records with ``next_date``, the date of the employee's next one; null for the latest."""
    return daily.withColumn("next_date", F.lead("extract_date").over(_by_date()))


def with_lone_emails(standing: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """Adds ``lone_email``: whether no other employee ever had the record's e-mail, or it has none.

    Of an employee's records only one stands at a time, so such an e-mail is never a duplicate.
    """
    holders = standing.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count("*").alias("_n"), (F.min("employee_id") != F.max("employee_id")).alias("_shared")
    )
    shared = holders.where("_shared").select("email", "_shared")
    marked = lookup_join(standing, shared, ["email"], heavy_keys(holders, ["email"], "_n", heavy_fraction))
    return marked.select(*standing.columns, F.col("_shared").isNull().alias("lone_email"))


def staff_on(standing: DataFrame, run_dates: DataFrame) -> DataFrame:
    """The staff as it stood before each run date: ``run_date`` and the record's columns.

    ``run_dates`` has one column of dates. A record stands from the day after its
    date until the day of the employee's next one, so it is copied to the run
    dates in that stretch. These are looked up in one sorted array (a value for
    the whole table), not paired with every record.
    """
    date = run_dates.columns[0]
    dates = run_dates.agg(F.array_sort(F.collect_set(date)).alias("d")).scalar()
    begin, end = F.col("extract_date"), F.col("next_date")
    within = F.filter("_dates", lambda d: (d > begin) & (end.isNull() | (d <= end)))
    record = [c for c in standing.columns if c not in ("extract_date", "next_date")]
    return standing.withColumn("_dates", dates).select(F.explode(within).alias("run_date"), *record)


def record_versions(daily: DataFrame) -> DataFrame:
    """One row per version of an employee's record: a longest run of equal daily records.

    Versions are numbered from 1 per employee; ``valid_to`` is the next version's
    ``valid_from`` and null for the latest. A value that changes and returns makes
    a new version.
    """
    in_order = _by_date()
    record = F.struct(*FIELDS)
    starts = daily.select("employee_id", "extract_date", record.alias("_r")).withColumn("_before", F.lag("_r").over(in_order))
    starts = starts.where(F.col("_before").isNull() | ~F.col("_r").eqNullSafe(F.col("_before")))
    return starts.select(
        "employee_id",
        F.row_number().over(in_order).alias("version_no"),
        F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(in_order).alias("valid_to"),
        *[f"_r.{c}" for c in FIELDS],
    )
