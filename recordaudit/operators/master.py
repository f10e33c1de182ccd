"""Employee master maintenance: the latest delivered version of every employee."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join
from recordaudit.schema import EMPLOYEE_COLUMNS

FIELDS = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]


def version_order(fields: Sequence[str] = FIELDS) -> Column:
    """Struct whose maximum is the current version of an employee's lines.

    Latest extract_date, then highest line_no, then highest extract_id; a line
    delivered twice keeps its earliest delivery.
    """
    return F.struct(
        F.col("extract_date").alias("extract_date"),
        F.col("line_no").alias("line_no"),
        F.col("extract_id").alias("extract_id"),
        (-F.unix_micros(F.col("received_at").cast("timestamp"))).alias("_earliest"),
        *[F.col(c).alias(c) for c in fields],
    )


def current_versions(typed_lines: DataFrame) -> DataFrame:
    """One row per non-null employee_id: its current version's fields and ordering keys.

    A max over a struct, so an employee with many lines is reduced on every
    task before the shuffle. The result can be merged again with newer
    versions by the same max, which makes repeated or reordered application
    give the same result.
    """
    return (
        typed_lines.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.max(version_order()).alias("v"))
    )



def apply_versions(
    master: DataFrame, versions: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION
) -> DataFrame:
    """The master with every versioned employee replaced by one row of its current version.

    Rows whose id has no version are kept unchanged, repeats included. Ids
    held by many master rows are matched through a broadcast of the (bounded)
    heavy ids.
    """
    replaced = versions.select("employee_id", *[F.col(f"v.{c}").alias(c) for c in FIELDS])
    has_version = versions.select("employee_id", F.lit(True).alias("_versioned"))
    counts = master.groupBy("employee_id").agg(F.count("*").alias("_n"))
    heavy = heavy_keys(counts, ["employee_id"], "_n", heavy_fraction)
    kept = (
        lookup_join(master, has_version, ["employee_id"], heavy)
        .where(F.col("_versioned").isNull())
        .select(*EMPLOYEE_COLUMNS)
    )
    return replaced.select(*EMPLOYEE_COLUMNS).unionByName(kept)


def stale_employees(
    master: DataFrame,
    typed_lines: DataFrame,
    days: int = 180,
    as_of: dt.date | None = None,
    heavy_fraction: float = DEFAULT_HEAVY_FRACTION,
) -> DataFrame:
    """Master rows whose latest accepted extract line describes a date over ``days`` days before ``as_of`` (today).

    Employees without accepted lines are not listed.
    """
    age = F.datediff(F.lit(as_of) if as_of else F.current_date(), "last_extract_date")
    latest = typed_lines.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
    latest = latest.agg(F.max("extract_date").alias("last_extract_date")).withColumn("days_since_extract", age)
    counts = master.groupBy("employee_id").agg(F.count("*").alias("_n"))
    heavy = heavy_keys(counts, ["employee_id"], "_n", heavy_fraction)
    rows = master.select("employee_id", "full_name", "department", "employment_status")
    return lookup_join(rows, latest.where(F.col("days_since_extract") > days), ["employee_id"], heavy).where(
        F.col("last_extract_date").isNotNull()
    )


def changed_fields(
    master: DataFrame, versions: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION
) -> DataFrame:
    """Every field value that ``apply_versions`` would change: (employee_id, column_name, master_value, extract_value).

    All values are given as text. Texts are compared exactly and null differs
    from every value. An employee new to the master is compared with a row of nulls.
    """
    heavy = heavy_keys(master.groupBy("employee_id").count(), ["employee_id"], "count", heavy_fraction)
    known = lookup_join(master.select(*EMPLOYEE_COLUMNS), versions, ["employee_id"], heavy).where(F.col("v").isNotNull())
    added = versions.join(master.select("employee_id"), "employee_id", "left_anti")
    nulls = [F.lit(None).cast(master.schema[c].dataType).alias(c) for c in FIELDS]
    pairs = known.select("employee_id", *FIELDS, "v").unionByName(added.select("employee_id", *nulls, "v"))
    fields = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"v.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("master_value"),
            F.col(f"v.{c}").cast("string").alias("extract_value"),
        ))
        for c in FIELDS
    ])
    return pairs.select("employee_id", F.inline(F.array_compact(fields))).distinct()
