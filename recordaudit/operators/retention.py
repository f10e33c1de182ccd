"""Who has left long enough ago to be removed, and from which tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import trimmed_lower


def due_leavers(records: DataFrame, as_of: dt.date | None = None, retention_days: int = 1095) -> DataFrame:
    """Ids of employees all of whose records are Inactive with a contract that ended over ``retention_days`` ago.

    Days are counted up to ``as_of`` (today). Ids are given, and compared, without
    spaces at both ends and without the case of A-Z.
    """
    today = F.lit(as_of) if as_of else F.current_date()
    over = F.datediff(today, "contract_expiry") > retention_days
    gone = F.coalesce((F.col("employment_status") == "Inactive") & over, F.lit(False))
    ids = records.select(trimmed_lower("employee_id").alias("leaver"), gone.alias("gone")).where("leaver is not null")
    return ids.groupBy("leaver").agg(F.bool_and("gone").alias("gone")).where("gone").select("leaver")


def with_leaver_mark(table: DataFrame, leavers: DataFrame) -> DataFrame:
    """Rows of any table with an employee_id, with ``is_leaver``: whether the id is among ``leavers``."""
    marks = leavers.withColumn("is_leaver", F.lit(True))
    marked = table.join(marks, trimmed_lower(table["employee_id"]) == marks["leaver"], "left")
    return marked.select(*[table[c] for c in table.columns], F.coalesce("is_leaver", F.lit(False)).alias("is_leaver"))
