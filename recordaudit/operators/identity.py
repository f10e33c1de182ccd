"""Identity checks: identifiers shared across employees, near-duplicate addresses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from recordaudit.functions.text import is_blank
from recordaudit.operators.analyses import sorted_id_lists


def shared_identifier_groups(
    records: DataFrame, columns: tuple[str, ...] = ("pan_number", "phone")
) -> DataFrame:
    """(column, value) pairs held by two or more distinct employee ids, with the sorted ids.

    One scan stacks the identifier columns; distinct (column, value, id)
    triples are pre-aggregated before the per-value grouping.
    """
    stacked = records.select(
        "employee_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("i"),
    ).select("i.column_name", "i.value", "employee_id")
    pairs = stacked.where(~is_blank("value")).dropDuplicates(["column_name", "value", "employee_id"])
    groups = sorted_id_lists(pairs, ["column_name", "value"], "employee_id")
    return groups.where(F.col("n") >= 2).select(
        "column_name", "value", F.col("n").alias("employees"), F.col("ids").alias("employee_ids")
    )


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@pandas_udf(T.StringType())
def fold_case_and_accents(emails: pd.Series) -> pd.Series:
    """Lower case, decomposed, combining marks removed (Arrow batches, one call per batch)."""
    return emails.map(_fold)


def case_insensitive_duplicate_emails(records: DataFrame) -> DataFrame:
    """Classes of present e-mails equal after folding case and accents, held by two or more rows.

    Distinct spellings are counted first (partial aggregation collapses a
    placeholder held by many rows), so the folding runs once per spelling.
    """
    spellings = (
        records.where(F.col("email") != "")
        .groupBy("email")
        .agg(F.count("*").alias("_n"))
        .withColumn("_class", fold_case_and_accents(F.col("email")))
    )
    return (
        spellings.groupBy("_class")
        .agg(
            F.min("email").alias("email"),
            F.sum("_n").alias("duplicate_count"),
            F.count("*").alias("spellings"),
        )
        .where(F.col("duplicate_count") >= 2)
        .select("email", "duplicate_count", "spellings")
    )
