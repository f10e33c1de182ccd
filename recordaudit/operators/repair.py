"""Mend employee records without guessing: stray spaces, letter case, missing values that were once delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import SINGLE_DOT_EMAIL, is_blank, lower_ascii, matches, upper_ascii
from recordaudit.operators.skew import DEFAULT_HEAVY_FRACTION, heavy_keys, lookup_join
from recordaudit.schema import EMPLOYEE_COLUMNS, TEXT_COLUMNS

#: Columns whose values are names of a category, so that one spelling each is enough.
CATEGORIES = ("department", "gender", "employment_status")


def tidy_records(records: DataFrame) -> DataFrame:
    """Trimmed text columns, empty ones null; e-mail in small and tax id in capital letters; no '.0' behind phone digits."""
    texts = {c: F.btrim(F.col(c), F.lit(" \t\r\n")) for c in TEXT_COLUMNS}
    texts["email"] = lower_ascii(texts["email"])
    texts["pan_number"] = upper_ascii(texts["pan_number"])
    texts["phone"] = F.regexp_replace(texts["phone"], r"^([0-9]+)\.0\z", "$1")
    return records.withColumns({c: F.when(text != "", text) for c, text in texts.items()})


def usual_spellings(records: DataFrame) -> DataFrame:
    """(column, spelling, usual): category values that differ from the spelling held by most rows.

    Spellings that differ only in the case of A-Z name the same category; ties go to the smallest.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in CATEGORIES]))
    counts = records.select(values).where(F.col("spelling").isNotNull()).groupBy("column", "spelling").count()
    named = counts.withColumn("category", lower_ascii("spelling"))
    usual = named.groupBy("column", "category").agg(F.min(F.struct(-F.col("count"), "spelling")).alias("most"))
    pairs = named.join(usual, ["column", "category"]).select("column", "spelling", F.col("most.spelling").alias("usual"))
    return pairs.where("spelling <> usual")


def repair_records(records: DataFrame, most_spellings: int = 100_000, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """Tidy records in which every category has one spelling; repairing them again changes nothing.

    Up to ``most_spellings`` unusual spellings are broadcast, and the records are not
    shuffled. With more of them, each column goes through a join that spreads frequent values.
    """
    tidy = tidy_records(records)
    unusual = usual_spellings(tidy).checkpoint()
    few = unusual.limit(most_spellings + 1).count() <= most_spellings
    for c in CATEGORIES:
        usual = unusual.where(F.col("column") == c).select(F.col("spelling").alias(c), F.col("usual").alias("_usual"))
        if few:
            tidy = tidy.join(F.broadcast(usual), c, "left")
        else:
            heavy = heavy_keys(tidy.where(F.col(c).isNotNull()).groupBy(c).count(), [c], "count", heavy_fraction)
            tidy = lookup_join(tidy, usual, [c], heavy)
        tidy = tidy.withColumn(c, F.coalesce("_usual", c)).drop("_usual")
    return tidy.select(*records.columns)


def usable_values() -> dict:
    """Per column that can be filled: whether it is missing in a record, and whether a delivered value may fill it."""
    email, salary, born = F.col("email"), F.col("salary"), F.col("date_of_birth")
    return {
        "date_of_birth": (born.isNull(), born.isNotNull()),
        "email": (is_blank(email), matches(email, SINGLE_DOT_EMAIL)),
        **{c: (is_blank(c), ~is_blank(c)) for c in ("phone", "department")},
        "salary": (salary.isNull(), salary > 0),
        "pan_number": (is_blank("pan_number"), ~is_blank("pan_number")),
    }


def latest_values(typed: DataFrame) -> DataFrame:
    """Per employee_id and fillable column, the latest usable value and the extract line that delivered it.

    One max per column over (date, line, file), so many lines of an employee collapse before the shuffle.
    """
    place = ["extract_date", "line_no", "extract_id"]
    known = typed.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
    return known.agg(
        *[F.max(F.when(usable, F.struct(*place, F.col(c).alias("value")))).alias(f"_{c}") for c, (_, usable) in usable_values().items()]
    )


def recover_values(records: DataFrame, typed: DataFrame, heavy_fraction: float = DEFAULT_HEAVY_FRACTION) -> DataFrame:
    """Records with missing fields filled from the employee's latest usable extract line.

    Adds ``filled``, the filled columns in record order, and ``sources``, for each
    of them the extract_id and line_no that the value came from. Fields without
    a usable value stay as they are.
    """
    heavy = heavy_keys(records.groupBy("employee_id").count(), ["employee_id"], "count", heavy_fraction)
    joined = lookup_join(records, latest_values(typed), ["employee_id"], heavy)
    fills = {c: missing & F.col(f"_{c}").isNotNull() for c, (missing, _) in usable_values().items()}
    sources = F.array(*[
        F.when(fills[c], F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}.extract_id"), F.col(f"_{c}.line_no")))
        for c in EMPLOYEE_COLUMNS if c in fills
    ])
    return joined.select(
        *[F.when(fills[c], F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c) if c in fills else c for c in records.columns],
        F.array_compact(sources).alias("sources"),
    ).withColumn("filled", F.col("sources.column_name"))
