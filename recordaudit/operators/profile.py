"""Column profiles and estimates for very large employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordaudit.schema import RISK_LEVELS


def _text_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}


def stacked_values(records: DataFrame) -> DataFrame:
    """One row per (record, column): column_name, the value as text, whether the column is text.

    Casting to text keeps distinct values distinct for every column type of
    the employee table (text, int, date, decimal).
    """
    text = _text_columns(records)
    return records.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"),
                        F.lit(c in text).alias("is_text"),
                    )
                    for c in records.columns
                ]
            )
        ).alias("v")
    ).select("v.*")


def _for_every_column(records: DataFrame, profile: DataFrame) -> DataFrame:
    """The profile with a row of zero counts for each column that has no values (an empty table)."""
    names = F.array(*[F.lit(c) for c in records.columns])
    columns = records.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    counts = [c for c in profile.columns if c not in ("column_name", "max_chars")]
    return columns.join(profile, "column_name", "left").fillna(0, counts)


def column_profile(records: DataFrame) -> DataFrame:
    """Per column: non-null values, '' values, exact distinct values, longest text.

    Distinct counts use two aggregation levels: (column, value) pairs are
    counted with partial aggregation, then summarised per column. This is the
    plan Spark uses for one count(DISTINCT) and it avoids expanding every row
    once per distinct count.
    """
    values = stacked_values(records).groupBy("column_name", "value", "is_text").agg(
        F.count("*").alias("n")
    )
    present = F.col("value").isNotNull()
    profile = values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("empty"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).cast("int").alias("max_chars"),
    )
    return _for_every_column(records, profile)


def approx_column_profile(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As column_profile, with a HyperLogLog++ estimate of the distinct counts.

    One pass with no shuffle of values: the stacked (column, value) rows are
    aggregated per column, so each task keeps one sketch per column and only
    the sketches are exchanged. At rsd 0.01 the estimate is within 5% with
    a wide margin.
    """
    stacked = stacked_values(records)
    profile = stacked.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.count_if(F.col("is_text") & (F.col("value") == "")).alias("empty"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
    )
    return _for_every_column(records, profile)


def approx_distinct_emails(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw department value: rows and an estimate of distinct non-null e-mails."""
    return records.groupBy("department").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("email", rsd).cast("double").alias("distinct_emails"),
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_salary_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department neither null nor '': salary count and approximate percentiles.

    The quantile sketch is mergeable, so groups are summarised partially on
    every task before the shuffle; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("salary", list(QUANTILES), accuracy)
    grouped = (
        records.where(F.col("department") != "")
        .groupBy("department")
        .agg(F.count("salary").alias("salaries"), q.alias("q"))
    )
    names = ["p25", "p50", "p75", "p90", "p99"]
    return grouped.select(
        "department",
        "salaries",
        *[F.col("q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(names)],
    )


def with_row_key(records: DataFrame) -> DataFrame:
    """Rows of a Parquet table with a ``row_key`` from their place in their file."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return records.withColumn("row_key", place)


def sampled_risk_shares(audited: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Share of sampled rows per risk level; each row enters independently with probability f.

    The whole-table checks need every row; the sample is taken from the scored
    rows, and all four levels are reported with zeros kept. If the rows carry a
    ``row_key`` (see ``with_row_key``), it decides together with the seed which
    rows enter, so the sample does not depend on how the audit was executed.
    """
    if "row_key" in audited.columns:
        drawn = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 30)) < int(fraction * (1 << 30))
        sample = audited.where(drawn).select("risk_level")
    else:
        sample = audited.select("risk_level").sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.agg(
        F.count("*").alias("_size"),
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in RISK_LEVELS],
    )
    long = counts.unpivot(["_size"], list(RISK_LEVELS), "risk_level", "sampled")
    return long.select(
        "risk_level",
        "sampled",
        F.try_divide(F.col("sampled").cast("double"), F.col("_size").cast("double")).alias("share"),
    )


def frequent_emails(records: DataFrame, support: float = 0.001) -> DataFrame:
    """E-mails held by more than support * N of the N rows with an e-mail, with exact counts.

    Counting is a grouped aggregate with partial aggregation, so a placeholder
    held by a third of the rows costs one partial count per task.
    """
    present = records.where(F.col("email").isNotNull())
    counts = present.groupBy("email").agg(F.count("*").alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") > F.lit(support) * total)
