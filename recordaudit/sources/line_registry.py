"""The line registry: every extract line once, as first delivered, with its check result.

Stored as Parquet partitioned by bucket, a stretch of neighbouring extract ids.
Files are numbered as they are issued, so a day's files lie in the last bucket
or two, and all lines of a file, with every redelivery, share one. Merging a
batch of lines rewrites only the buckets of the files in the batch, and a merge
keeps per line the delivery with the earliest received_at, so merging the same
lines again, in any order or split, leaves the same registry. The typed table
of accepted lines and the quarantine of rejected lines are derived from it
bucket by bucket.

Lines move between tasks once, to be merged and written in the same place: a
task gets the lines of a bucket from one stretch of line numbers. Usual files
are shorter than a stretch, so a bucket becomes one file, while a very large
file is spread over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordaudit.functions.text import null_like
from recordaudit.operators.extracts import (
    first_deliveries,
    quarantined_lines,
    typed_lines,
    with_line_problems,
)
from recordaudit.schema import EXTRACT_SCHEMA
from recordaudit.session import path_exists, shared_folder

FILES_PER_BUCKET = 32
LINES_PER_STRETCH = 1 << 12


def bucket_of(files_per_bucket: int) -> Column:
    return F.floor(F.col("extract_id") / files_per_bucket)


def registry_schema(spark: SparkSession):
    empty = spark.createDataFrame([], EXTRACT_SCHEMA)
    return with_line_problems(empty).withColumn("bucket", F.lit(0).cast("long")).schema


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry rows (checked lines) under ``folder``; empty before the first merge."""
    path = os.path.join(folder, "registry")
    if not path_exists(spark, path):
        return spark.createDataFrame([], registry_schema(spark))
    return spark.read.schema(registry_schema(spark)).parquet(path)


def merge_lines(
    lines: DataFrame,
    folder: str,
    files_per_bucket: int = FILES_PER_BUCKET,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> None:
    """Merge raw extract lines into the registry, typed table and quarantine under ``folder``.

    ``derived`` names further tables computed from the merged registry rows
    of the touched buckets (for example per-line checks); each is rewritten
    bucket by bucket like the typed table.
    """
    spark = lines.sparkSession
    shared_folder(spark)
    bucket = bucket_of(files_per_bucket)
    new = with_line_problems(lines.select(*EXTRACT_SCHEMA.fieldNames())).withColumn("bucket", bucket)
    touched = new.select("bucket").distinct()
    old = read_registry(spark, folder).join(touched, "bucket", "left_semi")
    place = ["bucket", "stretch"]
    lines = old.unionByName(new).withColumn("stretch", F.floor(F.col("line_no") / LINES_PER_STRETCH)).repartition(*place)
    merged = first_deliveries(lines, place).drop("stretch").checkpoint()
    tables = {"registry": lambda rows: rows, "typed": typed_lines, "quarantine": quarantined_lines} | (derived or {})
    for name, build in tables.items():
        writer = build(merged).withColumn("bucket", bucket).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(os.path.join(folder, name))


def touched_employees(lines: DataFrame, folder: str, note: str) -> DataFrame:
    """The employee ids whose lines a merge of ``lines`` can change; call it before the merge.

    These are the employees in the lines, and those in the registry under the
    same line keys, whose line an earlier delivery may replace. They are added to
    the table ``note``: when a job dies after the merge and runs again, it still
    finds the ids that the registry no longer shows.
    """
    spark = lines.sparkSession
    keys = lines.select("extract_id", "line_no").distinct()
    replaced = read_registry(spark, folder).join(keys, ["extract_id", "line_no"], "left_semi")
    ids = lines.select("employee_id").union(replaced.select("employee_id")).where(~null_like("employee_id"))
    ids.distinct().write.mode("append").parquet(note)
    return spark.read.parquet(note).distinct()


def typed_lines_of(employees: DataFrame, folder: str) -> DataFrame:
    """Accepted typed lines of some employees (column ``employee_id``)."""
    typed = typed_lines(read_registry(employees.sparkSession, folder).drop("bucket"))
    return typed.join(employees, "employee_id", "left_semi").select(*typed.columns)


def read_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted typed lines; computed from the registry so an untouched bucket is never stale."""
    return typed_lines(read_registry(spark, folder).drop("bucket"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined_lines(read_registry(spark, folder).drop("bucket"))
