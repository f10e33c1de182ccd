"""Streaming jobs over a folder of extract lines, run until every available line is applied."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordaudit.session import job_folder
from recordaudit.streaming.extract_stream import (
    read_line_checks,
    start_line_checks_stream,
    start_master_stream,
)


def _source(tables_dir: str) -> str:
    """Every extract file in the folder: a glob, so new files matching it join the stream."""
    return os.path.join(tables_dir, "staff_extract_lines*.parquet")


def _first_master(tables_dir: str) -> str:
    """The master before any line; the stream only reads it."""
    return os.path.join(tables_dir, "staff_records.parquet")


def extract_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staff_records kept current from staff_extract_lines read as a stream."""
    out_dir = job_folder(spark, "extract_stream_upsert")
    query, updater = start_master_stream(
        spark, _source(tables_dir), _first_master(tables_dir), os.path.join(out_dir, "work"),
        os.path.join(out_dir, "checkpoint"),
    )
    query.awaitTermination()
    return updater.master()


def continuous_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit results of the master, kept current with every batch of streamed extract lines."""
    out_dir = job_folder(spark, "continuous_audit")
    query, updater = start_master_stream(
        spark, _source(tables_dir), _first_master(tables_dir), os.path.join(out_dir, "work"),
        os.path.join(out_dir, "checkpoint"), rescore=True,
    )
    query.awaitTermination()
    return updater.results()


def extract_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level checks of each accepted extract line, computed by a streaming query."""
    out_dir = job_folder(spark, "extract_line_checks")
    work = os.path.join(out_dir, "work")
    query = start_line_checks_stream(spark, _source(tables_dir), work, os.path.join(out_dir, "checkpoint"))
    query.awaitTermination()
    return read_line_checks(spark, work)
