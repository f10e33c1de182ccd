"""Stored audit times, typed forms with line breaks, reproducible samples, empty tables, pruned scans."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from recordaudit.functions.time import wall_clock
from recordaudit.operators import extracts, profile
from recordaudit.plans import audit_run, jobs
from recordaudit.sources.tables import staff_records


def test_audit_time_ignores_the_time_zone_of_this_process(spark, data_root, monkeypatch):
    ts = dt.datetime(2026, 5, 1, 2, 0)
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    try:
        assert spark.range(1).select(wall_clock(ts).cast("string")).first()[0] == "2026-05-01 02:00:00"
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()


def test_typed_forms_reject_a_trailing_line_break(spark):
    row = spark.range(1).select(
        extracts.typed_age(F.lit("30\n")), extracts.typed_salary(F.lit("50000.00\n")), extracts.typed_date(F.lit("2025-01-01\n"))
    ).first()
    assert tuple(row) == (None, None, None)


def test_empty_tables(spark, data_root, tmp_path):
    records = staff_records(spark, os.path.join(data_root, "sf0.001")).limit(0)
    assert profile.column_profile(records).count() == profile.approx_column_profile(records).count() == 15
    assert audit_run.run_audit(records, str(tmp_path), dt.datetime(2026, 1, 1)).count() == 0


def test_sample_does_not_depend_on_the_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = sorted(jobs.sampled_risk_shares(spark, folder).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(jobs.sampled_risk_shares(spark, folder).collect()) == first
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_summary_reads_only_the_columns_it_needs(spark, data_root):
    plan = jobs.audit_summary(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "salary" in plan
    assert not [c for c in ("employee_id", "full_name", "gender", "job_role", "manager_id") if c in plan]
