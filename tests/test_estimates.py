"""Estimates and samples against exact answers computed by brute force."""

import math
import os

from pyspark.sql import functions as F

from recordaudit.operators import profile
from recordaudit.operators.scoring import audit
from recordaudit.sources.tables import staff_records


def _records(spark, data_root, folder="odd"):
    return staff_records(spark, os.path.join(data_root, folder))


def test_approx_column_profile_within_five_percent(spark, data_root):
    records = _records(spark, data_root)
    exact = {r.column_name: r for r in profile.column_profile(records).collect()}
    approx = {r.column_name: r for r in profile.approx_column_profile(records).collect()}
    assert set(exact) == set(approx) == set(records.columns)
    for name, e in exact.items():
        a = approx[name]
        assert a.non_null == e.non_null and a.empty == e.empty
        assert abs(a.distinct_estimate - e.distinct_values) <= 0.05 * e.distinct_values + 1e-9, name


def test_approx_distinct_emails_within_five_percent(spark, data_root):
    records = _records(spark, data_root)
    exact = {
        r.department: (r.rows, r.d)
        for r in records.groupBy("department")
        .agg(F.count("*").alias("rows"), F.count_distinct("email").alias("d"))
        .collect()
    }
    got = {r.department: r for r in profile.approx_distinct_emails(records).collect()}
    assert set(got) == set(exact)
    for dept, (rows, d) in exact.items():
        assert got[dept].rows == rows
        assert abs(got[dept].distinct_emails - d) <= 0.05 * d + 1e-9


def test_salary_quantiles_rank_within_one_percent(spark, data_root):
    records = _records(spark, data_root)
    got = profile.approx_salary_quantiles(records).collect()
    salaries = {}
    for r in records.where((F.col("department") != "") & F.col("salary").isNotNull()).select(
        "department", "salary"
    ).collect():
        salaries.setdefault(r.department, []).append(r.salary)
    for row in got:
        values = sorted(salaries.get(row.department, []))
        n = len(values)
        assert row.salaries == n
        for p, name in zip(profile.QUANTILES, ["p25", "p50", "p75", "p90", "p99"]):
            v = getattr(row, name)
            if n == 0:
                assert v is None
                continue
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v in [lo + 1, hi] lies within 0.01 n of p n.
            assert lo + 1 - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (row.department, name)


def test_sampled_shares_within_four_standard_errors(spark, data_root):
    audited = audit(_records(spark, data_root, "sf0.01"))
    n = audited.count()
    exact = {r.risk_level: r["count"] / n for r in audited.groupBy("risk_level").count().collect()}
    f = 0.05
    got = {r.risk_level: r for r in profile.sampled_risk_shares(audited, fraction=f, seed=7).collect()}
    assert set(got) == {"HIGH", "MEDIUM", "LOW", "CLEAN"}
    for level, row in got.items():
        p = exact.get(level, 0.0)
        se = math.sqrt(p * (1 - p) / (f * n))
        assert abs(row.share - p) <= 4 * se + 1e-12, level
    again = {r.risk_level: r.sampled for r in profile.sampled_risk_shares(audited, fraction=f, seed=7).collect()}
    assert again == {k: v.sampled for k, v in got.items()}


def test_frequent_emails_support_rules(spark, data_root):
    records = _records(spark, data_root)
    s = 0.001
    present = records.where(F.col("email").isNotNull())
    n = present.count()
    counts = {r.email: r["count"] for r in present.groupBy("email").count().collect()}
    got = {r.email: r["count"] for r in profile.frequent_emails(records, s).collect()}
    for email, c in counts.items():
        if c > s * n:
            assert email in got
        if c < s * n / 2:
            assert email not in got
    for email, c in got.items():
        assert abs(c - counts[email]) <= 0.0005 * n
