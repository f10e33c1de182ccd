"""Documented orders: rows come back sorted by each report's sort key."""

import os

import pytest

from recordaudit.plans import jobs

# Job, key of each row to compare, and whether the key descends.
ORDERS = {
    "headcount_share": (jobs.headcount_share, lambda r: r.total_employees, True),
    "headcount": (jobs.headcount, lambda r: r.total_employees, True),
    "nonpositive_salaries": (jobs.nonpositive_salaries, lambda r: r.salary, False),
    "underage_compliance": (jobs.underage_compliance, lambda r: r.age, False),
    "salary_zscores": (jobs.salary_zscores, lambda r: r.z_score, True),
    "duplicate_email_groups": (jobs.duplicate_email_groups, lambda r: r.duplicate_count, True),
    "department_risk": (jobs.department_risk, lambda r: (r.high_risk, r.avg_risk_score), True),
    "expired_contracts": (jobs.expired_contracts, lambda r: r.days_since_expiry, True),
    "high_risk_records": (jobs.high_risk_records, lambda r: (-r.risk_score, r.employee_id), False),
    "issue_counts": (jobs.issue_counts, lambda r: (-r["count"], r.issue_type), False),
    "hiring_trend": (jobs.hiring_trend, lambda r: (r.year, r.month), False),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_documented_order(spark, data_root, name):
    job, key, descending = ORDERS[name]
    rows = job(spark, os.path.join(data_root, "odd")).collect()
    keys = [key(r) for r in rows]
    assert keys == sorted(keys, reverse=descending)
    assert len(rows) > 0
