"""Properties of the audit on generated records, and results under a hot key.

Generated records are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordaudit.operators import analyses
from recordaudit.operators.scoring import audit
from recordaudit.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA

texts = st.one_of(st.none(), st.just(""), st.just(" "), st.sampled_from(["a", "Sales", "x@y.io", "bad", "é@ex.com"]))
row = st.fixed_dictionaries(
    {
        "employee_id": st.sampled_from(["E1", "E2", "E3", "E4"]),
        "full_name": texts,
        "age": st.one_of(st.none(), st.integers(10, 70)),
        "date_of_birth": st.one_of(st.none(), st.just(dt.date(1990, 1, 1))),
        "gender": texts,
        "email": texts,
        "phone": texts,
        "department": texts,
        "job_role": texts,
        "join_date": st.one_of(st.none(), st.just(dt.date(2020, 2, 2))),
        "salary": st.one_of(st.none(), st.sampled_from([Decimal("-5.00"), Decimal("0.00"), Decimal("100.00"), Decimal("99999.99")])),
        "employment_status": texts,
        "manager_id": texts,
        "pan_number": texts,
        "contract_expiry": st.none(),
    }
)


def test_hot_email_held_by_a_third_of_rows(spark):
    n = 3000
    rows = []
    for i in range(n):
        email = "placeholder" if i % 3 == 0 else f"p{i // 2}@example.com"
        rows.append((f"E{i:07d}", email))
    df = spark.createDataFrame(rows, "employee_id string, email string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(EMPLOYEE_SCHEMA[c].dataType).alias(c)
                       for c in EMPLOYEE_COLUMNS])
    flags = {r.employee_id: r.duplicate_email for r in audit(full).collect()}
    counts = {}
    for _, e in rows:
        counts[e] = counts.get(e, 0) + 1
    assert all(flags[i] == (counts[e] >= 2) for i, e in rows)
    groups = {r.email: r for r in analyses.duplicate_email_groups(full).collect()}
    ids = sorted(i for i, e in rows if e == "placeholder")
    assert groups["placeholder"].duplicate_count == len(ids)
    assert groups["placeholder"].affected_employees == ", ".join(ids)
    assert set(groups) == {e for e, c in counts.items() if c >= 2}
