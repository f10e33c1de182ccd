"""Hand-built records at the edges of every check and risk band."""

import datetime as dt
from decimal import Decimal

from recordaudit.operators import analyses
from recordaudit.operators.scoring import audit
from recordaudit.schema import EMPLOYEE_SCHEMA

BASE = dict(
    full_name="Test Person", age=30, date_of_birth=dt.date(1995, 5, 5), gender="Female",
    phone="5550000000", department="Sales", job_role="Rep", join_date=dt.date(2020, 1, 1),
    salary=Decimal("50000.00"), employment_status="Active", manager_id=None,
    pan_number="ABCDE1234F", contract_expiry=None,
)

# Row number: changes from BASE, expected score and level. All values are made up for the test.
EDGES = {
    1: ({}, 0, "CLEAN"),
    2: ({"pan_number": None}, 1, "LOW"),
    3: ({"department": None}, 2, "LOW"),
    4: ({"email": None}, 3, "MEDIUM"),
    5: ({"email": "a@mail.example.com"}, 2, "LOW"),
    6: ({"email": "é@example.com"}, 0, "CLEAN"),
    7: ({"email": "bad"}, 4, "MEDIUM"),
    8: ({"email": "bad"}, 4, "MEDIUM"),
    9: ({"email": " "}, 0, "CLEAN"),
    10: ({"salary": None}, 3, "MEDIUM"),
    11: ({"salary": Decimal("0.00")}, 0, "CLEAN"),
    12: ({"age": 17, "phone": None}, 6, "MEDIUM"),
    13: ({"age": 17, "department": None}, 7, "HIGH"),
    14: ({"age": 18}, 0, "CLEAN"),
    15: ({"age": None}, 0, "CLEAN"),
    17: ({"age": 10, "salary": Decimal("-50000.00"), "email": "bad", "department": None,
          "date_of_birth": None, "phone": None, "pan_number": None}, 18, "HIGH"),
    18: ({"email": "E1@example.com"}, 0, "CLEAN"),
    19: ({"email": "a%b@example.com"}, 2, "LOW"),
    20: ({"email": ""}, 1, "LOW"),
    21: ({"email": "\t"}, 0, "CLEAN"),
    22: ({"email": "a@example.com\n"}, 0, "CLEAN"),
}


def _rows():
    out = []
    for n, (change, _, _) in EDGES.items():
        row = dict(BASE, employee_id=f"T{n:03d}", email=f"e{n}@example.com")
        row.update(change)
        out.append(tuple(row[f.name] for f in EMPLOYEE_SCHEMA.fields))
    return out


def test_scores_and_levels_at_the_edges(spark):
    records = spark.createDataFrame(_rows(), EMPLOYEE_SCHEMA)
    # Outliers need many salaries: add 40 plain rows and one far-off salary.
    filler = [tuple(dict(BASE, employee_id=f"F{i:03d}", email=f"f{i}@example.com")[f.name]
                    for f in EMPLOYEE_SCHEMA.fields) for i in range(40)]
    far = dict(BASE, employee_id="T016", email="e16@example.com", salary=Decimal("1000000.00"))
    rows = spark.createDataFrame(filler + [tuple(far[f.name] for f in EMPLOYEE_SCHEMA.fields)], EMPLOYEE_SCHEMA)
    got = {r.employee_id: r for r in audit(records.unionByName(rows)).collect()}
    for n, (_, score, level) in EDGES.items():
        r = got[f"T{n:03d}"]
        assert (r.risk_score, r.risk_level) == (score, level), n
        assert all(r[f] is not None for f in ("missing_email", "invalid_email", "salary_outlier"))
    assert got["T016"].salary_outlier and got["T016"].risk_level == "LOW"
    assert got["T007"].duplicate_email and got["T008"].duplicate_email


def test_ascii_listing_differs_from_the_record_check(spark):
    records = spark.createDataFrame(_rows(), EMPLOYEE_SCHEMA)
    listed = {r.employee_id for r in analyses.invalid_email_records(records).collect()}
    assert "T006" in listed and "T009" in listed and "T021" in listed
    assert not {"T004", "T005", "T019", "T020", "T022"} & listed
