"""DuckDB statements of the audit over a view named staff_records.

They restate in plain SQL what the DataFrame operators compute, so tests can
compare the two on the same tables.
"""

from recordaudit.functions.text import SINGLE_DOT_EMAIL, VISIBLE_CHAR

# Flags, score, level and issue count for every staff_records row.
AUDITED_CTE = rf"""
audit_stats AS (
  SELECT avg(salary::DOUBLE) AS m, stddev_samp(salary::DOUBLE) AS s FROM staff_records
),
email_counts AS (
  SELECT email, count(*) AS n FROM staff_records WHERE email IS NOT NULL GROUP BY email
),
flagged AS (
  SELECT r.*,
    coalesce(r.email, '') = '' AS missing_email,
    (r.email IS NULL OR coalesce(regexp_matches(r.email, '{VISIBLE_CHAR}')
        AND NOT regexp_matches(r.email, '{SINGLE_DOT_EMAIL}'), false)) AS invalid_email,
    r.salary IS NULL AS missing_salary,
    coalesce(r.salary < 0, false) AS negative_salary,
    coalesce(r.department, '') = '' AS missing_dept,
    coalesce(r.age < 18, false) AS underage_risk,
    r.date_of_birth IS NULL AS missing_dob,
    coalesce(r.phone, '') = '' AS missing_phone,
    coalesce(r.pan_number, '') = '' AS missing_pan,
    coalesce(e.n >= 2, false) AS duplicate_email,
    coalesce(r.salary > 0 AND abs(r.salary::DOUBLE - (SELECT m FROM audit_stats))
        > 3 * (SELECT s FROM audit_stats), false) AS salary_outlier
  FROM staff_records r
  LEFT JOIN email_counts e ON r.email = e.email
),
scored AS (
  SELECT *,
    (5 * underage_risk::INT + 4 * negative_salary::INT + 3 * missing_salary::INT
     + 2 * missing_dept::INT + 2 * invalid_email::INT + 2 * duplicate_email::INT
     + missing_pan::INT + missing_email::INT + missing_dob::INT + missing_phone::INT
     + 2 * salary_outlier::INT)::INTEGER AS risk_score,
    (missing_email::INT + invalid_email::INT + missing_salary::INT + negative_salary::INT
     + missing_dept::INT + underage_risk::INT + missing_dob::INT + missing_phone::INT
     + missing_pan::INT + duplicate_email::INT + salary_outlier::INT)::INTEGER AS total_issues
  FROM flagged
),
audited AS (
  SELECT employee_id, full_name, age, date_of_birth, gender, email, phone, department,
    job_role, join_date, salary, employment_status, manager_id, pan_number, contract_expiry,
    missing_email, invalid_email, missing_salary, negative_salary, missing_dept,
    underage_risk, missing_dob, missing_phone, missing_pan, duplicate_email, salary_outlier,
    risk_score,
    CASE WHEN risk_score >= 7 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM'
         WHEN risk_score >= 1 THEN 'LOW' ELSE 'CLEAN' END AS risk_level,
    total_issues
  FROM scored
)"""


def audited_cte(table: str, further: str, by: str) -> str:
    """The audit of ``table`` with the whole-table figures taken over the rows that share the column ``by``.

    ``further`` lists columns to return besides those of a record.
    """
    cte = AUDITED_CTE.replace("staff_records", table)
    for whole, within in (
        ("SELECT avg(", f"SELECT {by}, avg("),
        (f"AS s FROM {table}", f"AS s FROM {table} GROUP BY {by}"),
        ("SELECT email, count(*)", f"SELECT {by}, email, count(*)"),
        ("GROUP BY email", f"GROUP BY {by}, email"),
        ("ON r.email = e.email", f"ON r.email = e.email AND r.{by} = e.{by}\n  LEFT JOIN audit_stats t ON r.{by} = t.{by}"),
        ("(SELECT m FROM audit_stats)", "t.m"),
        ("(SELECT s FROM audit_stats)", "t.s"),
        ("SELECT employee_id, full_name", f"SELECT {further}, employee_id, full_name"),
    ):
        assert whole in cte, whole
        cte = cte.replace(whole, within)
    return cte


AUDITED_RECORDS_SQL = f"WITH {AUDITED_CTE}\nSELECT * FROM audited"

# Scores from the weights of the audit_rules table.
RULE_TABLE_SCORING_SQL = f"""WITH {AUDITED_CTE},
w AS (
  SELECT
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_email') AS missing_email,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'invalid_email') AS invalid_email,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_salary') AS missing_salary,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'negative_salary') AS negative_salary,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_dept') AS missing_dept,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'underage_risk') AS underage_risk,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_dob') AS missing_dob,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_phone') AS missing_phone,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'missing_pan') AS missing_pan,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'duplicate_email') AS duplicate_email,
    (SELECT sum(weight) FROM audit_rules WHERE rule_name = 'salary_outlier') AS salary_outlier
),
s AS (
  SELECT a.employee_id,
    (CASE WHEN a.missing_email THEN coalesce((SELECT missing_email FROM w), 0) ELSE 0 END
     + CASE WHEN a.invalid_email THEN coalesce((SELECT invalid_email FROM w), 0) ELSE 0 END
     + CASE WHEN a.missing_salary THEN coalesce((SELECT missing_salary FROM w), 0) ELSE 0 END
     + CASE WHEN a.negative_salary THEN coalesce((SELECT negative_salary FROM w), 0) ELSE 0 END
     + CASE WHEN a.missing_dept THEN coalesce((SELECT missing_dept FROM w), 0) ELSE 0 END
     + CASE WHEN a.underage_risk THEN coalesce((SELECT underage_risk FROM w), 0) ELSE 0 END
     + CASE WHEN a.missing_dob THEN coalesce((SELECT missing_dob FROM w), 0) ELSE 0 END
     + CASE WHEN a.missing_phone THEN coalesce((SELECT missing_phone FROM w), 0) ELSE 0 END
     + CASE WHEN a.missing_pan THEN coalesce((SELECT missing_pan FROM w), 0) ELSE 0 END
     + CASE WHEN a.duplicate_email THEN coalesce((SELECT duplicate_email FROM w), 0) ELSE 0 END
     + CASE WHEN a.salary_outlier THEN coalesce((SELECT salary_outlier FROM w), 0) ELSE 0 END)::INTEGER AS risk_score,
    ((a.missing_email AND (SELECT missing_email FROM w) IS NOT NULL)::INT
     + (a.invalid_email AND (SELECT invalid_email FROM w) IS NOT NULL)::INT
     + (a.missing_salary AND (SELECT missing_salary FROM w) IS NOT NULL)::INT
     + (a.negative_salary AND (SELECT negative_salary FROM w) IS NOT NULL)::INT
     + (a.missing_dept AND (SELECT missing_dept FROM w) IS NOT NULL)::INT
     + (a.underage_risk AND (SELECT underage_risk FROM w) IS NOT NULL)::INT
     + (a.missing_dob AND (SELECT missing_dob FROM w) IS NOT NULL)::INT
     + (a.missing_phone AND (SELECT missing_phone FROM w) IS NOT NULL)::INT
     + (a.missing_pan AND (SELECT missing_pan FROM w) IS NOT NULL)::INT
     + (a.duplicate_email AND (SELECT duplicate_email FROM w) IS NOT NULL)::INT
     + (a.salary_outlier AND (SELECT salary_outlier FROM w) IS NOT NULL)::INT)::INTEGER AS total_issues
  FROM audited a
)
SELECT employee_id, risk_score,
  CASE WHEN risk_score >= 7 THEN 'HIGH' WHEN risk_score >= 3 THEN 'MEDIUM'
       WHEN risk_score >= 1 THEN 'LOW' ELSE 'CLEAN' END AS risk_level,
  total_issues
FROM s"""
