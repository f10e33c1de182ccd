"""DuckDB statements of the audit queries, over views named after the tables."""

from recordaudit.functions.text import ASCII_EMAIL
from recordaudit.operators.scoring_sql import AUDITED_CTE
from recordaudit.operators.sql_rounding import half_up

HEADCOUNT_SHARE_SQL = f"""WITH g AS (
  SELECT department, count(*) AS n FROM staff_records GROUP BY department
)
SELECT CASE WHEN coalesce(department, '') = '' THEN '⚠ MISSING' ELSE department END AS department,
  n::BIGINT AS total_employees,
  {half_up('n * 100', '(SELECT sum(n) FROM g)', 1)} AS pct_share
FROM g ORDER BY n DESC"""

MISSING_FIELD_SUMMARY_SQL = """SELECT
  sum(CASE WHEN coalesce(email, '') = '' THEN 1 ELSE 0 END)::BIGINT AS missing_email,
  sum(CASE WHEN coalesce(phone, '') = '' THEN 1 ELSE 0 END)::BIGINT AS missing_phone,
  sum(CASE WHEN salary IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_salary,
  sum(CASE WHEN coalesce(department, '') = '' THEN 1 ELSE 0 END)::BIGINT AS missing_dept,
  sum(CASE WHEN date_of_birth IS NULL THEN 1 ELSE 0 END)::BIGINT AS missing_dob,
  sum(CASE WHEN coalesce(pan_number, '') = '' THEN 1 ELSE 0 END)::BIGINT AS missing_pan
FROM staff_records"""

INVALID_EMAIL_RECORDS_SQL = rf"""SELECT employee_id, full_name, email, department
FROM staff_records
WHERE email <> '' AND NOT regexp_matches(email, '{ASCII_EMAIL}')"""

NONPOSITIVE_SALARIES_SQL = """SELECT employee_id, full_name, department, salary,
  CASE WHEN salary < 0 THEN '❌ Negative' ELSE '⚠ Zero' END AS issue
FROM staff_records WHERE salary <= 0 ORDER BY salary"""

UNDERAGE_COMPLIANCE_SQL = """SELECT employee_id, full_name, age, department, join_date,
  'UNDERAGE - LEGAL RISK' AS risk_flag
FROM staff_records WHERE age < 18 ORDER BY age"""

SALARY_ZSCORES_SQL = f"""WITH p AS (SELECT * FROM staff_records WHERE salary > 0),
st AS (
  SELECT sum((salary * 100)::HUGEINT) AS cents, count(*) AS n,
    stddev_pop(salary::DOUBLE) AS s FROM p
),
z AS (
  SELECT p.employee_id, p.full_name, p.department, p.salary,
    {half_up('(SELECT cents FROM st)', '(SELECT n FROM st) * 100', 2)} AS avg_salary,
    round(abs(p.salary::DOUBLE - (SELECT cents::DOUBLE / (n * 100)::DOUBLE FROM st))
      / (SELECT CASE WHEN s = 0 THEN NULL ELSE s END FROM st), 2) AS z_score
  FROM p
)
SELECT * FROM z WHERE z_score > 2 ORDER BY z_score DESC"""

DUPLICATE_EMAIL_GROUPS_SQL = """SELECT email, count(*)::BIGINT AS duplicate_count,
  string_agg(employee_id, ', ' ORDER BY employee_id) AS affected_employees
FROM staff_records WHERE email <> ''
GROUP BY email HAVING count(*) >= 2 ORDER BY duplicate_count DESC"""

RISK_DISTRIBUTION_SQL = f"""WITH {AUDITED_CTE},
g AS (
  SELECT risk_level, count(*) AS n, sum(risk_score) AS score_sum, max(risk_score) AS mx
  FROM audited GROUP BY risk_level
)
SELECT risk_level, n::BIGINT AS employee_count,
  {half_up('n * 100', '(SELECT sum(n) FROM g)', 1)} AS percentage,
  {half_up('score_sum', 'n', 2)} AS avg_risk_score,
  mx::INTEGER AS max_risk_score
FROM g
ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW', 'CLEAN'], risk_level)"""

DEPARTMENT_RISK_SQL = f"""WITH {AUDITED_CTE},
g AS (
  SELECT department, count(*) AS n,
    count_if(risk_level = 'HIGH') AS high_risk,
    count_if(risk_level = 'MEDIUM') AS medium_risk,
    sum(risk_score) AS score_sum,
    sum(CASE WHEN salary > 0 THEN (salary * 100)::HUGEINT END) AS cents,
    count(CASE WHEN salary > 0 THEN salary END) AS n_pos
  FROM audited WHERE department <> '' GROUP BY department
)
SELECT department, n::BIGINT AS total_employees, high_risk::BIGINT AS high_risk,
  medium_risk::BIGINT AS medium_risk,
  {half_up('score_sum', 'n', 2)} AS avg_risk_score,
  {half_up('cents', 'n_pos * 100', 2)} AS avg_salary
FROM g ORDER BY high_risk DESC, avg_risk_score DESC"""

TOP_RISK_RECORDS_SQL = f"""WITH {AUDITED_CTE},
h AS (
  SELECT employee_id, full_name, department, age, salary, risk_score, risk_level, total_issues,
    concat_ws(', ',
      CASE WHEN underage_risk THEN 'UNDERAGE' END,
      CASE WHEN negative_salary THEN 'NEG SALARY' END,
      CASE WHEN missing_dept THEN 'NO DEPT' END,
      CASE WHEN invalid_email THEN 'BAD EMAIL' END,
      CASE WHEN missing_pan THEN 'NO PAN' END) AS issues_detail
  FROM audited WHERE risk_level = 'HIGH'
)
SELECT * FROM h
ORDER BY risk_score DESC, employee_id, full_name NULLS FIRST,
  department NULLS FIRST, age NULLS FIRST, salary NULLS FIRST,
  risk_level NULLS FIRST, total_issues NULLS FIRST, issues_detail NULLS FIRST
LIMIT 10"""

HIRING_TREND_SQL = f"""WITH g AS (
  SELECT year(join_date) AS y, month(join_date) AS m, count(*) AS n,
    sum((salary * 100)::HUGEINT) AS cents, count(salary) AS n_sal
  FROM staff_records WHERE join_date IS NOT NULL GROUP BY 1, 2
)
SELECT y::INTEGER AS year, m::INTEGER AS month, n::BIGINT AS new_hires,
  {half_up('cents', 'n_sal * 100', 0)} AS avg_salary
FROM g ORDER BY y, m"""

EXPIRED_CONTRACTS_SQL = """SELECT employee_id, full_name, department, employment_status, contract_expiry,
  (current_date - contract_expiry)::INTEGER AS days_since_expiry
FROM staff_records
WHERE employment_status = 'Inactive' AND contract_expiry < current_date
ORDER BY days_since_expiry DESC"""

HEADCOUNT_SQL = """SELECT department, count(*)::BIGINT AS total_employees
FROM staff_records GROUP BY department ORDER BY total_employees DESC"""

MISSING_EMAIL_RECORDS_SQL = """SELECT employee_id, full_name, department
FROM staff_records WHERE coalesce(email, '') = ''"""

NULL_OR_NEGATIVE_SALARIES_SQL = """SELECT employee_id, full_name, salary
FROM staff_records WHERE salary IS NULL OR salary < 0"""

UNDERAGE_RECORDS_SQL = """SELECT employee_id, full_name, age, department
FROM staff_records WHERE age < 18"""

DEPARTMENT_HIGH_RISK_SQL = f"""WITH {AUDITED_CTE}
SELECT department, count(*)::BIGINT AS total,
  count_if(risk_level = 'HIGH')::BIGINT AS high_risk,
  {half_up('sum(risk_score)', 'count(*)', 2)} AS avg_risk
FROM audited GROUP BY department"""

DUPLICATE_EMAIL_COUNTS_SQL = """SELECT email, count(*)::BIGINT AS dup_count
FROM staff_records WHERE email <> '' GROUP BY email HAVING count(*) > 1"""

MISSING_PAN_RECORDS_SQL = """SELECT employee_id, full_name
FROM staff_records WHERE coalesce(pan_number, '') = ''"""

SALARY_ABOVE_MULTIPLE_SQL = """WITH st AS (
  SELECT sum((salary * 100)::HUGEINT) AS cents, count(*) AS n
  FROM staff_records WHERE salary > 0
)
SELECT r.employee_id, r.full_name, r.salary,
  (SELECT cents::DOUBLE / (n * 100)::DOUBLE FROM st) AS avg_salary
FROM staff_records r
WHERE (r.salary * 100)::HUGEINT * (SELECT n FROM st) > 2 * (SELECT cents FROM st)"""
