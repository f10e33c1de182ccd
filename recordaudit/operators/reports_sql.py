"""DuckDB statements of the report tables, over a view named staff_records."""

from recordaudit.operators.scoring_sql import AUDITED_CTE
from recordaudit.operators.sql_rounding import half_even, half_even_units

_SUMMARY_SELECT = """SELECT count(*)::BIGINT AS total_employees,
  count_if(risk_level = 'CLEAN')::BIGINT AS clean_records,
  count_if(risk_level = 'LOW')::BIGINT AS low_risk,
  count_if(risk_level = 'MEDIUM')::BIGINT AS medium_risk,
  count_if(risk_level = 'HIGH')::BIGINT AS high_risk,
  coalesce(sum(total_issues), 0)::BIGINT AS total_issues
FROM audited"""

AUDIT_SUMMARY_SQL = f"WITH {AUDITED_CTE}\n{_SUMMARY_SELECT}"

_DEPT_GROUPS = """SELECT department,
    count(employee_id) AS n_ids,
    count(*) AS n_rows,
    count_if(risk_level = 'HIGH') AS high_risk,
    sum(risk_score) AS score_sum,
    sum((salary * 100)::HUGEINT) AS salary_cents,
    count(salary) AS n_salaries
  FROM audited WHERE department <> '' GROUP BY department"""

DEPARTMENT_SUMMARY_SQL = f"""WITH {AUDITED_CTE},
g AS ({_DEPT_GROUPS})
SELECT department, n_ids::BIGINT AS total_employees, high_risk::BIGINT AS high_risk,
  {half_even('score_sum', 'n_rows', 2)} AS avg_risk_score,
  {half_even('salary_cents', 'n_salaries * 100', 2)} AS avg_salary
FROM g"""

_ISSUE_ROWS = """SELECT 'Underage_Risk' AS issue_type, count_if(underage_risk) AS n FROM audited
  UNION ALL SELECT 'Negative_Salary', count_if(negative_salary) FROM audited
  UNION ALL SELECT 'Missing_Salary', count_if(missing_salary) FROM audited
  UNION ALL SELECT 'Missing_Dept', count_if(missing_dept) FROM audited
  UNION ALL SELECT 'Invalid_Email', count_if(invalid_email) FROM audited
  UNION ALL SELECT 'Duplicate_Email', count_if(duplicate_email) FROM audited
  UNION ALL SELECT 'Missing_PAN', count_if(missing_pan) FROM audited
  UNION ALL SELECT 'Missing_Email', count_if(missing_email) FROM audited
  UNION ALL SELECT 'Missing_DOB', count_if(missing_dob) FROM audited
  UNION ALL SELECT 'Missing_Phone', count_if(missing_phone) FROM audited
  UNION ALL SELECT 'Salary_Outlier', count_if(salary_outlier) FROM audited"""

ISSUE_COUNTS_SQL = f"""WITH {AUDITED_CTE},
i AS ({_ISSUE_ROWS})
SELECT issue_type, n::BIGINT AS count FROM i ORDER BY n DESC, issue_type"""

_PCT_UNITS = half_even_units("n * 100", "(SELECT count(*) FROM audited)", 1)

ISSUE_BREAKDOWN_SQL = f"""WITH {AUDITED_CTE},
i AS ({_ISSUE_ROWS}),
p AS (SELECT issue_type, n, {_PCT_UNITS} AS u FROM i)
SELECT (row_number() OVER (ORDER BY n DESC, issue_type))::INTEGER AS rank,
  replace(issue_type, '_', ' ') AS label, n::BIGINT AS count,
  CASE WHEN u IS NULL THEN NULL ELSE (u // 10)::VARCHAR || '.' || (u % 10)::VARCHAR || '%' END AS pct
FROM p ORDER BY rank"""

DEPARTMENT_DASHBOARD_SQL = f"""WITH {AUDITED_CTE},
g AS ({_DEPT_GROUPS}),
r AS (
  SELECT department, n_ids, high_risk,
    {half_even_units('score_sum', 'n_rows', 2)} AS score_units,
    {half_even_units('salary_cents', 'n_salaries * 100', 2)} AS salary_units
  FROM g
)
SELECT department, n_ids::BIGINT AS employees, high_risk::BIGINT AS high_risk,
  ((score_units // 10) + CASE WHEN score_units % 10 > 5 THEN 1
     WHEN score_units % 10 = 5 THEN (score_units // 10) % 2 ELSE 0 END) / 10.0 AS avg_score,
  CASE WHEN salary_units IS NULL THEN NULL
       ELSE '₹' || format('{{:,}}', (sign(salary_units) * (abs(salary_units) // 100))::BIGINT) END
    AS avg_salary
FROM r"""

KPI_CARDS_SQL = f"""WITH {AUDITED_CTE},
s AS ({_SUMMARY_SELECT})
SELECT 1 AS position, 'Total Employees' AS label, total_employees AS value FROM s
UNION ALL SELECT 2, '✅ Clean Records', clean_records FROM s
UNION ALL SELECT 3, '⚠️ Medium Risk', medium_risk FROM s
UNION ALL SELECT 4, '🚨 High Risk', high_risk FROM s
UNION ALL SELECT 5, 'Issues Found', total_issues FROM s"""

AUDIT_LOG_SQL = f"""WITH {AUDITED_CTE}
SELECT employee_id, full_name, department, job_role, salary, employment_status,
  risk_score, risk_level, total_issues, underage_risk, negative_salary, missing_salary,
  missing_dept, invalid_email, duplicate_email, missing_pan, missing_email, missing_dob,
  missing_phone, salary_outlier
FROM audited"""

HIGH_RISK_RECORDS_SQL = f"""WITH {AUDITED_CTE}
SELECT employee_id, full_name, age, department, salary, risk_score, risk_level,
  underage_risk, negative_salary, missing_dept
FROM audited WHERE risk_level = 'HIGH'
ORDER BY risk_score DESC, employee_id"""

CLEAN_RECORDS_SQL = f"""WITH {AUDITED_CTE}
SELECT employee_id, full_name, age, gender, email, phone, department, job_role,
  join_date, salary, employment_status, pan_number
FROM audited WHERE risk_level = 'CLEAN'"""


def _text(columns: str) -> str:
    return ", ".join(f"coalesce({c.strip()}::VARCHAR, '')" for c in columns.split(","))


def _marks(columns: str, yes: str, no: str) -> str:
    return ", ".join(f"CASE WHEN {c.strip()} THEN '{yes}' ELSE '{no}' END" for c in columns.split(","))


WORKBOOK_SHEETS_SQL = f"""WITH {AUDITED_CTE}
SELECT '📋 Audit Log' AS sheet, employee_id, [
  {_text('employee_id, full_name, department, job_role, salary, employment_status, risk_score, risk_level, total_issues')},
  {_marks("""underage_risk, negative_salary, missing_salary, missing_dept, invalid_email, duplicate_email,
    missing_pan, missing_email, missing_dob, missing_phone, salary_outlier""", '⚠ YES', '✓')}] AS cells
FROM audited
UNION ALL SELECT '🚨 High Risk', employee_id, [
  {_text('employee_id, full_name, age, department, salary, risk_score, risk_level')},
  {_marks('underage_risk, negative_salary, missing_dept', '🔴 FLAG', 'FALSE')}]
FROM audited WHERE risk_level = 'HIGH'
UNION ALL SELECT '✅ Clean Data', employee_id, [{_text("""employee_id, full_name, age, gender, email, phone,
  department, job_role, join_date, salary, employment_status, pan_number""")}]
FROM audited WHERE risk_level = 'CLEAN'"""
