"""DuckDB statements of the extract-line checks, typing and file bookkeeping."""

from recordaudit.functions.text import SINGLE_DOT_EMAIL, VISIBLE_CHAR
from recordaudit.operators.extracts import AGE_FORM, DATE_FORM, SALARY_FORM
from recordaudit.operators.scoring_sql import AUDITED_CTE, audited_cte
from recordaudit.schema import DATE_COLUMNS, EMPLOYEE_COLUMNS, FLAG_COLUMNS, NULL_TOKENS, TEXT_LIMITS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _value(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _typed(c: str) -> str:
    v = _value(c)
    if c == "age":
        return (
            f"CASE WHEN regexp_matches({v}, '{AGE_FORM}') "
            f"THEN TRY_CAST(regexp_replace({v}, '\\.0$', '') AS INTEGER) END"
        )
    if c == "salary":
        return f"CASE WHEN regexp_matches({v}, '{SALARY_FORM}') THEN TRY_CAST({v} AS DECIMAL(12,2)) END"
    if c in DATE_COLUMNS:
        return (
            f"CASE WHEN regexp_matches({v}, '{DATE_FORM}') AND substr({v}, 1, 4) <> '0000' "
            f"THEN try_strptime(substr({v}, 1, 10), '%Y-%m-%d')::DATE END"
        )
    return v


def _problem(c: str) -> str:
    v = _value(c)
    if c in TEXT_LIMITS:
        return f"CASE WHEN length({v}) > {TEXT_LIMITS[c]} THEN 'too long' END"
    return f"CASE WHEN {v} IS NOT NULL AND ({_typed(c)}) IS NULL THEN 'bad type' END"


_PROBLEM_ROWS = "\nUNION ALL ".join(
    f"SELECT extract_id, line_no, received_at, '{c}' AS column_name, {c} AS value, "
    f"{_problem(c)} AS problem FROM staff_extract_lines"
    for c in EMPLOYEE_COLUMNS
)

TYPE_VIOLATIONS_SQL = f"""SELECT * FROM ({_PROBLEM_ROWS}) WHERE problem IS NOT NULL"""

_FIRST = """first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_id, line_no ORDER BY received_at) AS _k
    FROM staff_extract_lines
  ) WHERE _k = 1
)"""

_BAD_LINE = " OR ".join(f"({_problem(c)}) IS NOT NULL" for c in EMPLOYEE_COLUMNS)

ACCEPTED_CTE = f"""{_FIRST},
accepted AS (
  SELECT extract_id, line_no, extract_date, received_at,
    {", ".join(f"{_typed(c)} AS {c}" for c in EMPLOYEE_COLUMNS)}
  FROM first WHERE NOT ({_BAD_LINE})
)"""

EXTRACT_INGEST_SQL = f"WITH {ACCEPTED_CTE}\nSELECT * FROM accepted"

EXTRACT_LINE_CHECKS_SQL = f"""WITH {ACCEPTED_CTE},
f AS (
  SELECT extract_id, line_no, employee_id,
    coalesce(email, '') = '' AS missing_email,
    (email IS NULL OR coalesce(regexp_matches(email, '{VISIBLE_CHAR}')
        AND NOT regexp_matches(email, '{SINGLE_DOT_EMAIL}'), false)) AS invalid_email,
    salary IS NULL AS missing_salary,
    coalesce(salary < 0, false) AS negative_salary,
    coalesce(department, '') = '' AS missing_dept,
    coalesce(age < 18, false) AS underage_risk,
    date_of_birth IS NULL AS missing_dob,
    coalesce(phone, '') = '' AS missing_phone,
    coalesce(pan_number, '') = '' AS missing_pan
  FROM accepted
)
SELECT *, (5 * underage_risk::INT + 4 * negative_salary::INT + 3 * missing_salary::INT
  + 2 * missing_dept::INT + 2 * invalid_email::INT + missing_pan::INT + missing_email::INT
  + missing_dob::INT + missing_phone::INT)::INTEGER AS partial_score
FROM f"""

EXTRACT_FILE_SUMMARY_SQL = f"""WITH bad AS (
  SELECT DISTINCT extract_id, line_no FROM ({TYPE_VIOLATIONS_SQL})
)
SELECT l.extract_id, min(file_name) AS file_name, min(extract_date) AS extract_date,
  count(*)::BIGINT AS rows, count(DISTINCT l.line_no)::BIGINT AS lines,
  count(DISTINCT received_at)::BIGINT AS deliveries,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  ((min(received_at)::DATE - min(extract_date)) - 1)::INTEGER AS days_late,
  (SELECT count(*) FROM bad b WHERE b.extract_id = l.extract_id)::BIGINT AS rejected_lines
FROM staff_extract_lines l GROUP BY l.extract_id"""

OUT_OF_ORDER_FILES_SQL = """WITH f AS (
  SELECT extract_id, min(file_name) AS file_name, min(extract_date) AS extract_date,
    min(received_at) AS first_received_at
  FROM staff_extract_lines GROUP BY extract_id
)
SELECT a.extract_id, a.file_name, a.extract_date, a.first_received_at,
  count(*)::BIGINT AS newer_files_before
FROM f a JOIN f b ON b.extract_date > a.extract_date AND b.first_received_at < a.first_received_at
GROUP BY 1, 2, 3, 4"""

EMPLOYEE_MASTER_UPSERT_SQL = f"""WITH {ACCEPTED_CTE},
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
      ORDER BY extract_date DESC, line_no DESC, extract_id DESC) AS _r
    FROM accepted WHERE employee_id IS NOT NULL
  ) WHERE _r = 1
)
SELECT {", ".join(EMPLOYEE_COLUMNS)} FROM cur
UNION ALL
SELECT {", ".join(EMPLOYEE_COLUMNS)} FROM staff_records s
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.employee_id = s.employee_id)"""

# The audit of the master after every extract line is applied.
CONTINUOUS_AUDIT_SQL = f"""WITH {ACCEPTED_CTE},
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
      ORDER BY extract_date DESC, line_no DESC, extract_id DESC) AS _r
    FROM accepted WHERE employee_id IS NOT NULL
  ) WHERE _r = 1
),
master AS (
  SELECT {", ".join(EMPLOYEE_COLUMNS)} FROM cur
  UNION ALL
  SELECT {", ".join(EMPLOYEE_COLUMNS)} FROM staff_records s
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.employee_id = s.employee_id)
),
{AUDITED_CTE.replace("staff_records", "master")}
SELECT employee_id, risk_score, risk_level, missing_email, invalid_email, missing_salary,
  negative_salary, missing_dept, underage_risk, missing_dob, missing_phone, missing_pan,
  duplicate_email, salary_outlier, total_issues
FROM audited"""

STALE_MASTER_EMPLOYEES_SQL = f"""WITH {ACCEPTED_CTE},
latest AS (SELECT employee_id, max(extract_date) AS last_extract_date FROM accepted GROUP BY employee_id)
SELECT s.employee_id, s.full_name, s.department, s.employment_status, last_extract_date,
  (current_date - last_extract_date)::INTEGER AS days_since_extract
FROM staff_records s JOIN latest USING (employee_id)
WHERE current_date - last_extract_date > 180"""

_DAILY = f"""daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, extract_date
      ORDER BY line_no DESC, extract_id DESC) AS _d
    FROM accepted WHERE employee_id IS NOT NULL
  ) WHERE _d = 1
)"""

_RECORD = f"({', '.join(c for c in EMPLOYEE_COLUMNS if c != 'employee_id')})"

EMPLOYEE_VERSION_HISTORY_SQL = f"""WITH {ACCEPTED_CTE},
{_DAILY},
starts AS (
  SELECT * FROM (
    SELECT *, {_RECORD} IS DISTINCT FROM lag({_RECORD}) OVER w OR row_number() OVER w = 1 AS _new
    FROM daily WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date)
  ) WHERE _new
)
SELECT employee_id, row_number() OVER w::INTEGER AS version_no, extract_date AS valid_from,
  lead(extract_date) OVER w AS valid_to, {_RECORD[1:-1]}
FROM starts WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date)"""

# The audit of the staff of every run date, with duplicates and outliers judged within the date.
AUDIT_BACKFILL_SQL = f"""WITH {ACCEPTED_CTE},
runs AS (SELECT DISTINCT audit_date::DATE AS run_date FROM audit_history),
staff AS (
  SELECT * FROM (
    SELECT r.run_date, a.*, row_number() OVER (PARTITION BY r.run_date, a.employee_id
      ORDER BY a.extract_date DESC, a.line_no DESC, a.extract_id DESC) AS _r
    FROM runs r JOIN accepted a ON a.extract_date < r.run_date AND a.employee_id IS NOT NULL
  ) WHERE _r = 1
),
{audited_cte("staff", "run_date", "run_date")}
SELECT run_date, employee_id, {", ".join(FLAG_COLUMNS)}, risk_score, risk_level, total_issues
FROM audited"""


def _lenient(c: str) -> str:
    return _typed(c).replace(_value(c), f"nullif({_value(c)}, '')")


_BAD = " + ".join(
    f"(nullif({_value(c)}, '') IS NOT NULL AND ({_lenient(c)}) IS NULL)::INT" for c in ("age", "salary", *DATE_COLUMNS)
)

# The audit of each extract file on its own; values that do not fit their type count as missing.
CSV_FILE_AUDIT_SQL = f"""WITH {_FIRST},
lines AS (
  SELECT extract_id, line_no, ({_BAD})::INTEGER AS bad_fields,
    {", ".join(f"{_lenient(c)} AS {c}" for c in EMPLOYEE_COLUMNS)}
  FROM first
),
{audited_cte("lines", "extract_id, line_no, bad_fields", "extract_id")}
SELECT extract_id, line_no, {", ".join(EMPLOYEE_COLUMNS + FLAG_COLUMNS)}, risk_score, risk_level, total_issues, bad_fields
FROM audited"""
