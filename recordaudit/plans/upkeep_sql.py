"""DuckDB statements of the jobs that look after the employee tables."""

import string

from recordaudit.functions.text import SINGLE_DOT_EMAIL
from recordaudit.operators.extracts_sql import ACCEPTED_CTE, CSV_FILE_AUDIT_SQL
from recordaudit.operators.repair import CATEGORIES
from recordaudit.operators.rules import ROW_LEVEL_FLAGS
from recordaudit.schema import DATE_COLUMNS, EMPLOYEE_COLUMNS, TEXT_COLUMNS, TEXT_LIMITS


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _plain(text: str) -> str:
    return _lower(f"trim({text}, ' ')")


IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE held AS (
  SELECT DISTINCT employee_id AS id, 'pan' AS kind, {_plain('pan_number')} AS value FROM staff_records
  WHERE {_plain('pan_number')} <> ''
  UNION ALL
  SELECT DISTINCT employee_id, 'email', {_plain('email')} FROM staff_records WHERE contains(email, '@')
),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (kind, value) WHERE a.id <> b.id),
reach AS (
  SELECT DISTINCT a AS id, a AS other FROM link
  UNION
  SELECT r.id, l.b FROM reach r JOIN link l ON r.other = l.a
)
SELECT id AS employee_id, min(other) AS cluster_id, count(*)::BIGINT AS cluster_size FROM reach GROUP BY id"""


def _tidy(c: str) -> str:
    text = f"trim({c}, ' ' || chr(9) || chr(10) || chr(13))"
    if c == "email":
        text = _lower(text)
    if c == "pan_number":
        text = f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    if c == "phone":
        text = f"regexp_replace({text}, '^([0-9]+)\\.0$', '\\1')"
    return f"nullif({text}, '')"


def _repaired(c: str) -> str:
    if c not in CATEGORIES:
        return c
    return f"""(SELECT s.{c} FROM tidy s WHERE {_lower('s.' + c)} = {_lower('t.' + c)}
      GROUP BY s.{c} ORDER BY count(*) DESC, s.{c} LIMIT 1) AS {c}"""


RECORD_REPAIR_SQL = f"""WITH tidy AS (
  SELECT {", ".join(f"{_tidy(c)} AS {c}" if c in TEXT_COLUMNS else c for c in EMPLOYEE_COLUMNS)} FROM staff_records
)
SELECT {", ".join(_repaired(c) for c in EMPLOYEE_COLUMNS)} FROM tidy t"""

_CURRENT = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
      ORDER BY extract_date DESC, line_no DESC, extract_id DESC) AS _r
    FROM accepted WHERE employee_id IS NOT NULL
  ) WHERE _r = 1
)"""

MERGE_PREVIEW_SQL = f"WITH {ACCEPTED_CTE},\n{_CURRENT}\n" + "\nUNION ALL ".join(
    f"""SELECT DISTINCT c.employee_id, '{f}' AS column_name, s.{f}::VARCHAR AS master_value, c.{f}::VARCHAR AS extract_value
FROM cur c LEFT JOIN staff_records s USING (employee_id) WHERE s.{f} IS DISTINCT FROM c.{f}"""
    for f in EMPLOYEE_COLUMNS
    if f != "employee_id"
)

_FILLED = {
    "date_of_birth": "date_of_birth IS NOT NULL",
    "email": f"regexp_matches(email, '{SINGLE_DOT_EMAIL}')",
    "phone": "phone <> ''",
    "department": "department <> ''",
    "salary": "salary > 0",
    "pan_number": "pan_number <> ''",
}


def _missing(c: str) -> str:
    return f"s.{c} IS NULL" if c in (*DATE_COLUMNS, "salary") else f"coalesce(s.{c}, '') = ''"


def _latest(c: str) -> str:
    return f"""v_{c} AS (
  SELECT employee_id, arg_max({c}, (extract_date, line_no, extract_id)) AS {c}
  FROM accepted WHERE {_FILLED[c]} AND employee_id IS NOT NULL GROUP BY employee_id
)"""


MISSING_VALUE_RECOVERY_SQL = f"""WITH {ACCEPTED_CTE},
{", ".join(_latest(c) for c in _FILLED)}
SELECT {", ".join(f"CASE WHEN {_missing(c)} AND v_{c}.{c} IS NOT NULL THEN v_{c}.{c} ELSE s.{c} END AS {c}"
                  if c in _FILLED else f"s.{c}" for c in EMPLOYEE_COLUMNS)},
  list_filter([{", ".join(f"CASE WHEN {_missing(c)} AND v_{c}.{c} IS NOT NULL THEN '{c}' END" for c in _FILLED)}],
    lambda x: x IS NOT NULL) AS filled
FROM staff_records s {" ".join(f"LEFT JOIN v_{c} ON s.employee_id = v_{c}.employee_id" for c in _FILLED)}"""

_DUE = f"""due AS (
  SELECT {_plain('employee_id')} AS id FROM staff_records GROUP BY 1
  HAVING bool_and(coalesce(employment_status = 'Inactive' AND current_date - contract_expiry > 1095, false))
    AND id IS NOT NULL
)"""

LEAVER_PURGE_SQL = f"WITH {_DUE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(d.id)::BIGINT AS removed_rows, (count(*) - count(d.id))::BIGINT AS kept_rows
FROM {t} t LEFT JOIN due d ON {_plain('t.employee_id')} = d.id"""
    for t in ("staff_records", "staff_extract_lines", "audit_history")
)

_NAME = r"nullif(array_to_string(list_sort(regexp_extract_all(lower(full_name), '\p{L}+')), ' '), '')"

NEW_HIRE_MATCHING_SQL = f"""WITH {ACCEPTED_CTE},
{_CURRENT},
person AS (
  SELECT DISTINCT employee_id AS id, is_new, nullif({_plain('employee_id')}, '') AS plain_id,
    nullif({_plain('pan_number')}, '') AS pan, CASE WHEN contains(email, '@') THEN {_plain('email')} END AS email,
    date_of_birth, {_NAME} AS name
  FROM (
    SELECT employee_id, true AS is_new, pan_number, email, date_of_birth, full_name FROM cur
    WHERE employee_id NOT IN (SELECT employee_id FROM staff_records)
    UNION ALL SELECT employee_id, false, pan_number, email, date_of_birth, full_name FROM staff_records
  )
),
n AS (SELECT * FROM person WHERE is_new),
s AS (SELECT * FROM person WHERE NOT is_new),
found AS (
  SELECT n.id AS new_id, s.id AS staff_id, 'id' AS reason FROM n JOIN s USING (plain_id)
  UNION ALL SELECT n.id, s.id, 'pan' FROM n JOIN s USING (pan)
  UNION ALL SELECT n.id, s.id, 'email' FROM n JOIN s USING (email)
  UNION ALL SELECT n.id, s.id, 'name' FROM n JOIN s USING (date_of_birth) WHERE levenshtein(n.name, s.name) <= 2
)
SELECT new_id, staff_id, bool_or(reason = 'id') AS same_id, bool_or(reason = 'pan') AS same_pan,
  bool_or(reason = 'email') AS same_email, bool_or(reason = 'name') AS similar_name
FROM found GROUP BY 1, 2"""

_RULES = [*ROW_LEVEL_FLAGS, "bad_fields"]

EXTRACT_FILE_GATE_SQL = f"""WITH audit AS ({CSV_FILE_AUDIT_SQL}),
file AS (
  SELECT extract_id, regexp_replace(min(file_name), '_[^_]*$', '') AS source, min(extract_date) AS extract_date
  FROM staff_extract_lines GROUP BY 1
),
counts AS (
  {" UNION ALL ".join(f"SELECT extract_id, '{r}' AS rule_name, count(*) AS lines, count_if({r}::INT > 0) AS faulty_lines FROM audit GROUP BY 1" for r in _RULES)}
),
shares AS (
  SELECT c.*, (SELECT sum(d.faulty_lines) / sum(d.lines) FROM counts d JOIN file g USING (extract_id)
    WHERE g.source = f.source AND g.extract_date < f.extract_date AND d.rule_name = c.rule_name) AS expected_share
  FROM counts c JOIN file f USING (extract_id)
),
judged AS (
  SELECT *, coalesce(faulty_lines - lines * expected_share
    > 3 * sqrt(lines * expected_share * (1 - expected_share)), false) AS unusual FROM shares
)
SELECT extract_id, rule_name, lines::BIGINT AS lines, faulty_lines::BIGINT AS faulty_lines, expected_share, unusual,
  bool_or(unusual) OVER (PARTITION BY extract_id) AS held
FROM judged"""

CONSTRAINED_LOAD_SQL = f"""WITH rest AS (
  SELECT DISTINCT * FROM staff_records
  WHERE full_name IS NOT NULL AND {" AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in TEXT_LIMITS.items())}
),
employees AS (SELECT * FROM rest WHERE employee_id IN (SELECT employee_id FROM rest GROUP BY 1 HAVING count(*) = 1)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY audit_date DESC) AS _r
    FROM audit_history WHERE length(risk_level) <= 10) WHERE _r = 1
)
SELECT {", ".join("e." + c for c in EMPLOYEE_COLUMNS)}, audit_date, risk_score, risk_level
FROM employees e LEFT JOIN latest USING (employee_id)"""
