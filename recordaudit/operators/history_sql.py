"""DuckDB statements of the audit-history analyses."""

from recordaudit.operators.scoring_sql import AUDITED_CTE
from recordaudit.schema import FLAG_COLUMNS

_DISTINCT = """d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id, audit_date) AS _k FROM audit_history
  ) WHERE _k = 1
)"""

AUDIT_TREND_SQL = f"""WITH {_DISTINCT}
SELECT audit_date::DATE AS run_date, count(DISTINCT employee_id)::BIGINT AS employees,
  count_if(risk_level = 'CLEAN')::BIGINT AS clean, count_if(risk_level = 'LOW')::BIGINT AS low,
  count_if(risk_level = 'MEDIUM')::BIGINT AS medium, count_if(risk_level = 'HIGH')::BIGINT AS high,
  avg(risk_score) AS avg_risk_score
FROM d GROUP BY 1"""

RISK_LEVEL_CHANGES_SQL = f"""WITH {_DISTINCT},
l AS (
  SELECT employee_id,
    lag(audit_date) OVER w AS previous_audit_date, audit_date,
    lag(risk_level) OVER w AS previous_level, risk_level,
    (risk_score - lag(risk_score) OVER w)::INTEGER AS score_change
  FROM d WINDOW w AS (PARTITION BY employee_id ORDER BY audit_date)
)
SELECT * FROM l
WHERE previous_audit_date IS NOT NULL AND previous_level IS DISTINCT FROM risk_level"""

LATEST_AUDIT_STATUS_SQL = """SELECT employee_id, audit_date, risk_score, risk_level, total_issues FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY audit_date DESC) AS _k FROM audit_history
) WHERE _k = 1"""

NEW_HIGH_RISK_SQL = f"""WITH {AUDITED_CTE},
cur AS (SELECT employee_id, max(risk_score) AS risk_score FROM audited
        WHERE risk_level = 'HIGH' GROUP BY employee_id),
lat AS ({LATEST_AUDIT_STATUS_SQL})
SELECT c.employee_id, c.risk_score, l.risk_level AS previous_level, l.audit_date AS previous_audit_date
FROM cur c LEFT JOIN lat l ON c.employee_id = l.employee_id
WHERE l.risk_level IS DISTINCT FROM 'HIGH'"""

PERSISTENT_HIGH_RISK_SQL = f"""WITH {_DISTINCT},
runs AS (SELECT DISTINCT audit_date::DATE AS run_date FROM audit_history ORDER BY run_date DESC LIMIT 3),
r AS (SELECT d.*, d.audit_date::DATE AS run_date FROM d WHERE d.audit_date::DATE IN (SELECT run_date FROM runs))
SELECT employee_id, min(risk_score) AS min_score, max(risk_score) AS max_score
FROM r GROUP BY employee_id
HAVING count(DISTINCT run_date) = 3 AND count_if(risk_level <> 'HIGH') = 0"""

RISK_TRANSITION_MATRIX_SQL = """WITH runs AS (
  SELECT DISTINCT audit_date::DATE AS run_date FROM audit_history ORDER BY run_date DESC LIMIT 2
),
r AS (SELECT * FROM audit_history WHERE audit_date::DATE IN (SELECT run_date FROM runs)),
a AS (SELECT employee_id, arg_max(risk_level, audit_date) AS lvl FROM r
      WHERE audit_date::DATE = (SELECT min(run_date) FROM runs) GROUP BY employee_id),
b AS (SELECT employee_id, arg_max(risk_level, audit_date) AS lvl FROM r
      WHERE audit_date::DATE > (SELECT min(run_date) FROM runs) GROUP BY employee_id)
SELECT a.lvl AS from_level, b.lvl AS to_level, count(*)::BIGINT AS employees
FROM a JOIN b ON a.employee_id = b.employee_id GROUP BY 1, 2"""

STORED_RESULT_CONSISTENCY_SQL = f"""WITH {_DISTINCT},
e AS (
  SELECT employee_id, audit_date, risk_score,
    (5 * underage_risk::INT + 4 * negative_salary::INT + 3 * missing_salary::INT
     + 2 * missing_dept::INT + 2 * invalid_email::INT + 2 * duplicate_email::INT
     + missing_pan::INT + missing_email::INT + missing_dob::INT + missing_phone::INT
     + 2 * salary_outlier::INT)::INTEGER AS expected_score,
    risk_level, total_issues,
    (missing_email::INT + invalid_email::INT + missing_salary::INT + negative_salary::INT
     + missing_dept::INT + underage_risk::INT + missing_dob::INT + missing_phone::INT
     + missing_pan::INT + duplicate_email::INT + salary_outlier::INT)::INTEGER AS expected_issues
  FROM d
),
f AS (
  SELECT *, CASE WHEN expected_score >= 7 THEN 'HIGH' WHEN expected_score >= 3 THEN 'MEDIUM'
    WHEN expected_score >= 1 THEN 'LOW' ELSE 'CLEAN' END AS expected_level FROM e
)
SELECT employee_id, audit_date, risk_score, expected_score, risk_level, expected_level,
  total_issues, expected_issues
FROM f
WHERE risk_score IS DISTINCT FROM expected_score OR risk_level IS DISTINCT FROM expected_level
   OR total_issues IS DISTINCT FROM expected_issues"""

HISTORY_REPEATED_ROWS_SQL = """SELECT employee_id, audit_date, count(*)::BIGINT AS n
FROM audit_history GROUP BY employee_id, audit_date HAVING count(*) >= 2"""

FOREIGN_KEY_VIOLATIONS_SQL = """SELECT h.employee_id, h.audit_date, h.risk_level
FROM audit_history h
WHERE NOT EXISTS (SELECT 1 FROM staff_records s WHERE s.employee_id = h.employee_id)"""

ISSUE_EPISODES_SQL = f"""WITH flags AS (
  UNPIVOT (SELECT DISTINCT employee_id, audit_date, {", ".join(FLAG_COLUMNS)} FROM audit_history)
  ON {", ".join(FLAG_COLUMNS)} INTO NAME rule_name VALUE raised
),
steps AS (
  SELECT *, lead(audit_date) OVER w AS next_date,
    sum(CASE WHEN raised THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS clear_before
  FROM flags WINDOW w AS (PARTITION BY employee_id, rule_name ORDER BY audit_date)
)
SELECT employee_id, rule_name, min(audit_date) AS opened_at, max(audit_date) AS last_seen_at,
  CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS resolved_at, count(*) AS audits
FROM steps WHERE raised GROUP BY employee_id, rule_name, clear_before"""
