"""DuckDB statements of the identity checks."""

SHARED_IDENTIFIER_GROUPS_SQL = """WITH s AS (
  SELECT DISTINCT 'pan_number' AS column_name, pan_number AS value, employee_id
  FROM staff_records WHERE pan_number <> ''
  UNION
  SELECT DISTINCT 'phone', phone, employee_id FROM staff_records WHERE phone <> ''
)
SELECT column_name, value, count(*)::BIGINT AS employees,
  string_agg(employee_id, ', ' ORDER BY employee_id) AS employee_ids
FROM s GROUP BY column_name, value HAVING count(*) >= 2"""

CASE_INSENSITIVE_DUPLICATE_EMAILS_SQL = """WITH s AS (
  SELECT email, lower(strip_accents(email)) AS k FROM staff_records WHERE email <> ''
)
SELECT min(email) AS email, count(*)::BIGINT AS duplicate_count,
  count(DISTINCT email)::BIGINT AS spellings
FROM s GROUP BY k HAVING count(*) >= 2"""
