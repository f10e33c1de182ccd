"""DuckDB statements of the constraint reports."""

PRIMARY_KEY_VIOLATIONS_SQL = """SELECT employee_id, count(*)::BIGINT AS n FROM staff_records
GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL"""

NOT_NULL_VIOLATIONS_SQL = """SELECT employee_id, 'full_name' AS column_name
FROM staff_records WHERE full_name IS NULL"""

MANAGER_REFERENCE_VIOLATIONS_SQL = """SELECT r.employee_id, r.manager_id FROM staff_records r
WHERE r.manager_id <> ''
  AND NOT EXISTS (SELECT 1 FROM staff_records s WHERE s.employee_id = r.manager_id)"""
