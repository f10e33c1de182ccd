"""DuckDB statements of the hierarchy queries."""

from recordaudit.operators.scoring_sql import AUDITED_CTE

MANAGER_RISK_EXPOSURE_SQL = f"""WITH {AUDITED_CTE}
SELECT manager_id, count(*)::BIGINT AS reports,
  count_if(risk_level = 'HIGH')::BIGINT AS high_risk,
  count_if(risk_level = 'MEDIUM')::BIGINT AS medium_risk,
  count_if(risk_level = 'HIGH') / count(*) AS high_share
FROM audited WHERE manager_id <> '' GROUP BY manager_id"""

# The recursion walks at most 100 levels down from the tops.
REPORTING_CHAIN_DEPTH_SQL = """WITH RECURSIVE
edges AS (SELECT DISTINCT employee_id, manager_id FROM staff_records WHERE manager_id <> ''),
ids AS (SELECT DISTINCT employee_id FROM staff_records),
tops AS (
  SELECT employee_id FROM ids WHERE employee_id NOT IN (SELECT employee_id FROM edges)
  UNION
  SELECT manager_id FROM edges WHERE manager_id NOT IN (SELECT employee_id FROM ids)
),
walk(employee_id, depth) AS (
  SELECT employee_id, 0 FROM tops
  UNION
  SELECT e.employee_id, w.depth + 1 FROM edges e JOIN walk w ON e.manager_id = w.employee_id
  WHERE w.depth < 100
),
best AS (SELECT employee_id, min(depth) AS depth FROM walk GROUP BY employee_id)
SELECT i.employee_id, b.depth::INTEGER AS depth, b.depth IS NULL AS in_cycle
FROM ids i LEFT JOIN best b ON i.employee_id = b.employee_id"""
