"""DuckDB statements of the further record checks."""

from recordaudit.operators.quality import PAN_FORM, PHONE_FORM

AGE_BIRTH_DATE_MISMATCH_SQL = """WITH a AS (
  SELECT employee_id, full_name, age, date_of_birth,
    (year(current_date) - year(date_of_birth)
     - CASE WHEN month(current_date) < month(date_of_birth)
              OR (month(current_date) = month(date_of_birth) AND day(current_date) < day(date_of_birth))
            THEN 1 ELSE 0 END)::INTEGER AS implied_age
  FROM staff_records WHERE age IS NOT NULL AND date_of_birth IS NOT NULL
)
SELECT *, (age - implied_age)::INTEGER AS age_gap FROM a WHERE age <> implied_age"""

FUTURE_JOIN_DATES_SQL = """SELECT employee_id, full_name, join_date,
  (join_date - current_date)::INTEGER AS days_ahead
FROM staff_records WHERE join_date > current_date"""

CATEGORY_SPELLING_VARIANTS_SQL = """WITH s AS (
  SELECT 'department' AS column_name, department AS value FROM staff_records
  UNION ALL SELECT 'gender', gender FROM staff_records
  UNION ALL SELECT 'employment_status', employment_status FROM staff_records
),
d AS (SELECT column_name, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, lower(trim(value)) AS normalized, count(*)::BIGINT AS spellings,
  sum(n)::BIGINT AS rows, string_agg(value, ' | ' ORDER BY value) AS variants
FROM d GROUP BY 1, 2 HAVING count(*) >= 2"""

IDENTIFIER_FORMAT_VIOLATIONS_SQL = f"""SELECT employee_id, 'pan_number' AS column_name, pan_number AS value
FROM staff_records WHERE pan_number <> '' AND NOT regexp_matches(pan_number, '{PAN_FORM}')
UNION ALL
SELECT employee_id, 'phone', phone FROM staff_records
WHERE phone <> '' AND NOT regexp_matches(phone, '{PHONE_FORM}')"""
