"""DuckDB statement of the defect profile."""

DEFECT_PROFILE_SQL = """SELECT
  count_if(coalesce(email, '') = '')::BIGINT AS missing_emails,
  count_if(coalesce(email, '') <> '' AND NOT contains(email, '@'))::BIGINT AS emails_without_at,
  count_if(salary IS NULL OR salary < 0)::BIGINT AS missing_or_negative_salaries,
  count_if(coalesce(department, '') = '')::BIGINT AS missing_departments,
  count_if(age < 18)::BIGINT AS minors
FROM staff_records"""
