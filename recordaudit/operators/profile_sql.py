"""DuckDB statements of the exact column profile."""

from recordaudit.schema import EMPLOYEE_SCHEMA
from pyspark.sql import types as T


def _column(name: str, is_text: bool) -> str:
    empty = f"count_if({name} = '')" if is_text else "0"
    longest = f"max(length({name}))::INTEGER" if is_text else "NULL::INTEGER"
    return (
        f"SELECT '{name}' AS column_name, count({name})::BIGINT AS non_null, "
        f"({empty})::BIGINT AS empty, count(DISTINCT {name})::BIGINT AS distinct_values, "
        f"{longest} AS max_chars FROM staff_records"
    )


COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    _column(f.name, isinstance(f.dataType, T.StringType)) for f in EMPLOYEE_SCHEMA.fields
)

APPROX_DISTINCT_EMAILS_EXACT_SQL = """SELECT department, count(*)::BIGINT AS rows,
  count(DISTINCT email)::DOUBLE AS distinct_emails
FROM staff_records GROUP BY department"""
