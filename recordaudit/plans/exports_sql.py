"""DuckDB statement of the CSV round trip: the table as it reads back, '' indistinguishable from null."""

from pyspark.sql import types as T

from recordaudit.schema import EMPLOYEE_SCHEMA

CSV_EXPORT_SQL = "SELECT " + ", ".join(
    f"NULLIF({f.name}, '') AS {f.name}" if isinstance(f.dataType, T.StringType) else f.name
    for f in EMPLOYEE_SCHEMA.fields
) + " FROM staff_records"
