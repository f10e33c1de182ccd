"""Replace personal identifiers so that the audit still finds the same issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import SINGLE_DOT_EMAIL, has_visible_char, matches

#: Columns to replace, and the mapping that each uses: ids share one, so that tables still join.
MAPPINGS = {
    "employee_id": "employee", "manager_id": "employee", "full_name": "name", "email": "email", "phone": "phone", "pan_number": "pan",
}


def pseudonym(value: Column, mapping: str, secret: str) -> Column:
    """A digest that only the holder of the secret can work out; null, empty and blank texts stay."""
    key = F.lit(f"{len(secret)}:{secret}{mapping}:")
    return F.when(has_visible_char(value), F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)).otherwise(value)


def with_pseudonyms(table: DataFrame, secret: str) -> DataFrame:
    """The table with a pseudonym for every identifier, and birth dates moved to the first day of their year.

    Equal values of a mapping get equal pseudonyms. A valid e-mail gets a valid
    address and an invalid one a text without '@', so every check of the audit
    gives what it gave before. The secret stands in the query plan: keep the logs of such
    a session from those who get the copy.
    """
    replaced = {c: pseudonym(F.col(c), m, secret) for c, m in MAPPINGS.items() if c in table.columns}
    if "email" in replaced:
        valid = matches("email", SINGLE_DOT_EMAIL)
        replaced["email"] = F.when(valid, F.concat(replaced["email"], F.lit("@people.example"))).otherwise(replaced["email"])
    if "date_of_birth" in table.columns:
        replaced["date_of_birth"] = F.trunc("date_of_birth", "year")
    return table.withColumns(replaced)
