"""Text predicates, built from native Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordaudit.schema import NULL_TOKENS

# Whitespace as Python's str.isspace() defines it: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
VISIBLE_CHAR = "[^" + WHITESPACE_CLASS + "]"

# Address grammar of the record check: one dot after '@', Unicode letters and
# digits allowed, a two-letter alphabetic suffix, one final line break allowed.
SINGLE_DOT_EMAIL = r"^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[A-Za-z]{2,}\n?\z"

# Address grammar of the database listing: ASCII only, subdomains and '%' allowed.
ASCII_EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """Null or exactly '' (no trimming); never null itself."""
    return F.coalesce(col_of(c) == F.lit(""), F.lit(True))


def has_visible_char(c: str | Column) -> Column:
    """True when the text holds a character that is not whitespace; null for null."""
    return col_of(c).rlike(VISIBLE_CHAR)


def matches(c: str | Column, pattern: str) -> Column:
    return col_of(c).rlike(pattern)


def null_like(c: str | Column) -> Column:
    """Null or one of the null tokens of delivered files; never null itself."""
    c = col_of(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def without_null_tokens(c: str | Column) -> Column:
    """The value, or null when it is null-like."""
    c = col_of(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def lower_ascii(c: str | Column) -> Column:
    """A-Z as small letters; everything else stays."""
    return F.translate(col_of(c), string.ascii_uppercase, string.ascii_lowercase)


def upper_ascii(c: str | Column) -> Column:
    """a-z as capital letters; everything else stays."""
    return F.translate(col_of(c), string.ascii_lowercase, string.ascii_uppercase)


def trimmed_lower(c: str | Column) -> Column:
    """The form in which ids are compared: no spaces at either end, no case of A-Z."""
    return lower_ascii(F.trim(col_of(c)))
