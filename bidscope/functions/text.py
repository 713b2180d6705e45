"""Column expressions for blank tests and the log's number rules.

Ingest never leaves NULL in a typed number: a value that does not parse is 0.
The rules are stricter than Spark's casts, which accept surrounding spaces in
ints and spellings like ``inf`` in doubles, so each cast is guarded by a
pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace class: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
WHITESPACE = " \t\n\x0b\f\r"

_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Code points up to U+0020 are what a trimming number parser strips.
_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN_PATTERN = r"^[+-]?NaN\z"
_POS_INF_PATTERN = r"^\+?Infinity\z"
_NEG_INF_PATTERN = r"^-Infinity\z"
_SPACE_TRIM_PATTERN = r"^\s+|\s+\z"


def is_blank(c: Column) -> Column:
    """True when the text is NULL, empty or only whitespace (tabs and line breaks included)."""
    return c.isNull() | (F.btrim(c, F.lit(WHITESPACE)) == "")


def not_blank(c: Column) -> Column:
    return ~is_blank(c)


def valid_int(c: Column) -> Column:
    """An optional sign and ASCII digits that fit in 32 bits."""
    return c.rlike(_INT_PATTERN) & c.try_cast("int").isNotNull()


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def valid_double(c: Column) -> Column:
    """A trimmed decimal number with optional exponent, or a signed or unsigned NaN or Infinity."""
    t = _trimmed(c)
    return (
        t.rlike(_DECIMAL_PATTERN)
        | t.rlike(_NAN_PATTERN)
        | t.rlike(_POS_INF_PATTERN)
        | t.rlike(_NEG_INF_PATTERN)
    )


def parse_int(c: Column) -> Column:
    """Text to int by the log's rule; anything else becomes 0."""
    return F.when(c.rlike(_INT_PATTERN), F.coalesce(c.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def parse_double(c: Column) -> Column:
    """Text to double by the log's rule; anything else becomes 0.0."""
    t = _trimmed(c)
    return (
        F.when(t.rlike(_DECIMAL_PATTERN), F.coalesce(t.try_cast("double"), F.lit(0.0)))
        .when(t.rlike(_NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(_POS_INF_PATTERN), F.lit(float("inf")))
        .when(t.rlike(_NEG_INF_PATTERN), F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def coordinate_value(c: Column) -> Column:
    """A coordinate's number: its text, whitespace-trimmed, as a decimal number; else 0.0."""
    t = F.regexp_replace(c, _SPACE_TRIM_PATTERN, "")
    return F.when(t.rlike(_DECIMAL_PATTERN), F.coalesce(t.try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def coordinate_decimal(c: Column) -> Column:
    """A coordinate as an exact decimal rounded half up to six places; NULL when it is not a number."""
    t = F.regexp_replace(c, _SPACE_TRIM_PATTERN, "")
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("decimal(38,6)"))


def pad_two(c: Column) -> Column:
    """Decimal text of an int left-padded with '0' to two characters, never cut."""
    s = c.cast("string")
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


# DuckDB spellings of the same rules, for SQL test statements.
def blank_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*'))"


def coordinate_value_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN coalesce(TRY_CAST({t} AS DOUBLE), 0.0) ELSE 0.0 END)"
    )


def coordinate_decimal_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(38,6)) END)"
    )


def pad_two_sql(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return f"(CASE WHEN length({s}) < 2 THEN lpad({s}, 2, '0') ELSE {s} END)"
