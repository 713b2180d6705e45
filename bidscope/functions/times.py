"""Logged times as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def log_date(requestdate: Column) -> Column:
    """The day of a time written as 'yyyy-MM-dd HH:mm:ss'; NULL for any other text and for days that no calendar has."""
    return F.when(requestdate.rlike(_TIME_TEXT), F.substring(requestdate, 1, 10).try_cast("date"))


def log_second(requestdate: Column) -> Column:
    """Seconds since 1970 of such a time, every day having 86,400 of them, whatever the session's time zone."""
    hour, minute, second = (F.substring(requestdate, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.unix_date(log_date(requestdate)).cast("long") * 86_400 + hour * 3600 + minute * 60 + second


def log_time_sql(column: str) -> str:
    """The same reading as a DuckDB timestamp."""
    text = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"(CASE WHEN regexp_full_match({column}, '{text}') THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END)"
