"""Ingest of raw comma-separated log lines into the typed 85-column log.

The raw format is not CSV: there is no quoting, every comma splits, empty
fields are kept, and a line needs at least 85 fields (extra trailing fields
are ignored). Text fields stay verbatim; a number that does not follow the
log's rule becomes 0. The whole conversion is one projection over a text
scan, so it pipelines in a single stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import parse_double, parse_int, valid_double, valid_int
from bidscope.schema import FIELD_COUNT, LOG_FIELDS, NUMERIC_FIELDS

_FIELDS = "_fields"


def split_fields(value: Column) -> Column:
    """Cut a line at every comma, keeping empty and trailing fields."""
    return F.split(value, ",", -1)


def _typed_columns(fields: Column) -> list[Column]:
    cols = []
    for pos, (name, typ) in enumerate(LOG_FIELDS):
        raw = fields.getItem(pos)
        if typ == "int":
            cols.append(parse_int(raw).alias(name))
        elif typ == "double":
            cols.append(parse_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return cols


def ingest_log_lines(lines: DataFrame, strict: bool = False, value_col: str = "value") -> DataFrame:
    """Typed log rows from raw lines; lines with fewer than 85 fields are dropped.

    With ``strict=True`` a short line fails the job instead of being dropped.
    """
    fields = lines.select(split_fields(F.col(value_col)).alias(_FIELDS))
    size = F.size(F.col(_FIELDS))
    if strict:
        short = F.raise_error(F.concat(F.lit("log line has fewer than 85 fields: "), size.cast("string")))
        fields = fields.where(F.when(size >= FIELD_COUNT, F.lit(True)).otherwise(short.cast("boolean")))
    else:
        fields = fields.where(size >= FIELD_COUNT)
    return fields.select(*_typed_columns(F.col(_FIELDS)))


def log_line_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines that ingest drops for having fewer than 85 fields, with their field count."""
    count = F.size(split_fields(F.col("value")))
    return (
        lines.select("file_name", "line_no", "value", count.cast("int").alias("field_count"))
        .where(F.col("field_count") < FIELD_COUNT)
    )


def log_field_parse_errors(lines: DataFrame) -> DataFrame:
    """Per numeric column of the kept lines: empty values, unparsable values and the kept-line count.

    One global aggregate over the kept lines computes all 37 column counters
    at once; the result is unpivoted into one row per column.
    """
    fields = lines.select(split_fields(F.col("value")).alias(_FIELDS)).where(F.size(_FIELDS) >= FIELD_COUNT)
    aggs = [F.count(F.lit(1)).alias("kept_lines")]
    for pos, name, typ in NUMERIC_FIELDS:
        raw = F.col(_FIELDS).getItem(pos)
        ok = valid_int(raw) if typ == "int" else valid_double(raw)
        aggs.append(F.count_if(raw == "").alias(f"e_{pos}"))
        aggs.append(F.count_if((raw != "") & ~ok).alias(f"b_{pos}"))
    counts = fields.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(pos).alias("position"),
                F.lit(typ).alias("column_type"),
                F.col(f"e_{pos}").alias("empty_values"),
                F.col(f"b_{pos}").alias("bad_values"),
            )
            for pos, name, typ in NUMERIC_FIELDS
        ]
    )
    return counts.select(F.inline(entries), F.col("kept_lines")).select(
        "column_name", "position", "column_type", "empty_values", "bad_values", "kept_lines"
    )


# DuckDB statements over the raw lines.
LOG_LINE_REJECTS_SQL = """
SELECT file_name, line_no, value, CAST(len(string_split(value, ',')) AS INTEGER) AS field_count
FROM log_lines WHERE len(string_split(value, ',')) < 85"""


def _parse_errors_sql() -> str:
    trim = "regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    rows = []
    for pos, name, typ in NUMERIC_FIELDS:
        f = f"f[{pos + 1}]"
        if typ == "int":
            ok = f"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
        else:
            t = trim.format(f=f)
            ok = (
                f"(regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"OR regexp_full_match({t}, '[+-]?NaN|\\+?Infinity|-Infinity'))"
            )
        rows.append(
            f"SELECT '{name}' AS column_name, {pos} AS position, '{typ}' AS column_type, "
            f"count(*) FILTER (WHERE {f} = '') AS empty_values, "
            f"count(*) FILTER (WHERE {f} <> '' AND NOT {ok}) AS bad_values, count(*) AS kept_lines FROM kept"
        )
    body = "\nUNION ALL\n".join(rows)
    return f"WITH kept AS (SELECT string_split(value, ',') AS f FROM log_lines WHERE len(string_split(value, ',')) >= 85)\n{body}"


LOG_FIELD_PARSE_ERRORS_SQL = _parse_errors_sql()


def _typed_field_sql(pos: int, typ: str) -> str:
    f = f"f[{pos + 1}]"
    if typ == "string":
        return f
    if typ == "int":
        return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({f} AS INTEGER), 0) ELSE 0 END)"
    t = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN coalesce(TRY_CAST({t} AS DOUBLE), 0.0) "
        f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '\\+?Infinity') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) ELSE 0.0 END)"
    )


INGEST_LOG_LINES_SQL = (
    "SELECT "
    + ", ".join(f"{_typed_field_sql(pos, typ)} AS {name}" for pos, (name, typ) in enumerate(LOG_FIELDS))
    + " FROM (SELECT string_split(value, ',') AS f FROM log_lines) WHERE len(f) >= 85"
)
