"""Ingest of raw lines: width rule, number rules, strict mode, reports and a Parquet round trip."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bidscope.schema import FIELD_COUNT, LOG_FIELDS
from bidscope.sinks.writers import write_log_parquet
from bidscope.sources import dictionaries, log_text


def _line(overrides: dict[int, str] | None = None, width: int = FIELD_COUNT) -> str:
    fields = [""] * width
    for pos, value in (overrides or {}).items():
        fields[pos] = value
    return ",".join(fields)


def _lines(spark, values):
    rows = [("f.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_width_rule_keeps_85_and_more(spark):
    lines = _lines(spark, [_line(width=84), _line({0: "s85"}), _line({0: "s86"}, width=86), "," * 84])
    typed = log_text.ingest_log_lines(lines)
    assert typed.count() == 3
    rejects = log_text.log_line_rejects(lines).collect()
    assert [(r.line_no, r.field_count) for r in rejects] == [(1, 84)]


def test_quoted_comma_splits(spark):
    line = _line({0: "s", 16: '"a', 17: 'b"'})
    typed = log_text.ingest_log_lines(_lines(spark, [line])).first()
    assert typed.device == '"a'


def test_strict_mode_fails_on_short_line(spark):
    lines = _lines(spark, [_line(width=10)])
    with pytest.raises(Exception, match="fewer than 85"):
        log_text.ingest_log_lines(lines, strict=True).collect()


@pytest.mark.parametrize(
    "raw, expected",
    [("", 0), (" 1", 0), ("1.5", 0), ("2147483648", 0), ("+1", 1), ("-7", -7), ("5\r", 0), ("１２", 0), ("abc", 0)],
)
def test_int_rule(spark, raw, expected):
    pos = [n for n, _ in LOG_FIELDS].index("requestmode")
    typed = log_text.ingest_log_lines(_lines(spark, [_line({pos: raw})])).first()
    assert typed.requestmode == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("", 0.0), (" 1", 1.0), ("1e3", 1000.0), ("inf", 0.0), ("Infinity", float("inf")), ("-Infinity", float("-inf")), ("abc", 0.0), (".5", 0.5)],
)
def test_double_rule(spark, raw, expected):
    pos = [n for n, _ in LOG_FIELDS].index("bidfloor")
    typed = log_text.ingest_log_lines(_lines(spark, [_line({pos: raw})])).first()
    assert typed.bidfloor == expected


def test_double_nan(spark):
    pos = [n for n, _ in LOG_FIELDS].index("bidfloor")
    typed = log_text.ingest_log_lines(_lines(spark, [_line({pos: "NaN"})])).first()
    assert typed.bidfloor != typed.bidfloor


def test_parse_error_report_counts(spark):
    pos = [n for n, _ in LOG_FIELDS].index("requestmode")
    lines = _lines(spark, [_line({pos: ""}), _line({pos: "x"}), _line({pos: "3"}), _line(width=3)])
    report = {r.column_name: r for r in log_text.log_field_parse_errors(lines).collect()}
    assert len(report) == 37
    assert (report["requestmode"].empty_values, report["requestmode"].bad_values) == (1, 1)
    assert report["requestmode"].kept_lines == 3
    assert report["bidfloor"].empty_values == 3


def test_round_trip_through_text_and_parquet(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    clean = log.where(~F.concat_ws("", *[F.col(n).cast("string") for n, t in LOG_FIELDS if t == "string"]).rlike("[,\\r\\n]"))
    text = clean.select(
        F.lit("f").alias("file_name"),
        F.lit(1).cast("bigint").alias("line_no"),
        F.concat_ws(",", *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n, _ in LOG_FIELDS]).alias("value"),
    )
    out = tempfile.mkdtemp(prefix="bidscope-ingest-") + "/log"
    write_log_parquet(log_text.ingest_log_lines(text), out)
    back = spark.read.parquet(out)
    expected = clean.select([F.coalesce(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in LOG_FIELDS])
    numeric = [n for n, t in LOG_FIELDS if t == "int"]
    assert back.select(numeric).exceptAll(expected.select(numeric)).count() == 0
    assert back.count() == clean.count()


def test_app_dictionary_rules(spark):
    rows = [
        (1, "1 A cat dev ap1 v"),
        (2, "2 B cat dev"),  # four fields: ignored
        (3, "3 C cat dev ap1 v"),  # later line renames ap1
        (4, "4  D cat dev ap2"),  # doubled separator shifts fields
        (5, "5\tE\tcat\tdev\tap3\tv"),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, value string")
    got = {r.appid: r.appname for r in dictionaries.load_app_dictionary(lines).collect()}
    assert got == {"ap1": "C", "dev": "", "ap3": "E"}


def test_stop_words_keep_whole_lines(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "a "), (3, "a"), (4, "")], "line_no bigint, value string")
    assert sorted(r.word for r in dictionaries.load_stop_words(lines).collect()) == ["", "a", "a "]


def test_strict_mode_fails_when_only_counting(spark):
    lines = spark.createDataFrame([("a,b",)], "value string")
    with pytest.raises(Exception, match="fewer than 85 fields"):
        log_text.ingest_log_lines(lines, strict=True).count()
