"""Side inputs given as text: the app catalog and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import WHITESPACE_CLASS


def load_app_dictionary(catalog_lines: DataFrame) -> DataFrame:
    """One ``(appid, appname)`` per appid from whitespace-separated catalog lines.

    Each line is cut at every single whitespace character, keeping empty
    fields (a doubled separator shifts later fields). Lines with fewer than
    five fields are ignored; field 4 is the appid and field 1 the name. When an
    appid is listed more than once, the line with the largest ``line_no`` wins.
    """
    fields = F.split(F.col("value"), WHITESPACE_CLASS, -1)
    return (
        catalog_lines.select("line_no", fields.alias("f"))
        .where(F.size("f") >= 5)
        .select(F.col("f").getItem(4).alias("appid"), F.col("f").getItem(1).alias("appname"), "line_no")
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def load_stop_words(stop_word_lines: DataFrame) -> DataFrame:
    """The set of stop words: every whole line, untrimmed, once."""
    return stop_word_lines.select(F.col("value").alias("word")).distinct()


# DuckDB statements over the catalog and stop-word tables.
APP_DICTIONARY_SQL = """
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM (SELECT line_no, regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]') AS f FROM app_catalog_lines)
WHERE len(f) >= 5
GROUP BY f[5]"""

STOP_WORDS_SQL = "SELECT DISTINCT value AS word FROM stop_word_lines"
