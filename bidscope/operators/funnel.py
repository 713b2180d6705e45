"""Request, delivery and auction funnel reports.

Every report is one aggregate over a pruned scan of the log: the nine metrics
are conditional sums, so Spark combines them map-side before the shuffle and
a hot group (one app holding a large share of the rows) costs no more than
any other. Reports that attach rows to a derived key (business area, person)
pre-aggregate per raw key first and join the much smaller partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.metrics import (
    FUNNEL_METRICS_SQL,
    METRIC_INPUT_COLUMNS,
    METRIC_NAMES,
    funnel_aggs,
    is_win,
)
from bidscope.functions.text import blank_sql, is_blank
from bidscope.session import side_table
from bidscope.sources.dictionaries import APP_DICTIONARY_SQL

UNKNOWN_APP = "unknow"
_HOUR_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def funnel_by(log: DataFrame, *keys: str | Column) -> DataFrame:
    """The nine metrics per group of ``keys``; groups whose metrics are all zero stay."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return log.groupBy(*key_cols).agg(*funnel_aggs())


def funnel_by_region(log: DataFrame) -> DataFrame:
    """Nine metrics per (provincename, cityname), names compared verbatim."""
    return funnel_by(log, "provincename", "cityname")


def resolve_app_names(log: DataFrame, apps: DataFrame, default: str = UNKNOWN_APP) -> DataFrame:
    """Adds ``resolved_appname``: the logged name if not blank, else the catalog name, else ``default``.

    The catalog is written first, so that Spark joins it by its size and splits hot apps.
    """
    catalog = side_table(apps.select(F.col("appid").alias("_cat_appid"), F.col("appname").alias("_cat_name")), "app_catalog")
    joined = log.join(catalog, log["appid"] == catalog["_cat_appid"], "left")
    resolved = F.when(~is_blank(F.col("appname")), F.col("appname")).otherwise(
        F.coalesce(F.col("_cat_name"), F.lit(default))
    )
    return joined.withColumn("resolved_appname", resolved).drop("_cat_appid", "_cat_name")


def funnel_by_app(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Nine metrics per resolved app name (logged name, else catalog name, else 'unknow')."""
    named = resolve_app_names(log.select("appid", "appname", *METRIC_INPUT_COLUMNS), apps)
    return funnel_by(named, F.col("resolved_appname").alias("appname"))


def request_hour(requestdate: Column) -> Column:
    """'yyyy-MM-dd HH' of a well-formed, valid request time; NULL otherwise."""
    valid = requestdate.rlike(_HOUR_TEXT) & F.try_to_timestamp(requestdate, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(valid, F.substring(requestdate, 1, 13))


def funnel_by_hour(log: DataFrame) -> DataFrame:
    """Nine metrics per hour of the logged request time; malformed times form the NULL group."""
    return funnel_by(log, request_hour(F.col("requestdate")).alias("hour"))


def top_apps_by_win_spend(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` appids with the largest winning spend (ties by appid), ranked 1..k.

    The per-app aggregate is followed by a bounded top-k (no global sort); the
    rank is numbered over at most ``k`` rows.
    """
    win = is_win()
    per_app = (
        log.where(F.col("appid").isNotNull())
        .groupBy("appid")
        .agg(
            F.count_if(win).alias("wins"),
            (F.coalesce(F.sum(F.when(win, F.col("winprice"))), F.lit(0.0)) / 1000).alias("win_spend"),
        )
    )
    top = per_app.orderBy(F.col("win_spend").desc(), F.col("appid").asc()).limit(k)
    order = Window.orderBy(F.col("win_spend").desc(), F.col("appid").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "appid", "wins", "win_spend")


def decimal_text(value: Column) -> Column:
    """A number with a decimal point and no exponent: 12345678.0, not 1.2345678E7."""
    plain = F.regexp_replace(value.cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(value.cast("string").contains("E"), plain).otherwise(value.cast("string"))


def funnel_text_lines(report: DataFrame, label: Column) -> DataFrame:
    """Render a funnel report as text: ``label`` then the nine metrics as decimals, comma-separated."""
    parts = [label] + [decimal_text(F.col(m).cast("double")) for m in METRIC_NAMES]
    return report.select(F.concat_ws(",", *parts).alias("value"))


def region_label() -> Column:
    """'(province,city)' with NULL names written as null."""
    return F.concat(
        F.lit("("),
        F.coalesce(F.col("provincename"), F.lit("null")),
        F.lit(","),
        F.coalesce(F.col("cityname"), F.lit("null")),
        F.lit(")"),
    )


def app_label() -> Column:
    return F.coalesce(F.col("appname"), F.lit("null"))


# DuckDB statements of what these queries return, used to test them.
def funnel_by_region_sql(source: str = "ad_log") -> str:
    return f"SELECT provincename, cityname, {FUNNEL_METRICS_SQL} FROM {source} GROUP BY provincename, cityname"


FUNNEL_BY_REGION_SQL = funnel_by_region_sql()

_RESOLVED_APP_SQL = (
    f"CASE WHEN NOT {blank_sql('l.appname')} THEN l.appname ELSE coalesce(d.appname, '{{default}}') END"
)

RESOLVE_APP_NAMES_SQL = f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT l.sessionid, l.appid, {_RESOLVED_APP_SQL.format(default=UNKNOWN_APP)} AS resolved_appname
FROM ad_log l LEFT JOIN d ON l.appid = d.appid"""


def funnel_by_app_sql(source: str = "ad_log") -> str:
    return f"""
WITH d AS ({APP_DICTIONARY_SQL}),
named AS (
  SELECT {_RESOLVED_APP_SQL.format(default=UNKNOWN_APP)} AS resolved, l.*
  FROM {source} l LEFT JOIN d ON l.appid = d.appid)
SELECT resolved AS appname, {FUNNEL_METRICS_SQL} FROM named GROUP BY resolved"""


FUNNEL_BY_APP_SQL = funnel_by_app_sql()


def funnel_by_hour_sql(source: str = "ad_log") -> str:
    return f"""
SELECT CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(requestdate, 1, 13) END AS hour,
       {FUNNEL_METRICS_SQL}
FROM {source} GROUP BY 1"""


FUNNEL_BY_HOUR_SQL = funnel_by_hour_sql()

TOP_APPS_BY_WIN_SPEND_SQL = """
WITH a AS (
  SELECT appid,
         count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0) AS wins,
         coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1
                                        AND adorderid <> 0), 0) / 1000 AS win_spend
  FROM ad_log WHERE appid IS NOT NULL GROUP BY appid)
SELECT CAST(row_number() OVER (ORDER BY win_spend DESC, appid) AS INTEGER) AS rank, appid, wins, win_spend
FROM a ORDER BY win_spend DESC, appid LIMIT 10"""
