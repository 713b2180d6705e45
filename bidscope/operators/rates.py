"""Delivery-rate reports by dimension.

A rate report counts, per group, "open" rows (putinmodeltype written in
decimal contains the digit 1) and "point" rows (it contains 0), their
percentage, and the floored mean floor price over all the group's rows. The
bid, win and success-rate columns are fixed zero placeholders of the report
layout.

All counters come from one aggregate with conditional counts, so each report
is a single pruned scan and one shuffle of partial sums, instead of a chain
of separate aggregates joined back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.funnel import request_hour

RATE_COLUMNS = ["open", "point", "pointlv", "adPrice", "isbid", "iswin", "successlv"]
SUBTOTAL_CITY = " "


def _rate_aggs() -> list[Column]:
    model = F.col("putinmodeltype").cast("string")
    return [
        F.count_if(model.contains("1")).alias("open"),
        F.count_if(model.contains("0")).alias("_point"),
        F.sum("bidfloor").alias("_floor_sum"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def _rate_columns() -> list[Column]:
    point = F.when(F.col("_point") > 0, F.col("_point"))
    pct = (point.cast("double") / F.col("open").cast("double") * 100).cast("decimal(20,1)")
    return [
        F.col("open"),
        point.alias("point"),
        F.concat(pct.cast("string"), F.lit("%")).alias("pointlv"),
        F.floor(F.col("_floor_sum") / F.col("_rows")).cast("bigint").alias("adPrice"),
        F.lit(0).alias("isbid"),
        F.lit(0).alias("iswin"),
        F.lit(0).alias("successlv"),
    ]


def rate_report(log: DataFrame, *keys: str, need_point: bool = False) -> DataFrame:
    """Rate report per group of ``keys``.

    Groups with a NULL key or without an open row are absent; with
    ``need_point`` groups also need a point row.
    """
    grouped = log
    for k in keys:
        grouped = grouped.where(F.col(k).isNotNull())
    agg = grouped.groupBy(*keys).agg(*_rate_aggs()).where(F.col("open") > 0)
    if need_point:
        agg = agg.where(F.col("_point") > 0)
    return agg.select(*[F.col(k) for k in keys], *_rate_columns())


def rate_by_hour(log: DataFrame) -> DataFrame:
    """Rate report per request hour ('yyyy-MM-dd HH'); records with a malformed time form no group."""
    return rate_report(log.withColumn("hour", request_hour(F.col("requestdate"))), "hour")


def rate_by_province(log: DataFrame) -> DataFrame:
    """Rate per province where both open and point rows exist; cityname is one space."""
    report = rate_report(log, "provincename", need_point=True)
    return report.select("provincename", F.lit(SUBTOTAL_CITY).alias("cityname"), *RATE_COLUMNS)


def rate_by_city(log: DataFrame) -> DataFrame:
    """Rate per (province, city) where both open and point rows exist; shared city names stay apart."""
    return rate_report(log, "provincename", "cityname", need_point=True)


def rate_region_ranked(log: DataFrame) -> DataFrame:
    """City rows and province subtotals together, numbered per province by city name.

    One rollup computes both levels in a single scan; ``grouping`` tells a
    subtotal from a real city. Within a province rows are numbered in
    code-point order of cityname, a subtotal (cityname ' ') before a city
    literally named ' '.
    """
    rows = log.where(F.col("provincename").isNotNull())
    agg = (
        rows.rollup("provincename", "cityname")
        .agg(*_rate_aggs(), F.grouping("provincename").alias("_gp"), F.grouping("cityname").alias("_gc"))
        .where((F.col("_gp") == 0) & (F.col("open") > 0) & (F.col("_point") > 0))
        .where((F.col("_gc") == 1) | F.col("cityname").isNotNull())
    )
    shaped = agg.select(
        "provincename",
        F.when(F.col("_gc") == 1, F.lit(SUBTOTAL_CITY)).otherwise(F.col("cityname")).alias("cityname"),
        *_rate_columns(),
        F.col("_gc"),
    )
    order = Window.partitionBy("provincename").orderBy(F.col("cityname").asc(), F.col("_gc").desc())
    return shaped.select(
        "provincename", "cityname", *RATE_COLUMNS, F.row_number().over(order).cast("int").alias("he")
    )


# DuckDB statements of the same reports, written as separate aggregates joined back together.
def _rate_sql(keys: list[str], need_point: bool, extra_select: str = "", source: str = "ad_log") -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"o.{c} = p.{c}" for c in keys)
    join = "JOIN" if need_point else "LEFT JOIN"
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    sel = ", ".join(f"o.{c}" for c in keys)
    return f"""
WITH o AS (SELECT {k}, count(*) AS open, sum(bidfloor) AS s, count(*) AS n0 FROM {source}
           WHERE {not_null} AND contains(CAST(putinmodeltype AS VARCHAR), '1') GROUP BY {k}),
     a AS (SELECT {k}, sum(bidfloor) AS s, count(*) AS n FROM {source} WHERE {not_null} GROUP BY {k}),
     p AS (SELECT {k}, count(*) AS point FROM {source}
           WHERE {not_null} AND contains(CAST(putinmodeltype AS VARCHAR), '0') GROUP BY {k})
SELECT {sel}{extra_select}, o.open, p.point,
       CAST(CAST(CAST(p.point AS DOUBLE) / o.open * 100 AS DECIMAL(20,1)) AS VARCHAR) || '%' AS pointlv,
       CAST(floor(a.s / a.n) AS BIGINT) AS adPrice, 0 AS isbid, 0 AS iswin, 0 AS successlv
FROM o {join} p ON {on} JOIN a ON {" AND ".join(f"o.{c} = a.{c}" for c in keys)}"""


RATE_BY_CARRIER_SQL = _rate_sql(["ispname"], False)
RATE_BY_NETWORK_SQL = _rate_sql(["networkmannername"], False)
RATE_BY_DEVICE_TYPE_SQL = _rate_sql(["devicetype"], False)
RATE_BY_OS_SQL = _rate_sql(["client"], False)
RATE_BY_APP_SQL = _rate_sql(["appname"], False)
RATE_BY_MEDIA_TYPE_SQL = _rate_sql(["mediatype"], False)
RATE_BY_PROVINCE_SQL = _rate_sql(["provincename"], True, ", ' ' AS cityname")
RATE_BY_HOUR_SQL = _rate_sql(
    ["hour"],
    False,
    source="""(SELECT *, CASE WHEN regexp_full_match(requestdate,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL
               THEN substr(requestdate, 1, 13) END AS hour FROM ad_log)""",
)
RATE_BY_CITY_SQL = _rate_sql(["provincename", "cityname"], True)
RATE_REGION_RANKED_SQL = f"""
WITH u AS (
  SELECT *, 0 AS sub FROM ({RATE_BY_CITY_SQL})
  UNION ALL
  SELECT *, 1 AS sub FROM ({RATE_BY_PROVINCE_SQL}))
SELECT provincename, cityname, open, point, pointlv, adPrice, isbid, iswin, successlv,
       CAST(row_number() OVER (PARTITION BY provincename ORDER BY cityname, sub DESC) AS INTEGER) AS he
FROM u"""
