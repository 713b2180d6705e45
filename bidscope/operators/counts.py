"""Record counts by dimension, a media-type rollup and a city pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def region_counts(log: DataFrame) -> DataFrame:
    """Records per (provincename, cityname), names verbatim, NULL its own group."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def region_counts_sql(log: DataFrame, view: str = "ad_log_view") -> DataFrame:
    """The same region counts through Spark SQL over a temporary view of ``log``."""
    log.createOrReplaceTempView(view)
    return log.sparkSession.sql(
        f"SELECT provincename, cityname, count(*) AS ct FROM {view} GROUP BY provincename, cityname"
    )


def region_count_json_lines(counts: DataFrame) -> DataFrame:
    """Each region count as ``{"ct":N,"provincename":"…","cityname":"…"}`` with JSON escaping."""
    obj = F.struct("ct", "provincename", "cityname")
    return counts.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def count_by(log: DataFrame, column: str) -> DataFrame:
    """Records per distinct value of ``column``, compared verbatim."""
    return log.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def media_type_rollup(log: DataFrame) -> DataFrame:
    """Records per media type plus a grand total whose mediatype is NULL."""
    return log.rollup("mediatype").agg(F.count(F.lit(1)).alias("count"))


def city_pivot(log: DataFrame, values: list[tuple[str | None, str | None]] | None = None) -> DataFrame:
    """Records per city, spread over (province, app) pairs.

    By default one row per city with ``pairs``, its pairs and their counts in
    order of province and app; there is no bound on their number. ``values``
    lists pairs that get a column each instead, named ``province/app``, NULL for
    none; two that would share a name keep their order.
    """
    pair = ["provincename", "appname"]
    if values is not None:
        cells = [F.count_if(F.col(pair[0]).eqNullSafe(F.lit(p)) & F.col(pair[1]).eqNullSafe(F.lit(a))) for p, a in values]
        named = [F.nullif(c, F.lit(0)).alias(f"{p}/{a}") for c, (p, a) in zip(cells, values, strict=True)]
        return log.groupBy("cityname").agg(*named)
    counted = log.groupBy("cityname", *pair).agg(F.count(F.lit(1)).alias("count"))
    return counted.groupBy("cityname").agg(F.array_sort(F.collect_list(F.struct(*pair, "count"))).alias("pairs"))


# DuckDB statements of what these queries return, used to test them.
REGION_COUNTS_SQL = "SELECT provincename, cityname, count(*) AS ct FROM ad_log GROUP BY provincename, cityname"
REGION_COUNTS_JSON_LINES_SQL = f"""
SELECT to_json({{'ct': ct, 'provincename': provincename, 'cityname': cityname}}) AS value FROM ({REGION_COUNTS_SQL})"""
COUNT_BY_OS_SQL = "SELECT client, count(*) AS count FROM ad_log GROUP BY client"
COUNT_BY_NETWORK_SQL = "SELECT networkmannername, count(*) AS count FROM ad_log GROUP BY networkmannername"
MEDIA_TYPE_ROLLUP_SQL = "SELECT mediatype, count(*) AS count FROM ad_log GROUP BY ROLLUP (mediatype)"
