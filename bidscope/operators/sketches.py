"""Dashboard aggregates with stated error bounds.

Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose
rank error bound is deterministic: each task keeps a fixed-size summary per
group and only summaries cross the shuffle.

Distinct counts must hold a relative error bound for every group, including
groups of a handful of devices, where a HyperLogLog estimate can be off by
one (a register collision is already 10% of 10). They are therefore counted
exactly with a two-level aggregate: distinct (group, value) pairs are formed
with map-side de-duplication and shuffled by the pair, which spreads a hot
group over all tasks, then counted per group. Only distinct pairs cross the
network, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.ids import primary_id
from bidscope.functions.text import blank_sql, not_blank
from bidscope.schema import ID_COLUMNS

# Quantile summary accuracy: rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _primary_id_sql() -> str:
    parts = ", ".join(f"CASE WHEN NOT {blank_sql(name)} THEN '{prefix}' || {name} END" for name, prefix in ID_COLUMNS)
    return f"coalesce({parts})"


def distinct_count_by(log: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per non-NULL ``key``: its row count and the exact number of distinct non-NULL ``value``."""
    rows = log.where(F.col(key).isNotNull()).select(key, value.alias("_v"))
    per_pair = rows.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count("_v").alias(name)
    )


def approx_distinct_devices_by_app(log: DataFrame) -> DataFrame:
    """Per appid: rows and distinct devices (primary IDs); rows without an ID add no device."""
    return distinct_count_by(log, "appid", primary_id(), "devices")


def approx_distinct_users_by_province(log: DataFrame) -> DataFrame:
    """Per province: rows and distinct non-blank userids."""
    return distinct_count_by(log, "provincename", F.when(not_blank(F.col("userid")), F.col("userid")), "users")


def approx_bidfloor_quantiles_by_carrier(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per carrier: its rows, and approximate 50th, 90th and 99th percentiles of the floor prices that are not NaN."""
    price = F.when(~F.isnan("bidfloor"), F.col("bidfloor"))
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return (
        log.where(F.col("ispname").isNotNull())
        .groupBy("ispname")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "ispname",
            "rows",
            F.col("_q").getItem(0).alias("p50"),
            F.col("_q").getItem(1).alias("p90"),
            F.col("_q").getItem(2).alias("p99"),
        )
    )


# DuckDB statements of the same counts (the counts are exact).
APPROX_DISTINCT_DEVICES_BY_APP_SQL = f"""
SELECT appid, count(*) AS rows, count(DISTINCT ({_primary_id_sql()})) AS devices
FROM ad_log WHERE appid IS NOT NULL GROUP BY appid"""

APPROX_DISTINCT_USERS_BY_PROVINCE_SQL = f"""
SELECT provincename, count(*) AS rows, count(DISTINCT CASE WHEN NOT {blank_sql('userid')} THEN userid END) AS users
FROM ad_log WHERE provincename IS NOT NULL GROUP BY provincename"""
