"""The nine funnel metrics as aggregate expressions.

Request counts follow the log's request mode (1) and how far the request got
(processnode 1..3); delivery counts need an effective impression (mode 2) or
click (mode 3); auction counts need an effective, billed bid, and a win also
needs an order. Money is logged in thousandths.

All nine are plain conditional sums, so Spark aggregates them partially on
the map side and they can be re-summed after any pre-aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "win_spend",
    "ad_payment",
]

COUNT_METRICS = METRIC_NAMES[:7]
MONEY_METRICS = METRIC_NAMES[7:]

METRIC_INPUT_COLUMNS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]


def is_bid() -> Column:
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)


def is_win() -> Column:
    return is_bid() & (F.col("iswin") == 1) & (F.col("adorderid") != 0)


def metric_conditions() -> dict[str, Column]:
    request = F.col("requestmode") == 1
    node = F.col("processnode")
    return {
        "raw_requests": request & node.isin(1, 2, 3),
        "valid_requests": request & node.isin(2, 3),
        "ad_requests": request & (node == 3),
        "impressions": (F.col("requestmode") == 2) & (F.col("iseffective") == 1),
        "clicks": (F.col("requestmode") == 3) & (F.col("iseffective") == 1),
        "bids": is_bid(),
        "wins": is_win(),
    }


def funnel_aggs() -> list[Column]:
    """Aggregates producing the nine metric columns from log rows."""
    cond = metric_conditions()
    win = is_win()
    aggs = [F.count_if(cond[name]).alias(name) for name in COUNT_METRICS]
    aggs.append((F.coalesce(F.sum(F.when(win, F.col("winprice"))), F.lit(0.0)) / 1000).alias("win_spend"))
    aggs.append((F.coalesce(F.sum(F.when(win, F.col("adpayment"))), F.lit(0.0)) / 1000).alias("ad_payment"))
    return aggs


def partial_funnel_aggs() -> list[Column]:
    """Per-row-group partial sums (money still in thousandths) that can be re-summed later."""
    cond = metric_conditions()
    win = is_win()
    aggs = [F.count_if(cond[name]).alias(name) for name in COUNT_METRICS]
    aggs.append(F.coalesce(F.sum(F.when(win, F.col("winprice"))), F.lit(0.0)).alias("win_spend_milli"))
    aggs.append(F.coalesce(F.sum(F.when(win, F.col("adpayment"))), F.lit(0.0)).alias("ad_payment_milli"))
    return aggs


def merge_partial_funnel_aggs() -> list[Column]:
    """Re-sum partial metric columns from ``partial_funnel_aggs`` into the final nine."""
    aggs = [F.sum(name).cast("bigint").alias(name) for name in COUNT_METRICS]
    aggs.append((F.sum("win_spend_milli") / 1000).alias("win_spend"))
    aggs.append((F.sum("ad_payment_milli") / 1000).alias("ad_payment"))
    return aggs


# DuckDB: the nine metrics over a log relation, for SQL test statements.
_WIN_SQL = "iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0"
FUNNEL_METRICS_SQL = f"""
    count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
    count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
    count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
    count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bids,
    count(*) FILTER (WHERE {_WIN_SQL}) AS wins,
    coalesce(sum(winprice) FILTER (WHERE {_WIN_SQL}), 0) / 1000 AS win_spend,
    coalesce(sum(adpayment) FILTER (WHERE {_WIN_SQL}), 0) / 1000 AS ad_payment"""
