"""Reports for the people who run ad campaigns: reach, pacing and the price of winning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.metrics import is_bid, is_win
from bidscope.functions.times import log_date, log_time_sql
from bidscope.operators.identity import ANCHOR, IDENTITY_COMPONENTS_SQL, anchored, ids_sql
from bidscope.operators.joins import join_groups
from bidscope.session import materialize, run_dir


def order_reach_frequency(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ad order, how many persons saw its ads exactly once, twice and so on.

    Impressions are counted per order and first device ID before the IDs' persons are
    looked up. Impressions without an ID belong to nobody and are left out.
    """
    seen = (F.col("requestmode") == 2) & (F.col("iseffective") == 1) & (F.col("adorderid") != 0)
    per_id = anchored(log.where(seen)).groupBy(F.col(ANCHOR).alias("id"), "adorderid").agg(F.count(F.lit(1)).alias("_seen"))
    per_person = per_id.join(labels, "id").groupBy("adorderid", "person_id").agg(F.sum("_seen").alias("frequency"))
    return per_person.groupBy("adorderid", "frequency").agg(F.count(F.lit(1)).alias("persons"))


def order_spend_pacing(log: DataFrame) -> DataFrame:
    """Each ad order's wins and spend per day with its running total, from its first win to the last day of any order.

    Days without a win have rows too. Wins whose time can't be read have no day and are
    left out. Only one row per order and winning day is numbered and spread over the
    idle days after it; the log itself is read once.
    """
    wins = log.where(is_win()).select("adorderid", "winprice", log_date(F.col("requestdate")).alias("_day"))
    daily = wins.where(F.col("_day").isNotNull()).groupBy("adorderid", "_day")
    daily = daily.agg(F.count(F.lit(1)).alias("wins"), (F.sum("winprice") / 1000).alias("win_spend"))
    daily = materialize(daily, f"{run_dir(log.sparkSession, 'order_spend_pacing')}/daily")
    last_day = F.lit(daily.agg(F.max("_day")).first()[0])
    order = Window.partitionBy("adorderid").orderBy("_day")
    until = F.coalesce(F.date_sub(F.lead("_day").over(order), 1), last_day)
    running = F.sum("win_spend").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = daily.withColumns({"_until": until, "total_spend": running})
    days = spans.withColumn("_date", F.explode(F.sequence("_day", "_until")))
    won = F.col("_date") == F.col("_day")
    return days.select(
        "adorderid",
        F.date_format("_date", "yyyy-MM-dd").alias("log_date"),
        F.when(won, F.col("wins")).otherwise(F.lit(0)).cast("long").alias("wins"),
        F.when(won, F.col("win_spend")).otherwise(F.lit(0.0)).alias("win_spend"),
        "total_spend",
    )


def _pool(bids: np.ndarray, wins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For prices in rising order, the first price's place in each price's pool, and the pool's share of wins.

    Neighbours whose shares fall are pooled until the shares rise from pool to pool.
    Shares are compared as products of whole numbers.
    """
    pools: list[tuple[int, int, int]] = []
    for place, (tried, won) in enumerate(zip(bids.tolist(), wins.tolist(), strict=True)):
        while pools and pools[-1][2] * tried >= won * pools[-1][1]:
            place, before, before_won = pools.pop()
            tried, won = tried + before, won + before_won
        pools.append((place, tried, won))
    starts = np.array([p[0] for p in pools])
    sizes = np.diff(np.append(starts, len(bids)))
    return np.repeat(starts, sizes), np.repeat([won / tried for _, tried, won in pools], sizes)


def win_chance_by_bid_price(log: DataFrame) -> DataFrame:
    """Per ad slot type and bid price, the bids and wins, and the chance of winning on a curve that never falls.

    The curve is the closest such one to the outcomes of all bids, by squared distance.
    Prices are pooled in two steps: first within stretches of neighbouring prices, many
    at a time, then the pools of a slot type together, which are far fewer. Pooling in
    parts first leads to the same curve. Bids at a NaN price are left out.
    """
    work = run_dir(log.sparkSession, "win_chance_by_bid_price")
    bids = log.where(is_bid() & ~F.isnan("bidprice"))
    counted = bids.groupBy("adspacetype", "bidprice").agg(F.count(F.lit(1)).alias("bids"), F.count_if(is_win()).alias("wins"))
    ordered = counted.repartitionByRange("adspacetype", "bidprice").sortWithinPartitions("adspacetype", "bidprice")

    def pool_stretches(batches):
        for batch in batches:
            for _, stretch in batch.groupby("adspacetype", sort=False):
                starts, _ = _pool(stretch["bids"].to_numpy(), stretch["wins"].to_numpy())
                yield stretch.assign(pool=stretch["bidprice"].to_numpy()[starts])

    def pool_slot(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        return pools[["adspacetype", "pool"]].assign(win_chance=_pool(pools["bids"].to_numpy(), pools["wins"].to_numpy())[1])

    stretches = ordered.mapInPandas(pool_stretches, "adspacetype int, bidprice double, bids long, wins long, pool double")
    stretches = materialize(stretches, f"{work}/stretches")
    pools = stretches.groupBy("adspacetype", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    curve = pools.groupBy("adspacetype").applyInPandas(pool_slot, "adspacetype int, pool double, win_chance double")
    return join_groups(stretches, curve, ["adspacetype", "pool"]).select("adspacetype", "bidprice", "bids", "wins", "win_chance")


# DuckDB statements of what these queries return, used to test them.
ORDER_REACH_FREQUENCY_SQL = f"""
WITH seen AS (SELECT l.person_id, a.adorderid, count(*) AS frequency
  FROM ad_log a JOIN ({IDENTITY_COMPONENTS_SQL}) l ON ({ids_sql()})[1] = l.id
  WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0 GROUP BY l.person_id, a.adorderid)
SELECT adorderid, frequency, count(*) AS persons FROM seen GROUP BY adorderid, frequency"""

ORDER_SPEND_PACING_SQL = f"""
WITH wins AS (SELECT adorderid, winprice, CAST({log_time_sql('requestdate')} AS DATE) AS day FROM ad_log
  WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0),
days AS (SELECT adorderid, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM wins), INTERVAL 1 DAY)) AS DATE) AS day
  FROM wins WHERE day IS NOT NULL GROUP BY adorderid)
SELECT d.adorderid, strftime(d.day, '%Y-%m-%d') AS log_date,
  (SELECT count(*) FROM wins w WHERE w.adorderid = d.adorderid AND w.day = d.day) AS wins,
  coalesce((SELECT sum(winprice) FROM wins w WHERE w.adorderid = d.adorderid AND w.day = d.day), 0) / 1000 AS win_spend,
  (SELECT sum(winprice) FROM wins w WHERE w.adorderid = d.adorderid AND w.day <= d.day) / 1000 AS total_spend
FROM days d"""
