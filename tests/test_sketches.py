"""Approximate aggregates checked against exact answers and their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.functions.ids import primary_id
from bidscope.functions.text import not_blank
from bidscope.operators import sketches, tags
from bidscope.plans import jobs


def test_distinct_devices_within_five_percent(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    exact = {r.appid: r.n for r in log.where("appid IS NOT NULL").groupBy("appid").agg(F.countDistinct(primary_id()).alias("n")).collect()}
    for r in jobs.approx_distinct_devices_by_app(spark, sf001).collect():
        assert abs(r.devices - exact[r.appid]) <= 0.05 * exact[r.appid]


def test_distinct_users_within_five_percent(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    user = F.when(not_blank(F.col("userid")), F.col("userid"))
    exact = {
        r.provincename: r.n
        for r in log.where("provincename IS NOT NULL").groupBy("provincename").agg(F.countDistinct(user).alias("n")).collect()
    }
    got = jobs.approx_distinct_users_by_province(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.users - exact[r.provincename]) <= 0.05 * exact[r.provincename]


def test_quantiles_within_rank_error(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_log.parquet").where("ispname IS NOT NULL")
    values: dict[str, list[float]] = {}
    for r in log.select("ispname", "bidfloor").collect():
        values.setdefault(r.ispname, []).append(r.bidfloor)
    for r in sketches.approx_bidfloor_quantiles_by_carrier(log).collect():
        xs = values[r.ispname]
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def _exact_keyword_counts(spark, base):
    log = spark.read.parquet(f"{base}/ad_log.parquet")
    stops = spark.read.parquet(f"{base}/stop_word_lines.parquet").select(F.col("value").alias("word"))
    rows = tags.tag_keywords(log, stops).groupBy("tag").count().collect()
    return {r.tag: r["count"] for r in rows}


def test_heavy_hitters_bounds(spark, sf001):
    exact = _exact_keyword_counts(spark, sf001)
    total = sum(exact.values())
    got = {r.tag: r.estimate for r in jobs.approx_top_keyword_tags(spark, sf001).collect()}
    for tag, f in exact.items():
        if f >= 0.01 * total:
            assert tag in got
        if f < 0.005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total


def test_heavy_hitters_under_eviction(spark):
    # A skewed token stream with far more distinct tokens than counters.
    words = ["hot1"] * 300 + ["hot2"] * 200 + [f"w{i:05d}" for i in range(3000)]
    rows = [("|".join(words[i : i + 7]),) for i in range(0, len(words), 7)]
    log = spark.createDataFrame(rows, "keywords string").repartition(4)
    stops = spark.createDataFrame([], "word string")
    total = len(words)
    got = {r.tag: r.estimate for r in tags.approx_top_keyword_tags(log, stops, support=0.05, counters=40).collect()}
    assert set(got) == {"Khot1", "Khot2"}
    assert abs(got["Khot1"] - 300) <= total / 41 and abs(got["Khot2"] - 200) <= total / 41


def test_rows_without_a_price_count_as_rows_only(spark):
    nan = float("nan")
    log = spark.createDataFrame([("a", 1.0), ("a", nan), ("b", nan)], "ispname string, bidfloor double")
    rows = {tuple(r) for r in sketches.approx_bidfloor_quantiles_by_carrier(log).collect()}
    assert rows == {("a", 2, 1.0, 1.0, 1.0), ("b", 1, None, None, None)}
