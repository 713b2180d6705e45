"""Results stay whole and exact when one app and one placeholder ID hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.operators import funnel, identity, tags
from tests.conftest import make_log


def _skewed_log(spark, n: int = 3000):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(
            {
                "appid": "hot" if hot else f"ap{i % 50}",
                "imei": "000000000000000" if hot else f"i{i % 400}",
                "mac": f"m{i % 700}",
                "requestmode": 1,
                "processnode": 1 + i % 3,
                "keywords": "news|sports" if hot else f"kw{i % 9}|kw{i % 5}x",
            }
        )
    return make_log(spark, rows).repartition(6)


def test_hot_app_funnel_totals(spark):
    log = _skewed_log(spark)
    apps = spark.createDataFrame([("hot", "Hot")], "appid string, appname string")
    report = {r.appname: r.raw_requests for r in funnel.funnel_by_app(log, apps).collect()}
    assert report["Hot"] == 1000
    assert sum(report.values()) == 3000


def test_placeholder_hub_components_and_weights(spark):
    log = _skewed_log(spark)
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    labels = identity.identity_components(log)
    weights = identity.person_tag_weights(log, apps, stops, labels)
    assert weights.agg(F.sum("weight")).first()[0] == tags.record_tags(log, apps, stops).count()
    hub = labels.where(F.col("id") == "IM000000000000000").first().person_id
    members = labels.where(F.col("person_id") == hub).count()
    assert members > 1
    assert labels.count() == labels.select("id").distinct().count()


def test_star_joins_split_a_dominant_id(spark):
    """With thresholds lowered to the size of the test, both joins of a round spread one ID's edges over tasks."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in low}
    # The hub is the smallest node of the first step and the largest of the second.
    edges = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 5 > 0, F.lit("hub")).otherwise(F.concat(F.lit("k"), F.col("id") % 999)).alias("hub"), F.col("id").cast("string").alias("leaf")
    )
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        for step, prefix in ((identity._large_star, "z"), (identity._small_star, "a")):
            star = step(edges.select(F.concat(F.lit(prefix), "leaf").alias("src"), F.col("hub").alias("dst")))
            star.collect()
            assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
