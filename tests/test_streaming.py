"""Streaming jobs end equal to their batch counterparts, across restarts and replays."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bidscope.operators import funnel, geo, identity
from bidscope.plans import jobs
from bidscope.sources import dictionaries, log_text
from bidscope.streaming import area_cache, profiles, reports
from tests.conftest import assert_same_rows, make_log, spark_rows


def _halves(df, order):
    keyed = df.withColumn("_o", order)
    mid = keyed.approxQuantile("_o", [0.5], 0.0)[0]
    return keyed.where(F.col("_o") <= mid).drop("_o"), keyed.where((F.col("_o") > mid) | F.col("_o").isNull()).drop("_o")


def test_region_funnel_stream_survives_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bidscope-stream-")
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    for part in _halves(lines, F.unix_micros(F.col("arrived_at").cast("timestamp")).cast("double")) + (lines.limit(0),):
        part.repartition(3).write.mode("append").parquet(f"{work}/landing")
        reports.start_funnel_stream(
            reports.log_line_stream(spark, f"{work}/landing", 2), reports.region_keys(), f"{work}/ckpt", f"{work}/report"
        ).awaitTermination()
    expected = funnel.funnel_by_region(log_text.ingest_log_lines(lines))
    assert_same_rows(spark_rows(reports.latest_report(spark, f"{work}/report")), spark_rows(expected))


def test_hour_funnel_stream_counts_late_lines_in_their_hour(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bidscope-stream-")
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    for part in _halves(lines, F.unix_micros(F.col("arrived_at").cast("timestamp")).cast("double")):
        part.write.mode("append").parquet(f"{work}/landing")
        reports.start_funnel_stream(
            reports.log_line_stream(spark, f"{work}/landing", 3), reports.hour_keys(), f"{work}/ckpt", f"{work}/report"
        ).awaitTermination()
    expected = funnel.funnel_by_hour(log_text.ingest_log_lines(lines))
    assert_same_rows(spark_rows(reports.latest_report(spark, f"{work}/report")), spark_rows(expected))


def test_area_cache_stream_equals_batch_refresh(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bidscope-stream-")
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    cache = spark.read.parquet(f"{sf0001}/area_cache.parquet")
    responses = spark.read.parquet(f"{sf0001}/geocode_responses.parquet")
    area_cache.prepare_cache(spark, cache, f"{work}/cache")
    for part in _halves(log, F.xxhash64("sessionid").cast("double")):
        part.write.mode("append").parquet(f"{work}/landing")
        area_cache.start_area_cache_stream(
            spark, area_cache.ad_log_stream(spark, f"{work}/landing", 1), responses, f"{work}/cache", f"{work}/w", f"{work}/ckpt"
        ).awaitTermination()
    got = [(r.geohash, tuple(r.areas)) for r in spark.read.parquet(f"{work}/cache").collect()]
    expected = [(r.geohash, tuple(r.areas)) for r in geo.refresh_area_cache(log, cache, responses).collect()]
    assert sorted(got) == sorted(expected)


def _profile_run(spark, batches, apps, stops):
    work = tempfile.mkdtemp(prefix="bidscope-stream-")
    for part in batches:
        part.write.mode("append").parquet(f"{work}/landing")
        profiles.start_profile_stream(
            area_cache.ad_log_stream(spark, f"{work}/landing", 1), apps, stops, f"{work}/state", f"{work}/ckpt"
        ).awaitTermination()
    return profiles.latest_profiles(spark, f"{work}/state")


def test_profile_stream_merges_persons_without_stale_rows(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    first = make_log(spark, [{"imei": "b", "mac": "a"}, {"imei": "c", "mac": "d"}])
    second = make_log(spark, [{"imei": "b", "mac": "d"}])
    got = _profile_run(spark, [first, second], apps, stops)
    persons = {r.person_id for r in got.collect()}
    assert persons == {"IMb"}
    weights = {r.tag: r.weight for r in got.collect()}
    assert weights["CN0"] == 3 and weights["MCa"] == 0 and weights["IMc"] == 0


def test_profile_stream_equals_batch_weights(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    apps = dictionaries.load_app_dictionary(spark.read.parquet(f"{sf0001}/app_catalog_lines.parquet"))
    stops = dictionaries.load_stop_words(spark.read.parquet(f"{sf0001}/stop_word_lines.parquet"))
    got = _profile_run(spark, list(_halves(log, F.xxhash64("sessionid").cast("double"))), apps, stops)
    expected = identity.person_tag_weights(log, apps, stops, identity.identity_components(log))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert_same_rows(spark_rows(got), spark_rows(jobs.person_tag_weights(spark, sf0001)))


def test_replayed_profile_batch_is_not_counted_twice(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    state = tempfile.mkdtemp(prefix="bidscope-state-")
    first = make_log(spark, [{"imei": "a", "mac": "b"}])
    second = make_log(spark, [{"imei": "c", "mac": "b"}])
    profiles.merge_batch(first, 0, apps, stops, state)
    profiles.merge_batch(second, 1, apps, stops, state)
    before = sorted(map(tuple, profiles.latest_profiles(spark, state).collect()))
    profiles.merge_batch(second, 1, apps, stops, state)
    after = sorted(map(tuple, profiles.latest_profiles(spark, state).collect()))
    assert before == after
    assert {r[0] for r in after} == {"IMa"}
    assert dict(((t, w) for _, t, w in after))["CN0"] == 2


def _data_files(folder):
    """Bucket of profiles to its data files."""
    found = {}
    for path in glob.glob(f"{folder}/profiles/run=*/bucket=*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(path)), set()).add(path)
    return found


def test_a_batch_leaves_the_files_of_other_buckets_alone(spark, monkeypatch):
    monkeypatch.setattr(profiles, "MAX_RUNS", 3)
    state = tempfile.mkdtemp(prefix="bidscope-state-")
    apps, stops = spark.createDataFrame([], "appid string, appname string"), spark.createDataFrame([], "word string")
    everyone = make_log(spark, [{"imei": f"x{i}", "mac": f"y{i}"} for i in range(60)])
    one = make_log(spark, [{"imei": "x7"}])
    profiles.merge_batch(everyone, 0, apps, stops, state)
    before = _data_files(state)
    for batch_id in range(1, 6):
        profiles.merge_batch(one, batch_id, apps, stops, state)
    after = _data_files(state)
    bucket = spark.createDataFrame([("IMx7",)], "id string").select(profiles._bucket("id")).first()[0]
    assert len(before) > 10 and {b for b in after if after[b] != before[b]} == {f"bucket={bucket}"}
    runs = profiles._State(spark, state, 5).runs
    assert max(map(len, runs.values())) <= 3
    rows = {(r.person_id, r.tag): r.weight for r in profiles.latest_profiles(spark, state).collect()}
    assert rows["IMx7", "CN0"] == 6 and rows["IMx8", "CN0"] == 1 and rows["IMx7", "MCy7"] == 0


def test_a_batch_that_failed_part_way_is_done_again(spark, monkeypatch):
    state = tempfile.mkdtemp(prefix="bidscope-state-")
    apps, stops = spark.createDataFrame([], "appid string, appname string"), spark.createDataFrame([], "word string")
    batch = make_log(spark, [{"imei": "a", "mac": "b"}])
    with monkeypatch.context() as m:
        m.setattr(profiles._State, "commit", lambda self, batch_id: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            profiles.merge_batch(batch, 0, apps, stops, state)
    assert profiles.latest_profiles(spark, state).count() == 0
    profiles.merge_batch(batch, 0, apps, stops, state)
    assert {(r.tag, r.weight) for r in profiles.latest_profiles(spark, state).collect()} >= {("CN0", 1), ("IMa", 0), ("MCb", 0)}


def test_replayed_report_batch_overwrites_its_partition(spark):
    work = tempfile.mkdtemp(prefix="bidscope-report-")
    publish = reports.report_publisher(f"{work}/report")
    batch = spark.createDataFrame([("P", 3)], "provincename string, raw_requests bigint")
    publish(batch, 0)
    publish(batch, 0)
    assert reports.latest_report(spark, f"{work}/report").collect() == [("P", 3)]
