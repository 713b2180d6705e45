"""Tag rules, geohash cells, geocoder answer parsing and the area cache."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidscope.operators import geo, tags
from bidscope.plans import jobs
from tests.conftest import make_log

APPS_SCHEMA = "appid string, appname string"


def _tags(df):
    return sorted(r.tag for r in df.collect())


def test_ad_slot_padding_and_cut_off(spark):
    log = make_log(spark, [{"adspacetype": t} for t in (0, -1, 9, 12, 123)])
    assert _tags(tags.tag_with(log, tags.STANDARD_RULES["ad_slot"])) == ["LC09", "LC12", "LC123"]


def test_network_codes_are_case_sensitive(spark):
    log = make_log(spark, [{"networkmannername": n} for n in ("Wifi", "WIFI", None, "4G")])
    assert _tags(tags.tag_with(log, tags.STANDARD_RULES["network"])) == ["D00020001", "D00020002", "D00020005", "D00020005"]


def test_keyword_length_and_stop_words(spark):
    stops = spark.createDataFrame([("stop",)], "word string")
    log = make_log(spark, [{"keywords": "ab|abc|abc|eightchr|ninechars|stop| abc"}, {"keywords": None}])
    assert _tags(tags.tag_keywords(log, stops)) == ["K abc", "Kabc", "Kabc", "Keightchr"]


def test_record_tags_union_and_null_keywords(spark):
    apps = spark.createDataFrame([("ap1", "Cat")], APPS_SCHEMA)
    stops = spark.createDataFrame([("zzz",)], "word string")
    log = make_log(
        spark,
        [
            {"appid": "ap1", "keywords": None, "provincename": "P", "cityname": " ", "adspacetype": 0},
            {"appid": "ap2", "appname": "N", "keywords": "zzz|yyy", "adspacetype": 3, "adspacetypename": "x"},
        ],
    )
    rows = tags.record_tags(log, apps, stops).collect()
    s0 = sorted(r.tag for r in rows if r.sessionid == "s0")
    s1 = sorted(r.tag for r in rows if r.sessionid == "s1")
    assert s0 == ["APPCat", "CN0", "D00010004", "D00020005", "D00030004", "ZPP"]
    assert s1 == ["APPN", "CN0", "D00010004", "D00020005", "D00030004", "Kyyy", "LC03", "LNx"]
    assert all(r.weight == 1 for r in rows)


def test_extra_rule_plugs_in(spark):
    apps = spark.createDataFrame([], APPS_SCHEMA)
    stops = spark.createDataFrame([], "word string")
    log = make_log(spark, [{"devicetype": 2}])

    def device_type_rule():
        return F.array(F.concat(F.lit("DT"), F.col("devicetype").cast("string")))

    got = _tags(tags.record_tags(log, apps, stops, extra_rules=[device_type_rule]))
    assert "DT2" in got


def test_keyword_counts_count_rows_once(spark):
    stops = spark.createDataFrame([], "word string")
    log = make_log(spark, [{"keywords": "abc|abc"}, {"keywords": "abc"}])
    row = tags.keyword_tag_counts(log, stops).first()
    assert (row.tag, row.occurrences, row.records) == ("Kabc", 3, 2)


@pytest.mark.parametrize(
    "lon, lat, inside",
    [("73", "3", True), ("136", "53", True), ("72.9", "3", False), ("", "", False), (" 116.4 ", "39.9", True), ("null", "1", False)],
)
def test_service_area(spark, lon, lat, inside):
    log = make_log(spark, [{"long": lon, "lat": lat}])
    assert (geo.points_in_service_area(log).count() == 1) == inside


@pytest.mark.parametrize(
    "lon, lat, cell",
    [("73", "3", "t8ecj4"), ("136", "53", "z12twb"), ("90", "45", "y00000"), ("116.397", "39.908", "wx4g09")],
)
def test_geohash_vectors(spark, lon, lat, cell):
    log = make_log(spark, [{"long": lon, "lat": lat}])
    assert geo.record_geohash_cells(log).first().geohash == cell


def test_lookup_keys_round_half_up(spark):
    log = make_log(spark, [{"long": "116.3971234565", "lat": "39.9"}, {"long": "116.39", "lat": "0"}, {"long": "1e1", "lat": "2"}])
    got = sorted(r.location for r in geo.geocode_request_keys(log).collect())
    assert got == ["10.000000,2.000000", "116.397123,39.900000"]


ANSWERS = [
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}', ["A", "B"]),
    ('{"status":0,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
    ('{"status":"1"}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},[],{"id":"1"},"x",{"name":7}]}}}', ["A"]),
    ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
    ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"', []),
    (None, []),
]


def test_parse_answers(spark):
    ts = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(f"k{i}", b, ts) for i, (b, _) in enumerate(ANSWERS)], "location string, body string, fetched_at timestamp")
    got = {r.location: r.areas for r in geo.parse_geocode_areas(df).collect()}
    assert got == {f"k{i}": areas for i, (_, areas) in enumerate(ANSWERS)}


def _answer(names):
    items = ",".join('{"name":"%s"}' % n for n in names)
    return '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[%s]}}}' % items


def test_cache_refresh_adds_only_new_answered_cells(spark):
    ts = dt.datetime(2026, 3, 2)
    log = make_log(spark, [{"long": "116.397", "lat": "39.908"}, {"long": "73", "lat": "3"}, {"long": "90", "lat": "45"}])
    cache = spark.createDataFrame([("wx4g09", ["Old"])], "geohash string, areas array<string>")
    responses = spark.createDataFrame(
        [
            ("116.397000,39.908000", _answer(["New"]), ts),
            ("73.000000,3.000000", _answer(["B"]), ts),
            ("73.000001,3.000000", _answer(["A"]), ts),
            ("90.000000,45.000000", _answer([]), ts),
        ],
        "location string, body string, fetched_at timestamp",
    )
    refreshed = geo.refresh_area_cache(log, cache, responses)
    got = {r.geohash: r.areas for r in refreshed.collect()}
    assert got == {"wx4g09": ["Old"], "t8ecj4": ["B"]}
    again = geo.refresh_area_cache(log, refreshed, responses)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, refreshed.collect()))


def test_refresh_job_keeps_existing_cache(spark, sf001):
    refreshed = jobs.refresh_area_cache(spark, sf001)
    cache = spark.read.parquet(f"{sf001}/area_cache.parquet")
    assert cache.exceptAll(refreshed).count() == 0
    assert refreshed.groupBy("geohash").count().where("count > 1").count() == 0
    assert refreshed.where(F.size("areas") == 0).count() == cache.where(F.size("areas") == 0).count()


def test_business_area_names_per_record(spark):
    ts = dt.datetime(2026, 3, 2)
    log = make_log(spark, [{"long": "116.397", "lat": "39.908"}, {"long": "0", "lat": "1"}])
    responses = spark.createDataFrame(
        [("116.397000,39.908000", _answer(["B", "A"]), ts), ("116.397000,39.908000", _answer(["A", ""]), ts)],
        "location string, body string, fetched_at timestamp",
    )
    got = [(r.sessionid, r.shangquan) for r in geo.record_business_areas(log, responses).collect()]
    assert got == [("s0", "A,B -> 1")]


def test_record_tags_can_add_area_tags(spark):
    apps = spark.createDataFrame([], APPS_SCHEMA)
    stops = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([("wx4g09", ["Mall", "Mall"])], "geohash string, areas array<string>")
    log = make_log(spark, [{"long": "116.397", "lat": "39.908"}])
    with_areas = _tags(tags.record_tags(log, apps, stops, area_cache=cache))
    without = _tags(tags.record_tags(log, apps, stops))
    assert sorted(set(with_areas) - set(without)) == ["Mall"] and len(with_areas) == len(without) + 2


def test_area_names_need_one_whole_json_value(spark):
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}'
    # Made-up answers: whole, followed by text, by a second value, by a closing bracket, and cut short.
    rows = spark.createDataFrame([(i, b) for i, b in enumerate([body, body + " x", body + "," + body, body + "}", body[:-1], None])], "i int, body string")
    assert [r.a for r in rows.select("i", geo.area_names(F.col("body")).alias("a")).orderBy("i").collect()] == [["A"], [], [], [], [], []]


def test_answers_with_repeated_keys_keep_their_areas(spark):
    areas = '"regeocode": {"addressComponent": {"businessAreas": [{"name": "A", "id": 1, "id": 2}, {"name": "B"}]}}'
    bodies = {"plain": "{" + areas + ', "status": "1"}', "twice": '{"info": "x", "info": "y", ' + areas + ', "status": "1"}', "more": "{" + areas + ', "status": "1"} {}'}
    rows = spark.createDataFrame([(k, b, None) for k, b in bodies.items()], "location string, body string, fetched_at timestamp")
    assert {r.location: r.areas for r in geo.parse_geocode_areas(rows).collect()} == {"plain": ["A", "B"], "twice": ["A", "B"], "more": []}
