"""Funnel, count and rate reports on hand-made rows, and laws on the real tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from bidscope.operators import counts, funnel, rates
from bidscope.plans import jobs
from tests.conftest import make_log


def test_request_metrics_by_process_node(spark):
    log = make_log(spark, [{"provincename": f"P{n}", "requestmode": 1, "processnode": n} for n in (1, 2, 3, 4)])
    got = {r.provincename: (r.raw_requests, r.valid_requests, r.ad_requests) for r in funnel.funnel_by_region(log).collect()}
    assert got == {"P1": (1, 0, 0), "P2": (1, 1, 0), "P3": (1, 1, 1), "P4": (0, 0, 0)}


def test_auction_metrics(spark):
    flags = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "winprice": 2000.0, "adpayment": 500.0}
    log = make_log(
        spark,
        [
            {**flags, "provincename": "A", "adorderid": 7},
            {**flags, "provincename": "B", "adorderid": 0},
            {**flags, "provincename": "C", "adorderid": 7, "isbid": 0},
        ],
    )
    got = {r.provincename: (r.bids, r.wins, r.win_spend, r.ad_payment) for r in funnel.funnel_by_region(log).collect()}
    assert got == {"A": (1, 1, 2.0, 0.5), "B": (1, 0, 0.0, 0.0), "C": (0, 0, 0.0, 0.0)}


def test_app_resolution(spark):
    apps = spark.createDataFrame([("ap1", "Catalog")], "appid string, appname string")
    log = make_log(
        spark,
        [
            {"appid": "ap1", "appname": "Logged"},
            {"appid": "ap1", "appname": " \t"},
            {"appid": "ap9", "appname": None},
        ],
    )
    got = sorted(r.resolved_appname for r in funnel.resolve_app_names(log, apps).collect())
    assert got == ["Catalog", "Logged", "unknow"]


def test_hour_groups_malformed_times_as_null(spark):
    log = make_log(
        spark,
        [{"requestdate": d} for d in ["2026-03-02 10:15:00", "2026-02-30 10:00:00", "2026-3-2 10:00:00", "2026-03-02 10:59:59"]],
    )
    got = {r.hour: r.raw_requests for r in funnel.funnel_by_hour(log.withColumn("requestmode", F.lit(1))).collect()}
    assert set(got) == {"2026-03-02 10", None}


def test_region_and_app_totals_agree(spark, sf001):
    metrics = ["raw_requests", "valid_requests", "ad_requests", "impressions", "clicks", "bids", "wins"]
    region = jobs.funnel_by_region(spark, sf001).agg(*[F.sum(m) for m in metrics]).first()
    app = jobs.funnel_by_app(spark, sf001).agg(*[F.sum(m) for m in metrics]).first()
    hour = jobs.funnel_by_hour(spark, sf001).agg(*[F.sum(m) for m in metrics]).first()
    assert tuple(region) == tuple(app) == tuple(hour)
    r = jobs.funnel_by_region(spark, sf001).collect()
    assert all(x.raw_requests >= x.valid_requests >= x.ad_requests and x.bids >= x.wins for x in r)


def test_text_lines_print_metrics_as_decimals(spark):
    log = make_log(spark, [{"provincename": "P", "cityname": None, "requestmode": 1, "processnode": 3}])
    line = funnel.funnel_text_lines(funnel.funnel_by_region(log), funnel.region_label()).first().value
    assert line == "(P,null),1.0,1.0,1.0,0.0,0.0,0.0,0.0,0.0,0.0"


def _rate_log(spark, groups: dict[str, list[int]], key: str = "ispname"):
    rows = []
    for name, models in groups.items():
        rows += [{key: name, "putinmodeltype": m, "bidfloor": 10.0} for m in models]
    return make_log(spark, rows)


def test_rate_percentages_and_absent_groups(spark):
    log = _rate_log(spark, {"a": [1, 1, 0], "b": [1], "c": [0], "d": [10], "e": [2], "f": [1] * 80 + [0] * 23})
    got = {r.ispname: (r.open, r.point, r.pointlv, r.adPrice) for r in rates.rate_report(log, "ispname").collect()}
    assert got == {
        "a": (2, 1, "50.0%", 10),
        "b": (1, None, None, 10),
        "d": (1, 1, "100.0%", 10),
        "f": (80, 23, "28.7%", 10),
    }


def test_province_needs_both_counts(spark):
    log = _rate_log(spark, {"only_open": [1], "both": [1, 0]}, key="provincename")
    got = [(r.provincename, r.cityname) for r in rates.rate_by_province(log).collect()]
    assert got == [("both", " ")]


def test_region_ranking_puts_subtotal_between_empty_and_named_cities(spark):
    rows = []
    for city in ["", "A", " "]:
        rows += [{"provincename": "P", "cityname": city, "putinmodeltype": m} for m in (1, 0)]
    ranked = rates.rate_region_ranked(make_log(spark, rows)).collect()
    order = [(r.cityname, r.he, r.open) for r in sorted(ranked, key=lambda r: r.he)]
    assert order == [("", 1, 1), (" ", 2, 3), (" ", 3, 1), ("A", 4, 1)]


def test_rollup_total_and_pivot(spark):
    log = make_log(spark, [{"mediatype": m, "cityname": "c", "provincename": "p", "appname": "x"} for m in (1, 1, 2)])
    got = {r.mediatype: r["count"] for r in counts.media_type_rollup(log).collect()}
    assert got == {1: 2, 2: 1, None: 3}
    assert counts.city_pivot(log, [("p", "x"), ("p", None)]).collect()[0][1:] == (3, None)


def test_pivot_keeps_pairs_apart_and_has_no_bound(spark):
    log = make_log(spark, [{"cityname": "c", "provincename": p, "appname": a} for p, a in (("a/b", "c"), ("a", "b/c"), ("a", None), ("a", "null"))])
    pairs = counts.city_pivot(log).first()["pairs"]
    assert [tuple(p) for p in pairs] == [("a", None, 1), ("a", "b/c", 1), ("a", "null", 1), ("a/b", "c", 1)]
    many = spark.range(12_000).selectExpr("'c' as cityname", "'p' as provincename", "cast(id as string) as appname")
    assert len(counts.city_pivot(many).first()["pairs"]) == 12_000


def test_metric_text_has_no_exponent(spark):
    values = spark.createDataFrame([(12345678.0,), (0.25,), (1e-5,), (0.0,)], "v double")
    assert [r[0] for r in values.select(funnel.decimal_text(F.col("v"))).collect()] == ["12345678.0", "0.25", "0.00001", "0.0"]


def test_json_lines_escape_text(spark):
    # Made-up names holding quote, backslash and control characters.
    log = make_log(spark, [{"provincename": 'a"b\\c\t\x01', "cityname": None}, {"provincename": "中", "cityname": ""}])
    lines = sorted(r.value for r in counts.region_count_json_lines(counts.region_counts(log)).collect())
    assert lines[0] == '{"ct":1,"provincename":"a\\"b\\\\c\\t\\u0001","cityname":null}'
    assert json.loads(lines[1]) == {"ct": 1, "provincename": "中", "cityname": ""}


def test_partitioned_json_written_per_region(spark, sf0001):
    result = jobs.region_counts_json(spark, sf0001)
    total = result.agg(F.sum("ct")).first()[0]
    assert total == spark.read.parquet(f"{sf0001}/ad_log.parquet").count()


def test_top_apps_is_bounded_and_ordered(spark, sf001):
    rows = jobs.top_apps_by_win_spend(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    spend = [(-r.win_spend, r.appid) for r in rows]
    assert spend == sorted(spend)


def test_sql_and_dataframe_region_counts_agree(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    a = counts.region_counts(log).collect()
    b = counts.region_counts_sql(log).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_partitioned_json_round_trip(spark, odd):
    import tempfile

    from bidscope.sinks import writers

    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    result = counts.region_counts(log)
    path = tempfile.mkdtemp(prefix="bidscope-json-") + "/counts"
    writers.write_partitioned_json(result, path)
    back = writers.read_partitioned_counts(spark, path)
    one_file = spark.read.text(path + "/*/*/*.json").first().value
    assert list(json.loads(one_file)) == ["ct"]

    def key(v):
        return None if v in ("", None) else v

    expected = {}
    for r in result.collect():
        k = (key(r.provincename), key(r.cityname))
        expected[k] = expected.get(k, 0) + r.ct
    got = {}
    for r in back.collect():
        k = (key(r.provincename), key(r.cityname))
        got[k] = got.get(k, 0) + r.ct
    assert got == expected
