"""Per-record renderings and per-user profiles on hand-made rows and the tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bidscope.operators import records, users
from bidscope.plans import jobs
from tests.conftest import make_log


def test_keyword_counts_text(spark):
    log = make_log(spark, [{"keywords": "a|b|a"}, {"keywords": ""}, {"keywords": "a|"}, {"keywords": None}])
    got = [r.keywords for r in records.record_keywords(log).collect()]
    assert got == ["(K a:2,b:1)", " ", "(K :1,a:1)"]


def test_id_labels_keep_empty_and_null(spark):
    log = make_log(spark, [{"imei": "", "mac": " ", "idfa": None, "imeisha1": "h"}])
    row = records.record_id_labels(log).first()
    assert (row.imei, row.mac, row.idfa, row.imeisha1) == ("", "(MC ,0)", None, "(IMh,0)")


def test_tag_line_layout_and_sentinels(spark):
    log = make_log(
        spark,
        [
            {"imei": "i1", "keywords": "k", "client": 2, "adspacetype": 123, "ispname": "联通", "userid": "u1",
             "appname": "A", "provincename": "P", "cityname": None},
            {"imei": "i1", "keywords": "k", "userid": ""},
        ],
    )
    rows = records.record_tag_lines(log).collect()
    line = rows[0].biaoqian
    assert line.startswith("(IMi1,0)" + "," * 14 + ",(K k:1),(D00030002,1),(D00020005,1),(D00010002,1),(CN0,1),(LC123,1)")
    assert line.endswith(",(LN,1),(APPA,1),(ZPP,1)")
    assert rows[1].biaoqian == " "
    assert rows[0].ID == rows[1].ID


def test_numbering_is_dense_and_ordered(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_log.parquet").select("sessionid", "userid")
    numbered = records.number_records(log, tempfile.mkdtemp(prefix="bidscope-num-") + "/n", partitions=5)
    rows = sorted(numbered.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(1, log.count() + 1))
    keys = [((r.userid is not None), (r.userid or "").encode("utf-8"), r.sessionid.encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_preview_is_seeded_subset(spark, sf0001):
    a = jobs.preview_random_records(spark, sf0001, n=20, seed=7).collect()
    b = jobs.preview_random_records(spark, sf0001, n=20, seed=7).collect()
    assert len(a) == 20 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    lines = records.record_tag_lines(spark.read.parquet(f"{sf0001}/ad_log.parquet"))
    assert spark.createDataFrame(a, lines.schema).exceptAll(lines).count() == 0


def test_user_keywords_bounds(spark):
    rows = []
    for user, n in [("u2", 2), ("u3", 3), ("u8", 8), ("u9", 9)]:
        rows.append({"userid": user, "keywords": "|".join(f"t{i}" for i in range(n))})
    rows += [{"userid": "ux", "keywords": "a|b"}, {"userid": "ux", "keywords": "a|b"}, {"userid": "ux", "keywords": ""}]
    rows += [{"userid": "", "keywords": "a|b|c"}]
    got = {r.userid: r.keywords for r in users.user_keywords(make_log(spark, rows)).collect()}
    assert set(got) == {"u3", "u8", "ux"}
    assert got["ux"] == "K a:1,b:1"
    assert got["u3"] == "K t0:1,t1:1,t2:1"


def test_user_keywords_of_busy_and_odd_users(spark):
    busy = [{"userid": "busy", "keywords": f"a|t{i}"} for i in range(200)]
    # Many strings of eight tokens, the empty one among them, so the user stays.
    steady = [{"userid": "steady", "keywords": "|".join(["", *(f"s{(i >> k) % 2 * 4 + k}" for k in range(3)), "z"])} for i in range(8)] * 2
    odd = [{"userid": " ", "keywords": " |A|a|a"}, {"userid": " ", "keywords": None}, {"userid": None, "keywords": "a|b|c"}]
    empty = [{"userid": "empty", "keywords": "||"}, {"userid": "two", "keywords": "x||x"}, {"userid": "none", "keywords": None}]
    log = make_log(spark, busy + steady + odd + empty).repartition(7)
    got = {r.userid: r.keywords for r in users.user_keywords(log).collect()}
    assert got == {"steady": "K s0:4,s1:4,s2:4,s4:4,s5:4,s6:4,z:8", " ": "K  :1,A:1,a:2"}


def test_user_tag_counts_pair_counts(spark):
    rows = [{"userid": "u", "provincename": "P", "cityname": c, "adspacetype": 1} for c in ("A", "A", "B")]
    rows.append({"userid": None, "provincename": "P"})
    got = {(r.family, r.tag, r.tag2): r.num for r in users.user_tag_counts(make_log(spark, rows)).collect()}
    assert got[("region", "ZPP", "ZCA")] == 2 and got[("region", "ZPP", "ZCB")] == 1
    assert got[("slot", "LC01", "LN")] == 3 and got[("channel", "CN0", None)] == 3


def test_device_labels(spark):
    rows = [{"userid": "u", "client": c, "networkmannername": n, "ispname": i} for c, n, i in [(1, "Wifi", "移动"), (5, "5G", "x")]]
    got = sorted(map(tuple, users.device_label_vocabulary(make_log(spark, rows)).collect()))
    assert got == [
        ("carrier", "_ D00030004"),
        ("carrier", "移 动 D00030001"),
        ("network", "WIFI D00020001"),
        ("network", "_   D00020005"),
        ("os", "1 Android D00010001"),
    ]


def test_wide_profile_line(spark):
    ts = dt.datetime(2026, 3, 2)
    answer = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Z"}]}}}'
    responses = spark.createDataFrame([("116.000000,39.000000", answer, ts)], "location string, body string, fetched_at timestamp")
    log = make_log(
        spark,
        [
            {"userid": "u", "keywords": "a|b|c", "client": 1, "long": "116", "lat": "39", "appname": "A",
             "provincename": "P", "cityname": "C"},
            {"userid": "v", "keywords": "a"},
        ],
    )
    rows = users.user_profile_wide(log, responses).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.keywords == "K a:1,b:1,c:1" and r.areas == "Z" and r.os == "1 Android D00010001"
    assert r.biaoqian == (
        "userid :u K a:1,b:1,c:1:_ D00030004:_   D00020005:1 Android D00010001:CN0 -> 1:LN -> 1:LC00 -> 1"
        ":APPA -> 1:ZPP -> 1:ZCC -> 1:Z"
    )


def test_wide_profile_has_one_row_per_kept_user(spark, sf001):
    wide = jobs.user_profile_wide(spark, sf001)
    kept = jobs.user_keywords(spark, sf001)
    assert wide.count() == kept.count() == wide.select("userid").distinct().count()
    assert wide.where(F.col("areas").isNull()).count() == 0


def test_keyword_items_sort_as_whole_items(spark):
    log = make_log(spark, [{"keywords": "ab|ab1|ab"}])
    assert records.record_keywords(log).first()["keywords"] == "(K ab1:1,ab:2)"


def test_preview_does_not_depend_on_file_splits(spark, sf0001):
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = sorted(map(tuple, jobs.preview_random_records(spark, sf0001, n=20, seed=7).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert sorted(map(tuple, jobs.preview_random_records(spark, sf0001, n=20, seed=7).collect())) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
