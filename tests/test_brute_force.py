"""Queries without DuckDB statements, checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json
import re

import pytest

from bidscope.operators import counts, geo, records
from bidscope.plans import jobs
from bidscope.schema import ID_COLUMNS

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_areas(body):
    """Area names of a geocoder answer, by walking the parsed JSON."""
    if body is None:
        return []
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if not isinstance(doc, dict):
        return []
    status = doc.get("status")
    if status is None or str(status) == "0":
        return []
    node = doc
    for key in ("regeocode", "addressComponent", "businessAreas"):
        if not isinstance(node, dict) or key not in node:
            return []
        node = node[key]
    if not isinstance(node, list):
        return []
    return [e["name"] for e in node if isinstance(e, dict) and isinstance(e.get("name"), str)]


def py_coordinate(text):
    if text is None:
        return 0.0
    t = text.strip(" \t\n\x0b\f\r")
    return float(t) if NUMBER.fullmatch(t) else 0.0


def py_geohash(lon: float, lat: float, chars: int = 6) -> str:
    """Textbook geohash by interval bisection, longitude first."""
    lo_lon, hi_lon, lo_lat, hi_lat = -180.0, 180.0, -90.0, 90.0
    bits, even = [], True
    while len(bits) < chars * 5:
        if even:
            mid = (lo_lon + hi_lon) / 2
            bits.append(1 if lon >= mid else 0)
            lo_lon, hi_lon = (mid, hi_lon) if lon >= mid else (lo_lon, mid)
        else:
            mid = (lo_lat + hi_lat) / 2
            bits.append(1 if lat >= mid else 0)
            lo_lat, hi_lat = (mid, hi_lat) if lat >= mid else (lo_lat, mid)
        even = not even
    return "".join(BASE32[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


def py_json_string(s):
    if s is None:
        return "null"
    short = {'"': '\\"', "\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\b": "\\b", "\f": "\\f"}
    out = []
    for ch in s:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_answer_parsing_matches_json_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{base}/geocode_responses.parquet")
    expected = sorted((r.location, tuple(py_areas(r.body))) for r in raw.collect())
    got = sorted((r.location, tuple(r.areas)) for r in geo.parse_geocode_areas(raw).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_geohash_cells_match_bisection(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{base}/ad_log.parquet")
    expected = []
    for r in log.select("sessionid", "long", "lat").collect():
        lon, lat = py_coordinate(r.long), py_coordinate(r.lat)
        if 73 <= lon <= 136 and 3 <= lat <= 53:
            expected.append((r.sessionid, py_geohash(lon, lat)))
    got = [(r.sessionid, r.geohash) for r in geo.record_geohash_cells(log).collect()]
    assert sorted(got) == sorted(expected)


def test_json_lines_match_escaper(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    tally = {}
    for r in log.select("provincename", "cityname").collect():
        tally[(r.provincename, r.cityname)] = tally.get((r.provincename, r.cityname), 0) + 1
    expected = sorted(
        '{"ct":%d,"provincename":%s,"cityname":%s}' % (n, py_json_string(p), py_json_string(c)) for (p, c), n in tally.items()
    )
    got = sorted(r.value for r in counts.region_count_json_lines(counts.region_counts(log)).collect())
    assert got == expected


def py_tag_line(r):
    def label(name, prefix):
        v = r[name]
        return None if v is None else ("" if v == "" else f"({prefix}{v},0)")

    parts = [label(n, p) for n, p in ID_COLUMNS]
    toks = r.keywords.split("|")
    counts_ = {}
    for t in toks:
        counts_[t] = counts_.get(t, 0) + 1
    kw = " " if r.keywords == "" else "(K " + ",".join(sorted((f"{t}:{n}" for t, n in counts_.items()), key=lambda x: x.encode("utf-8"))) + ")"
    parts.append(kw)
    isp = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}.get(r.ispname, "D00030004")
    net = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}.get(r.networkmannername, "D00020005")
    parts += [f"({isp},1)", f"({net},1)"]
    if 1 <= r.client <= 4:
        parts.append(f"(D0001000{r.client},1)")
    slot = str(r.adspacetype)
    slot = slot.rjust(2, "0") if len(slot) < 2 else slot
    parts += [f"(CN{r.adplatformproviderid},1)", f"(LC{slot},1)"]
    for prefix, v in (("LN", r.adspacetypename), ("APP", r.appname), ("ZP", r.provincename), ("ZC", r.cityname)):
        if v is not None:
            parts.append(f"({prefix}{v},1)")
    line = ",".join(p for p in parts if p is not None)
    return " " if r.userid == "" else line


def test_tag_lines_match_python_rendering(spark, odd):
    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    expected = sorted((r.sessionid, py_tag_line(r)) for r in log.where("keywords IS NOT NULL").collect())
    got = sorted((r.sessionid, r.biaoqian) for r in records.record_tag_lines(log).collect())
    assert got == expected


def test_profile_snapshot_renders_weights(spark, sf0001):
    profiles = {r.person_id: r for r in jobs.build_person_profiles(spark, sf0001, snapshot="2026-03-09").collect()}
    weights = {}
    for r in jobs.person_tag_weights(spark, sf0001).collect():
        weights.setdefault(r.person_id, []).append((r.tag, r.weight))
    assert set(profiles) == set(weights)
    for person, entries in weights.items():
        line = ",".join(f"({t},{w})" for t, w in sorted(entries, key=lambda e: e[0].encode("utf-8")))
        assert profiles[person].tags == line
        assert profiles[person].snapshot == "2026-03-09"
        assert profiles[person].ids == sorted((t for t, w in entries if w == 0), key=lambda x: x.encode("utf-8"))
