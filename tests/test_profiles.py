"""Profiles carried forward, compared, stored and erased: plain-Python versions and the store's promises after a kill."""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidscope.functions.ids import primary_id
from bidscope.operators import erasure, geo, identity, profiles
from bidscope.plans import jobs
from bidscope.session import materialize, run_dir
from bidscope.sinks import profile_store
from tests.conftest import make_log

PROFILE = "person_id string, snapshot string, tags string, ids array<string>"


def new_store() -> str:
    return tempfile.mkdtemp(prefix="bidscope-store-") + "/profiles"


def stored(spark, store):
    return sorted((r.person_id, r.snapshot, r.tags) for r in profile_store.read_profile_store(spark, store).collect())


def test_a_killed_run_changes_nothing_and_the_next_succeeds(spark):
    store = new_store()
    old = spark.createDataFrame([("IMa", "s1", "(x,1)", ["IMa"]), ("IMa", "s2", "(y,1)", ["IMa"])], PROFILE)
    # Killed while a new store was filled: its folder is there, but no commit.
    profile_store._write_aside(old.limit(1), store)
    assert not profile_store.store_exists(spark, store)
    profile_store.seed_profile_store(old, store)
    before = stored(spark, store)
    assert before == [("IMa", "s1", "(x,1)"), ("IMa", "s2", "(y,1)")]
    # Killed between writing a snapshot and committing it.
    new = spark.createDataFrame([("IMb", "s2", "(z,3)", ["IMb"])], PROFILE)
    profile_store._write_aside(new, store)
    assert stored(spark, store) == before
    profile_store.write_profile_snapshot(new, store, "s2")
    assert stored(spark, store) == [("IMa", "s1", "(x,1)"), ("IMb", "s2", "(z,3)")]
    profile_store.write_profile_snapshot(new.limit(0), store, "s1")
    assert stored(spark, store) == [("IMb", "s2", "(z,3)")]


def parsed(tags):
    return [(e.rpartition(",")[0], int(e.rpartition(",")[2])) for e in tags[1:-1].split("),(")] if tags else []


def test_stored_tags_keep_commas_and_brackets(spark):
    texts = ["", "(a,1)", "(a,b,2),(c(d),3),(a,4)", "(,0)", "(K),(,5)"]
    rows = spark.createDataFrame([(str(i), "s", t, []) for i, t in enumerate(texts)], PROFILE)
    got = Counter(tuple(r) for r in profiles.stored_tags(rows.where("person_id <> '4'"), "person_id").collect())
    assert got == Counter((str(i), tag, n) for i, t in enumerate(texts[:4]) for tag, n in parsed(t))


def test_swapped_snapshots_swap_gained_and_lost(spark, sf0001):
    stores = spark.read.parquet(f"{sf0001}/profile_store.parquet")
    labels = sorted(r[0] for r in stores.select("snapshot").distinct().collect())
    forth, back = (profiles.profile_snapshot_changes(stores, *pair).collect() for pair in (labels[:2], labels[1::-1]))
    other = {"gained": "lost", "lost": "gained"}
    assert forth and sorted(map(tuple, forth)) == sorted((r.person_id, r.tag, other[r.change], r.weight) for r in back)
    assert {r.change for r in profiles.profile_snapshot_changes(stores, None, labels[0]).collect()} == {"gained"}


def merged_persons(groups):
    """Union of id lists that share an id; each id with the smallest of its union."""
    persons = {}
    for ids in groups:
        union = set(ids).union(*(persons[i] for i in ids if i in persons))
        persons.update(dict.fromkeys(union, union))
    return {i: min(union) for i, union in persons.items()}


def test_profiles_are_carried_forward(spark, sf0001):
    store = new_store()
    weights = {(r.person_id, r.tag): r.weight for r in jobs.accumulate_person_profiles(spark, sf0001, store=store).collect()}
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    last = [r for r in spark.read.parquet(f"{sf0001}/profile_store.parquet").collect() if r.snapshot == "2026-03-01"]
    records = [r.ids for r in identity.record_device_ids(log).collect() if r.ids]
    person = merged_persons(records + [[r.person_id, *r.ids] for r in last])
    expected = Counter({(p, i): 0 for i, p in person.items()})
    payload = identity.identity_payload(log, jobs.load_app_dictionary(spark, sf0001), jobs.load_stop_words(spark, sf0001))
    for r in payload.collect():
        expected[person[r.id], r.tag] += r.weight
    for r in last:
        for tag, n in parsed(r.tags):
            expected[person[r.person_id], tag] += n
    assert weights == dict(expected)
    written = profile_store.read_profile_store(spark, store)
    assert {r.snapshot for r in written.select("snapshot").distinct().collect()} == {"2026-02-16", "2026-02-23", "2026-03-01", "2026-03-09"}
    assert written.where("snapshot = '2026-03-09'").count() == len(set(person.values()))


def test_area_tags_enter_profiles(spark, sf0001):
    store = new_store()
    plain = {r.person_id: r for r in jobs.build_person_profiles(spark, sf0001, store=store).collect()}
    cached = {r.person_id: r for r in jobs.build_person_profiles_with_areas(spark, sf0001, store=store).collect()}
    fresh = {r.person_id: r for r in jobs.build_profiles_with_areas(spark, sf0001, store=store).collect()}
    assert {p: r.ids for p, r in plain.items()} == {p: r.ids for p, r in cached.items()} == {p: r.ids for p, r in fresh.items()}
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    for built, areas in ((cached, spark.read.parquet(f"{sf0001}/area_cache.parquet")), (fresh, jobs.refresh_area_cache(spark, sf0001))):
        tags = geo.tag_business_area(log.withColumn("sessionid", primary_id()).where("sessionid is not null"), areas)
        extra = tags.where("tag is not null").count()
        assert extra > 0
        total = {name: sum(n for r in rows.values() for _, n in parsed(r.tags)) for name, rows in (("plain", plain), ("built", built))}
        assert total["built"] - total["plain"] == extra


def test_seeds_count_equally_and_doubling_the_log_changes_nothing(spark, sf0001):
    once = {r.person_id: r.similarity for r in jobs.lookalike_audience(spark, sf0001).collect()}
    folder = run_dir(spark, "doubled_log")
    log = spark.read.parquet(f"{sf0001}/ad_log.parquet")
    log.union(log).write.parquet(f"{folder}/ad_log.parquet")
    for name in ("app_catalog_lines", "stop_word_lines"):
        materialize(spark.read.parquet(f"{sf0001}/{name}.parquet"), f"{folder}/{name}.parquet")
    twice = {r.person_id: r.similarity for r in jobs.lookalike_audience(spark, folder).collect()}
    assert once and twice == pytest.approx(once) and all(0 <= s <= 1 for s in once.values())


def test_no_lookalikes_without_seeds(spark):
    weights = spark.createDataFrame([("p", "a", 2)], "person_id string, tag string, weight long")
    assert profiles.lookalike_audience(weights, spark.createDataFrame([], "person_id string")).count() == 0
    alone = profiles.lookalike_audience(weights.union(spark.createDataFrame([("q", "b", 1)], weights.schema)), spark.createDataFrame([("p",)], "person_id string"))
    assert [tuple(r) for r in alone.collect()] == [("q", 0.0)]


def test_erasure_finds_ids_and_their_digests(spark):
    # Device ids made up for this test.
    digest = hashlib.md5(b"x1").hexdigest()
    log = make_log(spark, [{"imei": "x1"}, {"imeimd5": digest, "mac": "m"}, {"imeisha1": hashlib.sha1(b"x1").hexdigest()}, {"imei": "X1"}, {"mac": "m"}, {}, {"imei": "x1", "mac": "m"}])
    store = spark.createDataFrame([("IMx1", "s", "", []), ("MCq", "s", "", ["MCq", f"IM{digest}"]), ("MCq", "t", "", ["MCq"])], PROFILE)
    folder = run_dir(spark, "erasure_test")
    log, store = materialize(log.repartition(3), f"{folder}/log"), materialize(store, f"{folder}/store")
    requests = spark.createDataFrame([("IMx1",), ("MCm",), ("IMx1",), ("ADnone",)], "id string")
    kept, kept_store, report = erasure.forget_devices(log, store, requests)
    assert sorted(tuple(r) for r in report.collect()) == [("ADnone", 0, 0), ("IMx1", 4, 2), ("MCm", 3, 0)]
    assert kept.columns == log.columns and sorted(r.imei for r in kept.collect()) == ["", "X1"]
    assert [tuple(r) for r in kept_store.select("person_id", "snapshot").collect()] == [("MCq", "t")]
    again = erasure.forget_devices(materialize(kept, f"{folder}/kept"), materialize(kept_store, f"{folder}/kept_store"), requests)[2]
    assert again.agg(F.sum("log_rows"), F.sum("profile_rows")).first() == (0, 0)
