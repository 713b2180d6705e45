"""Identity resolution against a union-find, and the person-level profile laws."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from bidscope.functions.ids import id_list
from bidscope.operators import identity, tags
from bidscope.plans import jobs
from bidscope.sinks import profile_store
from bidscope.sources import dictionaries
from tests.conftest import make_log


def union_find_labels(groups: list[list[str]]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        for x in g:
            parent.setdefault(x, x)
        for x in g[1:]:
            a, b = find(g[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_small_graph_and_singletons(spark):
    labels = identity.connected_components(_edges(spark, [("a", "b"), ("b", "c"), ("d", "d")]))
    assert dict(map(tuple, labels.collect())) == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_repeated_reversed_and_half_links(spark):
    labels = identity.connected_components(_edges(spark, [("b", "a"), ("a", "b"), ("b", "a"), ("c", "c"), (None, "e"), ("f", None)]))
    assert sorted(map(tuple, labels.where("id IS NOT NULL").collect())) == [("a", "a"), ("b", "a"), ("c", "c"), ("e", "e"), ("f", "f")]
    assert [tuple(r) for r in labels.where("id IS NULL").collect()] == [(None, None)]


def test_long_chain_resolves_fully(spark):
    ids = [f"n{i:04d}" for i in range(1000)]
    pairs = [(ids[i + 1], ids[i]) for i in range(999)]
    labels = identity.connected_components(_edges(spark, pairs))
    assert labels.select("person_id").distinct().collect()[0][0] == "n0000"
    assert labels.count() == 1000


def test_finished_components_stay_out_of_later_rounds(spark, tmp_path):
    chain = [(f"n{i + 1:03d}", f"n{i:03d}") for i in range(99)]
    pairs = [(f"p{i:03d}b", f"p{i:03d}a") for i in range(500)]
    labels = dict(map(tuple, identity.connected_components(_edges(spark, chain + pairs), str(tmp_path)).collect()))
    assert labels == {n: "n000" for edge in chain for n in edge} | {n: a for b, a in pairs for n in (a, b)}
    later = spark.read.parquet(f"{tmp_path}/round-2")
    assert 0 < later.count() == later.where(F.col("src").startswith("n")).count()


def test_hash_colliding_ids_stay_apart(spark):
    log = make_log(spark, [{"imei": "Aa"}, {"imei": "BB"}])
    labels = dict(map(tuple, identity.identity_components(log).collect()))
    assert labels == {"IMAa": "IMAa", "IMBB": "IMBB"}


def test_persons_are_searched_and_numbered_by_hashes(spark, tmp_path):
    edges = _edges(spark, [("b", "a"), ("b", "a"), ("c", "b"), ("d", "d"), ("f", "e")])
    groups = identity.person_groups(edges, str(tmp_path))
    assert dict(groups.dtypes)["person_id"] == "bigint"
    assert {kind for _, kind in spark.read.parquet(f"{tmp_path}/components/input").dtypes} == {"bigint"}
    members = groups.groupBy("person_id").agg(F.array_sort(F.collect_list("id")).alias("ids")).collect()
    assert sorted(r.ids for r in members) == [["a", "b", "c"], ["d"], ["e", "f"]]
    assert sorted(r.person_id for r in identity.person_names(groups).collect()) == ["a", "d", "e"]


def test_labels_of_repeated_and_half_links(spark):
    labels = identity.person_labels(_edges(spark, [("b", "a"), ("b", "a"), ("c", "c"), (None, "e")])).collect()
    assert set(map(tuple, labels)) == {("a", "a"), ("b", "a"), ("c", "c"), ("e", "e"), (None, None)} and len(labels) == 5


def test_ids_that_share_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(identity, "_hashed", lambda column: F.length(column).cast("long"))
    labels = identity.person_labels(_edges(spark, [("b", "a"), ("d", "c"), ("e", "e")]))
    assert dict(map(tuple, labels.collect())) == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "e"}


def test_record_ids_order_and_blanks(spark):
    log = make_log(spark, [{"imei": "\t", "mac": "m", "idfamd5": "h", "androidid": " a"}, {}])
    got = [r.ids for r in identity.record_device_ids(log).collect()]
    assert got == [["MCm", "AD a", "IDh"], []]
    primary = [r.primary_id for r in identity.record_primary_id(log).collect()]
    assert primary == ["MCm", "其他"]


def test_components_match_union_find_on_tables(spark, sf001, odd):
    for base in (sf001, odd):
        log = spark.read.parquet(f"{base}/ad_log.parquet")
        groups = [r.ids for r in log.select(id_list().alias("ids")).where(F.size("ids") > 0).collect()]
        expected = union_find_labels(groups)
        got = dict(map(tuple, jobs.identity_components(spark, base).collect()))
        assert got == expected


def test_profile_weights_law(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    apps = dictionaries.load_app_dictionary(spark.read.parquet(f"{sf001}/app_catalog_lines.parquet"))
    stops = dictionaries.load_stop_words(spark.read.parquet(f"{sf001}/stop_word_lines.parquet"))
    weights = jobs.person_tag_weights(spark, sf001)
    with_id = log.where(F.size(id_list()) > 0)
    expected = tags.record_tags(with_id, apps, stops).count()
    assert weights.agg(F.sum("weight")).first()[0] == expected
    labels = jobs.identity_components(spark, sf001)
    zero = weights.where("weight = 0").select("person_id", F.col("tag").alias("id"))
    assert zero.exceptAll(labels.select("person_id", "id")).count() == 0
    assert weights.groupBy("person_id", "tag").count().where("count > 1").count() == 0


def test_record_counted_once_when_first_id_repeats(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    log = make_log(spark, [{"imei": "x", "imeimd5": "x"}])
    labels = identity.identity_components(log)
    weights = {r.tag: r.weight for r in identity.person_tag_weights(log, apps, stops, labels).collect()}
    assert weights["CN0"] == 1 and weights["IMx"] == 0


def test_records_get_their_person_before_tags_are_spread(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    labels = spark.createDataFrame([("IMx", "IMa"), ("IMa", "IMa")], "id string, person_id string")
    weights = identity.person_tag_weights(make_log(spark, [{"imei": "x"}, {"imei": "a"}]), apps, stops, labels)
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join Inner")
    assert {r.tag: r.weight for r in weights.where("person_id = 'IMa'").collect()}["CN0"] == 2


def test_component_sizes_cover_all_records(spark, odd):
    sizes = jobs.identity_component_sizes(spark, odd)
    log = spark.read.parquet(f"{odd}/ad_log.parquet")
    assert sizes.agg(F.sum("record_count")).first()[0] == log.where(F.size(id_list()) > 0).count()
    assert sizes.agg(F.sum("id_count")).first()[0] == jobs.identity_components(spark, odd).count()


def test_person_funnel_totals(spark, sf001):
    log = spark.read.parquet(f"{sf001}/ad_log.parquet").where(F.size(id_list()) > 0)
    per_person = jobs.funnel_by_person(spark, sf001).agg(F.sum("bids"), F.sum("raw_requests")).first()
    direct = log.agg(
        F.count_if((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)),
        F.count_if((F.col("requestmode") == 1) & F.col("processnode").isin(1, 2, 3)),
    ).first()
    assert tuple(per_person) == tuple(direct)


def test_snapshot_write_replaces_only_its_partition(spark):
    store = tempfile.mkdtemp(prefix="bidscope-store-") + "/profiles"
    old = spark.createDataFrame(
        [("IMa", "2026-02-16", "(x,1)", ["IMa"]), ("IMa", "2026-03-08", "(stale,1)", ["IMa"])],
        "person_id string, snapshot string, tags string, ids array<string>",
    )
    profile_store.seed_profile_store(old, store)
    new = spark.createDataFrame([("IMb", "2026-03-08", "(y,2)", ["IMb"])], "person_id string, snapshot string, tags string, ids array<string>")
    written = profile_store.write_profile_snapshot(new, store, new.first()["snapshot"])
    assert [(r.person_id, r.snapshot, r.tags, r.ids) for r in written.collect()] == [("IMb", "2026-03-08", "(y,2)", ["IMb"])]
    rows = sorted((r.person_id, r.snapshot, r.tags) for r in profile_store.read_profile_store(spark, store).collect())
    assert rows == [("IMa", "2026-02-16", "(x,1)"), ("IMb", "2026-03-08", "(y,2)")]


def test_profile_rendering_is_sorted(spark):
    weights = spark.createDataFrame([("IMa", "ZPb", 2), ("IMa", "APPx", 1), ("IMa", "IMa", 0)], "person_id string, tag string, weight bigint")
    labels = spark.createDataFrame([("IMa", "IMa"), ("MCz", "IMa")], "id string, person_id string")
    row = identity.person_profiles(weights, labels, "2026-03-08").first()
    assert row.tags == "(APPx,1),(IMa,0),(ZPb,2)" and row.ids == ["IMa", "MCz"]


def test_profiles_of_numbered_persons_are_named_by_their_first_id(spark):
    weights = spark.createDataFrame([(7, "APPx", 1), (7, "IMa", 0)], "person_id bigint, tag string, weight bigint")
    labels = spark.createDataFrame([("MCz", 7), ("IMa", 7)], "id string, person_id bigint")
    row = identity.person_profiles(weights, labels, "2026-03-08").first()
    assert (row.person_id, row.tags, row.ids) == ("IMa", "(APPx,1),(IMa,0)", ["IMa", "MCz"])


def test_payload_counts_each_record_once_on_its_first_id(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stops = spark.createDataFrame([], "word string")
    log = make_log(spark, [{"imei": "x", "mac": "y"}, {"mac": "y"}, {}])
    payload = {(r.id, r.tag): r.weight for r in identity.identity_payload(log, apps, stops).collect()}
    assert payload[("IMx", "CN0")] == 1 and payload[("MCy", "CN0")] == 1
    assert {i for i, _ in payload} == {"IMx", "MCy"}
