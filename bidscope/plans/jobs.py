"""Runnable jobs: each reads the tables under ``base_dir`` and returns its result DataFrame.

A job is the unit a scheduler runs. It loads the log and the side inputs it
needs, applies the operators, writes any files the job is responsible for
(text reports, JSON folders, the refreshed cache, profile snapshots) into a
fresh folder under the shared checkpoint folder, and returns the result.
Results that are both written and returned are written once as Parquet and
read back, so they are computed once.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import (
    attribution,
    campaigns,
    click_model,
    counts,
    erasure,
    funnel,
    geo,
    identity,
    profiles,
    rates,
    records,
    sketches,
    tags,
    users,
)
from bidscope.session import materialize, run_dir, shared_dir
from bidscope.sinks import profile_store, writers
from bidscope.sources import dictionaries, log_text
from bidscope.sources.tables import read_log, read_table

DEFAULT_SNAPSHOT = "2026-03-08"
NEXT_SNAPSHOT = "2026-03-09"
PREVIEW_SEED = 20260308


def _apps(spark: SparkSession, base_dir: str) -> DataFrame:
    return dictionaries.load_app_dictionary(read_table(spark, base_dir, "app_catalog_lines"))


def _stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return dictionaries.load_stop_words(read_table(spark, base_dir, "stop_word_lines"))


# Ingest


def ingest_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines to the typed log, written as Snappy Parquet."""
    out = run_dir(spark, "ingest_log_lines")
    typed = log_text.ingest_log_lines(read_table(spark, base_dir, "log_lines"))
    writers.write_log_parquet(typed, f"{out}/ad_log")
    return spark.read.parquet(f"{out}/ad_log")


def log_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short raw lines, written to a quarantine folder."""
    out = run_dir(spark, "log_line_rejects")
    rejects = log_text.log_line_rejects(read_table(spark, base_dir, "log_lines"))
    return materialize(rejects, f"{out}/quarantine")


def log_field_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric log column: empty and unparsable values among the kept raw lines."""
    return log_text.log_field_parse_errors(read_table(spark, base_dir, "log_lines"))


def load_app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One app name per appid from the catalog text; later lines win."""
    return _apps(spark, base_dir)


def load_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The set of stop words, one per whole line."""
    return _stops(spark, base_dir)


# Funnel and count reports


def funnel_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region funnel, also written as '(province,city),m1,…' text lines."""
    out = run_dir(spark, "funnel_by_region")
    report = materialize(funnel.funnel_by_region(read_log(spark, base_dir)), f"{out}/report")
    writers.write_text_lines(funnel.funnel_text_lines(report, funnel.region_label()), f"{out}/lines")
    return report


def funnel_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """App funnel, also written as 'app,m1,…' text lines."""
    out = run_dir(spark, "funnel_by_app")
    report = materialize(funnel.funnel_by_app(read_log(spark, base_dir), _apps(spark, base_dir)), f"{out}/report")
    writers.write_text_lines(funnel.funnel_text_lines(report, funnel.app_label()), f"{out}/lines")
    return report


def resolve_app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's app name: logged, else from the catalog, else 'unknow'."""
    log = read_log(spark, base_dir).select("sessionid", "appid", "appname")
    return funnel.resolve_app_names(log, _apps(spark, base_dir)).select("sessionid", "appid", "resolved_appname")


def funnel_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine funnel metrics per hour of the request time."""
    return funnel.funnel_by_hour(read_log(spark, base_dir))


def top_apps_by_win_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten appids with the largest winning spend."""
    return funnel.top_apps_by_win_spend(read_log(spark, base_dir))


def region_counts_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region counts, also written as JSON in province/city folders."""
    out = run_dir(spark, "region_counts_json")
    result = materialize(counts.region_counts(read_log(spark, base_dir)), f"{out}/counts")
    writers.write_partitioned_json(result, f"{out}/json")
    return result


def region_counts_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region counts as JSON text lines, also written as text files."""
    out = run_dir(spark, "region_counts_json_lines")
    lines = materialize(counts.region_count_json_lines(counts.region_counts(read_log(spark, base_dir))), f"{out}/table")
    writers.write_text_lines(lines, f"{out}/lines")
    return lines


def count_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per client operating-system code."""
    return counts.count_by(read_log(spark, base_dir), "client")


def count_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per network name as logged."""
    return counts.count_by(read_log(spark, base_dir), "networkmannername")


def media_type_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per media type plus a grand total."""
    return counts.media_type_rollup(read_log(spark, base_dir))


def city_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per city, spread over its (province, app) pairs as a list of pairs and counts."""
    return counts.city_pivot(read_log(spark, base_dir))


# Rate reports


def rate_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per carrier name."""
    return rates.rate_report(read_log(spark, base_dir), "ispname")


def rate_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per network name."""
    return rates.rate_report(read_log(spark, base_dir), "networkmannername")


def rate_by_device_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per device type."""
    return rates.rate_report(read_log(spark, base_dir), "devicetype")


def rate_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per client operating-system code."""
    return rates.rate_report(read_log(spark, base_dir), "client")


def rate_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per logged app name."""
    return rates.rate_report(read_log(spark, base_dir), "appname")


def rate_by_media_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per media type."""
    return rates.rate_report(read_log(spark, base_dir), "mediatype")


def rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per request hour."""
    return rates.rate_by_hour(read_log(spark, base_dir))


def rate_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per province, where open and point rows both exist."""
    return rates.rate_by_province(read_log(spark, base_dir))


def rate_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery-rate report per province and city, where open and point rows both exist."""
    return rates.rate_by_city(read_log(spark, base_dir))


def rate_region_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """City rate rows and province subtotals, numbered per province by city name."""
    return rates.rate_region_ranked(read_log(spark, base_dir))


# Record tags


def tag_ad_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad slot type tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["ad_slot"])


def tag_ad_slot_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad slot name tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["ad_slot_name"])


def tag_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel (ad platform provider) tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["channel"])


def tag_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """App name tags per record, naming apps from the log or the catalog."""
    return tags.tag_app(read_log(spark, base_dir), _apps(spark, base_dir))


def tag_os(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating-system code tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["os"])


def tag_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network type code tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["network"])


def tag_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier code tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["carrier"])


def tag_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword tags per record, without short, long and stop words."""
    return tags.tag_keywords(read_log(spark, base_dir), _stops(spark, base_dir))


def tag_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city tags per record."""
    return tags.tag_with(read_log(spark, base_dir), tags.STANDARD_RULES["region"])


def record_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rule-based tags of every record."""
    return tags.record_tags(read_log(spark, base_dir), _apps(spark, base_dir), _stops(spark, base_dir))


def keyword_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and record counts of each keyword tag."""
    return tags.keyword_tag_counts(read_log(spark, base_dir), _stops(spark, base_dir))


def approx_top_keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent keyword tags with bounded-error counts."""
    return tags.approx_top_keyword_tags(read_log(spark, base_dir), _stops(spark, base_dir))


# Geography


def points_in_service_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose coordinates fall inside the service bounding box."""
    return geo.points_in_service_area(read_log(spark, base_dir))


def record_geohash_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 6-character geohash cell of each record in the service area."""
    return geo.record_geohash_cells(read_log(spark, base_dir))


def geocode_request_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-decimal 'long,lat' geocoder lookup key of each record."""
    return geo.geocode_request_keys(read_log(spark, base_dir))


def parse_geocode_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-area names of each raw geocoder answer."""
    return geo.parse_geocode_areas(read_table(spark, base_dir, "geocode_responses"))


def refresh_area_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refreshed area cache, written as a table."""
    out = run_dir(spark, "refresh_area_cache")
    refreshed = geo.refresh_area_cache(
        read_log(spark, base_dir),
        read_table(spark, base_dir, "area_cache"),
        read_table(spark, base_dir, "geocode_responses"),
    )
    return materialize(refreshed, f"{out}/area_cache")


def tag_business_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached business-area tags per record."""
    return geo.tag_business_area(read_log(spark, base_dir), read_table(spark, base_dir, "area_cache"))


def record_business_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct geocoded business areas per record, as 'A,B -> 1'."""
    return geo.record_business_areas(read_log(spark, base_dir), read_table(spark, base_dir, "geocode_responses"))


def funnel_by_business_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine funnel metrics per cached business area."""
    return geo.funnel_by_business_area(read_log(spark, base_dir), read_table(spark, base_dir, "area_cache"))


# Identity and person profiles


def record_device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's prefixed device IDs in priority order."""
    return identity.record_device_ids(read_log(spark, base_dir))


def record_primary_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's first device ID, or a placeholder."""
    return identity.record_primary_id(read_log(spark, base_dir))


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity graph edges from each record's first ID to each of its IDs."""
    return identity.identity_edges(read_log(spark, base_dir))


def _labels(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Person labels of every device ID, written once to the run folder."""
    return materialize(identity.identity_components(read_log(spark, base_dir)), f"{out}/labels")


def _groups(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Every device ID with the number of its person, written once to the run folder."""
    return materialize(identity.person_groups(identity.record_links(read_log(spark, base_dir))), f"{out}/groups")


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device ID with its person, the smallest ID of its component."""
    return _labels(spark, base_dir, run_dir(spark, "identity_components"))


def person_tag_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and tag, the summed tag weight; member IDs at weight 0."""
    labels = _labels(spark, base_dir, run_dir(spark, "person_tag_weights"))
    return identity.person_tag_weights(read_log(spark, base_dir), _apps(spark, base_dir), _stops(spark, base_dir), labels)


def _profile_store(spark: SparkSession, base_dir: str, store: str | None) -> str:
    """The lasting store, by default one in the shared folder for each ``base_dir``; filled from ``profile_store`` when it is new."""
    digest = sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    store = store or f"{shared_dir(spark)}/bidscope/profile_store/{digest}"
    profile_store.seed_profile_store(read_table(spark, base_dir, "profile_store"), store)
    return store


def _store_profiles(weights: DataFrame, labels: DataFrame, snapshot: str, store: str) -> DataFrame:
    """Renders the persons' profiles and puts them into the store as one snapshot."""
    stored = profile_store.write_profile_snapshot(identity.person_profiles(weights, labels, snapshot), store, snapshot)
    return stored.select("person_id", "snapshot", "tags", "ids")


def _build_profiles(spark: SparkSession, base_dir: str, snapshot: str, store: str | None, out: str, areas: DataFrame | None) -> DataFrame:
    log, labels = read_log(spark, base_dir), _groups(spark, base_dir, out)
    weights = identity.person_tag_weights(log, _apps(spark, base_dir), _stops(spark, base_dir), labels, areas)
    return _store_profiles(weights, labels, snapshot, _profile_store(spark, base_dir, store))


def build_person_profiles(
    spark: SparkSession, base_dir: str, snapshot: str = DEFAULT_SNAPSHOT, store: str | None = None
) -> DataFrame:
    """Tag records, resolve persons, sum tags per person and store the snapshot.

    ``store`` is the folder of the lasting profile store; by default one in the
    shared folder for each ``base_dir``. It is seeded from the earlier snapshots
    of ``profile_store`` when it does not exist yet. After that, a run replaces
    nothing but its own snapshot, and a killed run replaces nothing.
    """
    return _build_profiles(spark, base_dir, snapshot, store, run_dir(spark, "build_person_profiles"), None)


def build_person_profiles_with_areas(
    spark: SparkSession, base_dir: str, snapshot: str = NEXT_SNAPSHOT, store: str | None = None
) -> DataFrame:
    """``build_person_profiles`` with business-area tags from the area cache as it stands."""
    areas = read_table(spark, base_dir, "area_cache")
    return _build_profiles(spark, base_dir, snapshot, store, run_dir(spark, "build_person_profiles_with_areas"), areas)


def build_profiles_with_areas(
    spark: SparkSession, base_dir: str, snapshot: str = NEXT_SNAPSHOT, store: str | None = None
) -> DataFrame:
    """Refresh the area cache from geocoder answers and write it, then build profiles with its business-area tags."""
    return _build_profiles(
        spark, base_dir, snapshot, store, run_dir(spark, "build_profiles_with_areas"), refresh_area_cache(spark, base_dir)
    )


def accumulate_person_profiles(
    spark: SparkSession, base_dir: str, snapshot: str = NEXT_SNAPSHOT, store: str | None = None
) -> DataFrame:
    """Carry the last stored profiles forward: add the log's tags, relink persons, store the result; returns the tag weights."""
    out = run_dir(spark, "accumulate_person_profiles")
    log, stored = read_log(spark, base_dir), profiles.latest_before(read_table(spark, base_dir, "profile_store"), snapshot)
    labels = materialize(profiles.carried_labels(log, stored), f"{out}/labels")
    carried = profiles.carried_tag_weights(log, _apps(spark, base_dir), _stops(spark, base_dir), stored, labels)
    weights = materialize(carried, f"{out}/weights")
    _store_profiles(weights, labels, snapshot, _profile_store(spark, base_dir, store))
    return weights


def profile_snapshot_changes(spark: SparkSession, base_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Tags that each person gained or lost between two snapshots, by default the two latest."""
    stored = read_table(spark, base_dir, "profile_store")
    latest = [r[0] for r in stored.select("snapshot").distinct().orderBy(F.desc("snapshot")).limit(2).collect()]
    latest += [None] * (2 - len(latest))
    return profiles.profile_snapshot_changes(stored, old or latest[1], new or latest[0])


def lookalike_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons who never clicked, scored by how closely their profile resembles the clickers' profiles."""
    out = run_dir(spark, "lookalike_audience")
    log, groups = read_log(spark, base_dir), _groups(spark, base_dir, out)
    weights = identity.person_tag_weights(log, _apps(spark, base_dir), _stops(spark, base_dir), groups)
    weights = materialize(weights.where(F.col("weight") > 0), f"{out}/weights")
    scored = profiles.lookalike_audience(weights, profiles.clicking_persons(log, groups)).withColumnRenamed("person_id", "number")
    return scored.join(identity.person_names(groups), "number").select("person_id", "similarity")


def forget_devices(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    """Write the log and the profile store without all that holds a requested device ID; reports what each request removed.

    ``requests`` has a column ``id`` with prefixed device IDs. The tables left are
    written as ``ad_log.parquet`` and ``profile_store.parquet`` in a folder of this run.
    """
    out = run_dir(spark, "forget_devices")
    log, stored, report = erasure.forget_devices(read_log(spark, base_dir), read_table(spark, base_dir, "profile_store"), requests)
    writers.write_log_parquet(log, f"{out}/ad_log.parquet")
    materialize(stored, f"{out}/profile_store.parquet")
    return report


# Campaigns


def attribute_events_to_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every impression and click with the ad request that it followed, and the delay."""
    return attribution.attribute_events_to_requests(read_log(spark, base_dir))


def order_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad order, the number of persons who saw its ads once, twice and so on."""
    labels = _labels(spark, base_dir, run_dir(spark, "order_reach_frequency"))
    return campaigns.order_reach_frequency(read_log(spark, base_dir), labels)


def order_spend_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily wins and spend of every ad order with its running total, idle days included."""
    return campaigns.order_spend_pacing(read_log(spark, base_dir))


def win_chance_by_bid_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of winning at each bid price per ad slot type, never falling as the price rises."""
    return campaigns.win_chance_by_bid_price(read_log(spark, base_dir))


def score_click_chance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ad request's chance of a click, learnt from delivered impressions."""
    return click_model.score_click_chance(read_log(spark, base_dir))


def identity_component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person, its number of device IDs and of log records."""
    labels = _labels(spark, base_dir, run_dir(spark, "identity_component_sizes"))
    return identity.identity_component_sizes(read_log(spark, base_dir), labels)


def audience_size_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag, the persons carrying it and its total weight."""
    groups = _groups(spark, base_dir, run_dir(spark, "audience_size_by_tag"))
    weights = identity.person_tag_weights(read_log(spark, base_dir), _apps(spark, base_dir), _stops(spark, base_dir), groups)
    return identity.audience_size_by_tag(weights)


def funnel_by_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine funnel metrics per resolved person."""
    labels = _labels(spark, base_dir, run_dir(spark, "funnel_by_person"))
    return identity.funnel_by_person(read_log(spark, base_dir), labels)


# Record renderings


def number_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids 1..N in order of user id, then session id."""
    log = read_log(spark, base_dir).select("sessionid", "userid")
    return records.number_records(log, run_dir(spark, "number_records")).select("id", "sessionid", "userid")


def record_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record, its keyword tokens with their counts."""
    return records.record_keywords(read_log(spark, base_dir))


def record_id_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record, its fifteen ID columns as weight-zero labels."""
    return records.record_id_labels(read_log(spark, base_dir))


def record_tag_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag lines of all records, numbered by user id and written; a seeded preview is shown."""
    out = run_dir(spark, "record_tag_lines")
    log = read_log(spark, base_dir).select(*records.LINE_COLUMNS)
    numbered = records.number_records(log, f"{out}/numbered").withColumnRenamed("id", "record_id")
    table = materialize(records.record_tag_lines(numbered, carry=("record_id",)), f"{out}/lines")
    records.preview_random_records(table, ["record_id"], 20, PREVIEW_SEED).show(20, truncate=False)
    return table.select("sessionid", "ID", "biaoqian")


def preview_random_records(spark: SparkSession, base_dir: str, n: int = 20, seed: int = PREVIEW_SEED) -> DataFrame:
    """A seeded random sample of record tag lines."""
    place = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    lines = records.record_tag_lines(read_log(spark, base_dir).withColumns(place), carry=tuple(place))
    return records.preview_random_records(lines, list(place), n, seed)


def record_tag_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tag-line labels per family."""
    return records.record_tag_vocabulary(read_log(spark, base_dir))


# Users


def user_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, record counts per slot, app, channel and region tag."""
    return users.user_tag_counts(read_log(spark, base_dir))


def user_tag_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct 'TAG -> n' labels of user tag counts per family."""
    return users.user_tag_vocabulary(users.user_tag_counts(read_log(spark, base_dir)))


def device_label_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct readable OS, network and carrier labels among user records."""
    return users.device_label_vocabulary(read_log(spark, base_dir))


def user_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, token counts over their distinct keyword strings."""
    return users.user_keywords(read_log(spark, base_dir))


def user_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide profile row and line per user."""
    return users.user_profile_wide(read_log(spark, base_dir), read_table(spark, base_dir, "geocode_responses"))


# Sketches


def approx_distinct_devices_by_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per appid, rows and distinct devices."""
    return sketches.approx_distinct_devices_by_app(read_log(spark, base_dir))


def approx_distinct_users_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per province, rows and distinct users."""
    return sketches.approx_distinct_users_by_province(read_log(spark, base_dir))


def approx_bidfloor_quantiles_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier, approximate floor-price percentiles."""
    return sketches.approx_bidfloor_quantiles_by_carrier(read_log(spark, base_dir))
