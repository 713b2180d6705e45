"""Each query against an independent DuckDB statement of what it returns.

The DuckDB side writes the reports the long way (separate aggregates joined
back, UNION ALL of rules, a recursive closure for identity components), so
agreement checks the one-pass Spark plans and the iterative components. Runs on the sf0.01 tables and on the odd-rows copy,
which holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from bidscope.operators import attribution, campaigns, counts, funnel, geo, identity, profiles, rates, records, sketches, tags, users
from bidscope.plans import jobs
from bidscope.sources import dictionaries, log_text
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = {
    "funnel_by_region": (jobs.funnel_by_region, funnel.FUNNEL_BY_REGION_SQL),
    "funnel_by_app": (jobs.funnel_by_app, funnel.FUNNEL_BY_APP_SQL),
    "resolve_app_names": (jobs.resolve_app_names, funnel.RESOLVE_APP_NAMES_SQL),
    "funnel_by_hour": (jobs.funnel_by_hour, funnel.FUNNEL_BY_HOUR_SQL),
    "top_apps_by_win_spend": (jobs.top_apps_by_win_spend, funnel.TOP_APPS_BY_WIN_SPEND_SQL),
    "region_counts_json": (jobs.region_counts_json, counts.REGION_COUNTS_SQL),
    "region_counts_json_lines": (jobs.region_counts_json_lines, counts.REGION_COUNTS_JSON_LINES_SQL),
    "count_by_os": (jobs.count_by_os, counts.COUNT_BY_OS_SQL),
    "count_by_network": (jobs.count_by_network, counts.COUNT_BY_NETWORK_SQL),
    "media_type_rollup": (jobs.media_type_rollup, counts.MEDIA_TYPE_ROLLUP_SQL),
    "rate_by_carrier": (jobs.rate_by_carrier, rates.RATE_BY_CARRIER_SQL),
    "rate_by_network": (jobs.rate_by_network, rates.RATE_BY_NETWORK_SQL),
    "rate_by_device_type": (jobs.rate_by_device_type, rates.RATE_BY_DEVICE_TYPE_SQL),
    "rate_by_os": (jobs.rate_by_os, rates.RATE_BY_OS_SQL),
    "rate_by_app": (jobs.rate_by_app, rates.RATE_BY_APP_SQL),
    "rate_by_media_type": (jobs.rate_by_media_type, rates.RATE_BY_MEDIA_TYPE_SQL),
    "rate_by_province": (jobs.rate_by_province, rates.RATE_BY_PROVINCE_SQL),
    "rate_by_hour": (jobs.rate_by_hour, rates.RATE_BY_HOUR_SQL),
    "rate_by_city": (jobs.rate_by_city, rates.RATE_BY_CITY_SQL),
    "rate_region_ranked": (jobs.rate_region_ranked, rates.RATE_REGION_RANKED_SQL),
    "tag_ad_slot": (jobs.tag_ad_slot, tags.TAG_AD_SLOT_SQL),
    "tag_ad_slot_name": (jobs.tag_ad_slot_name, tags.TAG_AD_SLOT_NAME_SQL),
    "tag_channel": (jobs.tag_channel, tags.TAG_CHANNEL_SQL),
    "tag_app": (jobs.tag_app, tags.TAG_APP_SQL),
    "tag_os": (jobs.tag_os, tags.TAG_OS_SQL),
    "tag_network": (jobs.tag_network, tags.TAG_NETWORK_SQL),
    "tag_carrier": (jobs.tag_carrier, tags.TAG_CARRIER_SQL),
    "tag_keywords": (jobs.tag_keywords, tags.TAG_KEYWORDS_SQL),
    "tag_region": (jobs.tag_region, tags.TAG_REGION_SQL),
    "record_tags": (jobs.record_tags, tags.RECORD_TAGS_SQL),
    "keyword_tag_counts": (jobs.keyword_tag_counts, tags.KEYWORD_TAG_COUNTS_SQL),
    "points_in_service_area": (jobs.points_in_service_area, geo.POINTS_IN_SERVICE_AREA_SQL),
    "record_geohash_cells": (jobs.record_geohash_cells, geo.RECORD_GEOHASH_CELLS_SQL),
    "geocode_request_keys": (jobs.geocode_request_keys, geo.GEOCODE_REQUEST_KEYS_SQL),
    "tag_business_area": (jobs.tag_business_area, geo.TAG_BUSINESS_AREA_SQL),
    "funnel_by_business_area": (jobs.funnel_by_business_area, geo.FUNNEL_BY_BUSINESS_AREA_SQL),
    "record_business_areas": (jobs.record_business_areas, geo.RECORD_BUSINESS_AREAS_SQL),
    "record_primary_id": (jobs.record_primary_id, identity.RECORD_PRIMARY_ID_SQL),
    "identity_edges": (jobs.identity_edges, identity.IDENTITY_EDGES_SQL),
    "identity_components": (jobs.identity_components, identity.IDENTITY_COMPONENTS_SQL),
    "identity_component_sizes": (jobs.identity_component_sizes, identity.IDENTITY_COMPONENT_SIZES_SQL),
    "funnel_by_person": (jobs.funnel_by_person, identity.FUNNEL_BY_PERSON_SQL),
    "person_tag_weights": (jobs.person_tag_weights, identity.PERSON_TAG_WEIGHTS_SQL),
    "audience_size_by_tag": (jobs.audience_size_by_tag, identity.AUDIENCE_SIZE_BY_TAG_SQL),
    "number_records": (jobs.number_records, records.NUMBER_RECORDS_SQL),
    "record_keywords": (jobs.record_keywords, records.RECORD_KEYWORDS_SQL),
    "record_id_labels": (jobs.record_id_labels, records.RECORD_ID_LABELS_SQL),
    "record_tag_vocabulary": (jobs.record_tag_vocabulary, records.RECORD_TAG_VOCABULARY_SQL),
    "user_tag_counts": (jobs.user_tag_counts, users.USER_TAG_COUNTS_SQL),
    "user_tag_vocabulary": (jobs.user_tag_vocabulary, users.USER_TAG_VOCABULARY_SQL),
    "device_label_vocabulary": (jobs.device_label_vocabulary, users.DEVICE_LABEL_VOCABULARY_SQL),
    "user_keywords": (jobs.user_keywords, users.USER_KEYWORDS_SQL),
    "user_profile_wide": (jobs.user_profile_wide, users.USER_PROFILE_WIDE_SQL),
    "load_app_dictionary": (jobs.load_app_dictionary, dictionaries.APP_DICTIONARY_SQL),
    "load_stop_words": (jobs.load_stop_words, dictionaries.STOP_WORDS_SQL),
    "log_line_rejects": (jobs.log_line_rejects, log_text.LOG_LINE_REJECTS_SQL),
    "ingest_log_lines": (jobs.ingest_log_lines, log_text.INGEST_LOG_LINES_SQL),
    "approx_distinct_devices_by_app": (jobs.approx_distinct_devices_by_app, sketches.APPROX_DISTINCT_DEVICES_BY_APP_SQL),
    "approx_distinct_users_by_province": (
        jobs.approx_distinct_users_by_province,
        sketches.APPROX_DISTINCT_USERS_BY_PROVINCE_SQL,
    ),
    "attribute_events_to_requests": (jobs.attribute_events_to_requests, attribution.ATTRIBUTE_EVENTS_SQL),
    "order_reach_frequency": (jobs.order_reach_frequency, campaigns.ORDER_REACH_FREQUENCY_SQL),
    "order_spend_pacing": (jobs.order_spend_pacing, campaigns.ORDER_SPEND_PACING_SQL),
    "profile_snapshot_changes": (jobs.profile_snapshot_changes, profiles.PROFILE_SNAPSHOT_CHANGES_SQL),
    "lookalike_audience": (jobs.lookalike_audience, profiles.LOOKALIKE_AUDIENCE_SQL),
    "log_field_parse_errors": (jobs.log_field_parse_errors, log_text.LOG_FIELD_PARSE_ERRORS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))
