"""Geographic enrichment: service-area filter, geohash cells, geocoder answers and the area cache.

Reverse-geocoder answers arrive as a table of raw JSON bodies; no job calls a
network service. Parsing uses Spark's VARIANT functions, which keep the JSON
types: an element of ``businessAreas`` contributes only when it is an object
whose ``name`` is a string, and a malformed body simply yields no areas.

The area cache maps a 6-character geohash cell to area names. Refreshing it
only looks up cells not already cached (an anti-join over distinct cells),
and existing entries always win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.geo import (
    cell_indexes,
    geohash6,
    geohash6_from_code,
    geohash_cells_sql,
    in_service_area,
    in_service_area_sql,
    in_service_area_text,
    interleave,
)
from bidscope.functions.metrics import FUNNEL_METRICS_SQL, merge_partial_funnel_aggs, partial_funnel_aggs
from bidscope.functions.text import (
    coordinate_decimal,
    coordinate_decimal_sql,
    coordinate_value,
    coordinate_value_sql,
)
from bidscope.operators.joins import join_groups
from bidscope.session import side_table


def points_in_service_area(log: DataFrame) -> DataFrame:
    """Records whose coordinates fall inside the service bounding box."""
    return log.where(in_service_area_text(F.col("long"), F.col("lat"))).select("sessionid", "long", "lat")


def with_geohash(log: DataFrame, name: str = "geohash") -> DataFrame:
    """Records in the service area with their 6-character geohash cell.

    The coordinates are parsed once, the two cell indexes and their
    interleaved code are separate projections, so each row evaluates the text
    parsing and the bit interleaving once rather than once per output bit.
    """
    cols = log.columns
    parsed = log.select(*cols, coordinate_value(F.col("long")).alias("_lon"), coordinate_value(F.col("lat")).alias("_lat"))
    inside = parsed.where(in_service_area(F.col("_lon"), F.col("_lat")))
    x, y = cell_indexes(F.col("_lon"), F.col("_lat"))
    coded = inside.select(*cols, interleave(x, y).alias("_code"))
    return coded.select(*cols, geohash6_from_code(F.col("_code")).alias(name))


def record_geohash_cells(log: DataFrame) -> DataFrame:
    return with_geohash(log.select("sessionid", "long", "lat")).select("sessionid", "geohash")


def location_key() -> Column:
    """'long,lat' with six decimals (half up) when both are non-zero numbers; NULL otherwise."""
    lon = coordinate_decimal(F.col("long"))
    lat = coordinate_decimal(F.col("lat"))
    ok = lon.isNotNull() & lat.isNotNull() & (coordinate_value(F.col("long")) != 0) & (coordinate_value(F.col("lat")) != 0)
    return F.when(ok, F.concat(lon.cast("string"), F.lit(","), lat.cast("string")))


def geocode_request_keys(log: DataFrame) -> DataFrame:
    """The six-decimal 'long,lat' lookup key of each record with usable non-zero coordinates."""
    return log.select("sessionid", location_key().alias("location")).where(F.col("location").isNotNull())


def area_names(body: Column) -> Column:
    """Business-area names of a reverse-geocoder JSON answer; [] when the answer carries none.

    The body must be one JSON value with nothing after it, which the parser
    alone doesn't check; so it is read as a list of one and as a member.
    Empty for a NULL or invalid body, a missing status or status 0, or a
    missing level; otherwise the string ``name`` of each object element of
    ``regeocode.addressComponent.businessAreas``, in order, repeats kept.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}")))
    alone = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    doc = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    status = F.try_variant_get(doc, "$.status", "string")
    elements = F.try_variant_get(doc, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    names = F.transform(
        elements,
        lambda e: F.when(
            F.schema_of_variant(F.try_variant_get(e, "$.name", "variant")) == "STRING",
            F.try_variant_get(e, "$.name", "string"),
        ),
    )
    usable = status.isNotNull() & (status != "0") & elements.isNotNull()
    empty = F.array().cast("array<string>")
    return F.when(usable, F.filter(names, lambda n: n.isNotNull())).otherwise(empty)


def _accept_repeated_keys(responses: DataFrame) -> DataFrame:
    """Lets the session's JSON parser take objects that repeat a key, the last one counting; they are valid answers."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses


def parse_geocode_areas(responses: DataFrame) -> DataFrame:
    """Each answer's location and time with its business-area names."""
    return _accept_repeated_keys(responses).select("location", "fetched_at", area_names(F.col("body")).alias("areas"))


def _location_point(location: Column) -> tuple[Column, Column]:
    parts = F.split(location, ",", -1)
    return coordinate_value(parts.getItem(0)), coordinate_value(F.get(parts, 1))


def best_answer_per_cell(responses: DataFrame) -> DataFrame:
    """Per geohash cell of the answers' locations, the areas of the preferred non-empty answer.

    Preference: smallest location, then latest fetch, then smallest body.
    """
    parsed = _accept_repeated_keys(responses).select("location", "fetched_at", "body", area_names(F.col("body")).alias("areas")).where(
        F.size("areas") > 0
    )
    lon, lat = _location_point(F.col("location"))
    rank = F.struct(F.col("location"), (-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("t"), F.col("body"))
    return parsed.withColumn("geohash", geohash6(lon, lat)).groupBy("geohash").agg(F.min_by("areas", rank).alias("areas"))


def needed_cells(log: DataFrame) -> DataFrame:
    return with_geohash(log.select("long", "lat")).select("geohash").distinct()


def refresh_area_cache(log: DataFrame, cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache plus entries for needed cells it lacks that have a non-empty answer.

    Existing entries are kept unchanged; empty answers are never stored.
    Running again on the result adds nothing.
    """
    missing = needed_cells(log).join(cache.select("geohash"), "geohash", "left_anti")
    added = missing.join(best_answer_per_cell(responses), "geohash")
    return cache.select("geohash", "areas").unionByName(added.select("geohash", "areas"))


def area_tag_rows(log: DataFrame, cache: DataFrame, carry: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``(carry…, tag, weight=1)``: one unprefixed tag per cached area name of the record's cell."""
    cells = with_geohash(log.select(*carry, "long", "lat"))
    areas = side_table(cache.select("geohash", "areas"), "area_cache")
    return cells.join(areas, "geohash").select(*carry, F.explode("areas").alias("tag"), F.lit(1).alias("weight"))


def tag_business_area(log: DataFrame, cache: DataFrame) -> DataFrame:
    """One unprefixed tag of weight 1 per cached area name of the record's cell, repeats kept."""
    return area_tag_rows(log, cache)


def names_per_location(responses: DataFrame) -> DataFrame:
    """Per location, the distinct non-empty area names over all its answers, sorted."""
    return (
        _accept_repeated_keys(responses).select("location", F.explode(area_names(F.col("body"))).alias("name"))
        .where(F.col("name") != "")
        .groupBy("location")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
    )


def record_business_areas(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Per record with a lookup key and at least one answered name: 'A,B -> 1'.

    Answers are reduced to one sorted name list per location before the join,
    so every record row is matched to a single row, and a location that many
    records share is split over tasks.
    """
    keyed = geocode_request_keys(log)
    names = names_per_location(responses)
    return join_groups(keyed, names, ["location"]).select(
        "sessionid", F.concat(F.array_join("names", ","), F.lit(" -> 1")).alias("shangquan")
    )


def funnel_by_business_area(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Nine funnel metrics per cached area name.

    Metrics are summed per geohash cell first (the log shrinks to one row per
    cell), then spread to the cell's distinct area names and summed again.
    """
    cells = with_geohash(log)
    partial = cells.groupBy("geohash").agg(*partial_funnel_aggs())
    areas = cache.select("geohash", F.explode(F.array_distinct("areas")).alias("area"))
    return partial.join(areas, "geohash").groupBy("area").agg(*merge_partial_funnel_aggs())


# DuckDB statements of what these queries return, used to test them.
_LON_SQL = coordinate_value_sql("long")
_LAT_SQL = coordinate_value_sql("lat")
_IN_AREA_SQL = in_service_area_sql(_LON_SQL, _LAT_SQL)

POINTS_IN_SERVICE_AREA_SQL = f"SELECT sessionid, long, lat FROM ad_log WHERE {_IN_AREA_SQL}"
RECORD_GEOHASH_CELLS_SQL = geohash_cells_sql("sessionid", "ad_log", _LON_SQL, _LAT_SQL, _IN_AREA_SQL)

_LON_DEC_SQL = coordinate_decimal_sql("long")
_LAT_DEC_SQL = coordinate_decimal_sql("lat")
GEOCODE_REQUEST_KEYS_SQL = f"""
SELECT sessionid, CAST({_LON_DEC_SQL} AS VARCHAR) || ',' || CAST({_LAT_DEC_SQL} AS VARCHAR) AS location
FROM ad_log
WHERE {_LON_DEC_SQL} IS NOT NULL AND {_LAT_DEC_SQL} IS NOT NULL AND {_LON_SQL} <> 0 AND {_LAT_SQL} <> 0"""

TAG_BUSINESS_AREA_SQL = f"""
SELECT c.sessionid, unnest(a.areas) AS tag, 1 AS weight
FROM ({RECORD_GEOHASH_CELLS_SQL}) c JOIN area_cache a ON c.geohash = a.geohash"""

FUNNEL_BY_BUSINESS_AREA_SQL = f"""
WITH cells AS ({geohash_cells_sql("requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment", "ad_log", _LON_SQL, _LAT_SQL, _IN_AREA_SQL)}),
areas AS (SELECT DISTINCT geohash, unnest(areas) AS area FROM area_cache)
SELECT a.area, {FUNNEL_METRICS_SQL}
FROM cells c JOIN areas a ON c.geohash = a.geohash GROUP BY a.area"""

# Names of an answer: string names of the object elements of businessAreas, when status is present and not 0.
ANSWER_NAMES_SQL = """
SELECT location, json_extract_string(e, '$.name') AS name
FROM (
  SELECT location, unnest(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]')) AS e
  FROM geocode_responses
  WHERE json_valid(body)
    AND json_extract_string(body, '$.status') IS NOT NULL
    AND json_extract_string(body, '$.status') <> '0'
    AND json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY')
WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'"""

RECORD_BUSINESS_AREAS_SQL = f"""
WITH names AS (
  SELECT location, string_agg(DISTINCT name, ',' ORDER BY name) AS names
  FROM ({ANSWER_NAMES_SQL}) WHERE name <> '' GROUP BY location)
SELECT k.sessionid, n.names || ' -> 1' AS shangquan
FROM ({GEOCODE_REQUEST_KEYS_SQL}) k JOIN names n ON k.location = n.location"""
