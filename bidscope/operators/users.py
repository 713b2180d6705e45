"""Per-user (app account) tag counts, device labels, keyword interests and the wide profile.

Only rows with a userid that is neither NULL nor exactly '' take part. All
per-user relations are aggregates keyed by userid, so a very active user is a
hot key that partial aggregation absorbs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.text import coordinate_decimal_sql, coordinate_value_sql, pad_two, pad_two_sql
from bidscope.operators.geo import ANSWER_NAMES_SQL, location_key, names_per_location
from bidscope.operators.joins import join_groups
from bidscope.session import side_table

# Readable device labels, as they appear in user profiles.
OS_LABELS = {1: "1 Android D00010001", 2: "2 IOS D00010002", 3: "3 WinPhone D00010003", 4: "_ 其 他 D00010004"}
NETWORK_LABELS = {"Wifi": "WIFI D00020001", "4G": "4G D00020002", "3G": "3G D00020003", "2G": "2G D00020004"}
NETWORK_LABEL_DEFAULT = "_   D00020005"
CARRIER_LABELS = {"移动": "移 动 D00030001", "联通": "联 通 D00030002", "电信": "电 信 D00030003"}
CARRIER_LABEL_DEFAULT = "_ D00030004"

KEYWORDS_MIN_TOKENS, KEYWORDS_MAX_TOKENS = 3, 8


def user_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("userid").isNotNull() & (F.col("userid") != ""))


def _labels(column: str, labels: dict, default: str | None) -> Column:
    expr = None
    for value, label in labels.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def device_label_vocabulary(log: DataFrame) -> DataFrame:
    """Distinct readable OS, network and carrier labels among user rows."""
    entries = F.array(
        F.struct(F.lit("os").alias("family"), _labels("client", OS_LABELS, None).alias("label")),
        F.struct(F.lit("network").alias("family"), _labels("networkmannername", NETWORK_LABELS, NETWORK_LABEL_DEFAULT).alias("label")),
        F.struct(F.lit("carrier").alias("family"), _labels("ispname", CARRIER_LABELS, CARRIER_LABEL_DEFAULT).alias("label")),
    )
    return user_rows(log).select(F.inline(entries)).where(F.col("label").isNotNull()).distinct()


def _tag_groupings() -> Column:
    null = F.lit(None).cast("string")

    def entry(family: str, tag: Column, tag2: Column = null) -> Column:
        return F.struct(F.lit(family).alias("family"), tag.alias("tag"), tag2.alias("tag2"))

    return F.array(
        entry("slot", F.concat(F.lit("LC"), pad_two(F.col("adspacetype"))), F.concat(F.lit("LN"), F.col("adspacetypename"))),
        entry("app", F.concat(F.lit("APP"), F.col("appname"))),
        entry("channel", F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))),
        entry("region", F.concat(F.lit("ZP"), F.col("provincename")), F.concat(F.lit("ZC"), F.col("cityname"))),
    )


def user_tag_counts(log: DataFrame) -> DataFrame:
    """Rows per user for the slot, app, channel and region groupings (a pair shares one count)."""
    return (
        user_rows(log)
        .select("userid", F.inline(_tag_groupings()))
        .groupBy("userid", "family", "tag", "tag2")
        .agg(F.count(F.lit(1)).alias("num"))
    )


def _arrow(tag: Column) -> Column:
    return F.concat(tag, F.lit(" -> "), F.col("num").cast("string"))


def user_tag_vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct 'TAG -> n' labels of user tag counts; region splits into province and city."""
    null = F.lit(None).cast("string")
    fam = F.col("family")
    entries = F.array(
        F.struct(fam.alias("family"), _arrow(F.col("tag")).alias("label"), F.when(fam == "slot", _arrow(F.col("tag2"))).otherwise(null).alias("label2")),
        F.struct(F.lit("city").alias("family"), F.when(fam == "region", _arrow(F.col("tag2"))).alias("label"), null.alias("label2")),
    )
    rows = counts.select(F.inline(entries)).select(
        F.when(F.col("family") == "region", F.lit("province")).otherwise(F.col("family")).alias("family"),
        "label",
        "label2",
    )
    keep = F.col("label").isNotNull() & ((F.col("family") != "slot") | F.col("label2").isNotNull())
    return rows.where(keep).distinct()


def user_keywords(log: DataFrame) -> DataFrame:
    """'K a:2,b:1' token counts over each user's distinct keywords strings.

    Users are kept when they have 3 to 8 distinct tokens (the empty token
    counts toward the bound, then is dropped). Nine distinct tokens rule a user
    out, so each task passes on no more than a user's first nine, and no
    unbounded list is ever built.
    """
    strings = user_rows(log).where(F.col("keywords").isNotNull()).select("userid", "keywords").distinct()
    tokens = strings.select("userid", F.explode(F.split("keywords", r"\|", -1)).alias("token"))
    per_token = tokens.groupBy("userid", "token").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("userid").orderBy("token"))
    first = per_token.withColumn("_place", place).where(F.col("_place") <= KEYWORDS_MAX_TOKENS + 1)
    item = F.when(F.col("token") != "", F.concat("token", F.lit(":"), F.col("n").cast("string")))
    per_user = first.groupBy("userid").agg(F.count(F.lit(1)).alias("_distinct"), F.collect_list(item).alias("_items"))
    return per_user.where(F.col("_distinct").between(KEYWORDS_MIN_TOKENS, KEYWORDS_MAX_TOKENS)).select(
        "userid", F.concat(F.lit("K "), F.array_join(F.array_sort("_items"), ",")).alias("keywords")
    )


def _joined_sorted(values: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(values)), ",")


# Wide-profile families in line order after the keywords.
WIDE_FAMILIES = ["carrier", "network", "os", "channel", "slot_name", "slot", "app", "province", "city", "areas"]


def user_profile_wide(log: DataFrame, responses: DataFrame) -> DataFrame:
    """One wide row per user of ``user_keywords``: each family's distinct labels sorted and joined.

    All families come from one pass over the user rows: device labels and
    the four tag groupings are exploded together and counted per (user,
    family, tag) with map-side combining, then folded into one row per user.
    Area names come from the user's distinct lookup keys joined to the
    answers reduced per location. Users without keywords are dropped by the
    final join; users without areas get ''.
    """
    keywords = side_table(user_keywords(log), "user_keywords")
    rows = user_rows(log).join(keywords.select("userid"), "userid", "left_semi")

    null = F.lit(None).cast("string")
    device = F.array(
        F.struct(F.lit("carrier").alias("family"), _labels("ispname", CARRIER_LABELS, CARRIER_LABEL_DEFAULT).alias("tag"), null.alias("tag2")),
        F.struct(F.lit("network").alias("family"), _labels("networkmannername", NETWORK_LABELS, NETWORK_LABEL_DEFAULT).alias("tag"), null.alias("tag2")),
        F.struct(F.lit("os").alias("family"), _labels("client", OS_LABELS, None).alias("tag"), null.alias("tag2")),
    )
    counted = (
        rows.select("userid", F.inline(F.concat(device, _tag_groupings())))
        .groupBy("userid", "family", "tag", "tag2")
        .agg(F.count(F.lit(1)).alias("num"))
    )
    fam = F.col("family")
    families = counted.groupBy("userid").agg(
        _joined_sorted(F.when(fam == "carrier", F.col("tag"))).alias("carrier"),
        _joined_sorted(F.when(fam == "network", F.col("tag"))).alias("network"),
        _joined_sorted(F.when(fam == "os", F.col("tag"))).alias("os"),
        _joined_sorted(F.when(fam == "channel", _arrow(F.col("tag")))).alias("channel"),
        _joined_sorted(F.when(fam == "slot", _arrow(F.col("tag2")))).alias("slot_name"),
        _joined_sorted(F.when(fam == "slot", _arrow(F.col("tag")))).alias("slot"),
        _joined_sorted(F.when(fam == "app", _arrow(F.col("tag")))).alias("app"),
        _joined_sorted(F.when(fam == "region", _arrow(F.col("tag")))).alias("province"),
        _joined_sorted(F.when(fam == "region", _arrow(F.col("tag2")))).alias("city"),
    )

    user_locations = rows.select("userid", location_key().alias("location")).where(F.col("location").isNotNull()).distinct()
    areas = (
        join_groups(user_locations, names_per_location(responses), ["location"])
        .select("userid", F.explode("names").alias("area"))
        .groupBy("userid")
        .agg(_joined_sorted(F.col("area")).alias("areas"))
    )

    wide = keywords.join(families, "userid", "left").join(areas, "userid", "left")
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in WIDE_FAMILIES]
    wide = wide.select("userid", "keywords", *filled)
    line = F.concat(
        F.lit("userid :"),
        F.col("userid"),
        F.lit(" "),
        F.concat_ws(":", F.col("keywords"), *[F.col(c) for c in WIDE_FAMILIES]),
    )
    return wide.select("userid", "keywords", *WIDE_FAMILIES, line.alias("biaoqian"))


# DuckDB statements of what these queries return, used to test them.
_USER_ROWS_SQL = "SELECT * FROM ad_log WHERE userid IS NOT NULL AND userid <> ''"


def _label_case_sql(column: str, labels: dict, default: str | None) -> str:
    whens = " ".join(
        f"WHEN {column} = {value if isinstance(value, int) else repr(value)} THEN '{label}'" for value, label in labels.items()
    )
    tail = f" ELSE '{default}'" if default is not None else ""
    return f"CASE {whens}{tail} END"


DEVICE_LABEL_VOCABULARY_SQL = f"""
SELECT DISTINCT family, label FROM (
  SELECT 'os' AS family, {_label_case_sql('client', OS_LABELS, None)} AS label FROM ({_USER_ROWS_SQL})
  UNION ALL
  SELECT 'network', {_label_case_sql('networkmannername', NETWORK_LABELS, NETWORK_LABEL_DEFAULT)} FROM ({_USER_ROWS_SQL})
  UNION ALL
  SELECT 'carrier', {_label_case_sql('ispname', CARRIER_LABELS, CARRIER_LABEL_DEFAULT)} FROM ({_USER_ROWS_SQL}))
WHERE label IS NOT NULL"""

USER_TAG_COUNTS_SQL = f"""
SELECT userid, 'slot' AS family, 'LC' || {pad_two_sql('adspacetype')} AS tag, 'LN' || adspacetypename AS tag2, count(*) AS num
FROM ({_USER_ROWS_SQL}) GROUP BY userid, adspacetype, adspacetypename
UNION ALL
SELECT userid, 'app', 'APP' || appname, NULL, count(*) FROM ({_USER_ROWS_SQL}) GROUP BY userid, appname
UNION ALL
SELECT userid, 'channel', 'CN' || CAST(adplatformproviderid AS VARCHAR), NULL, count(*)
FROM ({_USER_ROWS_SQL}) GROUP BY userid, adplatformproviderid
UNION ALL
SELECT userid, 'region', 'ZP' || provincename, 'ZC' || cityname, count(*)
FROM ({_USER_ROWS_SQL}) GROUP BY userid, provincename, cityname"""

USER_TAG_VOCABULARY_SQL = f"""
WITH c AS ({USER_TAG_COUNTS_SQL})
SELECT DISTINCT family, label, label2 FROM (
  SELECT 'slot' AS family, tag || ' -> ' || num AS label, tag2 || ' -> ' || num AS label2 FROM c WHERE family = 'slot'
  UNION ALL SELECT family, tag || ' -> ' || num, NULL FROM c WHERE family IN ('app', 'channel')
  UNION ALL SELECT 'province', tag || ' -> ' || num, NULL FROM c WHERE family = 'region'
  UNION ALL SELECT 'city', tag2 || ' -> ' || num, NULL FROM c WHERE family = 'region')
WHERE label IS NOT NULL AND (family <> 'slot' OR label2 IS NOT NULL)"""

USER_KEYWORDS_SQL = f"""
WITH s AS (SELECT DISTINCT userid, keywords FROM ({_USER_ROWS_SQL}) WHERE keywords IS NOT NULL),
t AS (SELECT userid, unnest(string_split(keywords, '|')) AS token FROM s),
c AS (SELECT userid, token, count(*) AS n FROM t GROUP BY userid, token),
k AS (SELECT userid FROM c GROUP BY userid HAVING count(*) BETWEEN 3 AND 8)
SELECT c.userid, 'K ' || string_agg(c.token || ':' || CAST(c.n AS VARCHAR), ',' ORDER BY c.token || ':' || CAST(c.n AS VARCHAR)) AS keywords
FROM c JOIN k ON c.userid = k.userid WHERE c.token <> '' GROUP BY c.userid"""

_USER_LOCATIONS_SQL = f"""
SELECT DISTINCT userid,
       CAST({coordinate_decimal_sql('long')} AS VARCHAR) || ',' || CAST({coordinate_decimal_sql('lat')} AS VARCHAR) AS location
FROM ({_USER_ROWS_SQL})
WHERE {coordinate_decimal_sql('long')} IS NOT NULL AND {coordinate_decimal_sql('lat')} IS NOT NULL
  AND {coordinate_value_sql('long')} <> 0 AND {coordinate_value_sql('lat')} <> 0"""


def _agg_sql(expr: str, cond: str = "TRUE") -> str:
    return f"coalesce(string_agg(DISTINCT {expr}, ',' ORDER BY {expr}) FILTER (WHERE {cond}), '')"


USER_PROFILE_WIDE_SQL = f"""
WITH kw AS ({USER_KEYWORDS_SQL}),
dev AS (
  SELECT userid,
         {_agg_sql(_label_case_sql('ispname', CARRIER_LABELS, CARRIER_LABEL_DEFAULT))} AS carrier,
         {_agg_sql(_label_case_sql('networkmannername', NETWORK_LABELS, NETWORK_LABEL_DEFAULT))} AS network,
         {_agg_sql(_label_case_sql('client', OS_LABELS, None))} AS os
  FROM ({_USER_ROWS_SQL}) GROUP BY userid),
c AS ({USER_TAG_COUNTS_SQL}),
tg AS (
  SELECT userid,
         {_agg_sql("tag || ' -> ' || num", "family = 'channel'")} AS channel,
         {_agg_sql("tag2 || ' -> ' || num", "family = 'slot'")} AS slot_name,
         {_agg_sql("tag || ' -> ' || num", "family = 'slot'")} AS slot,
         {_agg_sql("tag || ' -> ' || num", "family = 'app'")} AS app,
         {_agg_sql("tag || ' -> ' || num", "family = 'region'")} AS province,
         {_agg_sql("tag2 || ' -> ' || num", "family = 'region'")} AS city
  FROM c GROUP BY userid),
names AS (SELECT DISTINCT location, name FROM ({ANSWER_NAMES_SQL}) WHERE name <> ''),
ar AS (
  SELECT l.userid, {_agg_sql('n.name')} AS areas
  FROM ({_USER_LOCATIONS_SQL}) l JOIN names n ON l.location = n.location GROUP BY l.userid),
wide AS (
  SELECT kw.userid, kw.keywords,
         coalesce(dev.carrier, '') AS carrier, coalesce(dev.network, '') AS network, coalesce(dev.os, '') AS os,
         coalesce(tg.channel, '') AS channel, coalesce(tg.slot_name, '') AS slot_name, coalesce(tg.slot, '') AS slot,
         coalesce(tg.app, '') AS app, coalesce(tg.province, '') AS province, coalesce(tg.city, '') AS city,
         coalesce(ar.areas, '') AS areas
  FROM kw LEFT JOIN dev ON kw.userid = dev.userid LEFT JOIN tg ON kw.userid = tg.userid LEFT JOIN ar ON kw.userid = ar.userid)
SELECT *, 'userid :' || userid || ' ' || concat_ws(':', keywords, carrier, network, os, channel, slot_name, slot, app,
                                                   province, city, areas) AS biaoqian
FROM wide"""
