"""Rule-based record tags.

Each rule maps a log row to zero or more tags of weight 1. A rule is a
function returning a Column of ``array<string>`` (NULL elements are dropped),
so any number of rules evaluate together in one projection over one scan;
new rules plug in by adding a function to the list passed to
``record_tags``.

Keyword tags are the one family that needs a side table: tokens that are
stop words are removed with an anti-join against the (size-checked,
broadcast) stop-word set, applied to exploded token rows so the log is still
read once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import blank_sql, not_blank, pad_two, pad_two_sql
from bidscope.operators.funnel import resolve_app_names
from bidscope.operators.geo import area_tag_rows
from bidscope.session import side_table
from bidscope.sources.dictionaries import APP_DICTIONARY_SQL

TagRule = Callable[[], Column]

# Operating-system codes by client value; any other client gets the default.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_DEFAULT = "D00010004"
# Network codes by exact network name; anything else gets the default.
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_DEFAULT = "D00020005"
# Carrier codes by exact carrier name; anything else gets the default.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_DEFAULT = "D00030004"
# App name used when neither the log nor the catalog names the app.
APP_TAG_DEFAULT = "其他"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8
RESOLVED_APP = "resolved_appname"


def _lookup(column: str, codes: dict, default: str) -> Column:
    expr = None
    for value, code in codes.items():
        cond = F.col(column) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def ad_slot_tag() -> Column:
    """'LC' + slot type padded to two digits (never cut), only for slot types above 0."""
    return F.when(F.col("adspacetype") > 0, F.concat(F.lit("LC"), pad_two(F.col("adspacetype"))))


def ad_slot_name_tag() -> Column:
    """'LN' + slot type name, when the name is not blank."""
    return F.when(not_blank(F.col("adspacetypename")), F.concat(F.lit("LN"), F.col("adspacetypename")))


def channel_tag() -> Column:
    """'CN' + ad platform provider id."""
    return F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))


def app_tag() -> Column:
    """'APP' + resolved app name; needs the ``resolved_appname`` column."""
    return F.concat(F.lit("APP"), F.col(RESOLVED_APP))


def os_tag() -> Column:
    return _lookup("client", OS_CODES, OS_DEFAULT)


def network_tag() -> Column:
    return _lookup("networkmannername", NETWORK_CODES, NETWORK_DEFAULT)


def carrier_tag() -> Column:
    return _lookup("ispname", CARRIER_CODES, CARRIER_DEFAULT)


def province_tag() -> Column:
    return F.when(not_blank(F.col("provincename")), F.concat(F.lit("ZP"), F.col("provincename")))


def city_tag() -> Column:
    return F.when(not_blank(F.col("cityname")), F.concat(F.lit("ZC"), F.col("cityname")))


def keyword_tokens() -> Column:
    """The '|'-separated tokens of ``keywords`` of 3 to 8 code points, untrimmed, repeats kept."""
    tokens = F.split(F.col("keywords"), r"\|", -1)
    return F.filter(tokens, lambda t: F.length(t).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN))


def _single(rule: Callable[[], Column]) -> TagRule:
    return lambda: F.array(rule())


# The standard rule families apart from keywords, in output order.
STANDARD_RULES: dict[str, TagRule] = {
    "ad_slot": _single(ad_slot_tag),
    "ad_slot_name": _single(ad_slot_name_tag),
    "channel": _single(channel_tag),
    "app": _single(app_tag),
    "os": _single(os_tag),
    "network": _single(network_tag),
    "carrier": _single(carrier_tag),
    "region": lambda: F.array(province_tag(), city_tag()),
}

def with_app_names(log: DataFrame, apps: DataFrame) -> DataFrame:
    """The log with ``resolved_appname`` (logged name, catalog name or '其他')."""
    return resolve_app_names(log, apps, default=APP_TAG_DEFAULT)


def _or_empty(tags: Column) -> Column:
    """A rule's tag array, with NULL (e.g. from NULL input text) read as no tags."""
    return F.coalesce(tags, F.array().cast("array<string>"))


# In front of a tag that is no keyword: longer than any stop word that counts, so it never equals one.
NO_TOKEN = " " * (KEYWORD_MAX_LEN + 1)


def stop_table(stop_words: DataFrame) -> DataFrame:
    """``_stop``: the stop words that a keyword tag can equal."""
    usable = stop_words.where(F.length("word").between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN))
    return side_table(usable.select(F.col("word").alias("_stop")), "stop_words")


def _tag_rows(
    log: DataFrame,
    stop_words: DataFrame | None,
    rules: Sequence[TagRule],
    carry: Sequence[str],
) -> DataFrame:
    entries = [
        F.transform(_or_empty(rule()), lambda t: F.struct(t.alias("tag"), F.concat(F.lit(NO_TOKEN), "sessionid", t).alias("_token")))
        for rule in rules
    ]
    if stop_words is not None:
        entries.append(
            F.transform(
                _or_empty(keyword_tokens()), lambda t: F.struct(F.concat(F.lit("K"), t).alias("tag"), t.alias("_token"))
            )
        )
    if not entries:
        raise ValueError("no tag rules given")
    all_entries = F.filter(F.flatten(F.array(*entries)), lambda e: e["tag"].isNotNull())
    rows = log.select(*carry, F.inline(all_entries))
    if stop_words is not None:
        rows = rows.join(stop_table(stop_words), rows["_token"] == F.col("_stop"), "left_anti")
    return rows.select(*carry, "tag", F.lit(1).alias("weight"))


def record_tags(
    log: DataFrame,
    apps: DataFrame,
    stop_words: DataFrame,
    extra_rules: Sequence[TagRule] = (),
    carry: Sequence[str] = ("sessionid",),
    area_cache: DataFrame | None = None,
) -> DataFrame:
    """All rule tags of every record: ``(carry…, tag, weight=1)``, repeats kept.

    Applies the eight standard families, keyword tags and any ``extra_rules``
    in one scan of the log. Business-area tags (one unprefixed tag per cached
    area of the record's geohash cell) are added when ``area_cache`` is given.
    """
    named = with_app_names(log, apps)
    rules = list(STANDARD_RULES.values()) + list(extra_rules)
    tagged = _tag_rows(named, stop_words, rules, list(carry))
    if area_cache is None:
        return tagged
    return tagged.unionByName(area_tag_rows(log, area_cache, carry))


def tag_with(log: DataFrame, rule: TagRule, carry: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Rows of a single rule: ``(carry…, tag, weight=1)``."""
    return _tag_rows(log, None, [rule], list(carry))


def tag_app(log: DataFrame, apps: DataFrame) -> DataFrame:
    return tag_with(with_app_names(log, apps), STANDARD_RULES["app"])


def tag_keywords(log: DataFrame, stop_words: DataFrame, carry: Sequence[str] = ("sessionid",)) -> DataFrame:
    """'K' + each keyword token of 3 to 8 code points that is not a stop word, repeats kept."""
    return _tag_rows(log, stop_words, [], list(carry))


def keyword_tag_counts(log: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of each keyword tag and the number of rows yielding it.

    A token's first position in its row marks the row once, so rows are
    counted without needing a row key.
    """
    tokens = F.split(F.col("keywords"), r"\|", -1)
    exploded = log.select(tokens.alias("_all"), F.posexplode(tokens).alias("_pos", "_token"))
    candidates = exploded.where(F.length("_token").between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN)).select(
        "_token", (F.array_position(F.col("_all"), F.col("_token")) == F.col("_pos") + 1).alias("_first")
    )
    kept = candidates.join(stop_table(stop_words), candidates["_token"] == F.col("_stop"), "left_anti")
    return kept.groupBy(F.concat(F.lit("K"), F.col("_token")).alias("tag")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("_first").alias("records")
    )


# Tags that the sketch of frequent tags follows; its counts are off by at most 3.5 / 10,000 of all tag rows.
HEAVY_HITTER_COUNTERS = 10_000


def approx_top_keyword_tags(
    log: DataFrame,
    stop_words: DataFrame,
    support: float = 0.01,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Frequent keyword tags with approximate counts, in one bounded-memory pass.

    Spark's sketch of frequent items keeps at most ``counters`` tags per task. Tags are
    reported when their estimate reaches three quarters of ``support`` times the number
    of tag rows: with the default ``counters`` every tag at the support is reported,
    none below half of it, and estimates are within 0.001 of all tag rows.
    """
    least = 0.75 * support
    top = F.expr(f"approx_top_k(tag, {math.ceil(1 / least)}, {counters})")
    summary = tag_keywords(log, stop_words, carry=()).agg(F.count("tag").alias("_total"), top.alias("_top"))
    found = summary.select("_total", F.inline("_top")).where(F.col("count") >= least * F.col("_total"))
    return found.select(F.col("item").alias("tag"), F.col("count").alias("estimate"))


# DuckDB statements of the tag rules, one SELECT per rule; record tags are their UNION ALL.
def case_sql(column: str, codes: dict, default: str) -> str:
    whens = " ".join(
        f"WHEN {column} = {value if isinstance(value, int) else repr(value)} THEN '{code}'" for value, code in codes.items()
    )
    return f"CASE {whens} ELSE '{default}' END"


def tag_rule_sql(carry: str = "sessionid", source: str = "ad_log") -> dict[str, str]:
    """One SELECT per rule family over ``source``, each returning (``carry``, tag, weight)."""
    k = carry
    return {
        "ad_slot": f"SELECT {k}, 'LC' || {pad_two_sql('adspacetype')} AS tag, 1 AS weight FROM {source} WHERE adspacetype > 0",
        "ad_slot_name": (
            f"SELECT {k}, 'LN' || adspacetypename AS tag, 1 AS weight FROM {source} "
            f"WHERE NOT {blank_sql('adspacetypename')}"
        ),
        "channel": f"SELECT {k}, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, 1 AS weight FROM {source}",
        "app": f"""
WITH d AS ({APP_DICTIONARY_SQL})
SELECT l.{k},
       'APP' || CASE WHEN NOT {blank_sql('l.appname')} THEN l.appname ELSE coalesce(d.appname, '{APP_TAG_DEFAULT}') END AS tag,
       1 AS weight
FROM {source} l LEFT JOIN d ON l.appid = d.appid""",
        "os": f"SELECT {k}, {case_sql('client', OS_CODES, OS_DEFAULT)} AS tag, 1 AS weight FROM {source}",
        "network": f"SELECT {k}, {case_sql('networkmannername', NETWORK_CODES, NETWORK_DEFAULT)} AS tag, 1 AS weight FROM {source}",
        "carrier": f"SELECT {k}, {case_sql('ispname', CARRIER_CODES, CARRIER_DEFAULT)} AS tag, 1 AS weight FROM {source}",
        "keywords": f"""
SELECT {k}, 'K' || t AS tag, 1 AS weight
FROM (SELECT {k}, unnest(string_split(keywords, '|')) AS t FROM {source} WHERE keywords IS NOT NULL)
WHERE length(t) BETWEEN 3 AND 8 AND t NOT IN (SELECT value FROM stop_word_lines)""",
        "region": (
            f"SELECT {k}, 'ZP' || provincename AS tag, 1 AS weight FROM {source} WHERE NOT {blank_sql('provincename')} "
            f"UNION ALL SELECT {k}, 'ZC' || cityname AS tag, 1 AS weight FROM {source} WHERE NOT {blank_sql('cityname')}"
        ),
    }


def record_tags_sql(carry: str = "sessionid", source: str = "ad_log") -> str:
    """All nine rule families' rows, as one UNION ALL."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q})" for q in tag_rule_sql(carry, source).values())


_RULES_SQL = tag_rule_sql()
TAG_AD_SLOT_SQL = _RULES_SQL["ad_slot"]
TAG_AD_SLOT_NAME_SQL = _RULES_SQL["ad_slot_name"]
TAG_CHANNEL_SQL = _RULES_SQL["channel"]
TAG_APP_SQL = _RULES_SQL["app"]
TAG_OS_SQL = _RULES_SQL["os"]
TAG_NETWORK_SQL = _RULES_SQL["network"]
TAG_CARRIER_SQL = _RULES_SQL["carrier"]
TAG_KEYWORDS_SQL = _RULES_SQL["keywords"]
TAG_REGION_SQL = _RULES_SQL["region"]
RECORD_TAGS_SQL = record_tags_sql()
KEYWORD_TAG_COUNTS_SQL = """
WITH t AS (
  SELECT k.t, k.pos, list_position(k.toks, k.t) = k.pos AS first_in_row
  FROM (SELECT toks, unnest(toks) AS t, unnest(range(1, len(toks) + 1)) AS pos
        FROM (SELECT string_split(keywords, '|') AS toks FROM ad_log WHERE keywords IS NOT NULL)) k)
SELECT 'K' || t AS tag, count(*) AS occurrences, count(*) FILTER (WHERE first_in_row) AS records
FROM t WHERE length(t) BETWEEN 3 AND 8 AND t NOT IN (SELECT value FROM stop_word_lines)
GROUP BY t"""
