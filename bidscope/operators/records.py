"""Per-record renderings: dense numbering, keyword counts, ID labels and the tag line.

The tag line packs a record's profile into one comma-joined text field. Its
rules are literal renderings of logged values (no dictionary, no blank
tests): a NULL value drops its part, an empty ID slot leaves a bare comma.
Every part is a column expression, so a line is built in one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.ids import id_label
from bidscope.functions.text import pad_two, pad_two_sql
from bidscope.operators.tags import (
    CARRIER_CODES,
    CARRIER_DEFAULT,
    NETWORK_CODES,
    NETWORK_DEFAULT,
    case_sql,
    carrier_tag,
    network_tag,
)
from bidscope.schema import ID_COLUMNS
from bidscope.session import materialize

SENTINEL_USERS: tuple[str, ...] = ("",)
BLANK_LINE = " "


# Target rows per range partition when numbering records.
ROWS_PER_PARTITION = 2_000_000


def number_records(
    log: DataFrame, path: str, partitions: int | None = None, rows_per_partition: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Rows numbered 1..N without gaps in order of (userid NULL first, sessionid).

    The rows are range-partitioned on the sort key and sorted within each
    partition; each row's position inside its partition is taken from a
    partition-local counter. Only the per-partition row counts (one row per
    partition) go through a global window to become offsets. The numbered
    rows are written to ``path`` once, so the counter is never recomputed.

    The partition count grows with the data (``rows_per_partition`` each, at
    least ``spark.sql.shuffle.partitions``) so that no partition outgrows an
    executor; range bounds come from sampling the sort key, and a heavy
    userid is split across partitions by the sessionid part of the key.
    """
    spark = log.sparkSession
    if partitions is None:
        floor_n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(floor_n, -(-log.count() // rows_per_partition))
    n = partitions
    ordered = (
        log.repartitionByRange(n, F.col("userid").asc_nulls_first(), F.col("sessionid").asc_nulls_first())
        .sortWithinPartitions(F.col("userid").asc_nulls_first(), F.col("sessionid").asc_nulls_first())
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    staged = materialize(ordered, f"{path}/staged")
    firsts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = firsts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = staged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias("id"),
        *[c for c in log.columns],
    )
    return numbered


def keyword_counts_text(keywords: Column) -> Column:
    """'(K a:2,b:1)': each distinct '|' token with its count in the value, sorted; ' ' for ''."""
    tokens = F.split(keywords, r"\|", -1)
    distinct = F.array_distinct(tokens)
    items = F.transform(
        distinct, lambda t: F.concat(t, F.lit(":"), F.size(F.filter(tokens, lambda x: x == t)).cast("string"))
    )
    return F.when(keywords == "", F.lit(BLANK_LINE)).otherwise(
        F.concat(F.lit("(K "), F.array_join(F.array_sort(items), ","), F.lit(")"))
    )


def record_keywords(log: DataFrame) -> DataFrame:
    return log.where(F.col("keywords").isNotNull()).select(
        "sessionid", keyword_counts_text(F.col("keywords")).alias("keywords")
    )


def record_id_labels(log: DataFrame) -> DataFrame:
    """The fifteen ID columns as '(IMvalue,0)' labels; '' stays '', NULL stays NULL."""
    return log.select("sessionid", *[id_label(name, prefix).alias(name) for name, prefix in ID_COLUMNS])


def _weighted(tag: Column) -> Column:
    return F.concat(F.lit("("), tag, F.lit(",1)"))


def line_os_tag() -> Column:
    """'D0001000' + client for clients 1 to 4; NULL otherwise."""
    return F.when(F.col("client").between(1, 4), F.concat(F.lit("D0001000"), F.col("client").cast("string")))


def line_slot_tag() -> Column:
    return F.concat(F.lit("LC"), pad_two(F.col("adspacetype")))


def line_tags() -> list[Column]:
    """The '(tag,1)' parts of the tag line after the ID labels and keywords, in order."""
    return [
        _weighted(carrier_tag()),
        _weighted(network_tag()),
        _weighted(line_os_tag()),
        _weighted(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))),
        _weighted(line_slot_tag()),
        _weighted(F.concat(F.lit("LN"), F.col("adspacetypename"))),
        _weighted(F.concat(F.lit("APP"), F.col("appname"))),
        _weighted(F.concat(F.lit("ZP"), F.col("provincename"))),
        _weighted(F.concat(F.lit("ZC"), F.col("cityname"))),
    ]


# Columns that a tag line is made of.
LINE_COLUMNS = ["sessionid", "userid", "keywords", "ispname", "networkmannername", "client", "adplatformproviderid"]
LINE_COLUMNS += ["adspacetype", "adspacetypename", "appname", "provincename", "cityname", *(name for name, _ in ID_COLUMNS)]


def record_tag_lines(
    log: DataFrame, sentinels: Sequence[str] = SENTINEL_USERS, carry: Sequence[str] = ()
) -> DataFrame:
    """One tag line per record with non-NULL keywords; ' ' for sentinel users.

    ``ID`` is the 32-bit Murmur3 hash of the record's imei label; ``carry``
    columns are passed through in front.
    """
    labels = [id_label(name, prefix) for name, prefix in ID_COLUMNS]
    line = F.concat_ws(",", *labels, keyword_counts_text(F.col("keywords")), *line_tags())
    sentinel = F.col("userid").isin(list(sentinels)) if sentinels else F.lit(False)
    return log.where(F.col("keywords").isNotNull()).select(
        *carry,
        "sessionid",
        F.hash(id_label("imei", "IM")).alias("ID"),
        F.when(sentinel, F.lit(BLANK_LINE)).otherwise(line).alias("biaoqian"),
    )


def preview_random_records(lines: DataFrame, key: Sequence[str], n: int = 20, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of ``n`` rows drawn without replacement (all rows when fewer).

    The ``key`` columns tell rows apart and are left out of the sample. Rows are
    drawn by a hash of the seed and their key, so the same rows come out however
    the input is split. Spark keeps only the ``n`` smallest hashes per partition
    and merges them; no global sort happens.
    """
    return lines.orderBy(F.xxhash64(F.lit(seed), *key), *key).limit(n).drop(*key)


def record_tag_vocabulary(log: DataFrame) -> DataFrame:
    """Distinct '(tag,1)' labels per family of the tag line; slot pairs the LC and LN labels."""
    null = F.lit(None).cast("string")

    def entry(family: str, label: Column, label2: Column = null) -> Column:
        return F.struct(F.lit(family).alias("family"), label.alias("label"), label2.alias("label2"))

    entries = F.array(
        entry("slot", _weighted(line_slot_tag()), _weighted(F.concat(F.lit("LN"), F.col("adspacetypename")))),
        entry("app", _weighted(F.concat(F.lit("APP"), F.col("appname")))),
        entry("channel", _weighted(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))),
        entry("os", _weighted(line_os_tag())),
        entry("network", _weighted(network_tag())),
        entry("carrier", _weighted(carrier_tag())),
        entry("province", _weighted(F.concat(F.lit("ZP"), F.col("provincename")))),
        entry("city", _weighted(F.concat(F.lit("ZC"), F.col("cityname")))),
    )
    rows = log.select(F.inline(entries))
    keep = F.col("label").isNotNull() & ((F.col("family") != "slot") | F.col("label2").isNotNull())
    return rows.where(keep).distinct()


# DuckDB statements of what these queries return, used to test them.
NUMBER_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY userid ASC NULLS FIRST, sessionid ASC NULLS FIRST) AS id, sessionid, userid
FROM ad_log"""

_KEYWORD_TEXT_SQL = """CASE WHEN keywords = '' THEN ' ' ELSE '(K ' || array_to_string(list_sort(list_transform(
    list_distinct(string_split(keywords, '|')),
    lambda t: t || ':' || CAST(len(list_filter(string_split(keywords, '|'), lambda x: x = t)) AS VARCHAR))), ',') || ')' END"""

RECORD_KEYWORDS_SQL = f"SELECT sessionid, {_KEYWORD_TEXT_SQL} AS keywords FROM ad_log WHERE keywords IS NOT NULL"

RECORD_ID_LABELS_SQL = "SELECT sessionid, " + ", ".join(
    f"CASE WHEN {name} = '' THEN '' ELSE '(' || '{prefix}' || {name} || ',0)' END AS {name}" for name, prefix in ID_COLUMNS
) + " FROM ad_log"

RECORD_TAG_VOCABULARY_SQL = f"""
SELECT DISTINCT family, label, label2 FROM (
  SELECT 'slot' AS family, '(LC' || {pad_two_sql('adspacetype')} || ',1)' AS label,
         '(LN' || adspacetypename || ',1)' AS label2 FROM ad_log
  UNION ALL SELECT 'app', '(APP' || appname || ',1)', NULL FROM ad_log
  UNION ALL SELECT 'channel', '(CN' || CAST(adplatformproviderid AS VARCHAR) || ',1)', NULL FROM ad_log
  UNION ALL SELECT 'os', CASE WHEN client BETWEEN 1 AND 4 THEN '(D0001000' || CAST(client AS VARCHAR) || ',1)' END, NULL
            FROM ad_log
  UNION ALL SELECT 'network', '(' || {case_sql('networkmannername', NETWORK_CODES, NETWORK_DEFAULT)} || ',1)', NULL FROM ad_log
  UNION ALL SELECT 'carrier', '(' || {case_sql('ispname', CARRIER_CODES, CARRIER_DEFAULT)} || ',1)', NULL FROM ad_log
  UNION ALL SELECT 'province', '(ZP' || provincename || ',1)', NULL FROM ad_log
  UNION ALL SELECT 'city', '(ZC' || cityname || ',1)', NULL FROM ad_log)
WHERE label IS NOT NULL AND (family <> 'slot' OR label2 IS NOT NULL)"""
