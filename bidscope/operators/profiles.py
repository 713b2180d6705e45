"""Work on stored and finished person profiles: carrying them forward, comparing snapshots, finding look-alikes.

Stored tags are text, '(tag,n),(tag,n)'. They are read back into one row per entry,
so all work is grouping and joining of (person, tag, weight) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.identity import ANCHOR, PERSON_TAG_WEIGHTS_SQL, ids_sql, IDENTITY_COMPONENTS_SQL, anchored, person_labels, person_tag_rows, record_links, sum_by_person
from bidscope.operators.joins import join_groups
from bidscope.session import materialize, run_dir


def stored_tags(profiles: DataFrame, *carry: str) -> DataFrame:
    """``(carry…, tag, weight)`` of every entry of the profiles' ``tags``; the weight follows an entry's last comma.

    Empty text holds no entries. Tags keep their text, commas included.
    """
    inner = F.expr("substring(tags, 2, length(tags) - 2)")
    entries = profiles.where(F.col("tags") != "").select(*carry, F.explode(F.split(inner, r"\),\(", -1)).alias("_entry"))
    weight = F.substring_index("_entry", ",", -1)
    return entries.select(*carry, weight.alias("_n"), "_entry").select(
        *carry, F.expr("left(_entry, length(_entry) - length(_n) - 1)").alias("tag"), F.col("_n").cast("long").alias("weight")
    )


def latest_before(profiles: DataFrame, snapshot: str) -> DataFrame:
    """The rows of the greatest snapshot below ``snapshot``; none if there is no such snapshot."""
    latest = profiles.where(F.col("snapshot") < snapshot).agg(F.max("snapshot")).first()[0]
    return profiles.where(F.col("snapshot") == F.lit(latest))


def _stored_edges(stored: DataFrame) -> DataFrame:
    """Edges from each stored person's id to itself and to its member ids."""
    members = F.explode(F.array_union(F.array("person_id"), "ids"))
    return stored.select(F.col("person_id").alias("src"), members.alias("dst")).where(F.col("dst").isNotNull()).distinct()


def carried_labels(log: DataFrame, stored: DataFrame) -> DataFrame:
    """``(id, person_id)`` over the log and stored profiles: ids are linked by a common record or a common stored person."""
    return person_labels(record_links(log).union(_stored_edges(stored)))


def carried_tag_weights(log: DataFrame, apps: DataFrame, stop_words: DataFrame, stored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per person and tag, the stored weights of all persons merged into it plus the log's tag rows; members at weight 0."""
    renamed = join_groups(stored.select(F.col("person_id").alias("id"), "tags"), labels, ["id"])
    return sum_by_person(person_tag_rows(log, apps, stop_words, labels).unionByName(stored_tags(renamed, "person_id")), labels)


def profile_snapshot_changes(profiles: DataFrame, old: str | None, new: str) -> DataFrame:
    """Per person, the tags that only one of two snapshots has, and their weight there.

    Both snapshots are read in one pass and grouped once. A person who is missing from
    one of them gains or loses all tags; without an old label all are gained.
    """
    chosen = profiles.where(F.col("snapshot").isin([s for s in (old, new) if s is not None]))
    tags = stored_tags(chosen, "person_id", "snapshot")
    grouped = tags.groupBy("person_id", "tag").agg(
        F.bool_and(F.col("snapshot") == new).alias("_new"), F.bool_and(F.col("snapshot") != new).alias("_old"), F.sum("weight").alias("weight")
    )
    change = F.when(F.col("_new"), F.lit("gained")).otherwise(F.lit("lost"))
    return grouped.where(F.col("_new") | F.col("_old")).select("person_id", "tag", change.alias("change"), "weight")


def clicking_persons(log: DataFrame, labels: DataFrame) -> DataFrame:
    """The persons with at least one effective click."""
    clicks = anchored(log.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1)))
    return clicks.select(F.col(ANCHOR).alias("id")).distinct().join(labels, "id").select("person_id").distinct()


def lookalike_audience(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every person who is no seed, with the cosine of their profile and the seeds' common profile.

    ``weights`` holds ``(person_id, tag, weight)`` with weights above 0. The common
    profile adds the seeds' profiles at length 1, so every seed counts equally. No rows
    without seeds. A tag that most persons have is split over tasks where it is joined.
    """
    work = run_dir(weights.sparkSession, "lookalike_audience")
    value = F.col("weight").cast("double")
    lengths = weights.groupBy("person_id").agg(F.sqrt(F.sum(value * value)).alias("_length"))
    marked = lengths.join(seeds.select("person_id", F.lit(True).alias("_seed")), "person_id", "left")
    lengths = materialize(marked.withColumn("_seed", F.coalesce("_seed", F.lit(False))), f"{work}/lengths")
    of_seeds = join_groups(weights, lengths.where("_seed"), ["person_id"])
    common = materialize(of_seeds.groupBy("tag").agg(F.sum(value / F.col("_length")).alias("_common")), f"{work}/common")
    common_length = common.agg(F.sqrt(F.sum(F.col("_common") * F.col("_common")))).first()[0]
    products = join_groups(weights, common, ["tag"]).groupBy("person_id").agg(F.sum(value * F.col("_common")).alias("_product"))
    cosine = F.coalesce("_product", F.lit(0.0)) / (F.col("_length") * F.lit(common_length))
    others = lengths.where(~F.col("_seed") & F.lit(common_length is not None))
    return others.join(products, "person_id", "left").select("person_id", F.least(cosine, F.lit(1.0)).alias("similarity"))


# DuckDB statements of what these queries return, used to test them.
_STORED_TAGS_SQL = """
SELECT person_id, snapshot, regexp_replace(e, ',[^,]*$', '') AS tag, CAST(regexp_extract(e, '[^,]*$') AS BIGINT) AS n
FROM (SELECT person_id, snapshot, unnest(string_split(tags[2:-2], '),(')) AS e FROM profile_store WHERE tags <> '')"""

PROFILE_SNAPSHOT_CHANGES_SQL = f"""
WITH labels AS (SELECT DISTINCT snapshot FROM profile_store ORDER BY snapshot DESC LIMIT 2),
t AS (SELECT person_id, tag, snapshot = (SELECT max(snapshot) FROM labels) AS is_new, sum(n) AS n
      FROM ({_STORED_TAGS_SQL}) WHERE snapshot IN (SELECT snapshot FROM labels) GROUP BY ALL)
SELECT person_id, tag, CASE WHEN bool_and(is_new) THEN 'gained' ELSE 'lost' END AS change, CAST(sum(n) AS BIGINT) AS weight
FROM t GROUP BY person_id, tag HAVING count(*) = 1"""

LOOKALIKE_AUDIENCE_SQL = f"""
WITH w AS (SELECT person_id, tag, CAST(weight AS DOUBLE) AS weight FROM ({PERSON_TAG_WEIGHTS_SQL}) WHERE weight > 0),
len AS (SELECT person_id, sqrt(sum(weight * weight)) AS len FROM w GROUP BY person_id),
seeds AS (SELECT DISTINCT l.person_id FROM ad_log a JOIN ({IDENTITY_COMPONENTS_SQL}) l ON ({ids_sql()})[1] = l.id
          WHERE requestmode = 3 AND iseffective = 1),
common AS (SELECT tag, sum(weight / len) AS v FROM w JOIN len USING (person_id) JOIN seeds USING (person_id) GROUP BY tag),
size AS (SELECT sqrt(sum(v * v)) AS size FROM common)
SELECT len.person_id, coalesce(sum(weight * v), 0) / any_value(len * size) AS similarity
FROM len CROSS JOIN size JOIN w ON w.person_id = len.person_id LEFT JOIN common USING (tag)
WHERE size IS NOT NULL AND len.person_id NOT IN (SELECT person_id FROM seeds) GROUP BY len.person_id"""
