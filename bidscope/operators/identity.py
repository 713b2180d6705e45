"""Identity resolution: device IDs linked into persons, and per-person profiles.

IDs that appear in the same record are linked; a person is a connected
component of that relation, labelled by its smallest ID (code-point order).

Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
which converges in O(log² n) rounds rather than the graph's diameter. Every
step is a ``groupBy().min()`` plus an equi-join, never a neighbour list. The join
(``join_groups``) lets adaptive execution split a placeholder ID that a large share
of all records holds (an all-zero imei). Each round is written as a table in the
shared folder, so lineage stays short and a lost executor only repeats one round.

Device IDs are long text, so the rounds run on their 64-bit hashes, which also number the
persons. Jobs that name a person once at most carry those numbers and leave the names to
the end. Should two IDs share a hash, the rounds run on the IDs.

Profile data never enters the loop. Metrics are first summed per record anchor (its
first ID), then joined to the labels once. For tags, each record gets its person before
it is spread into tag rows: one short row goes through that join, not one for every tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.ids import NO_ID_PLACEHOLDER, id_list, primary_id
from bidscope.functions.text import blank_sql
from bidscope.functions.metrics import FUNNEL_METRICS_SQL, METRIC_INPUT_COLUMNS, merge_partial_funnel_aggs, partial_funnel_aggs
from bidscope.operators.joins import join_groups
from bidscope.operators.tags import record_tags, record_tags_sql
from bidscope.schema import ID_COLUMNS
from bidscope.session import materialize, run_dir

ANCHOR = "_anchor"
_ID_INPUTS = {name for name, _ in ID_COLUMNS}


def record_device_ids(log: DataFrame) -> DataFrame:
    """Each record's non-blank prefixed IDs in priority order."""
    return log.select("sessionid", id_list().alias("ids"))


def record_primary_id(log: DataFrame) -> DataFrame:
    """Each record's first prefixed ID, or '其他' when it has none."""
    return log.select("sessionid", F.coalesce(primary_id(), F.lit(NO_ID_PLACEHOLDER)).alias("primary_id"))


def record_links(log: DataFrame) -> DataFrame:
    """Edges from each record's first ID to each of its IDs (itself included), once for every record."""
    ids = log.select(id_list().alias("_ids")).where(F.size("_ids") > 0)
    return ids.select(F.col("_ids").getItem(0).alias("src"), F.explode("_ids").alias("dst"))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct edges from each record's first ID to each of its IDs (itself included)."""
    return record_links(log).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).union(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's closed neighbourhood; links may repeat."""
    d = _both_directions(edges)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"), F.bool_or(F.col("v") > F.col("u")).alias("_larger"))
    m = m.where("_larger").drop("_larger")
    return join_groups(d.where(F.col("v") > F.col("u")), m, ["u"]).select(F.col("v").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _both_directions(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    leaves = join_groups(d, m, ["u"]).where(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return leaves.union(centre).distinct()


def _unsettled(edges: DataFrame) -> DataFrame:
    """The sources that have several targets or are targets themselves. Without any, each component is a star."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inc")).union(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inc"))
    )
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("inc").alias("inc"))
    return degrees.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inc") > 0))).select(F.col("node").alias("src"))


def _smallest_nodes(edges: DataFrame, work: str, round_no: int = 1) -> DataFrame:
    """``(src, dst)``: every node but the smallest of its component, with that smallest one.

    After a round, most nodes hang on one smaller node and nothing hangs on them. They
    share its component whatever follows, so only the edges of the others go into the next round.
    """
    current = materialize(_small_star(_large_star(edges)), f"{work}/round-{round_no}")
    unsettled = materialize(_unsettled(current), f"{work}/unsettled-{round_no}")
    if unsettled.isEmpty():
        return current
    rest = materialize(current.join(unsettled, "src", "left_semi"), f"{work}/rest-{round_no}")
    found = materialize(_smallest_nodes(rest, work, round_no + 1), f"{work}/found-{round_no}")
    hung = current.join(unsettled, "src", "left_anti").join(found.select(F.col("src").alias("dst"), F.col("dst").alias("_smallest")), "dst", "left")
    return hung.select("src", F.coalesce("_smallest", "dst").alias("dst")).union(found)


def connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(id, person_id)`` for every node of an undirected edge list ``(src, dst)``.

    ``person_id`` is the smallest node of the component. Self-loops only
    declare a node. Each round's edges are written under ``work_dir`` (a fresh
    folder in the shared checkpoint folder by default) and read back, which
    cuts lineage without computing the round twice. Rounds go on until every
    component is a star; a round takes only the edges that may still change.
    """
    spark = edges.sparkSession
    work = work_dir or run_dir(spark, "connected_components")
    edges = materialize(edges.select("src", "dst"), f"{work}/input")
    smallest = _smallest_nodes(edges.where(F.col("src") != F.col("dst")), work)
    # Every node has a smaller one, is the smallest one itself, or has only edges that link nothing: self-loops and those with a NULL end.
    linkless = edges.where(F.coalesce(F.col("src") == F.col("dst"), F.lit(True)))
    own = smallest.select("dst").union(linkless.select(F.explode(F.array_distinct(F.array("src", "dst"))))).toDF("id")
    return smallest.toDF("id", "person_id").union(own.select("id", F.col("id").alias("person_id"))).groupBy("id").agg(F.min("person_id").alias("person_id"))


def _hashed(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def person_groups(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(id, person_id)`` as of ``connected_components``, but persons go by a short number that says nothing else.

    Edges are between text IDs and may repeat. Links are followed by the IDs' hashes, which number the persons too.
    """
    work = work_dir or run_dir(edges.sparkSession, "person_groups")
    edges = materialize(edges.select("src", "dst"), f"{work}/edges")
    ids = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id")).distinct()
    nodes = materialize(ids.withColumn("key", _hashed("id")), f"{work}/nodes")
    if not nodes.groupBy("key").count().where("count > 1").isEmpty():
        return connected_components(edges.distinct(), f"{work}/components")
    links = edges.where(F.col("src") != F.col("dst")).select(_hashed("src").alias("src"), _hashed("dst").alias("dst")).distinct()
    found = connected_components(links, f"{work}/components").toDF("key", "_first")
    return nodes.join(found, "key", "left").select("id", F.coalesce("_first", "key").alias("person_id"))


def person_names(groups: DataFrame) -> DataFrame:
    """``(number, person_id)``: the smallest ID of every person of ``person_groups``."""
    return groups.groupBy(F.col("person_id").alias("number")).agg(F.min("id").alias("person_id"))


def person_labels(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``connected_components`` of edges between text IDs, which may repeat."""
    work = work_dir or run_dir(edges.sparkSession, "person_labels")
    groups = materialize(person_groups(edges, work), f"{work}/groups").withColumnRenamed("person_id", "number")
    named = join_groups(groups, person_names(groups.withColumnRenamed("number", "person_id")), ["number"]).select("id", "person_id")
    return named.union(groups.where(F.col("number").isNull()).select("id", "id"))


def identity_components(log: DataFrame) -> DataFrame:
    """Each distinct device ID with its person: the smallest ID of its connected component."""
    return person_labels(record_links(log))


def anchored(log: DataFrame) -> DataFrame:
    """Records that carry an ID, with their first ID as ``_anchor``."""
    return log.withColumn(ANCHOR, primary_id()).where(F.col(ANCHOR).isNotNull())


def identity_payload(log: DataFrame, apps: DataFrame, stop_words: DataFrame, area_cache: DataFrame | None = None) -> DataFrame:
    """``(id, tag, weight)``: each record's tags summed on its first ID, so every record counts once.

    Business-area tags count too when ``area_cache`` is given; a NULL area name is no tag.
    Records without an ID carry no payload. Tag rows are summed per anchor
    here, with map-side combining, so a hot anchor contributes one row per
    distinct tag to any later join.
    """
    return (
        record_tags(anchored(log), apps, stop_words, carry=(ANCHOR,), area_cache=area_cache)
        .where(F.col("tag").isNotNull())
        .groupBy(F.col(ANCHOR).alias("id"), "tag")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def person_tag_weights(
    log: DataFrame, apps: DataFrame, stop_words: DataFrame, labels: DataFrame, area_cache: DataFrame | None = None
) -> DataFrame:
    """Per person and tag, the number of tag rows of the person's records; member IDs at weight 0."""
    return sum_by_person(person_tag_rows(log, apps, stop_words, labels, area_cache), labels)


def person_tag_rows(
    log: DataFrame, apps: DataFrame, stop_words: DataFrame, labels: DataFrame, area_cache: DataFrame | None = None
) -> DataFrame:
    """``(person_id, tag, weight=1)``: every tag of every record that carries an ID, with the record's person.

    Tag rules use the session ID only to spread rows, so a short hash goes through the join in its place.
    """
    spread = F.pmod(F.xxhash64("sessionid"), F.lit(4096)).cast("string")
    records = join_groups(anchored(log).withColumn("sessionid", spread), labels.select(F.col("id").alias(ANCHOR), "person_id"), [ANCHOR])
    rows = record_tags(records, apps, stop_words, carry=("person_id",), area_cache=area_cache)
    return rows.where(F.col("tag").isNotNull())


def sum_by_person(weighted: DataFrame, labels: DataFrame) -> DataFrame:
    """``(person_id, tag, weight)`` summed per person and tag; member IDs are tags at weight 0."""
    members = labels.select("person_id", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return weighted.select("person_id", "tag", "weight").union(members).groupBy("person_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def person_profiles(weights: DataFrame, labels: DataFrame, snapshot: str) -> DataFrame:
    """One profile per person: sorted member IDs and '(tag,weight)' entries sorted by tag.

    The first member ID names the person, so ``weights`` and ``labels`` may hold numbers for persons.
    """
    entry = F.struct("tag", "weight")
    tags = weights.groupBy("person_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(entry)),
                lambda e: F.concat(F.lit("("), e["tag"], F.lit(","), e["weight"].cast("string"), F.lit(")")),
            ),
            ",",
        ).alias("tags")
    )
    ids = labels.groupBy("person_id").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return tags.join(ids, "person_id").select(F.get("ids", F.lit(0)).alias("person_id"), F.lit(snapshot).alias("snapshot"), "tags", "ids")


def identity_component_sizes(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per person: distinct member IDs and log rows having at least one of its IDs."""
    id_counts = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("id_count"))
    per_anchor = anchored(log).groupBy(ANCHOR).agg(F.count(F.lit(1)).alias("_rows"))
    records = (
        per_anchor.join(labels, per_anchor[ANCHOR] == labels["id"])
        .groupBy("person_id")
        .agg(F.sum("_rows").cast("bigint").alias("record_count"))
    )
    return id_counts.join(records, "person_id").select("person_id", "id_count", "record_count")


def audience_size_by_tag(weights: DataFrame) -> DataFrame:
    """Per tag: persons carrying it (weight above 0) and its total weight."""
    return (
        weights.where(F.col("weight") > 0)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("persons"), F.sum("weight").cast("bigint").alias("total_weight"))
    )


def funnel_by_person(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Nine funnel metrics per person, summed per anchor first."""
    rows = anchored(log.select(*[c for c in log.columns if c in set(METRIC_INPUT_COLUMNS) | _ID_INPUTS]))
    partial = rows.groupBy(ANCHOR).agg(*partial_funnel_aggs())
    joined = partial.join(labels, partial[ANCHOR] == labels["id"])
    return joined.groupBy("person_id").agg(*merge_partial_funnel_aggs())


# DuckDB statements of what these queries return, used to test them.
def ids_sql() -> str:
    parts = ", ".join(
        f"CASE WHEN NOT {blank_sql(name)} THEN '{prefix}' || {name} END" for name, prefix in ID_COLUMNS
    )
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


RECORD_PRIMARY_ID_SQL = f"SELECT sessionid, coalesce(({ids_sql()})[1], '{NO_ID_PLACEHOLDER}') AS primary_id FROM ad_log"
IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst
FROM (SELECT {ids_sql()} AS ids FROM ad_log) WHERE len(ids) > 0"""

IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES_SQL})
  UNION SELECT dst, src FROM ({IDENTITY_EDGES_SQL})),
r(id, reach) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.id, e.b FROM r JOIN e ON r.reach = e.a)
SELECT id, min(reach) AS person_id FROM r GROUP BY id"""

_ANCHORED_LOG_SQL = f"SELECT ({ids_sql()})[1] AS anchor, * FROM ad_log WHERE len({ids_sql()}) > 0"

IDENTITY_COMPONENT_SIZES_SQL = f"""
WITH labels AS ({IDENTITY_COMPONENTS_SQL}),
ids AS (SELECT person_id, count(*) AS id_count FROM labels GROUP BY person_id),
recs AS (SELECT l.person_id, count(*) AS record_count FROM ({_ANCHORED_LOG_SQL}) a JOIN labels l ON a.anchor = l.id
         GROUP BY l.person_id)
SELECT ids.person_id, ids.id_count, recs.record_count FROM ids JOIN recs ON ids.person_id = recs.person_id"""

FUNNEL_BY_PERSON_SQL = f"""
WITH labels AS ({IDENTITY_COMPONENTS_SQL})
SELECT l.person_id, {FUNNEL_METRICS_SQL}
FROM ({_ANCHORED_LOG_SQL}) a JOIN labels l ON a.anchor = l.id GROUP BY l.person_id"""

PERSON_TAG_WEIGHTS_SQL = f"""
WITH labels AS ({IDENTITY_COMPONENTS_SQL}),
tagged AS ({record_tags_sql("anchor", "(" + _ANCHORED_LOG_SQL + ")")}),
w AS (SELECT l.person_id, t.tag, count(*) AS weight FROM tagged t JOIN labels l ON t.anchor = l.id GROUP BY l.person_id, t.tag
      UNION ALL SELECT person_id, id, 0 FROM labels)
SELECT person_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM w GROUP BY person_id, tag"""

AUDIENCE_SIZE_BY_TAG_SQL = f"""
SELECT tag, count(*) AS persons, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({PERSON_TAG_WEIGHTS_SQL}) WHERE weight > 0 GROUP BY tag"""
