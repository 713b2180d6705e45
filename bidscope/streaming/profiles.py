"""Streaming person profiles: identities and tag weights kept current per micro-batch.

The state is two tables of changes in buckets, under one folder:

- ``labels``: ``(id, person_id, number)``, in buckets by id. The row of an id with the
  largest batch number says whose device it is.
- ``profiles``: ``(person_id, tag, weight, members)``, in buckets by person. Rows add up.
  A member ID is a tag with ``members`` 1.

A batch writes only what it changes. It looks up the labels of its own IDs, resolves them
with their persons, and adds its tag rows to the persons found. Where persons merge, the
tags of the one that loses its name are taken from it and added to the other. All other
persons are left alone, and so are the files of all buckets that hold none of the above.
When a bucket has collected ``MAX_RUNS`` sets of changes, the next batch that adds to it
folds them into one.

What is written counts once ``manifests/batch_id=<n>`` is there, a small table that names the
runs to read for each bucket. A batch that was committed is skipped when replayed. One that
failed part-way leaves files that no manifest names, and starts again from the state before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators.identity import connected_components, identity_edges, identity_payload
from bidscope.session import materialize, run_dir, table_exists

BUCKETS = 32
MAX_RUNS = 16

_SCHEMAS = {
    "labels": "id string, person_id string, number long, bucket int",
    "profiles": "person_id string, tag string, weight long, members long, bucket int",
}
_MANIFEST = "name string, bucket int, run string"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _fold(name: str, changes: DataFrame) -> DataFrame:
    """One row per id, or per person and tag, from all changes to it."""
    if name == "labels":
        return changes.groupBy("id", "bucket").agg(F.max_by("person_id", "number").alias("person_id"), F.max("number").alias("number"))
    summed = changes.groupBy("person_id", "tag", "bucket").agg(F.sum("weight").alias("weight"), F.sum("members").alias("members"))
    return summed.where((F.col("weight") != 0) | (F.col("members") != 0))


class _State:
    """The state as one manifest describes it."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int | None):
        self.spark, self.folder, self.runs = spark, folder, {}
        if batch_id is not None:
            for name, bucket, run in spark.read.schema(_MANIFEST).parquet(f"{folder}/manifests/batch_id={batch_id}").collect():
                self.runs.setdefault((name, bucket), []).append(run)

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets, with all changes made."""
        chosen = [(b, runs) for (n, b), runs in self.runs.items() if n == name and (buckets is None or b in buckets)]
        paths = [f"{self.folder}/{name}/run={run}/bucket={b}" for b, runs in chosen for run in runs]
        if not paths:
            return self.spark.createDataFrame([], _SCHEMAS[name])
        changes = self.spark.read.schema(_SCHEMAS[name]).option("basePath", f"{self.folder}/{name}").parquet(*paths)
        return _fold(name, changes.select(*(column.split()[0] for column in _SCHEMAS[name].split(", "))))

    def write(self, name: str, rows: DataFrame) -> set[int]:
        """Writes rows as a new run; returns the buckets that they are in."""
        run = uuid.uuid4().hex
        path = f"{self.folder}/{name}/run={run}"
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(_SCHEMAS[name]).parquet(path).select("bucket").distinct()
        buckets = {b for (b,) in written.collect()}
        for bucket in buckets:
            self.runs.setdefault((name, bucket), []).append(run)
        return buckets

    def add(self, name: str, changes: DataFrame) -> None:
        """Adds changes to a table, and folds the buckets among them that have collected many runs."""
        full = {b for b in self.write(name, changes) if len(self.runs[name, b]) > MAX_RUNS}
        if full:
            folded = self.read(name, full)
            for bucket in full:
                self.runs[name, bucket] = []
            self.write(name, folded)

    def commit(self, batch_id: int) -> None:
        """Makes this state the one after ``batch_id``."""
        rows = [(name, bucket, run) for (name, bucket), runs in self.runs.items() for run in runs]
        manifest = self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.folder}/manifests/batch_id={batch_id}")


def last_batch(spark: SparkSession, state_dir: str) -> int | None:
    """The newest committed batch; None before the first."""
    path = f"{state_dir}/manifests"
    if not table_exists(spark, path):
        return None
    return spark.read.schema(f"{_MANIFEST}, batch_id long").parquet(path).agg(F.max("batch_id")).first()[0]


def latest_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(person_id, tag, weight)`` of all persons after the newest committed batch."""
    return _State(spark, state_dir, last_batch(spark, state_dir)).read("profiles").select("person_id", "tag", "weight")


def _buckets_of(rows: DataFrame, key: str) -> set[int]:
    return {b for (b,) in rows.select(_bucket(key)).distinct().collect()}


def merge_batch(batch: DataFrame, batch_id: int, apps: DataFrame, stop_words: DataFrame, state_dir: str) -> None:
    """Adds one micro-batch of log records to the profile state."""
    spark, scratch = batch.sparkSession, run_dir(batch.sparkSession, "profile_stream_batch")
    last = last_batch(spark, state_dir)
    if last is not None and last >= batch_id:
        return
    state = _State(spark, state_dir, last)

    edges = materialize(identity_edges(batch), f"{scratch}/edges")
    ids = edges.select(F.col("dst").alias("id")).distinct()
    labels = state.read("labels", _buckets_of(ids, "id")).select("id", F.col("person_id").alias("before"))
    known = materialize(ids.join(labels, "id", "left"), f"{scratch}/known")
    persons = known.where(F.col("before").isNotNull()).select(F.col("id").alias("src"), F.col("before").alias("dst"))
    resolved = materialize(connected_components(edges.union(persons), f"{scratch}/components"), f"{scratch}/resolved")

    # Persons of the state that now go by another name, and everything they held.
    renamed = persons.select(F.col("dst").alias("id")).distinct().join(resolved, "id").where(F.col("id") != F.col("person_id"))
    renamed = materialize(renamed.select(F.col("id").alias("before"), F.col("person_id").alias("after")), f"{scratch}/renamed")
    held = state.read("profiles", _buckets_of(renamed, "before"))
    moved = materialize(held.join(renamed, held["person_id"] == renamed["before"]), f"{scratch}/moved")

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    added = identity_payload(batch, apps, stop_words).join(resolved, "id").select("person_id", "tag", "weight", zero.alias("members"))
    joined = known.where(F.col("before").isNull()).join(resolved, "id")
    changes = [
        added,
        joined.select("person_id", F.col("id").alias("tag"), zero.alias("weight"), one.alias("members")),
        moved.select("before", "tag", -F.col("weight"), -F.col("members")),
        moved.select("after", "tag", "weight", "members"),
    ]
    profiles = changes[0].union(changes[1]).union(changes[2]).union(changes[3]).withColumn("bucket", _bucket("person_id"))
    relabelled = moved.where(F.col("members") > 0).select(F.col("tag").alias("id"), F.col("after").alias("person_id"))
    named = joined.select("id", "person_id").union(relabelled)
    state.add("labels", named.select("*", F.lit(batch_id).cast("long").alias("number"), _bucket("id").alias("bucket")))
    state.add("profiles", _fold("profiles", profiles))
    state.commit(batch_id)


def start_profile_stream(
    records: DataFrame,
    apps: DataFrame,
    stop_words: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep person profiles in ``state_dir`` current as log records stream in."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, apps, stop_words, state_dir)

    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
