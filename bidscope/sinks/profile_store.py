"""The lasting store of person profiles: dated snapshots, written aside and then committed.

A run writes its profiles into a folder of its own, ``runs/run=<id>/snapshot=<label>``.
When all of them are there, it appends one small file to ``commits`` that names the run
for each of its snapshots. Readers follow the newest commit of a snapshot. So a run that
is killed at any point leaves the old profiles as they were, what it wrote is never read,
and the next run starts afresh. The same holds where storage can't rename folders.

Replaced profiles stay in their run's folder. Folders that no commit names as the newest
can be expired like other run folders. One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.session import table_exists

_COLUMNS = ["person_id", "tags", "ids", "snapshot"]
_SCHEMA = "person_id string, tags string, ids array<string>, snapshot string, run string"
_COMMITS = "snapshot string, run string, number long"


def _write_aside(profiles: DataFrame, store: str) -> str:
    """Writes profiles where no reader looks yet; returns the run's id."""
    run = uuid.uuid4().hex
    profiles.select(*_COLUMNS).write.partitionBy("snapshot").parquet(f"{store}/runs/run={run}")
    return run


def _commit(snapshots: DataFrame, store: str, run: str) -> None:
    """Makes a run the current one of the given snapshots."""
    spark = snapshots.sparkSession
    last = spark.read.schema(_COMMITS).parquet(f"{store}/commits").agg(F.max("number")).first()[0] if store_exists(spark, store) else 0
    named = snapshots.select("snapshot", F.lit(run).alias("run"), F.lit(last + 1).cast("long").alias("number"))
    named.coalesce(1).write.mode("append").parquet(f"{store}/commits")


def store_exists(spark: SparkSession, store: str) -> bool:
    """True once a run has been committed."""
    return table_exists(spark, f"{store}/commits")


def write_profile_snapshot(profiles: DataFrame, store: str, snapshot: str) -> DataFrame:
    """Replaces one snapshot of the store by ``profiles``, which may be empty; all others stay as they are.

    The store is created if it does not exist. Returns the profiles as written.
    """
    run = _write_aside(profiles.withColumn("snapshot", F.lit(snapshot)), store)
    spark = profiles.sparkSession
    _commit(spark.createDataFrame([(snapshot,)], "snapshot string"), store, run)
    return spark.read.schema(_SCHEMA).option("basePath", f"{store}/runs").parquet(f"{store}/runs/run={run}").select(*_COLUMNS)


def seed_profile_store(existing: DataFrame, store: str) -> None:
    """Fills a store that does not exist yet with earlier snapshots."""
    if not store_exists(existing.sparkSession, store):
        run = _write_aside(existing, store)
        _commit(existing.select("snapshot").distinct(), store, run)


def read_profile_store(spark: SparkSession, store: str) -> DataFrame:
    """``(person_id, tags, ids, snapshot)`` of every snapshot as last committed."""
    commits = spark.read.schema(_COMMITS).parquet(f"{store}/commits")
    current = commits.groupBy("snapshot").agg(F.max_by("run", "number").alias("run"))
    written = spark.read.schema(_SCHEMA).parquet(f"{store}/runs")
    return written.join(F.broadcast(current), ["run", "snapshot"], "left_semi").select(*_COLUMNS)
