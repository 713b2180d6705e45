"""Streaming refresh of the area cache as log records arrive.

The cache is a Parquet table of ``(geohash, areas)``. For each micro-batch of
log records, the distinct needed cells that the cache lacks are looked up in
the preferred geocoder answer per cell (computed once per run from the static
answers table) and appended. Existing keys always win, so an append only ever
adds new keys: a batch replayed after a failure finds its cells already
cached and appends nothing, which keeps the table free of duplicates across
stops and restarts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators.geo import best_answer_per_cell, needed_cells
from bidscope.schema import LOG_SCHEMA
from bidscope.session import materialize, table_exists


def ad_log_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Typed log records from Parquet files landing in ``landing_dir``."""
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def prepare_cache(spark: SparkSession, cache: DataFrame, cache_path: str) -> None:
    """Create the cache table from ``cache`` unless it already exists."""
    if not table_exists(spark, cache_path):
        cache.select("geohash", "areas").write.mode("append").parquet(cache_path)


def start_area_cache_stream(
    spark: SparkSession,
    records: DataFrame,
    responses: DataFrame,
    cache_path: str,
    work_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge new cells of streamed ``records`` into the cache table at ``cache_path``."""
    answers = materialize(best_answer_per_cell(responses), f"{work_dir}/answers-{uuid4().hex}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        cached = session.read.parquet(cache_path).select("geohash")
        missing = needed_cells(batch).join(cached, "geohash", "left_anti")
        added = missing.join(answers, "geohash").select("geohash", "areas")
        added.write.mode("append").parquet(cache_path)

    writer = records.select("long", "lat").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
