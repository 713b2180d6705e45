"""Streaming funnel reports over raw log lines.

Raw lines arrive as files in a landing folder (the layout of ``log_lines``:
file_name, line_no, arrived_at, value). A Structured Streaming query reads
new files, converts them exactly as batch ingest does, and keeps the funnel
as streaming aggregation state in its checkpoint. No watermark is set: a line
that arrives days late still lands in its own hour, and the state is bounded
by the number of distinct report keys (regions, apps or hours), not by the data.

Each micro-batch publishes the complete report into a partition of the
report table keyed by the batch id. A batch replayed after a failure
overwrites its own partition, and the checkpoint guarantees every input file
is counted exactly once across stops and restarts. Readers take the newest
partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bidscope.functions.metrics import METRIC_INPUT_COLUMNS, funnel_aggs
from bidscope.operators.funnel import request_hour, resolve_app_names
from bidscope.sources.log_text import ingest_log_lines

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

BATCH_COLUMN = "batch_id"


def log_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """Raw log lines from Parquet files landing in ``landing_dir``, oldest files first."""
    return (
        spark.readStream.schema(LOG_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def report_publisher(report_path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that puts the complete report into the partition of its batch id."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(report_path)
        )

    return publish


def start_funnel_stream(
    lines: DataFrame,
    keys: list[Column],
    checkpoint_dir: str,
    report_path: str,
    available_now: bool = True,
    apps: DataFrame | None = None,
) -> StreamingQuery:
    """Start the streaming funnel per ``keys`` over raw ``lines``; returns the running query.

    With the app catalog ``apps``, keys may use ``resolved_appname``: the logged name,
    else the catalog's. Each micro-batch joins the catalog before it is added up.
    """
    typed = ingest_log_lines(lines).select("provincename", "cityname", "requestdate", "appid", "appname", *METRIC_INPUT_COLUMNS)
    if apps is not None:
        typed = resolve_app_names(typed, apps)
    report = typed.groupBy(*keys).agg(*funnel_aggs())
    writer = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(report_publisher(report_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def region_keys() -> list[Column]:
    return [F.col("provincename"), F.col("cityname")]


def hour_keys() -> list[Column]:
    return [request_hour(F.col("requestdate")).alias("hour")]


def app_keys() -> list[Column]:
    return [F.col("resolved_appname").alias("appname")]


def latest_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The newest published report; only its partition is read."""
    table = spark.read.option("mergeSchema", "false").parquet(report_path)
    newest = table.agg(F.max(BATCH_COLUMN)).first()[0]
    return table.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)
