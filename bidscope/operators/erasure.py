"""Removal of everything that holds device IDs whose owners asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.ids import id_list
from bidscope.operators.joins import join_groups
from bidscope.session import materialize, run_dir

_ROW = ("_file", "_place")


def requested_forms(requests: DataFrame) -> DataFrame:
    """``(form, id)``: every way a requested ID can be written in the data.

    An ID is two characters for the kind of device, then the ID itself, or its
    lower-case MD5 or SHA-1 digest in hex.
    """
    kind, plain = F.substring("id", 1, 2), F.expr("substring(id, 3)")
    forms = F.array("id", F.concat(kind, F.md5(plain)), F.concat(kind, F.sha1(plain)))
    return requests.select("id").distinct().select(F.explode(F.array_distinct(forms)).alias("form"), "id")


def forget(rows: DataFrame, ids: Column, forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, counts)``: the rows none of whose ``ids`` was requested, and per request the number of rows that hold it.

    ``rows`` must be read from files: a row is known by its place there. Only the IDs
    are shuffled to find the rows; the rows themselves stay where they are as long as
    those to remove are few enough to broadcast.
    """
    placed = rows.withColumns({"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")})
    held = placed.select(*_ROW, F.explode(F.array_distinct(ids)).alias("form"))
    hits = join_groups(held, forms, ["form"]).select(*_ROW, "id").distinct()
    hits = materialize(hits, f"{run_dir(rows.sparkSession, 'erasure')}/hits")
    kept = placed.join(hits.select(*_ROW).distinct(), list(_ROW), "left_anti").drop(*_ROW)
    return kept, hits.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))


def forget_devices(log: DataFrame, profiles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(log, profiles, report)`` without the records and stored profiles that hold a requested ID.

    ``requests`` has a column ``id``. The report has one row per request with the number
    of log records and of profiles that held it; a row that holds several counts for each.
    """
    forms = materialize(requested_forms(requests), f"{run_dir(log.sparkSession, 'erasure')}/forms")
    kept_log, in_log = forget(log, id_list(), forms)
    kept_profiles, in_profiles = forget(profiles, F.array_append("ids", F.col("person_id")), forms)
    counts = in_log.withColumnRenamed("rows", "_log").join(in_profiles.withColumnRenamed("rows", "_profiles"), "id", "full")
    report = forms.select("id").distinct().join(counts, "id", "left")
    named = {"log_rows": "_log", "profile_rows": "_profiles"}
    return kept_log, kept_profiles, report.select("id", *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in named.items()))
