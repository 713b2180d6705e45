"""Joins of rows to what was grouped from them, safe for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBE = "_join_probe"


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which holds one row per ``keys``. NULL keys match nothing.

    Adaptive execution splits a hot key only where both sides are shuffled for the
    join itself. A grouped side is already dealt by its keys, so Spark would join it
    in place and one task would get all rows of a hot key. The hash of the keys, as
    one more join key, makes Spark shuffle the groups again, which are few.
    """
    probe = F.xxhash64(*keys).alias(PROBE)
    return rows.select("*", probe).join(groups.select("*", probe), [*keys, PROBE]).drop(PROBE)


REPEAT_STEP = 4096


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    Counts are cut into steps first, so a row that occurs very often needs no long array.
    """
    steps = F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(REPEAT_STEP).cast("long"))
    others = [c for c in rows.columns if c != times]
    cut = rows.select(*others, times, F.explode(steps).alias("_from"))
    return cut.select(*others, F.explode(F.sequence(F.lit(1), F.least(F.col(times) - F.col("_from"), F.lit(REPEAT_STEP)).cast("int")))).drop("col")
