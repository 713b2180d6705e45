"""Device identifiers of a record.

A record may carry up to fifteen identifiers: five device IDs and their md5
and sha1 digests. Each is prefixed by its device kind so that equal values of
different kinds stay apart, and they are listed in a fixed priority order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.schema import ID_COLUMNS

NO_ID_PLACEHOLDER = "其他"


def id_list() -> Column:
    """Array of the record's non-blank prefixed IDs in priority order; [] when none."""
    parts = [
        F.when(not_blank(F.col(name)), F.concat(F.lit(prefix), F.col(name))) for name, prefix in ID_COLUMNS
    ]
    return F.array_compact(F.array(*parts))


def primary_id() -> Column:
    """The record's first prefixed ID, or NULL when it has none."""
    parts = [
        F.when(not_blank(F.col(name)), F.concat(F.lit(prefix), F.col(name))) for name, prefix in ID_COLUMNS
    ]
    return F.coalesce(*parts)


def id_label(name: str, prefix: str) -> Column:
    """An ID column rendered as a weight-zero label: '' stays '', NULL stays NULL."""
    c = F.col(name)
    return F.when(c == "", F.lit("")).otherwise(F.concat(F.lit("("), F.lit(prefix), c, F.lit(",0)")))
