"""Geographic column expressions: the service bounding box and 6-character geohash cells.

The geohash is computed with integer arithmetic instead of interval
bisection: each coordinate is scaled to a 15-bit cell index, the two indexes
are interleaved (longitude first) into 30 bits, and the bits are written as
six base-32 characters. Everything stays in built-in expressions, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import coordinate_value

# Base-32 alphabet of geohash characters.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Service bounding box (degrees).
LONG_MIN, LONG_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0

_BITS = 15
_SCALE = 1 << _BITS


def in_service_area(long_value: Column, lat_value: Column) -> Column:
    return long_value.between(LONG_MIN, LONG_MAX) & lat_value.between(LAT_MIN, LAT_MAX)


def in_service_area_text(long_text: Column, lat_text: Column) -> Column:
    return in_service_area(coordinate_value(long_text), coordinate_value(lat_text))


def _cell_index(value: Column, offset: float, span: float) -> Column:
    idx = F.floor((value + offset) / span * _SCALE)
    return F.least(F.greatest(idx, F.lit(0)), F.lit(_SCALE - 1)).cast("long")


def geohash6(long_value: Column, lat_value: Column) -> Column:
    """6-character geohash of a point given as double columns."""
    return geohash6_from_cells(_cell_index(long_value, 180.0, 360.0), _cell_index(lat_value, 90.0, 180.0))


def cell_indexes(long_value: Column, lat_value: Column) -> tuple[Column, Column]:
    """The 15-bit longitude and latitude cell indexes of a point."""
    return _cell_index(long_value, 180.0, 360.0), _cell_index(lat_value, 90.0, 180.0)


def geohash6_from_cells(x: Column, y: Column) -> Column:
    """6-character geohash from 15-bit cell indexes (longitude bit first)."""
    return geohash6_from_code(interleave(x, y))


def geohash6_from_code(code: Column) -> Column:
    """Six base-32 characters of a 30-bit interleaved cell code."""
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET), (F.shiftright(code, 25 - 5 * j).bitwiseAND(31) + 1).cast("int"), 1)
        for j in range(6)
    ]
    return F.concat(*chars)


def interleave(x: Column, y: Column) -> Column:
    """30-bit code interleaving two 15-bit indexes, x bit first."""
    code = F.lit(0).cast("long")
    for i in range(_BITS):
        shift = _BITS - 1 - i
        code = code + F.shiftleft(F.shiftright(x, shift).bitwiseAND(1), 29 - 2 * i)
        code = code + F.shiftleft(F.shiftright(y, shift).bitwiseAND(1), 28 - 2 * i)
    return code



def geohash_cells_sql(columns: str, source: str, lon: str, lat: str, where: str = "TRUE") -> str:
    """DuckDB query adding the same 6-character ``geohash`` to ``columns`` of ``source``, for SQL test statements."""
    x = f"least(greatest(CAST(floor(({lon} + 180.0) / 360.0 * {_SCALE}) AS BIGINT), 0), {_SCALE - 1})"
    y = f"least(greatest(CAST(floor(({lat} + 90.0) / 180.0 * {_SCALE}) AS BIGINT), 0), {_SCALE - 1})"
    bits = []
    for i in range(_BITS):
        shift = _BITS - 1 - i
        bits.append(f"(((_gx >> {shift}) & 1) << {29 - 2 * i})")
        bits.append(f"(((_gy >> {shift}) & 1) << {28 - 2 * i})")
    code = " + ".join(bits)
    chars = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST(((_code >> {25 - 5 * j}) & 31) + 1 AS INTEGER), 1)" for j in range(6)
    )
    return f"""
SELECT {columns}, {chars} AS geohash FROM (
  SELECT {columns}, {code} AS _code FROM (
    SELECT {columns}, {x} AS _gx, {y} AS _gy FROM {source} WHERE {where}))"""


def in_service_area_sql(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN {LONG_MIN} AND {LONG_MAX} AND {lat} BETWEEN {LAT_MIN} AND {LAT_MAX})"
