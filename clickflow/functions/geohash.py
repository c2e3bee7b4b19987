"""Geohash cells as a native column expression.

A precision-6 cell quantises each axis to 15 bits: ``x`` from longitude over
[-180, 180] and ``y`` from latitude over [-90, 90].  The 30 interleaved bits
(longitude first, from the top bit) are written five at a time in the geohash
base-32 alphabet.  Each character is looked up by its bits of both axes, which
keeps the expression short enough to compile; no Python runs per row.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
#: The alphabet by three bits a, b, c of one axis and then two bits d, e of the other, which stand as a d b e c.
MIXED_ALPHABET = "".join(
    GEOHASH_ALPHABET[a << 4 | d << 3 | b << 2 | e << 1 | c]
    for a, b, c, d, e in product((0, 1), repeat=5))


def _axis_bits(value: Column, low: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    cell = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(cell, F.lit(top)).cast("long")


def _next_bits(value: Column, left: int, n: int) -> tuple[Column, int]:
    """The highest ``n`` of the ``left`` lowest bits, and how many are left below them."""
    return F.shiftright(value, left - n).bitwiseAND(F.lit((1 << n) - 1)), left - n


def geohash(latitude: str | Column = "latitude", longitude: str | Column = "longitude",
            precision: int = 6) -> Column:
    """Geohash of a point; null for a null or out-of-range coordinate."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lon_bits, lat_bits = (5 * precision + 1) // 2, 5 * precision // 2
    x = _axis_bits(lon, -180.0, 360.0, lon_bits)
    y = _axis_bits(lat, -90.0, 180.0, lat_bits)
    chars = []
    for i in range(precision):
        # Characters take three bits of one axis and two of the other, in turns.
        east, lon_bits = _next_bits(x, lon_bits, 3 - i % 2)
        north, lat_bits = _next_bits(y, lat_bits, 2 + i % 2)
        three, two = (north, east) if i % 2 else (east, north)
        place = F.shiftleft(three, 2).bitwiseOR(two) + F.lit(1)
        chars.append(F.substring(F.lit(MIXED_ALPHABET), place.cast("int"), 1))
    valid = (lat.isNotNull() & lon.isNotNull() & (lat >= -90.0) & (lat <= 90.0)
             & (lon >= -180.0) & (lon <= 180.0))
    return F.when(valid, F.concat(*chars))
