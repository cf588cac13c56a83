"""Geohash cells and the service bounding box as column expressions.

A geohash of precision 8 is 40 bits: 20 bisections of longitude interleaved
with 20 of latitude, longitude first, then read 5 bits per base-32 character.
Bisection with "bit 1 at or above the midpoint" equals taking, per axis, the
number of cell boundaries at or below the coordinate. The boundaries are
dyadic multiples of 360 / 2^20 (or 180 / 2^20) and exact in double precision,
so a floor estimate corrected by one exact comparison on each side reproduces
the bisection bit for bit. No UDF is involved.

The transform is staged over projections (``with_geohash``) rather than
offered as one nested column expression, which would grow exponentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The standard geohash base-32 alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Bounding box of the reverse-geocoding service, in decimal degrees.
BOX_MIN_LON, BOX_MAX_LON = 73.0, 135.0
BOX_MIN_LAT, BOX_MAX_LAT = 3.0, 54.0


def in_box(
    lon: Column,
    lat: Column,
    min_lon: float = BOX_MIN_LON,
    max_lon: float = BOX_MAX_LON,
    min_lat: float = BOX_MIN_LAT,
    max_lat: float = BOX_MAX_LAT,
) -> Column:
    """Inclusive bounding-box test on parsed coordinates; NaN is outside."""
    return F.coalesce(
        (lon >= F.lit(min_lon))
        & (lon <= F.lit(max_lon))
        & (lat >= F.lit(min_lat))
        & (lat <= F.lit(max_lat)),
        F.lit(False),
    )


def _axis_estimate(v: Column, lo: float, span: float, bits: int) -> Column:
    return F.floor((v - F.lit(lo)) / F.lit(span / (1 << bits))).cast("long")


def _axis_exact(v: Column, est: Column, lo: float, span: float, bits: int) -> Column:
    """Correct the floor estimate by one exact boundary comparison on each side."""
    cells = 1 << bits
    step = span / cells
    lower = F.lit(lo) + est.cast("double") * F.lit(step)
    upper = F.lit(lo) + (est + 1).cast("double") * F.lit(step)
    exact = F.when(v < lower, est - 1).when(v >= upper, est + 1).otherwise(est)
    return F.least(F.greatest(exact, F.lit(0).cast("long")), F.lit(cells - 1).cast("long"))


def _bit(v: Column, n: int) -> Column:
    return F.shiftright(v, n).bitwiseAND(F.lit(1))


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash", precision: int = 8) -> DataFrame:
    """Add column ``out``: the base-32 geohash of (``lat``, ``lon``), ``precision`` characters.

    The work is staged over a few projections so each expression stays small:
    the per-axis cell index, then one base-32 digit per 5 interleaved bits.
    Rows with NULL coordinates get NULL.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total_bits = 5 * precision
    lon_bits = (total_bits + 1) // 2
    lat_bits = total_bits // 2
    tmp = f"__{out}"
    staged = df.withColumns(
        {
            f"{tmp}_xe": _axis_estimate(F.col(lon), -180.0, 360.0, lon_bits),
            f"{tmp}_ye": _axis_estimate(F.col(lat), -90.0, 180.0, lat_bits),
        }
    ).withColumns(
        {
            f"{tmp}_x": _axis_exact(F.col(lon), F.col(f"{tmp}_xe"), -180.0, 360.0, lon_bits),
            f"{tmp}_y": _axis_exact(F.col(lat), F.col(f"{tmp}_ye"), -90.0, 180.0, lat_bits),
        }
    )
    x, y = F.col(f"{tmp}_x"), F.col(f"{tmp}_y")
    digits = []
    for k in range(precision):
        value = None
        for j in range(5):
            p = 5 * k + j  # bit position from the most significant end
            if p % 2 == 0:
                bit = _bit(x, lon_bits - 1 - p // 2)
            else:
                bit = _bit(y, lat_bits - 1 - p // 2)
            term = F.shiftleft(bit, 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        digits.append(F.substring(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, 1))
    return staged.withColumn(out, F.concat(*digits)).drop(f"{tmp}_xe", f"{tmp}_ye", f"{tmp}_x", f"{tmp}_y")
