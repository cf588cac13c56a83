"""Telling equal rows from different ones without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def row_identity(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for a row's values in ``columns``.

    NULL equals NULL and NaN equals NaN. Hashing passes over NULLs, so whether
    each value is one is hashed as well.
    """
    values = [F.col(c) for c in columns]
    nulls = [c.isNull() for c in values]
    return [F.xxhash64(*values, *nulls).alias("row_hash_1"), F.xxhash64(F.lit("second"), *nulls, *values).alias("row_hash_2")]
