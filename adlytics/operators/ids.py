"""Device identifiers of a log row.

An id is written as its column's prefix, a colon, one space and the untrimmed
value (``IM: 8601``). A row's ids are its non-blank id values in priority
order; the first is its primary id, the key of per-device profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlytics.functions.text import not_blank
from adlytics.layout import DEVICE_ID_COLUMNS

ID_SOURCE_COLUMNS = [c for c, _ in DEVICE_ID_COLUMNS]


def _prefixed(column: str, prefix: str) -> Column:
    c = F.col(column)
    return F.when(not_blank(c), F.concat(F.lit(prefix + ": "), c))


def has_any_id() -> Column:
    """Some id column is neither NULL nor ''. Pushes down to the Parquet scan."""
    cond = None
    for column, _ in DEVICE_ID_COLUMNS:
        c = F.col(column).isNotNull() & (F.col(column) != F.lit(""))
        cond = c if cond is None else (cond | c)
    return cond


def has_usable_id() -> Column:
    """Some id column holds a character that is not whitespace."""
    cond = None
    for column, _ in DEVICE_ID_COLUMNS:
        c = not_blank(F.col(column))
        cond = c if cond is None else (cond | c)
    return cond


def primary_id() -> Column:
    """The first non-blank id in priority order, prefixed; NULL when none."""
    return F.coalesce(*[_prefixed(c, p) for c, p in DEVICE_ID_COLUMNS])


def all_ids() -> Column:
    """Every non-blank id of the row, prefixed, in priority order (maybe empty).

    Built as a concatenation of zero- or one-element arrays rather than by
    filtering NULLs with a lambda, so it stays inside whole-stage codegen.
    """
    empty = F.array().cast("array<string>")
    return F.concat(
        *[
            F.when(not_blank(F.col(c)), F.array(F.concat(F.lit(p + ": "), F.col(c)))).otherwise(empty)
            for c, p in DEVICE_ID_COLUMNS
        ]
    )


def with_ids(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows that have a usable id, with ``user_id`` (primary) and ``ids``.

    The cheap ``has_any_id`` test goes first so it can be pushed to the scan;
    the id array is built only for rows that pass.
    """
    cols = list(extra or [])
    return (
        log.where(has_any_id())
        .where(has_usable_id())
        .select(*cols, all_ids().alias("ids"))
        .withColumn("user_id", F.col("ids")[0])
    )
