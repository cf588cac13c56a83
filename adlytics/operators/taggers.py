"""Taggers: per-row rules that emit weighted labels for device profiles.

Every emitted tag has weight 1. Rules that need no lookup are plain column
expressions producing an ``array<string>``. Rules that need a lookup table (the
app dictionary, the stop list, the business-area cache) are split in two: the
row emits a lookup key, keys are counted per profile key first, and only the
counted keys are joined to the table. The join then moves aggregated pairs,
not log rows, and a hot key (a popular app, cell or device) is already folded
by the partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from adlytics.functions.geohash import in_box, with_geohash
from adlytics.functions.numbers import double_or_zero
from adlytics.functions.text import not_blank, split_all, split_keep_inner, utf16_length

def empty_tags() -> Column:
    """An empty ``array<string>`` (taggers return it instead of NULL)."""
    return F.array().cast("array<string>")

# Device codes: operating system by client number, network by type name,
# carrier by name. Labels not listed fall back to the last code of each group.
OS_TAGS = {1: "1Android D00010001", 2: "2IOS D00010002", 3: "3WinPhone D00010001"}
OS_DEFAULT = "D00010001"
NETWORK_TAGS = {"WIFI": "WIFID00020001", "4G": "4GD00020002", "3G": "3GD00020003", "2G": "2GD00020004"}
NETWORK_DEFAULT = "D00020005"
CARRIER_TAGS = {"移动": "移动D00030001", "联通": "联通D00030002", "电信": "电信D00030003"}
CARRIER_DEFAULT = "D00030004"

# Name an app gets when its id is known but its name is blank everywhere.
APP_OTHER = "其他"

KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def adspace_type_tag() -> Column:
    """``LC`` + ad-space type, zero-padded to two digits; nothing for t <= 0."""
    t = F.col("adspacetype")
    return F.when(t > 0, F.format_string("LC%02d", t))


def adspace_name_tag() -> Column:
    """``LN`` + ad-space type name when it is not blank."""
    n = F.col("adspacetypename")
    return F.when(not_blank(n), F.concat(F.lit("LN"), n))


def app_name_tag() -> Column:
    """``APP`` + the logged app name when it is not blank."""
    n = F.col("appname")
    return F.when(not_blank(n), F.concat(F.lit("APP"), n))


def app_lookup_key() -> Column:
    """The app id to look up when the logged name is blank and the id is not."""
    return F.when(~not_blank(F.col("appname")) & not_blank(F.col("appid")), F.col("appid"))


def app_tag_from_dictionary(dict_name: Column) -> Column:
    """``APP`` + the dictionary name, or ``APP其他`` when it is missing or blank."""
    return F.concat(F.lit("APP"), F.when(not_blank(dict_name), dict_name).otherwise(F.lit(APP_OTHER)))


def channel_tag() -> Column:
    """``CN`` + ad platform channel id unless it is 0 or NULL."""
    c = F.col("adplatformproviderid")
    return F.when(F.coalesce(c != 0, F.lit(False)), F.concat(F.lit("CN"), c.cast("string")))


def _code_table(c: Column, table: dict, default: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def device_os_tag() -> Column:
    return _code_table(F.col("client"), OS_TAGS, OS_DEFAULT)


def network_tag() -> Column:
    return _code_table(F.col("networkmannername"), NETWORK_TAGS, NETWORK_DEFAULT)


def carrier_tag() -> Column:
    return _code_table(F.col("ispname"), CARRIER_TAGS, CARRIER_DEFAULT)


def keyword_pieces() -> Column:
    """The keyword list split on every '|', repeats kept; NULL gives none."""
    return F.coalesce(split_all(F.col("keywords"), "|"), empty_tags())


def keyword_length_ok(word: Column) -> Column:
    """A piece can become a tag when it is 3 to 8 UTF-16 units long."""
    return utf16_length(word).between(KEYWORD_MIN_LEN, KEYWORD_MAX_LEN)


def keyword_tag(word: Column) -> Column:
    return F.concat(F.lit("K"), word)


def coordinates(log: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat_deg``: the coordinate texts parsed by Java's double rules."""
    return log.withColumn("lon", double_or_zero(F.col("long"))).withColumn(
        "lat_deg", double_or_zero(F.col("lat"))
    )


def with_located_cell(df: DataFrame, out: str = "geohash") -> DataFrame:
    """Add the 8-character geohash of rows inside the service box (else NULL).

    Expects ``lon`` and ``lat_deg`` from ``coordinates``.
    """
    inside = in_box(F.col("lon"), F.col("lat_deg"))
    boxed = df.withColumns(
        {
            "__lon_in": F.when(inside, F.col("lon")),
            "__lat_in": F.when(inside, F.col("lat_deg")),
        }
    )
    return with_geohash(boxed, "__lat_in", "__lon_in", out, 8).drop("__lon_in", "__lat_in")


def area_tags(areas: Column) -> Column:
    """One unprefixed tag per comma-separated area name; none when blank."""
    return F.when(not_blank(areas), split_keep_inner(areas, ",")).otherwise(empty_tags())


# Lookup-free taggers, in the order their tags are emitted.
DIRECT_TAGGERS = {
    "adspace_type": adspace_type_tag,
    "adspace_name": adspace_name_tag,
    "app_name": app_name_tag,
    "channel": channel_tag,
    "device_os": device_os_tag,
    "network": network_tag,
    "carrier": carrier_tag,
}

KIND_TAG, KIND_APP, KIND_CELL, KIND_WORD = "T", "A", "G", "W"


RECORD_TYPE = "array<struct<kind:string,key:string>>"


def _records(kind: str, keys: Column) -> Column:
    """Pair every element of ``keys`` with ``kind``, without a lambda."""
    return F.arrays_zip(F.array_repeat(F.lit(kind), F.size(keys)), keys).cast(RECORD_TYPE)


def tag_records(with_geo: bool, custom: Sequence[Column] = ()) -> Column:
    """All records a row emits, as ``array<struct<kind, key>>``; keys may be NULL.

    ``T`` records are finished tags; ``A`` an app id to look up; ``W`` a keyword
    piece to check for length and against the stop list; ``G`` the row's
    geohash cell. ``custom`` columns are caller-supplied ``array<string>``
    taggers added as finished tags. With ``with_geo`` the rows must carry
    ``geohash`` (see ``with_located_cell``). Records with a NULL key and keyword
    pieces of the wrong length are dropped after exploding (``keep_record``),
    which keeps the whole projection free of lambdas and inside codegen.
    """

    def rec(kind: str, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    fixed = [rec(KIND_TAG, fn()) for fn in DIRECT_TAGGERS.values()] + [rec(KIND_APP, app_lookup_key())]
    if with_geo:
        fixed.append(rec(KIND_CELL, F.col("geohash")))
    parts = [F.array(*fixed).cast(RECORD_TYPE), _records(KIND_WORD, keyword_pieces())]
    for c in custom:
        parts.append(_records(KIND_TAG, F.coalesce(c, empty_tags())))
    return F.concat(*parts)


def keep_record(kind: Column, key: Column) -> Column:
    """Records worth counting: a key is present, and keyword pieces have the right length."""
    return key.isNotNull() & ((kind != F.lit(KIND_WORD)) | keyword_length_ok(key))


def resolve_records(
    counted: DataFrame,
    keys: list[str],
    app_names: DataFrame,
    stop_words: DataFrame,
    cell_areas: DataFrame | None,
) -> DataFrame:
    """Turn counted records ``(keys..., kind, key, weight)`` into ``(keys..., tag, weight)``.

    App ids join the dictionary (left: a missing id still tags ``APP其他``),
    keyword candidates anti-join the stop list, and cells join their areas.
    Each join sees aggregated records only.
    """
    tags = counted.where(F.col("kind") == KIND_TAG).select(*keys, F.col("key").alias("tag"), "weight")

    apps = (
        counted.where(F.col("kind") == KIND_APP)
        .join(app_names.select(F.col("appid").alias("key"), F.col("appname").alias("dict_name")), "key", "left")
        .select(*keys, app_tag_from_dictionary(F.col("dict_name")).alias("tag"), "weight")
    )

    stop = stop_words.select(F.col("word").alias("key")).where(F.col("key").isNotNull()).distinct()
    words = (
        counted.where(F.col("kind") == KIND_WORD)
        .join(stop, "key", "left_anti")
        .select(*keys, keyword_tag(F.col("key")).alias("tag"), "weight")
    )

    out = tags.unionByName(apps).unionByName(words)
    if cell_areas is not None:
        cells = (
            counted.where(F.col("kind") == KIND_CELL)
            .join(cell_areas.select(F.col("geohash").alias("key"), "areas"), "key", "inner")
            .select(*keys, F.explode(area_tags(F.col("areas"))).alias("tag"), "weight")
        )
        out = out.unionByName(cells)
    return out
