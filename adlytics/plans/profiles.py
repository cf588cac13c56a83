"""Weighted tag profiles per device and per resolved identity, and their store.

A profile is the long table ``(user_id, tag, weight)``. It is built in one scan
of the log: each row with a usable id emits tag records, the records are
counted per (user, kind, key) with partial aggregation, lookups join those
counts, and a final aggregate sums per (user, tag). Keying the final aggregate
by (user, tag) rather than by user alone spreads a placeholder device that
heads a large share of rows over many tasks.

The profile store keeps one serialized profile per (user, day), partitioned by
day; an upsert rewrites only the day it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlytics.operators import geo, taggers as tg
from adlytics.operators.ids import with_ids
from adlytics.plans import duckdb_parts, tags as tag_sql
from adlytics.plans.identity import identity_components_of
from adlytics.session import run_folder, workspace
from adlytics.sinks import upsert_day_partition
from adlytics.sources.tables import read_log, read_table

# Day under which a run stores its profiles.
PROFILE_DAY = "20261103"

TAG_INPUTS = [
    "adspacetype",
    "adspacetypename",
    "appid",
    "appname",
    "adplatformproviderid",
    "client",
    "networkmannername",
    "ispname",
    "keywords",
]


def counted_records(
    log: DataFrame,
    with_geo: bool,
    custom: Sequence[Column] = (),
    custom_inputs: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., user_id, kind, key, weight)``: tag records counted per primary id, apart for each value of ``by``."""
    inputs = TAG_INPUTS + (["long", "lat"] if with_geo else []) + [c for c in [*custom_inputs, *by] if c not in TAG_INPUTS]
    rows = with_ids(log, extra=inputs)
    if with_geo:
        rows = tg.with_located_cell(tg.coordinates(rows))
    return (
        rows.select(*by, "user_id", F.inline(tg.tag_records(with_geo, custom)))
        .where(tg.keep_record(F.col("kind"), F.col("key")))
        .groupBy(*by, "user_id", "kind", "key")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def profiles_of(
    log: DataFrame,
    app_names: DataFrame,
    stop_words: DataFrame,
    cell_areas: DataFrame | None,
    custom: Sequence[Column] = (),
    custom_inputs: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """``(by..., user_id, tag, weight)`` from all taggers (area tags when ``cell_areas`` is given).

    Columns in ``by``, such as a day, keep their rows' profiles apart.

    The counted records feed four lookup branches. They are checkpointed once
    first: otherwise each branch's filter is pushed below the aggregate, the
    branches stop sharing their exchange, and the log is scanned once per branch.
    """
    workspace(log.sparkSession)
    counted = counted_records(log, cell_areas is not None, custom, custom_inputs, by).checkpoint(eager=True)
    tags = tg.resolve_records(counted, [*by, "user_id"], app_names, stop_words, cell_areas)
    return tags.groupBy(*by, "user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def serialize(profile: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` (``user_id`` if none): ``tag,weight`` pairs in ascending tag order, comma-joined, unescaped."""
    keys = keys or ("user_id",)
    pairs = profile.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("p"))
    return pairs.select(
        *keys,
        F.array_join(
            F.transform("p", lambda e: F.concat(e["tag"], F.lit(","), e["weight"].cast("string"))), ","
        ).alias("tags"),
    )


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_log(spark, data_dir),
        read_table(spark, data_dir, "app_names").select("appid", "appname"),
        read_table(spark, data_dir, "stopwords").select("word"),
    )


def build_profiles(
    spark: SparkSession,
    data_dir: str,
    with_geo: bool = True,
    custom: Sequence[Column] = (),
    custom_inputs: Sequence[str] = (),
) -> DataFrame:
    """Profiles from a data folder.

    With geo, the business-area cache is filled first (into a cache copy in a
    run folder) so every cell is resolved before any row is tagged. The tag
    records are materialized inside ``profiles_of``; what remains is a few
    small joins and one aggregate, cheap to evaluate again for each use.
    """
    workspace(spark)
    log, app_names, stop = _inputs(spark, data_dir)
    areas = None
    if with_geo:
        cache = read_table(spark, data_dir, "geohash_areas").select("geohash", "areas")
        replies = read_table(spark, data_dir, "geocode_replies")
        _, areas = geo.fill_cache(spark, log, cache, replies, f"{run_folder(spark, 'geo_cache')}/geohash_areas")
        areas = areas.select("geohash", "areas")
    return profiles_of(log, app_names, stop, areas, custom, custom_inputs)


def store_profiles(
    spark: SparkSession, profile: DataFrame, store: str, day: str = PROFILE_DAY, seed: DataFrame | None = None
) -> DataFrame:
    """Upsert the serialized profiles into the store for ``day``; returns the store."""
    return upsert_day_partition(spark, serialize(profile), store, day, seed=seed)


def _stored_for_day(spark: SparkSession, data_dir: str, profile: DataFrame, day: str, store: str | None) -> DataFrame:
    """Upsert into ``store``, or into a new one of this run; a new store starts from the stored profile table."""
    seed = read_table(spark, data_dir, "tag_store").select("user_id", "tags", "day")
    return store_profiles(spark, profile, store or f"{run_folder(spark, 'profile_store')}/tag_store", day, seed)


def user_profiles(spark: SparkSession, data_dir: str, day: str = PROFILE_DAY, store: str | None = None) -> DataFrame:
    """Profiles from all taggers, also stored under ``day`` (``yyyyMMdd``) in the profile store at ``store``."""
    profile = build_profiles(spark, data_dir, with_geo=True)
    _stored_for_day(spark, data_dir, profile, day, store)
    return profile


def user_profiles_nogeo(spark: SparkSession, data_dir: str, day: str = PROFILE_DAY, store: str | None = None) -> DataFrame:
    """Profiles without business-area tags; stored like ``user_profiles``."""
    profile = build_profiles(spark, data_dir, with_geo=False)
    _stored_for_day(spark, data_dir, profile, day, store)
    return profile


def profile_serialized(spark: SparkSession, data_dir: str) -> DataFrame:
    return serialize(build_profiles(spark, data_dir, with_geo=True))


def profile_store_upsert(spark: SparkSession, data_dir: str, day: str = PROFILE_DAY, store: str | None = None) -> DataFrame:
    """The profile store after upserting this run's profiles for ``day``."""
    return _stored_for_day(spark, data_dir, build_profiles(spark, data_dir, with_geo=True), day, store)


def profile_store_history(spark: SparkSession, data_dir: str, day: str = PROFILE_DAY, store: str | None = None) -> DataFrame:
    """Per user, the days in the profile store after the upsert, in ascending order."""
    stored = profile_store_upsert(spark, data_dir, day, store)
    return stored.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: how many device profiles carry it and its total weight."""
    profile = build_profiles(spark, data_dir, with_geo=True)
    return profile.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("total_weight")
    )


def request_hour_tagger() -> Column:
    """Example caller tagger: ``H`` + hour of the request time when it is well formed."""
    d = F.col("requestdate")
    return F.when(
        F.coalesce(d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.lit(False)),
        F.array(F.concat(F.lit("H"), F.substring(d, 12, 2))),
    ).otherwise(tg.empty_tags())


def custom_tagger_profiles(
    spark: SparkSession,
    data_dir: str,
    taggers: Sequence[Column] | None = None,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Profiles with caller-supplied taggers added to all built-in ones, business areas included.

    A tagger is any ``array<string>`` column over log columns (``inputs`` lists
    the columns it reads); a vectorized ``pandas_udf`` works as well. Its tags
    are concatenated with the built-in ones before summing. The default adds
    the request-hour tagger.
    """
    if taggers is None:
        taggers, inputs = [request_hour_tagger()], ["requestdate"]
    return build_profiles(spark, data_dir, with_geo=True, custom=taggers, custom_inputs=inputs or ())


def unified_profiles_of(profile: DataFrame, components: DataFrame) -> DataFrame:
    """Profiles summed over identity components; member ids become weight-0 tags."""
    merged = profile.join(components.select(F.col("id").alias("user_id"), "component"), "user_id").select(
        "component", "tag", "weight"
    )
    members = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return merged.unionByName(members).groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = build_profiles(spark, data_dir, with_geo=True)
    components = identity_components_of(spark, read_log(spark, data_dir))
    return unified_profiles_of(profile, components)


def unified_profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified_profiles(spark, data_dir).orderBy("component", "tag").limit(20)


def unified_profile_serialized(spark: SparkSession, data_dir: str) -> DataFrame:
    return serialize(unified_profiles(spark, data_dir), "component")


# --- The same results restated in DuckDB SQL (compared with the jobs by the tests)

_TAGGED_ROWS = f"""(
    SELECT {duckdb_parts.PRIMARY_ID_SQL} AS user_id, a.*, n.appname AS dict_name
    FROM adlog a LEFT JOIN app_names n ON a.appid = n.appid
)"""


def _user_tag_sql(expr: str) -> str:
    return f"SELECT user_id, {expr} AS tag FROM {_TAGGED_ROWS} a WHERE user_id IS NOT NULL"


# Profiles without area tags: every tagger's emissions per primary id, summed.
USER_PROFILES_NOGEO_SQL = f"""
SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (
    {_user_tag_sql(tag_sql.ADSPACE_TYPE_TAG_SQL)}
    UNION ALL {_user_tag_sql(tag_sql.ADSPACE_NAME_TAG_SQL)}
    UNION ALL {_user_tag_sql(tag_sql.APP_TAG_SQL.replace('n.appname', 'a.dict_name'))}
    UNION ALL {_user_tag_sql(tag_sql.CHANNEL_TAG_SQL)}
    UNION ALL {_user_tag_sql(tag_sql.DEVICE_OS_TAG_SQL)}
    UNION ALL {_user_tag_sql(tag_sql.NETWORK_TAG_SQL)}
    UNION ALL {_user_tag_sql(tag_sql.CARRIER_TAG_SQL)}
    UNION ALL
    SELECT user_id, 'K' || word AS tag FROM (
        SELECT user_id, unnest(string_split(keywords, '|')) AS word
        FROM {_TAGGED_ROWS} WHERE user_id IS NOT NULL AND keywords IS NOT NULL
    )
    WHERE length(regexp_replace(word, '[\\x{{10000}}-\\x{{10FFFF}}]', '..', 'g')) BETWEEN 3 AND 8
      AND word NOT IN (SELECT word FROM stopwords WHERE word IS NOT NULL)
)
WHERE tag IS NOT NULL
GROUP BY user_id, tag
"""
