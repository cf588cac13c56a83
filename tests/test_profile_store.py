"""The profile store upsert, serialization and audience sizes against their definitions."""

import pandas as pd
from pyspark.sql import functions as F

from adlytics.plans import dictionaries, profiles
from adlytics.sources.tables import read_table
from tablerows import data_dir


def test_store_upsert_replaces_only_profile_users_for_the_day(spark, data_root):
    d = data_dir(data_root, "odd")
    store = {(r.user_id, r.day): r.tags for r in profiles.profile_store_upsert(spark, d).collect()}
    serialized = {r.user_id: r.tags for r in profiles.profile_serialized(spark, d).collect()}
    before = pd.read_parquet(f"{d}/tag_store.parquet").drop_duplicates()
    want = {}
    for u, day, tags in zip(before["user_id"], before["day"], before["tags"]):
        if not (day == profiles.PROFILE_DAY and u in serialized):
            want[(u, day)] = tags
    for u, tags in serialized.items():
        want[(u, profiles.PROFILE_DAY)] = tags
    assert store == want


def test_serialized_and_audience_follow_profiles(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    prof = profiles.build_profiles(spark, d)
    rows = prof.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.tag, r.weight))
    want = {u: ",".join(f"{t},{w}" for t, w in sorted(pairs, key=lambda p: p[0].encode("utf-8")))
            for u, pairs in by_user.items()}
    assert {r.user_id: r.tags for r in profiles.serialize(prof).collect()} == want
    sizes = {r.tag: (r.users, r.total_weight) for r in profiles.tag_audience_sizes(spark, d).collect()}
    agg = {}
    for r in rows:
        u, w = agg.get(r.tag, (0, 0))
        agg[r.tag] = (u + 1, w + r.weight)
    assert sizes == agg


def test_unified_profiles_conserve_weight_and_list_members(spark, data_root):
    d = data_dir(data_root, "odd")
    unified = profiles.unified_profiles(spark, d)
    total = unified.agg(F.sum("weight")).first()[0]
    assert total == profiles.build_profiles(spark, d).agg(F.sum("weight")).first()[0]
    from adlytics.plans.identity import identity_components
    comps = {(r.component, r.id) for r in identity_components(spark, d).collect()}
    zero = {(r.component, r.tag) for r in unified.where(F.col("weight") == 0).collect()}
    assert comps <= zero | {(r.component, r.tag) for r in unified.collect()}
    preview = profiles.unified_profile_preview(spark, d).collect()
    ordered = sorted(((r.component, r.tag) for r in unified.collect()), key=lambda k: (k[0].encode(), k[1].encode()))
    assert [(r.component, r.tag) for r in preview] == ordered[:20]


def test_two_days_update_one_store(spark, data_root, tmp_path):
    folder, store = data_dir(data_root, "sf0.001"), str(tmp_path / "store")
    profiles.profile_store_upsert(spark, folder, "20261110", store)
    history = {r.user_id: r.days for r in profiles.profile_store_history(spark, folder, "20261111", store).collect()}
    before = {(r.user_id, r.day) for r in read_table(spark, folder, "tag_store").collect()}
    users = {r.user_id for r in profiles.profile_serialized(spark, folder).collect()}
    expected = before | {(u, d) for u in users for d in ("20261110", "20261111")}
    assert {(u, d) for u, days in history.items() for d in days} == expected
    assert all(days == sorted(set(days)) for days in history.values())


def test_custom_taggers_join_all_built_in_ones(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    built_in = {tuple(r) for r in profiles.build_profiles(spark, folder, with_geo=True).collect()}
    custom = {tuple(r) for r in profiles.custom_tagger_profiles(spark, folder).collect()}
    assert built_in <= custom
    assert {tag[0] for _, tag, _ in custom - built_in} == {"H"}


def test_stop_words_from_a_text_file(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text(" padded\nword\n\nword\n", encoding="utf-8")
    words = dictionaries.stop_words_of(dictionaries.read_stop_words_text(spark, str(path)))
    assert {r.word for r in words.collect()} == {" padded", "word", ""}
