"""Jobs against independent DuckDB statements over the same tables."""

import pytest

from adlytics.plans import dictionaries, identity, ingest, profiles, reports, tags
from tablerows import assert_same_rows, data_dir, duck

CASES = {
    "location_report": (reports.location_report, reports.LOCATION_REPORT_SQL),
    "location_report_sql": (reports.location_report_sql, reports.ALT_LOCATION_REPORT_SQL),
    "carrier_report": (reports.carrier_report, reports.CARRIER_REPORT_SQL),
    "funnel_totals": (reports.funnel_totals, reports.FUNNEL_TOTALS_SQL),
    "hourly_funnel": (reports.hourly_funnel, reports.HOURLY_FUNNEL_SQL),
    "region_counts": (reports.region_counts, reports.REGION_COUNTS_SQL),
    "sql_over_log": (reports.sql_over_log, reports.REGION_COUNTS_SQL),
    "app_report": (reports.app_report, reports.APP_REPORT_SQL),
    "app_name_repair": (reports.app_name_repair, reports.APP_NAME_REPAIR_SQL),
    "log_line_rejects": (ingest.log_line_rejects, ingest.LOG_LINE_REJECTS_SQL),
    "app_dict_strict": (dictionaries.app_dict_strict, dictionaries.APP_DICT_STRICT_SQL),
    "app_dict_lenient": (dictionaries.app_dict_lenient, dictionaries.APP_DICT_LENIENT_SQL),
    "app_dict_publish": (dictionaries.app_dict_publish, dictionaries.APP_DICT_PUBLISH_SQL),
    "stop_word_set": (dictionaries.stop_word_set, dictionaries.STOP_WORD_SET_SQL),
    "rows_with_device_id": (identity.rows_with_device_id, identity.ROWS_WITH_DEVICE_ID_SQL),
    "primary_id_counts": (identity.primary_id_counts, identity.PRIMARY_ID_COUNTS_SQL),
    "device_id_arrays": (identity.device_id_arrays, identity.DEVICE_ID_ARRAYS_SQL),
    "identity_edges": (identity.identity_edges, identity.IDENTITY_EDGES_SQL),
    "identity_vertices": (identity.identity_vertices, identity.IDENTITY_VERTICES_SQL),
    "identity_components": (identity.identity_components, identity.IDENTITY_COMPONENTS_SQL),
    "component_members": (identity.component_members, identity.COMPONENT_MEMBERS_SQL),
    "adspace_type_tags": (tags.adspace_type_tags, tags.ADSPACE_TYPE_TAGS_SQL),
    "adspace_name_tags": (tags.adspace_name_tags, tags.ADSPACE_NAME_TAGS_SQL),
    "app_tags": (tags.app_tags, tags.APP_TAGS_SQL),
    "channel_tags": (tags.channel_tags, tags.CHANNEL_TAGS_SQL),
    "device_os_tags": (tags.device_os_tags, tags.DEVICE_OS_TAGS_SQL),
    "network_tags": (tags.network_tags, tags.NETWORK_TAGS_SQL),
    "carrier_tags": (tags.carrier_tags, tags.CARRIER_TAGS_SQL),
    "keyword_tags": (tags.keyword_tags, tags.KEYWORD_TAGS_SQL),
    "user_profiles_nogeo": (profiles.user_profiles_nogeo, profiles.USER_PROFILES_NOGEO_SQL),
}

ORDERED = {
    "location_report_preview": (reports.location_report_preview, reports.LOCATION_REPORT_PREVIEW_SQL),
    "carrier_report_preview": (reports.carrier_report_preview, reports.CARRIER_REPORT_PREVIEW_SQL),
    "largest_identity_components": (
        identity.largest_identity_components,
        identity.LARGEST_IDENTITY_COMPONENTS_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_root, folder, name):
    job, sql = CASES[name]
    d = data_dir(data_root, folder)
    got = job(spark, d)
    want = duck(d).execute(sql)
    want_cols = [c[0] for c in want.description]
    assert got.columns == want_cols
    assert_same_rows(got.collect(), want.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_matches_duckdb_statement(spark, data_root, folder, name):
    job, sql = ORDERED[name]
    d = data_dir(data_root, folder)
    got = job(spark, d).collect()
    want = duck(d).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=True)
