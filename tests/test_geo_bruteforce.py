"""Geo and geocoding jobs against plain-Python restatements over the stored tables."""

import collections

import pandas as pd
import pytest

from adlytics.plans import geo, ingest, poi, tags
from bruteforce import (
    blank, business_areas, geohash, in_box, java_double, java_int, java_split, parse, poi_objects, reply_ok,
)
from tablerows import data_dir
from adlytics.layout import LOG_FIELDS, numeric_fields

FOLDERS = ["sf0.001", "odd"]


def _pq(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")


def _cells(d):
    log = _pq(d, "adlog")
    cells = {}
    for long_, lat_ in zip(log["long"], log["lat"]):
        lon, lat = java_double(long_) or 0.0, java_double(lat_) or 0.0
        if lon != lon or lat != lat or not in_box(lon, lat):
            continue
        g = geohash(lat, lon)
        rows, req = cells.get(g, (0, None))
        key = (lon, lat, long_, lat_)
        cells[g] = (rows + 1, key if req is None or key < req else req)
    return cells


def _cache(d):
    c = _pq(d, "geohash_areas")
    return dict(zip(c["geohash"], c["areas"]))


def _filled(d, cells, cache):
    replies = _pq(d, "geocode_replies")
    latest = {}
    for rid, lo, la, ts, body in zip(replies["reply_id"], replies["req_long"], replies["req_lat"],
                                     replies["fetched_at"], replies["body"]):
        k = (lo, la)
        if k not in latest or (ts, rid) > latest[k][0]:
            latest[k] = ((ts, rid), body)
    out = {}
    for g, (_, req) in cells.items():
        hit = cache.get(g)
        if hit is not None and hit != "":
            continue
        found = latest.get((req[2], req[3]))
        if found is None:
            continue
        ok, doc = parse(found[1])
        if not ok:
            continue
        areas = business_areas(doc)
        if areas != "":
            out[g] = areas
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_cells_lookup_fill_and_area_tags(spark, data_root, folder):
    d = data_dir(data_root, folder)
    cells, cache = _cells(d), _cache(d)
    got_counts = {r.geohash: r.rows for r in geo.geohash_cell_counts(spark, d).collect()}
    assert got_counts == {g: n for g, (n, _) in cells.items()}
    lookup = {r.geohash: r.cached_areas for r in geo.cell_area_lookup(spark, d).collect()}
    assert lookup == {g: (cache.get(g) if cache.get(g) not in (None, "") else None) for g in cells}
    filled = _filled(d, cells, cache)
    assert {r.geohash: r.areas for r in geo.geo_cache_fill(spark, d).collect()} == filled
    want = collections.Counter()
    used = {}
    for g, (n, _) in cells.items():
        areas = cache.get(g)
        if blank(areas):
            areas = filled.get(g)
        if areas is None:
            continue
        used[g] = (n, areas)
        if blank(areas):
            continue
        for piece in java_split(areas, ","):
            want[piece] += n
    assert {r.geohash: (r.rows, r.areas) for r in geo.cell_tag_areas(spark, d).collect()} == used
    assert {r.tag: r.weight for r in tags.business_area_tags(spark, d).collect()} == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_jobs(spark, data_root, folder):
    d = data_dir(data_root, folder)
    replies = _pq(d, "geocode_replies")
    areas, ok_rows, area_counts, types = [], [], [], collections.Counter()
    for rid, lo, la, body in zip(replies["reply_id"], replies["req_long"], replies["req_lat"], replies["body"]):
        valid, doc = parse(body)
        if not valid:
            continue
        areas.append((rid, business_areas(doc)))
        if not reply_ok(doc):
            continue
        objs = poi_objects(doc)
        ok_rows.append((rid, lo, la, len(objs)))
        if objs:
            first = objs[0].get("businessarea")
            area_counts.append((rid, None if first is None else str(first), len(objs)))
        joined = ";".join("null" if o.get("type") is None else str(o.get("type")) for o in objs)
        for piece in java_split(joined, ";"):
            types["Type->" + piece] += 1
    assert sorted(map(tuple, poi.geocode_business_areas(spark, d).collect())) == sorted(areas)
    assert sorted(map(tuple, poi.geocode_ok_replies(spark, d).collect())) == sorted(ok_rows)
    assert sorted(map(tuple, poi.poi_area_counts(spark, d).collect()), key=repr) == sorted(area_counts, key=repr)
    assert {r.type_tag: r.ct for r in poi.poi_type_counts(spark, d).collect()} == dict(types)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_audit_and_typed_rows(spark, data_root, folder):
    d = data_dir(data_root, folder)
    lines = _pq(d, "adlog_lines")["value"]
    kept = [v.split(",") for v in lines if len(v.split(",")) >= 85 and len(v) >= 85]
    want = {}
    for i, name, t in numeric_fields():
        parse_ = java_int if t == "int" else java_double
        want[name] = sum(1 for f in kept if f[i] != "" and parse_(f[i]) is None)
    got = {r.column: r.bad_fields for r in ingest.ingest_parse_audit(spark, d).collect()}
    assert got == want
    typed = ingest.ingest_log_text(spark, d).collect()
    assert len(typed) == len(kept)
    sums = collections.Counter()
    for f in kept:
        for i, (name, t) in enumerate(LOG_FIELDS):
            if t == "int":
                sums[name] += java_int(f[i]) or 0
    got_sums = collections.Counter()
    for r in typed:
        for name, t in LOG_FIELDS:
            if t == "int":
                got_sums[name] += r[name]
    assert got_sums == sums


def _primary(row):
    from adlytics.layout import DEVICE_ID_COLUMNS

    for c, p in DEVICE_ID_COLUMNS:
        v = row[c]
        if not blank(v):
            return f"{p}: {v}"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_profiles_with_area_tags(spark, data_root, folder):
    from adlytics.plans import profiles
    from tablerows import duck

    d = data_dir(data_root, folder)
    cells, cache = _cells(d), _cache(d)
    filled = _filled(d, cells, cache)
    want = collections.Counter()
    for user, tag, weight in duck(d).execute(profiles.USER_PROFILES_NOGEO_SQL).fetchall():
        want[(user, tag)] += weight
    log = _pq(d, "adlog")
    for row in log.to_dict("records"):
        user = _primary(row)
        if user is None:
            continue
        lon, lat = java_double(row["long"]) or 0.0, java_double(row["lat"]) or 0.0
        if lon != lon or lat != lat or not in_box(lon, lat):
            continue
        g = geohash(lat, lon)
        areas = cache.get(g)
        if blank(areas):
            areas = filled.get(g)
        if areas is None or blank(areas):
            continue
        for piece in java_split(areas, ","):
            want[(user, piece)] += 1
    got = {(r.user_id, r.tag): r.weight for r in profiles.user_profiles(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geo_box_rows(spark, data_root, folder):
    d = data_dir(data_root, folder)
    log = _pq(d, "adlog")
    want = []
    for sid, long_, lat_ in zip(log["sessionid"], log["long"], log["lat"]):
        lon, lat = java_double(long_) or 0.0, java_double(lat_) or 0.0
        if lon == lon and lat == lat and in_box(lon, lat):
            want.append((sid, lon, lat))
    got = [tuple(r) for r in geo.geo_box_rows(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unified_profiles_against_union_find(spark, data_root, folder):
    from adlytics.layout import DEVICE_ID_COLUMNS
    from adlytics.plans import profiles

    d = data_dir(data_root, folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in _pq(d, "adlog").to_dict("records"):
        ids = [f"{p}: {row[c]}" for c, p in DEVICE_ID_COLUMNS if not blank(row[c])]
        for i in ids:
            a, b = find(ids[0]), find(i)
            if a != b:
                lo, hi = (a, b) if a.encode() < b.encode() else (b, a)
                parent[hi] = lo
    label = {v: find(v) for v in list(parent)}
    want = collections.Counter()
    for v, comp in label.items():
        want[(comp, v)] += 0
    for r in profiles.build_profiles(spark, d).collect():
        want[(label[r.user_id], r.tag)] += r.weight
    got = {(r.component, r.tag): r.weight for r in profiles.unified_profiles(spark, d).collect()}
    assert got == dict(want)
    serialized = {r.component: r.tags for r in profiles.unified_profile_serialized(spark, d).collect()}
    by_comp = collections.defaultdict(list)
    for (comp, tag), w in want.items():
        by_comp[comp].append((tag, w))
    assert serialized == {
        c: ",".join(f"{t},{w}" for t, w in sorted(p, key=lambda x: x[0].encode())) for c, p in by_comp.items()
    }
