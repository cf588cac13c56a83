"""Connected components against a union-find, on shapes that stress the loop."""

import random

import pytest

from adlytics.operators.graph import ComponentsDidNotConverge, connected_components
from adlytics.plans import identity, profiles
from logrows import make_log


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _check(spark, edges, vertices=None):
    e = spark.createDataFrame(edges or [], "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string") if vertices else None
    got = {r.id: r.component for r in connected_components(spark, e, v).collect()}
    allv = set(vertices or []) | {a for a, _ in edges} | {b for _, b in edges}
    assert got == _union_find(allv, edges)
    return got


def test_two_trees_and_a_triangle(spark):
    tree = [("k4", "k2"), ("k2", "k9"), ("k9", "k7")]
    star = [("p8", f"p{i}") for i in range(1, 6)]
    triangle = [("z1", "z3"), ("z3", "z2"), ("z2", "z1")]
    got = _check(spark, tree + star + triangle)
    assert set(got.values()) == {"k2", "p1", "z1"}


def test_isolated_cycle_chain_and_hub(spark):
    chain = [(f"c{i:05d}", f"c{i + 1:05d}") for i in range(1000)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1")]
    hub = [("h", f"leaf{i}") for i in range(300)]
    _check(spark, chain + cycle + hub + [("self", "self")], ["alone"])


def test_random_graph(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(400)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    _check(spark, edges, nodes)


def test_no_edges(spark):
    assert _check(spark, [], ["a", "b"]) == {"a": "a", "b": "b"}


def test_round_limit_raises(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    e = spark.createDataFrame(chain, "src string, dst string")
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(spark, e, max_rounds=1).collect()


def test_transitive_ids_and_unified_profile(spark):
    # Rows {imei a, mac m}, {mac m, idfa f}, {idfa f}, all on channel 7.
    log = make_log(spark, [
        {"imei": "a", "mac": "m", "adplatformproviderid": 7},
        {"mac": "m", "idfa": "f", "adplatformproviderid": 7},
        {"idfa": "f", "adplatformproviderid": 7},
        {"imei": "Aa"}, {"imei": "BB"},
    ])
    comps = identity.identity_components_of(spark, log)
    labels = {r.id: r.component for r in comps.collect()}
    assert labels["IM: a"] == labels["MC: m"] == labels["ID: f"] == "ID: f"
    assert labels["IM: Aa"] != labels["IM: BB"]
    names = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    prof = profiles.profiles_of(log, names, stop, None)
    unified = profiles.unified_profiles_of(prof, comps)
    rows = {(r.component, r.tag): r.weight for r in unified.collect()}
    assert rows[("ID: f", "CN7")] == 3
    assert rows[("ID: f", "IM: a")] == 0 and rows[("ID: f", "MC: m")] == 0 and rows[("ID: f", "ID: f")] == 0
    total = lambda df: sum(r.weight for r in df.collect())
    assert total(unified) == total(prof)


def test_component_attributes(spark):
    from adlytics.operators.graph import component_attributes, component_members_with

    # Invented sensors; two records share the id s3, and s9 has no record.
    sensors = [("s1", "roof"), ("s2", "hall"), ("s3", "attic"), ("s3", "cellar"), ("s4", "yard"), ("s5", "gate")]
    vertices = spark.createDataFrame(sensors, "id string, place string")
    edges = spark.createDataFrame([("s1", "s3"), ("s3", "s2"), ("s5", "s4"), ("s5", "s9")], "src string, dst string")
    attributed = component_attributes(connected_components(spark, edges), vertices)
    members = {r.component: [m.place for m in r.members] for r in component_members_with(attributed, ["place"]).collect()}
    assert members == {"s1": ["attic", "cellar", "hall", "roof"], "s4": ["gate", "yard"]}
