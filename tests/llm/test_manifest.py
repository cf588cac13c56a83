"""Merkle manifests against a plain recursive computation, on rows made up by the tests."""

import hashlib
import zlib

import pytest

from adlytics.llm import manifest as merkle
from adlytics.sources.tables import table_path


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and per leaf the digests beside its path, lowest first."""
    beside, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k, sibling in enumerate(reversed(run)):
                if len(run) == 2:
                    for leaf in owners[i + k]:
                        beside[leaf].append(sibling)
            above.append(digest(*run))
            held.append([leaf for group in owners[i : i + 2] for leaf in group])
        nodes, owners = above, held
    return nodes[0], beside


def expected(rows):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: b"" if n is None else b"+" + n.encode())
    trees = {n: tree([leaf(r) for r in groups[n]]) for n in names}
    root, above = tree([trees[n][0] for n in names])
    return {
        row[0]: (leaf(row), trees[n][0], root, digest(*trees[n][1][i], *above[k]))
        for k, n in enumerate(names)
        for i, row in enumerate(groups[n])
    }


@pytest.mark.parametrize("levels", [2, 11])
def test_documents(spark, monkeypatch, tmp_path, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {"en": 70, None: 1, "é": 17, "de": 5, "": 4, "fr": 2}
    rows, at = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            at += 1
            rows.append((at * 37 % 1009, None if i % 5 == 1 else "web", lang, None if i % 3 == 1 else i, None if i % 7 == 2 else f"ä{i}" * i))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    table.repartition(5).write.parquet(table_path(str(tmp_path), "documents"))
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected(rows)
    altered = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None}
    assert altered and {r.doc_id for r in found if not r.verified} == altered
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_rows_nulls_and_clashing_names(spark):
    rows = [(None, None, "a" * 64, 1)] * 3 + [(1, "x", "b" * 64, 2)] * 2
    leaves = spark.createDataFrame(rows, "id long, tree string, leaf string, position int")
    found = merkle.manifest(leaves, "tree", "id").collect()
    assert sorted((r.tree is None, r.position) for r in found) == [(False, 2)] * 2 + [(True, 1)] * 3
    root, _ = tree([tree(["a" * 64] * 3)[0], tree(["b" * 64] * 2)[0]])
    assert {r.root for r in found} == {root}
    assert merkle.manifest(leaves.limit(0), "tree", "id").count() == 0
