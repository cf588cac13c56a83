"""Identities by day, and devices without shared ids, against a plain union-find."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlytics.operators.graph import ComponentsDidNotConverge
from adlytics.operators.ids import with_ids
from adlytics.plans import daily_identity, device_groups
from adlytics.sources.tables import read_log
from logrows import make_log
from tablerows import data_dir


def _labels(rows):
    """Smallest reachable id of every id, where a row links its first id to the others."""
    near = defaultdict(set)
    for ids in rows:
        for other in ids:
            near[ids[0]].add(other)
            near[other].add(ids[0])
    label = {}
    for start in sorted(near):
        if start not in label:
            open_ = [start]
            while open_:
                id = open_.pop()
                if id not in label:
                    label[id] = start
                    open_ += near[id]
    return label


def _real_day(text):
    try:
        return text and len(text) >= 10 and text[:10].isascii() and str(datetime.date.fromisoformat(text[:10])) == text[:10]
    except ValueError:
        return False


def _expected_changes(rows):
    out, before = set(), {}
    dated = [(r.requestdate[:10], r.ids) for r in rows if _real_day(r.requestdate)]
    for day in sorted({d for d, _ in dated}):
        now = _labels([ids for d, ids in dated if d <= day])
        out |= {(day, id, label, before.get(id)) for id, label in now.items() if before.get(id) != label}
        before = now
    return out


def _rows(df):
    found = [(r.day, r.id, r.component, r.previous) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_label_changes_of_first_days(spark, data_root, tmp_path):
    log = read_log(spark, data_dir(data_root, "odd")).where("requestdate IS NULL OR requestdate < '2026-11-02'")
    want = _expected_changes(with_ids(log, extra=["requestdate"]).collect())
    assert len({day for day, *_ in want}) > 3 and any(previous for *_, previous in want)
    assert _rows(daily_identity.update_identities(spark, log, str(tmp_path / "labels"))) == want


def test_days_one_by_one_late_rows_and_failures(spark, tmp_path):
    store = str(tmp_path / "labels")
    at = lambda day, **ids: {"requestdate": f"2026-11-0{day} 08:00:00", **ids}
    first = [at(1, imei="5", mac="m"), at(1, imei="7"), at(1, imei="7"), {"requestdate": "", "imei": "9"}]
    second = [at(2, imei="5", mac="m")]
    third = [at(3, imei="7", mac="m"), at(3, imei="8")]
    # Calls that raise must leave the store as it was; the next call shows that.
    work = lambda rows, **more: _rows(daily_identity.update_identities(spark, make_log(spark, rows), store, **more))

    one = {("2026-11-01", "IM: 5", "IM: 5", None), ("2026-11-01", "MC: m", "IM: 5", None), ("2026-11-01", "IM: 7", "IM: 7", None)}
    assert work(first) == one
    with pytest.raises(ComponentsDidNotConverge):
        work(third + [at(3, imei="8", mac="n"), at(3, imei="7", mac="n")], max_rounds=0)
    assert work([]) == one
    three = one | {("2026-11-03", "IM: 7", "IM: 5", "IM: 7"), ("2026-11-03", "IM: 8", "IM: 8", None)}
    assert work(second + third) == three

    # A late row of the second day already joins what the third joined until now.
    late = second + [at(2, imei="7", mac="m")]
    with pytest.raises(ValueError, match="2026-11-03"):
        work(late)
    assert work(late + third) == one | {("2026-11-02", "IM: 7", "IM: 5", "IM: 7"), ("2026-11-03", "IM: 8", "IM: 8", None)}


@pytest.mark.parametrize("folder, most", [("odd", 10), ("sf0.001", 1)])
def test_device_groups_leave_shared_ids_out(spark, data_root, folder, most):
    log = read_log(spark, data_dir(data_root, folder))
    rows = [r.ids for r in with_ids(log).collect()]
    seen = defaultdict(lambda: defaultdict(set))
    for ids in rows:
        for id in ids:
            for other in ids:
                if other != id:
                    seen[id][other.split(":")[0]].add(other)
                else:
                    seen[id]
    partners = {id: max(map(len, kinds.values()), default=0) for id, kinds in seen.items()}
    own = [[id for id in ids if partners[id] <= most] for ids in rows]
    device = _labels([ids for ids in own if ids])
    assert any(n > most for n in partners.values())
    got = device_groups.device_groups_of(spark, log, most).collect()
    assert len(got) == len(partners)
    assert {(r.id, r.partners, r.device) for r in got} == {(id, n, device.get(id)) for id, n in partners.items()}


def test_device_groups_of_an_empty_log(spark):
    assert device_groups.device_groups_of(spark, make_log(spark, []).where(F.lit(False))).count() == 0
