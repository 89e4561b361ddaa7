"""Random load sequences through the Type 2 merge keep the history invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.dimensions import Scd2Spec, scd2_merge, with_unknown_member

SPEC = Scd2Spec(key=("code",), tracked=("name",))
LAYOUT = "id bigint, name string, code string, start_date date, end_date date, version int, current string, " \
         "lastupdate date"
UNKNOWN = {"name": "N/A", "code": "0", "version": 1, "current": "Y"}

codes = st.sampled_from(["A", "B", "C", "D"])
names = st.one_of(st.none(), st.sampled_from(["x", "y"]))
load = st.dictionaries(codes, names, min_size=0, max_size=4)


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(load, min_size=1, max_size=3))
def test_invariants_hold_for_any_load_sequence(spark, loads):
    dim = with_unknown_member(spark.createDataFrame([], LAYOUT), UNKNOWN)
    expected_current = {}
    for i, rows in enumerate(loads):
        source = spark.createDataFrame(sorted(rows.items()), "code string, name string")
        effective = dt.date(1900, 1, 1) if i == 0 else dt.date(2020 + i, 1, 1)
        dim = scd2_merge(dim, source, SPEC, effective, dt.date(2030, 1, 1))
        dim = spark.createDataFrame(dim.collect(), LAYOUT)
        expected_current.update(rows)
    rows = [r for r in dim.collect() if r["id"] != 0]
    assert [r["id"] for r in dim.collect()].count(0) == 1
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) and sorted(ids) == list(range(1, len(ids) + 1))
    by_key = {}
    for r in rows:
        by_key.setdefault(r["code"], []).append(r)
    assert set(by_key) == set(expected_current)
    for code, versions in by_key.items():
        versions.sort(key=lambda r: r["version"])
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["current"] for r in versions] == ["N"] * (len(versions) - 1) + ["Y"]
        assert versions[0]["start_date"] == dt.date(1900, 1, 1)
        assert versions[-1]["end_date"] == dt.date(2199, 12, 31)
        assert versions[-1]["name"] == expected_current[code]
        for a, b in zip(versions, versions[1:]):
            assert a["end_date"] == b["start_date"] and a["name"] != b["name"]
    last = spark.createDataFrame(sorted(loads[-1].items()), "code string, name string")
    again = scd2_merge(dim, last, SPEC, dt.date(2030, 6, 1), dt.date(2030, 1, 1))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in dim.collect())
