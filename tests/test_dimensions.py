import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.dimensions import (
    Scd2Spec, add_new_members, as_of_lookup, empty_like, scd1_merge, scd2_merge, with_unknown_member,
)
from tessera.operators.keys import with_dense_index
from tessera.plans import warehouse as wh

SPEC = Scd2Spec(key=("code",), tracked=("name", "theme"))
LAYOUT = "id bigint, name string, theme string, code string, start_date date, end_date date, " \
         "version int, current string, lastupdate date"
DAY = dt.date(2024, 1, 10)


def source(spark, rows):
    return spark.createDataFrame(rows, "code string, name string, theme string")


def first_load(spark, rows):
    empty = spark.createDataFrame([], LAYOUT)
    dim = scd2_merge(empty, source(spark, rows), SPEC, dt.date(1900, 1, 1), DAY)
    return with_unknown_member(dim, {"name": "N/A", "theme": "N/A", "code": "0", "version": 1, "current": "Y"})


def rows_of(dim):
    return sorted((r["id"], r["code"], r["name"], r["theme"], r["start_date"], r["end_date"], r["version"],
                   r["current"]) for r in dim.collect())


def check_invariants(dim):
    rows = [r for r in dim.collect() if r["id"] != 0]
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    by_key = {}
    for r in rows:
        by_key.setdefault(r["code"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["version"])
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["current"] for r in versions].count("Y") == 1 and versions[-1]["current"] == "Y"
        for a, b in zip(versions, versions[1:]):
            assert a["end_date"] == b["start_date"]


def test_first_load_numbers_in_key_order_from_1900(spark):
    dim = first_load(spark, [("B", "b", "x"), ("A", "a", None)])
    assert rows_of(dim) == [
        (0, "0", "N/A", "N/A", None, None, 1, "Y"),
        (1, "A", "a", None, dt.date(1900, 1, 1), dt.date(2199, 12, 31), 1, "Y"),
        (2, "B", "b", "x", dt.date(1900, 1, 1), dt.date(2199, 12, 31), 1, "Y"),
    ]


def test_unchanged_reload_and_missing_key_change_nothing(spark):
    dim = first_load(spark, [("A", "a", None), ("B", "b", "x")])
    again = scd2_merge(dim, source(spark, [("A", "a", None)]), SPEC, dt.date(2020, 1, 1), DAY)
    assert rows_of(again) == rows_of(dim)


def test_name_only_change_and_back_again_make_versions(spark):
    dim = first_load(spark, [("A", "a", "t")])
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    dim = scd2_merge(dim, source(spark, [("A", "a2", "t")]), SPEC, d1, DAY)
    dim = scd2_merge(dim, source(spark, [("A", "a", "t")]), SPEC, d2, DAY)
    got = [r for r in rows_of(dim) if r[0] != 0]
    assert got == [
        (1, "A", "a", "t", dt.date(1900, 1, 1), d1, 1, "N"),
        (2, "A", "a2", "t", d1, d2, 2, "N"),
        (3, "A", "a", "t", d2, dt.date(2199, 12, 31), 3, "Y"),
    ]
    check_invariants(dim)


def test_null_to_value_is_a_change_and_null_equals_null(spark):
    dim = first_load(spark, [("A", "a", None), ("B", "b", None)])
    dim = scd2_merge(dim, source(spark, [("A", "a", "t"), ("B", "b", None)]), SPEC, dt.date(2020, 1, 1), DAY)
    assert sorted(r[1] for r in rows_of(dim) if r[0] != 0) == ["A", "A", "B"]


def test_same_day_change_corrects_in_place(spark):
    dim = first_load(spark, [("A", "a", "t")])
    d = dt.date(2020, 1, 1)
    dim = scd2_merge(dim, source(spark, [("A", "b", "t")]), SPEC, d, DAY)
    dim = scd2_merge(dim, source(spark, [("A", "c", "t")]), SPEC, d, DAY)
    got = [r for r in rows_of(dim) if r[0] != 0]
    assert got[-1] == (2, "A", "c", "t", d, dt.date(2199, 12, 31), 2, "Y") and len(got) == 2


def test_backdated_change_fails(spark):
    dim = first_load(spark, [("A", "a", "t")])
    dim = scd2_merge(dim, source(spark, [("A", "b", "t")]), SPEC, dt.date(2020, 1, 1), DAY)
    with pytest.raises(Exception):
        scd2_merge(dim, source(spark, [("A", "c", "t")]), SPEC, dt.date(2019, 1, 1), DAY).collect()


def test_unknown_member_exists_once_after_many_loads(spark):
    dim = first_load(spark, [("A", "a", "t")])
    for _ in range(3):
        dim = with_unknown_member(dim, {"name": "N/A", "theme": "N/A", "code": "0", "version": 1, "current": "Y"})
    assert [r["id"] for r in dim.collect()].count(0) == 1


def test_new_members_continue_after_gaps_and_ignore_partitioning(spark):
    dim = spark.createDataFrame([(1, "A"), (7, "C")], "id bigint, code string")
    rows = spark.createDataFrame([("D",), ("B",), ("A",), ("E",)], "code string")
    for parts in (1, 3):
        grown = add_new_members(dim, rows.repartition(parts), ["code"])
        assert sorted((r["id"], r["code"]) for r in grown.collect()) == [
            (1, "A"), (7, "C"), (8, "B"), (9, "D"), (10, "E")]


def test_distributed_numbering_equals_window_numbering(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    small = {r["k"]: r["seq"] for r in with_dense_index(df.coalesce(1), ["k"]).collect()}
    big = {r["k"]: r["seq"] for r in with_dense_index(df.repartition(9), ["k"]).collect()}
    assert small == big == {k: k + 1 for k in range(5000)}


def test_renamed_manufacturer_becomes_a_new_member(spark):
    makers = spark.createDataFrame([("AAA", "Alpha  "), ("BBB", "Beta")], "man_code string, man_desc string")
    dim = wh.load_manufacturer_dim(makers, None, DAY)
    renamed = spark.createDataFrame([("AAA", "Alpha Two"), ("BBB", "Beta")], "man_code string, man_desc string")
    dim = wh.load_manufacturer_dim(renamed, dim, DAY)
    assert sorted((r["id"], r["id_js"], r["name"]) for r in dim.collect()) == [
        (1, "AAA", "Alpha"), (2, "BBB", "Beta"), (3, "AAA", "Alpha Two")]
    assert wh.load_manufacturer_dim(renamed, dim, DAY).count() == 3


def test_type1_updates_in_place_and_adds_new_members(spark):
    dim = spark.createDataFrame([(0, "N/A", None), (1, "A", "old"), (2, "B", "keep")],
                                "id bigint, code string, region string")
    src = spark.createDataFrame([("A", "new"), ("C", "added")], "code string, region string")
    merged = scd1_merge(dim, src, ["code"], ["region"], stamp_col=None)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (0, "N/A", None), (1, "A", "new"), (2, "B", "keep"), (3, "C", "added")]


def test_as_of_lookup_on_the_boundary_takes_the_new_version(spark):
    dim = spark.createDataFrame(
        [(0, 0, None, None), (1, 5, dt.date(1900, 1, 1), dt.date(2020, 1, 1)),
         (2, 5, dt.date(2020, 1, 1), dt.date(2199, 12, 31))],
        "id bigint, id_js bigint, start_date date, end_date date")
    facts = spark.createDataFrame([(1, 5, dt.date(2019, 12, 31)), (2, 5, dt.date(2020, 1, 1)), (3, 9, DAY)],
                                  "n int, city_id bigint, d date")
    got = {r["n"]: r["id_region"] for r in as_of_lookup(facts, dim, [("city_id", "id_js")], "d", "id_region").collect()}
    assert got == {1: 1, 2: 2, 3: 0}


def test_region_history_reload_of_the_same_edition_changes_nothing(spark, sf001, tmp_path):
    from tessera.sources.histories import HistoryTable
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("cities", "countries", "region_sheets")}
    table = HistoryTable(spark, str(tmp_path / "hist"))
    first = wh.build_region_history(t["cities"], t["countries"], t["region_sheets"], table)
    before = rows_of_region(first)
    latest = table.latest()
    dim = table.read()
    edition, effective = wh.edition_dates(t["region_sheets"])[-1]
    again = scd2_merge(dim, wh.with_region(wh.country_source(t["cities"], t["countries"]),
                                           wh.sheet_regions(t["region_sheets"], edition)),
                       wh.COUNTRY_REGION_SPEC, effective)
    assert rows_of_region(again) == before and latest == 3


def rows_of_region(dim):
    return sorted(tuple(r[c] for c in ("id", "country", "region", "start_date", "end_date", "version", "current"))
                  for r in dim.collect())


def test_empty_dimension_layout(spark):
    assert empty_like(spark, wh.REGION_DIM).count() == 0


def test_update_by_key_never_inserts_and_reports_missing_keys(spark):
    from tessera.operators.tables import update_by_key
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, name string, region string")
    rows = spark.createDataFrame([(2, "N"), (3, "M")], "id int, region string")
    updated, missing = update_by_key(target, rows, ["id"], ["region"])
    assert sorted(tuple(r) for r in updated.collect()) == [(1, "a", "x"), (2, "b", "N")]
    assert [r["id"] for r in missing.collect()] == [3]


def test_conflicting_source_rows_fail_and_exact_repeats_collapse(spark):
    dim = first_load(spark, [("A", "a", "t"), ("A", "a", "t")])
    assert [r[1] for r in rows_of(dim)].count("A") == 1
    with pytest.raises(Exception):
        scd2_merge(dim, source(spark, [("A", "b", "t"), ("A", "c", "t")]), SPEC, dt.date(2020, 1, 1), DAY).collect()
