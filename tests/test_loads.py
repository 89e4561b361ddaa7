import datetime as dt

from oracle import assert_same_rows
from tessera.plans import loads, warehouse
from tessera.plans.sql import statement
from tessera.sources.histories import HistoryTable
from tessera.sources.snapshots import SnapshotTable
from tessera.sources.tables import Tables


def test_warehouse_grows_by_new_invoices_only_and_keeps_its_rows(spark, sf001, tmp_path):
    t, root = Tables(spark, sf001), str(tmp_path)
    everything = t.invoices
    t.invoices = everything.filter("invoice_number % 3 > 0")
    loads.load_warehouse(t, root)
    # A run that was stopped after listing its invoices, before the facts were published.
    SnapshotTable(spark, f"{root}/loaded_invoices").publish(everything.select("invoice_number"), 2)
    t.invoices = everything
    assert_same_rows(loads.load_warehouse(t, root), statement("load_warehouse"), sf001)
    facts = {name: kind(spark, f"{root}/{name}") for name, kind in (
        ("ft_sales", SnapshotTable), ("ft_puzz_sales", SnapshotTable), ("lk_puzzles", HistoryTable), ("lk_regions_2", HistoryTable))}
    versions = {name: table.latest() for name, table in facts.items()}
    members = sorted(map(tuple, SnapshotTable(spark, f"{root}/lk_regions").read().collect()))
    assert_same_rows(loads.load_warehouse(t, root), statement("load_warehouse"), sf001)
    assert versions == {name: table.latest() for name, table in facts.items()}
    assert members == sorted(map(tuple, SnapshotTable(spark, f"{root}/lk_regions").read().collect()))


def _files(table, version):
    return {row[0] for row in table.closed.read(version).selectExpr("input_file_name()").distinct().collect()}


def test_histories_add_closed_versions_and_take_in_late_members(spark, tmp_path):
    """Two puzzles and two change batches, made up for the test."""
    columns = "pro_code string, man_code string, pro_type string, pro_name string, pro_theme string"
    first, late = ("P1", "M", "PUZZLE", "one", "Sea"), ("P0", "M", "PUZZLE", "zero", "Sky")
    changes = spark.createDataFrame(
        [(1, 1, dt.date(2021, 9, 1), "P1", "M", "Sun", None, 1), (2, 1, dt.date(2021, 9, 1), "P0", "M", "Moon", None, 1),
         (3, 2, dt.date(2022, 3, 1), "P1", "M", "Wood", None, 2)],
        "change_id long, batch_no int, effective_date date, pro_code string, man_code string, new_theme string, new_name string, changed_at int")
    table = HistoryTable(spark, str(tmp_path / "lk_puzzles"))

    def load(products, batches):
        rows = warehouse.build_product_history(spark.createDataFrame(products, columns), changes.filter(f"batch_no <= {batches}"), table)
        return sorted((r["id"], r["id_js_prod"], r["theme"], r["version"], r["current"]) for r in rows.collect())

    unknown = (0, "0", "N/A", 1, "Y")
    assert load([first], 1) == [unknown, (1, "P1", "Sea", 1, "N"), (2, "P1", "Sun", 2, "Y")]
    closed = _files(table, 2)
    with_late = [unknown, (1, "P1", "Sea", 1, "N"), (2, "P1", "Sun", 2, "Y"), (3, "P0", "Moon", 1, "Y")]
    assert load([first, late], 1) == with_late and load([first, late], 1) == with_late
    assert load([first, late], 2) == [*with_late[:2], (2, "P1", "Sun", 2, "N"), with_late[3], (4, "P1", "Wood", 3, "Y")]
    assert _files(table, 2) == closed and table.closed.read(4).count() == 1 and table.latest() == 4
