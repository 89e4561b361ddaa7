import pytest
from test_sources import workbook_of
from tessera.plans import warehouse

WAREHOUSE_JOBS = [
    "load_region_dim", "load_manufacturer_dim", "rebuild_manufacturer_dim",
    "assign_manufacturer_keys", "latest_change_per_product", "load_time_dim", "load_theme_dim",
    "load_junk_sales_dim", "load_product_history", "changed_product_keys", "load_region_history",
    "load_city_region_history",
]


def test_reloading_the_region_dimension_changes_nothing(spark, sf001, tmp_path):
    root = str(tmp_path / "wh")
    first = sorted(tuple(r) for r in warehouse.run_load_region_dim(spark, sf001, root).collect())
    second = sorted(tuple(r) for r in warehouse.run_load_region_dim(spark, sf001, root).collect())
    assert first == second and [r[0] for r in first].count(0) == 1


def test_product_history_resumes_after_the_last_published_load(spark, sf001, tmp_path):
    from tessera.sources.histories import HistoryTable
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("products", "product_changes")}
    batches = warehouse.change_batches(t["product_changes"])
    table = HistoryTable(spark, str(tmp_path / "resumed"))
    warehouse.build_product_history(t["products"], t["product_changes"], table, batches=batches[:2])
    assert table.latest() == 3
    resumed = warehouse.build_product_history(t["products"], t["product_changes"], table, batches=batches)
    fresh = warehouse.build_product_history(t["products"], t["product_changes"],
                                            HistoryTable(spark, str(tmp_path / "fresh")), batches=batches)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in fresh.collect())
    again = warehouse.build_product_history(t["products"], t["product_changes"], table, batches=batches)
    assert table.latest() == len(batches) + 1 and again.count() == fresh.count()


def test_the_city_dimension_takes_its_regions_from_the_workbook(spark, tmp_path):
    # Made-up countries: a repeated one, one in another case, one without a region and one not in the sheet.
    names = ["Norvania", "Estmark", "Sudland", "Westria"]
    spark.createDataFrame([(i, f"{name}  ") for i, name in enumerate(names)], "cou_id int, country_name string") \
        .write.parquet(str(tmp_path / "countries.parquet"))
    spark.createDataFrame([(10 * (4 - i), f"City {name} ", i) for i, name in enumerate(names)],
                          "city_id long, city_name string, cou_id int").write.parquet(str(tmp_path / "cities.parquet"))
    (tmp_path / "regions_1.xlsx").write_bytes(workbook_of([
        ("country", "region"), ("Norvania  ", "North"), (None, None), ("Norvania", "Late"), ("ESTMARK", "East"),
        ("Sudland", None)]))
    dim = warehouse.load_region_dim_from_workbook(spark, str(tmp_path), str(tmp_path / "regions_1.xlsx"),
                                                  str(tmp_path / "warehouse"))
    assert sorted(tuple(r) for r in dim.select("id", "city", "region", "id_js").collect()) == [
        (0, "N/A", "N/A", 0), (1, "City Westria", "N/A", 10), (2, "City Sudland", "N/A", 20),
        (3, "City Estmark", "N/A", 30), (4, "City Norvania", "North", 40)]


def test_a_change_batch_loads_only_the_puzzles_it_names(spark):
    state = spark.createDataFrame([("P1", "A", "one", None), ("P2", "A", "two", "Sea")],
                                  "id_js_prod string, id_js_man string, name string, theme string")
    changes = spark.createDataFrame([("P1", "A", "Sky", None), ("P9", "A", "Sky", None)],
                                    "pro_code string, man_code string, new_theme string, new_name string")
    assert [tuple(r) for r in warehouse.apply_changes(state, changes).collect()] == [("P1", "A", "one", "Sky")]
