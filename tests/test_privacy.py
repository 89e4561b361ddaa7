import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tessera.plans import privacy, sales
from tessera.plans.sql import statement
from tessera.sources.partitioned import PartitionedTable


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_erased_customers_match_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    assert assert_same_rows(privacy.run_erase_inactive_customers(spark, d), statement("erase_inactive_customers"), d) > 0


# The customers, orders and invoices below are made up for the test.
def shop(spark, folder, invoices):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write("customers", [(i, f"Name{i}", f"Last{i}", "Street 1", "1000", 7) for i in range(1, 7)],
          "cus_id long, cus_name string, cus_lastname string, add_street string, add_zipcode string, city_id long")
    write("invoices", invoices, "invoice_number long, cus_id long, inv_date date")
    at = dt.datetime(2023, 1, 1)
    write("order_feed", [
        (1, 1, "AA", "P1", "20240101", "f1", at, 1),  # 365 days before the last date: too old
        (1, 1, "AA", "P1", "20240101", "f1", at, 1),
        (2, 1, "AA", "P2", "2024-01-", "f1", at, 2),
        (3, 2, "AA", "P1", "20240102", "f2", at, 1),  # one day younger
        (4, 3, "AA", "P1", "20220101", "f3", at, 1),
        (5, None, "AA", "P1", "20241231", "f4", at, 1),
    ], "ordernumber long, idcus long, man_code string, prod_code string, ordersdate string, feed_file string, "
       "received_at timestamp_ntz, line_in_file int")


def kept(spark, root, name):
    return PartitionedTable(spark, f"{root}/{name}", F.lit(0)).read()


def test_data_of_inactive_customers_go_and_the_books_stay(spark, tmp_path):
    shop(spark, f"{tmp_path}/shop", [(1, 3, dt.date(2022, 1, 1)), (2, 3, dt.date(2022, 1, 2)), (3, 4, dt.date(2024, 12, 1))])
    root = f"{tmp_path}/kept"
    erased = privacy.run_erase_inactive_customers(spark, f"{tmp_path}/shop", root)
    assert sorted(tuple(r) for r in erased.collect()) == [
        (1, "deleted", 0, 2), (3, "anonymised", 2, 0), (5, "deleted", 0, 0), (6, "deleted", 0, 0)]
    customers = {r["cus_id"]: tuple(r)[1:] for r in kept(spark, root, "customers").collect()}
    assert customers == {2: ("Name2", "Last2", "Street 1", "1000", 7), 3: ("N/A", "N/A", None, None, 7),
                         4: ("Name4", "Last4", "Street 1", "1000", 7)}
    assert sorted(r["ordernumber"] for r in kept(spark, root, "order_feed").collect()) == [3, 4, 5]
    # Nothing that the first run wrote holds erased data.
    names = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/customers/rows").select("cus_name").collect()
    assert {r[0] for r in names} == {"Name2", "Name4", "N/A"}


def test_a_later_run_erases_from_the_kept_tables_and_names_old_folders(spark, tmp_path):
    root = f"{tmp_path}/kept"
    shop(spark, f"{tmp_path}/early", [(1, 4, dt.date(2024, 12, 1))])
    shop(spark, f"{tmp_path}/late", [(1, 4, dt.date(2024, 12, 1)), (2, 9, dt.date(2025, 6, 1))])
    privacy.run_erase_inactive_customers(spark, f"{tmp_path}/early", root)
    erased = privacy.run_erase_inactive_customers(spark, f"{tmp_path}/late", root)
    assert [tuple(r) for r in erased.collect()] == [(2, "deleted", 0, 1)]
    assert [r["cus_id"] for r in kept(spark, root, "customers").collect()] == [4]
    folders = [r[0] for r in spark.read.parquet(f"{root}/folders_to_remove/v=000002").collect()]
    assert sorted(f.removeprefix(f"{root}/").split("/")[0] for f in folders) == ["customers", "order_feed"]
    assert spark.read.parquet(*[f for f in folders if "/customers/" in f]).filter("cus_id = 2").count() == 1


def test_sales_by_region_stay_as_they_were(spark, sf001, tmp_path):
    privacy.run_erase_inactive_customers(spark, sf001, str(tmp_path))
    t = sales.Tables(spark, sf001)
    history = sales._city_history(spark, t, f"{tmp_path}/history")
    before = sales.sales_by_region_and_year(t.invoices, t.invoice_lines, t.customers, history)
    after = sales.sales_by_region_and_year(t.invoices, t.invoice_lines, kept(spark, tmp_path, "customers"), history)
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0 < before.count()
