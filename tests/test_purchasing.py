import decimal
import glob

import pytest

from oracle import assert_same_rows
from tessera.plans import purchasing
from tessera.plans.sql import statement


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_purchase_orders_match_sql(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    assert assert_same_rows(purchasing.run_purchase_orders(spark, d), statement("purchase_orders"), d) > 0


def test_lines_and_files_of_each_manufacturer(spark, tmp_path):
    # The products and orders are made up for the test.
    price = decimal.Decimal
    products = [("B2 ", "AA ", ' Cats; "two" ', 5, 4, 10, price("1.10")),   # 5 - 2 orders < 4: 7 units
                ("A1 ", "AA ", "Zoë's map", 0, 1, 3, price("0.25")),
                ("A1 ", "AA ", "Zoë's map", 0, 1, 3, price("0.25")),          # a repeated row
                ("C3 ", "AA ", "full", 5, 5, 9, price("1.00")),               # not below its minimum
                ("D4 ", "BB ", "odd bounds", -1, 2, -1, price("1.00")),       # nothing to fill up
                ("E5 ", "BB ", "glue", 1, 2, 1001, price("2.50"))]
    orders = [("AA", "B2", "f", 1), ("AA", "B2", "f", 1), ("AA", "B2", "f", 2), ("AA", None, "f", 3)]
    spark.createDataFrame(products, "pro_code string, man_code string, pro_name string, pro_stock int, pro_stock_min int, "
                          "pro_stock_max int, pro_buy_price decimal(6,2)").write.parquet(f"{tmp_path}/shop/products.parquet")
    spark.createDataFrame(orders, "man_code string, prod_code string, feed_file string, line_in_file int").write.parquet(
        f"{tmp_path}/shop/order_feed.parquet")
    out = f"{tmp_path}/out"
    rows = sorted(tuple(r) for r in purchasing.run_purchase_orders(spark, f"{tmp_path}/shop", out).collect())
    assert rows == [("AA", 1, "A1;Zoë's map;3;0.75"), ("AA", 2, 'B2;"Cats; ""two""";7;7.70'),
                    ("BB", 1, "E5;glue;1000;2500.00")]
    for maker in ("AA", "BB"):
        [file] = glob.glob(f"{out}/text/man_code={maker}/part-*")
        with open(file, encoding="utf-8", newline="") as text:
            assert text.read() == "".join(f"{line}\r\n" for line in [purchasing.HEADER, *(r[2] for r in rows if r[0] == maker)])
