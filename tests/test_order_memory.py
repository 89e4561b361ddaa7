"""Order jobs need no more memory in a task when the feed grows: what their plans hold in memory, and what they sort."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dimensions import as_of_lookup
from tessera.plans import orders


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up order lines: one repeated, one of an unknown product, one of an unknown customer."""
    rows = [(1, 7, "KRL", "K1 ", "20210101", "a.xml", 1), (1, 7, "KRL", "K1 ", "20210101", "a.xml", 1),
            (2, 7, "krl", "K1", "20210101", "a.xml", 2), (3, 9, "KRL", "K1", "20210201", "b.xml", 1)]
    return spark.createDataFrame(rows, "ordernumber long, idcus long, man_code string, prod_code string, "
                                       "ordersdate string, feed_file string, line_in_file int")


def test_repeats_are_removed_after_lines_are_dealt_out(feed):
    lines = orders.order_lines(feed)
    steps = plan(lines)
    assert lines.count() == 3
    assert steps.rindex("HashAggregate") < steps.index("Exchange")


@pytest.fixture(scope="module")
def products(spark):
    """One made-up product, its codes padded as in the catalogue."""
    return spark.createDataFrame([("K1          ", "KRL", "Castle", None, "PUZZLE", 1, 0, 5)],
                                 "pro_code string, man_code string, pro_name string, pro_theme string, pro_type string, "
                                 "pro_stock int, pro_stock_min int, pro_stock_max int")


def test_known_products_are_dropped_before_repeats_are_looked_for(feed, products):
    invalid = orders.invalid_orders(feed, products)
    steps = plan(invalid)
    assert [(r.feed_file, r.line_in_file, r.man_code) for r in invalid.collect()] == [("a.xml", 2, "krl")]
    assert steps.rindex("HashAggregate") < steps.index("ShuffledHashJoin")


@pytest.fixture(scope="module")
def places(spark):
    """A made-up customer, city and country."""
    return (spark.createDataFrame([(7, 1)], "cus_id long, city_id long"),
            spark.createDataFrame([(1, "Aston ", 5)], "city_id long, city_name string, cou_id int"),
            spark.createDataFrame([(5, "Norland ")], "cou_id int, country_name string"))


def test_lines_stream_past_what_they_are_looked_up_in(feed, products, places):
    customers = places[0]
    for found in (orders.order_lines_with_product(feed, products), orders.order_lines_by_country_month(feed, *places),
                  orders.classify_order_lines(feed, customers, products)):
        assert "ShuffledHashJoin" in plan(found)
    by_month = orders.order_lines_by_country_month(feed, *places).collect()
    assert {tuple(r) for r in by_month} == {("Norland", "2021-01", 2, 1), ("N/A", "2021-02", 1, 1)}


def test_facts_stream_past_the_versions_of_their_member(spark):
    """Made-up sales of one member, on a day in each of its two versions and one before both."""
    versions = spark.sql("""SELECT * FROM VALUES (1L, 'K1', DATE '2021-01-01', DATE '2022-01-01'),
                            (2L, 'K1', DATE '2022-01-01', DATE '2199-12-31') AS v(id, code, start_date, end_date)""")
    facts = spark.createDataFrame([("K1", "2020-05-01"), ("K1", "2021-05-01"), ("K1", "2022-01-01")], "sold string, day string")
    found = as_of_lookup(facts.withColumn("day", F.to_date("day")), versions, [("sold", "code")], "day", "version_id")
    assert sorted(r.version_id for r in found.collect()) == [0, 1, 2]
    assert "ShuffledHashJoin" in plan(found)
