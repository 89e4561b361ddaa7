import pytest
from tessera.plans import orders

ORDER_JOBS = [
    "products_to_buy", "invalid_orders", "delivery_list", "empty_stock_list", "customers_per_product",
    "recommend_substitutes", "substitute_candidate_pairs", "ordering_customers", "order_lines_with_product",
    "order_lines_with_address", "code_substring_matches", "top_stock_per_theme",
    "products_below_minimum_stock", "manufacturer_shortage_summary", "late_file_report",
    "order_lines_by_country_month", "dedup_order_feed", "validate_order_feed",
]


def test_delivery_list_is_written_as_text_in_position_order(spark, sf001, tmp_path):
    import os
    out = str(tmp_path / "delivery")
    rows = orders.run_delivery_list(spark, sf001, out)
    files = [f for f in os.listdir(f"{out}/text") if f.startswith("part-")]
    assert len(files) == 1
    text = open(f"{out}/text/{files[0]}", encoding="utf-8", newline="").read()
    lines = text.split("\r\n")
    assert lines[0] == "name;lastname;zipcode;street;city_name;country_name;ordernumber;position"
    positions = [int(line.rsplit(";", 1)[1]) for line in lines[1:] if line]
    assert positions == list(range(1, rows.count() + 1))


def test_every_ordered_product_lands_in_exactly_one_delivery_branch(spark, odd):
    from pyspark.sql import functions as F
    t = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("order_feed", "customers", "products")}
    deliver, empty = orders.delivery_split(t["order_feed"], t["customers"], t["products"])
    a = {(r[0], r[1]) for r in deliver.select("man_code", "prod_code").collect()}
    b = {(r[0], r[1]) for r in empty.select("man_code", "prod_code").collect()}
    assert not (a & b) and a and b
    appended = t["order_feed"].unionByName(t["order_feed"].limit(1).withColumn("line_in_file", F.lit(10 ** 6)))
    before = {(r[0], r[1]) for r in orders.products_to_buy(t["order_feed"], t["products"]).collect()}
    after = {(r[0], r[1]) for r in orders.products_to_buy(appended, t["products"]).collect()}
    assert before <= after


def test_chunked_concatenation_equals_one_ordered_concatenation(spark):
    from tessera.operators.rows import chunked_ordered_concat, ordered_concat
    rows = [("A", n, n % 7, None if n % 11 == 0 else n * 3) for n in range(500)] + [("B", 1, 1, None)]
    df = spark.createDataFrame(rows, "k string, ordernumber long, line_in_file int, idcus long")
    whole = {r["k"]: r["c"] for r in df.groupBy("k").agg(
        ordered_concat("idcus", ["ordernumber", "line_in_file"]).alias("c")).collect()}
    split = {r["k"]: r["c"] for r in chunked_ordered_concat(
        df, ["k"], "idcus", ["ordernumber", "line_in_file"], "c", chunk_width=16).collect()}
    assert whole == split and split["B"] is None
