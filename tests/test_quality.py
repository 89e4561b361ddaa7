import pytest

from oracle import assert_same_rows, duckdb_rows
from tessera.plans import approx, orders, quality
from tessera.plans.sql import statement

QUALITY_JOBS = [
    "check_primary_keys", "check_foreign_keys", "check_region_sheets", "product_change_misses",
    "apply_product_changes", "number_customers_dense",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_quality_jobs_match_sql(spark, sf001, name):
    assert_same_rows(getattr(quality, f"run_{name}")(spark, sf001), statement(name), sf001)


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_quality_jobs_match_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(quality, f"run_{name}")(spark, odd), statement(name), odd)


def test_dense_numbering_does_not_depend_on_partitioning(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    a = {r["cus_id"]: r["seq"] for r in quality.number_customers_dense(customers.repartition(7)).collect()}
    b = {r["cus_id"]: r["seq"] for r in quality.number_customers_dense(customers.coalesce(1)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_insert_with_defaults_fills_omitted_columns_and_rejects_bad_prices(spark):
    rows = spark.createDataFrame(
        [("P1", "ABC", "Puzzle one", "Maps", "12.50"), ("P2", "ABC", "Puzzle two", None, "7"),
         ("P3", "ABC", "Broken price", "Maps", "12,5x")],
        "pro_code string, man_code string, pro_name string, pro_theme string, pro_sel_price string")
    ok, rejected = quality.insert_products(rows)
    got = {r["pro_code"]: r for r in ok.collect()}
    assert set(got) == {"P1", "P2"}
    assert got["P1"]["pro_type"] == "PUZZLE" and float(got["P1"]["pro_sel_price"]) == 12.5
    assert got["P2"]["pro_theme"] is None and got["P2"]["pro_stock"] == 0 and float(got["P2"]["pro_buy_price"]) == 0
    assert got["P2"]["pro_pieces"] is None and got["P2"]["pro_description"] is None
    assert [r["pro_code"] for r in rejected.collect()] == ["P3"]
    assert ok.columns == [f.name for f in quality.PRODUCTS_LAYOUT.fields]


def _exact(sql, tables_dir):
    cols, rows = duckdb_rows(sql, tables_dir)
    return {tuple(r[:-1]): r[-1] for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_customers_within_five_percent(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = _exact("SELECT rtrim(man_code), rtrim(prod_code), count(DISTINCT idcus) FROM order_feed "
                   "WHERE man_code IS NOT NULL AND prod_code IS NOT NULL GROUP BY 1, 2", d)
    got = {(r[0], r[1]): r[2] for r in approx.run_approx_customers_per_product(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_heavy_products_bounds(spark, data_root, tables):
    d = f"{data_root}/{tables}"
    exact = _exact("WITH l AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed "
                   "WHERE man_code IS NOT NULL AND prod_code IS NOT NULL) "
                   "SELECT rtrim(man_code), rtrim(prod_code), count(*) / (SELECT count(*) FROM l) FROM l GROUP BY 1, 2", d)
    got = {(r[0], r[1]): r[2] for r in approx.run_approx_heavy_products(spark, d).collect()}
    for k, share in exact.items():
        if share >= 0.01:
            assert k in got
        if share < 0.005:
            assert k not in got
    for k, share in got.items():
        assert abs(share - exact[k]) <= 0.1 * exact[k]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, data_root, tables):
    import math
    d = f"{data_root}/{tables}"
    cols, rows = duckdb_rows("SELECT rtrim(pro_theme), list(pro_stock ORDER BY pro_stock) FROM products "
                             "WHERE pro_theme IS NOT NULL GROUP BY 1", d)
    stocks = dict(rows)
    got = {r["theme"]: r for r in approx.run_approx_stock_quantiles_by_theme(spark, d).collect()}
    assert set(got) == set(stocks)
    for theme, values in stocks.items():
        n = len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[theme][col]]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_rows_with_a_bad_price_are_published_as_rejected(spark, tmp_path):
    rows = spark.createDataFrame([("P1", "AA", "one", "Cats", "1.50"), ("P2", "AA", "two", "Cats", "cheap")],
                                 "pro_code string, man_code string, pro_name string, pro_theme string, pro_sel_price string")
    inserted = quality.publish_inserted_products(rows, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected_products/v=000001")
    assert [r["pro_code"] for r in inserted.collect()] == ["P1"] and [r["pro_code"] for r in rejected.collect()] == ["P2"]


def test_quarantined_lines_are_counted_per_reason(spark, odd, tmp_path):
    lines = orders.run_validate_order_feed(spark, odd, f"{tmp_path}/feed").groupBy("reason").count().collect()
    assert {(r[0], r[1]) for r in spark.read.parquet(f"{tmp_path}/feed-report").collect()} == {(r[0], r[1]) for r in lines}
