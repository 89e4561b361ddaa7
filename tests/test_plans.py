"""Plan checks: no nested-loop or cartesian joins, filters and pruning reach the scan,
and per-group top-n is cut before the shuffle."""

import pytest

from tessera.plans import approx, models, orders, quality, sales

JOBS = [
    (orders, "products_to_buy"), (orders, "invalid_orders"), (orders, "delivery_list"),
    (orders, "empty_stock_list"), (orders, "recommend_substitutes"), (orders, "substitute_candidate_pairs"),
    (orders, "code_substring_matches"), (orders, "order_lines_with_address"), (orders, "ordering_customers"),
    (sales, "invoice_total_mismatch"), (quality, "check_foreign_keys"), (quality, "product_change_misses"),
    (approx, "approx_heavy_products"), (models, "demand_forecast"), (models, "theme_classifier"),
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_nested_loop_joins(spark, sf001, module, name):
    plan = executed_plan(getattr(module, f"run_{name}")(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_stock_cuts_each_theme_before_the_shuffle(spark, sf001):
    plan = orders.run_top_stock_per_theme(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_demand_scan_reads_only_needed_columns_with_pushed_filters(spark, sf001):
    df = orders.products_to_buy(spark.read.parquet(f"{sf001}/order_feed.parquet"),
                                spark.read.parquet(f"{sf001}/products.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(man_code), IsNotNull(prod_code)]" in plan
    assert "ReadSchema: struct<man_code:string,prod_code:string,feed_file:string,line_in_file:int>" in plan
