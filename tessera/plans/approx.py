"""Cheap estimates over the order feed and catalogue, for very large inputs.

All three are single aggregations with map-side partial state (HyperLogLog sketches,
quantile summaries, counts), so a hot product or theme is combined before the shuffle.
Distinct counts use Spark's DataSketches HLL aggregate: small sets are kept as lists of
26-bit hash coupons (practically exact), large ones as HLL registers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.orders import CODES, coded_lines
from tessera.sources.tables import Tables
from tessera.session import pin

# log2 of the HLL register count: relative standard error about 1.04 / 2**(14/2) = 0.8%.
SKETCH_LG_K = 14
# Shares at or above this are reported as heavy.
HEAVY_SHARE = 0.0075
# Accuracy of the quantile summaries (relative rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_customers_per_product(order_feed: DataFrame) -> DataFrame:
    """Estimated distinct customers per product. Repeated elements cannot change a
    distinct count, so the feed is not de-duplicated first."""
    rows = order_feed.filter(F.col("man_code").isNotNull() & F.col("prod_code").isNotNull())
    return (rows.groupBy(F.rtrim("man_code").alias("man_code"), F.rtrim("prod_code").alias("prod_code"))
                .agg(F.hll_sketch_agg("idcus", SKETCH_LG_K).alias("_sketch"))
                .select("man_code", "prod_code",
                        F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers")))


def approx_heavy_products(order_feed: DataFrame, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Products taking at least ``threshold`` of all order lines, with their share.
    Per-product counts are partial aggregates, pinned once; the total of those counts
    is a single number that reaches the driver and returns as a literal."""
    counts = pin(coded_lines(order_feed).groupBy(*CODES).agg(F.count(F.lit(1)).alias("lines")), "product-lines")
    total = counts.agg(F.sum("lines")).first()[0] or 0
    shares = counts.select(*CODES, (F.col("lines") / F.lit(max(total, 1))).alias("share"))
    return shares.filter(F.col("share") >= threshold)


def approx_stock_quantiles_by_theme(products: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of stock per trimmed theme."""
    q = F.percentile_approx("pro_stock", [0.5, 0.9], QUANTILE_ACCURACY)
    return (products.filter(F.col("pro_theme").isNotNull())
            .groupBy(F.rtrim("pro_theme").alias("theme")).agg(q.alias("q"))
            .select("theme", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def run_approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_customers_per_product(Tables(spark, tables_dir).order_feed)


def run_approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_products(Tables(spark, tables_dir).order_feed)


def run_approx_stock_quantiles_by_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stock_quantiles_by_theme(Tables(spark, tables_dir).products)
