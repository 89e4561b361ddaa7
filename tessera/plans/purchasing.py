"""Purchase orders: what the shop orders from each manufacturer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import with_dense_index
from tessera.plans.orders import CODES, product_demand
from tessera.session import run_folder
from tessera.sources.delimited import write_lines_per_group
from tessera.sources.tables import Tables

HEADER = "pro_code;pro_name;units;cost"


def _field(text: Column) -> Column:
    """``text`` as a field of a ';'-separated line: quoted only where it holds a separator, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[;"\r\n]'), quoted).otherwise(text)


def purchase_orders(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines per manufacturer, numbered by product code: products whose stock, after all order lines, falls
    below its minimum are filled up to their maximum. Repeated rows of a product are ordered once."""
    stock = products.select(
        F.rtrim("man_code").alias("man_code"), F.rtrim("pro_code").alias("prod_code"), F.trim("pro_name").alias("name"),
        "pro_stock", "pro_stock_min", "pro_stock_max", "pro_buy_price").distinct()
    left = F.col("pro_stock") - F.coalesce("quantity", F.lit(0))
    units = F.col("pro_stock_max") - left
    cost = (units.cast("decimal(18,0)") * F.col("pro_buy_price")).cast("decimal(28,2)")
    wanted = (stock.join(product_demand(order_feed), CODES, "left")
              .filter((left < F.col("pro_stock_min")) & (units > 0))
              .select(*CODES, F.concat_ws(";", _field(F.trim("prod_code")), _field(F.col("name")), units.cast("string"),
                                          cost.cast("string")).alias("line")))
    # Numbered over all makers, then counted from each maker's first, so that a large maker is no single task.
    numbered = with_dense_index(wanted, [*CODES, "line"])
    first = numbered.groupBy("man_code").agg(F.min("seq").alias("first"))
    return (numbered.join(first, "man_code")
            .select("man_code", (F.col("seq") - F.col("first") + 1).cast("int").alias("line_no"), "line"))


def run_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order lines as a table, and as one text file per manufacturer under ``out_dir/text``."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "purchase_orders")
    purchase_orders(t.order_feed, t.products).write.parquet(f"{out_dir}/table")
    saved = spark.read.parquet(f"{out_dir}/table")
    write_lines_per_group(saved, f"{out_dir}/text", "man_code", "line_no", "line", HEADER)
    return saved
