"""Parquet tables of the shop, one file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOP_TABLES = (
    "order_feed", "products", "product_changes", "customers", "cities", "countries",
    "manufacturers", "region_sheets", "invoices", "invoice_lines",
)

ORDER_FILE_SCHEMA = T.StructType([
    T.StructField("ordernumber", T.LongType()), T.StructField("idcus", T.LongType()),
    T.StructField("man_code", T.StringType()), T.StructField("prod_code", T.StringType()),
    T.StructField("ordersdate", T.StringType()), T.StructField("feed_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("line_in_file", T.IntegerType())])
#: Tables read by a declared schema; the others take the types of their files.
DECLARED = {"order_feed": ORDER_FILE_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read.schema(DECLARED[name]) if name in DECLARED else spark.read
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).order_feed`` reads ``dir/order_feed.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
