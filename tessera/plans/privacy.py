"""Erasure of personal data that the shop has no more reason to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.plans.orders import order_lines
from tessera.session import pin, run_folder
from tessera.sources.partitioned import PartitionedTable, with_values, without
from tessera.sources.snapshots import SnapshotTable
from tessera.sources.tables import Tables

KEPT_DAYS = 365
_CUSTOMER_PARTS = 64


def inactive_customers(customers: DataFrame, invoices: DataFrame, order_feed: DataFrame,
                       kept_days: int = KEPT_DAYS) -> DataFrame:
    """Customers without an invoice or order in the ``kept_days`` before the latest date of either table:
    cus_id, action ('deleted', or 'anonymised' for those with invoices), invoices, and order_lines, the order
    elements to remove. Orders with an invalid date are no activity. Without any date nobody is inactive."""
    billed = invoices.groupBy("cus_id").agg(F.count(F.lit(1)).alias("invoices"), F.max("inv_date").alias("billed"))
    ordered = order_feed.groupBy(F.col("idcus").alias("cus_id")).agg(
        F.max(parse_date("ordersdate", "yyyyMMdd")).alias("ordered"))
    dates = billed.select(F.col("billed").alias("day")).unionByName(ordered.select(F.col("ordered").alias("day")))
    today = dates.agg(F.max("day")).first()[0]
    last = F.greatest("billed", "ordered")
    idle = (customers.select("cus_id").join(billed, "cus_id", "left").join(ordered, "cus_id", "left")
            .filter(F.lit(today).cast("date").isNotNull()
                    & (last.isNull() | (last <= F.date_sub(F.lit(today).cast("date"), kept_days))))
            .select("cus_id", F.when(F.col("invoices") > 0, "anonymised").otherwise("deleted").alias("action"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices")))
    lines = (order_lines(order_feed, ["idcus"]).groupBy(F.col("idcus").alias("cus_id"))
             .agg(F.count(F.lit(1)).alias("_lines")))
    removed = F.when(F.col("action") == "deleted", F.col("_lines"))
    return (idle.join(lines, "cus_id", "left")
            .select("cus_id", "action", "invoices", F.coalesce(removed, F.lit(0)).cast("bigint").alias("order_lines")))


def erase_inactive_customers(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Erase inactive customers from the customers and order_feed tables kept below ``root`` and return them.

    The first run takes both tables over from ``tables_dir`` without the erased data; later ones write only the
    partitions that hold some. Orders go first: a run stopped in between finds the same customers again. Folders of
    earlier runs stay, as jobs remove nothing that they did not write themselves; ``folders_to_remove`` below
    ``root`` lists those that may still hold erased data."""
    t = Tables(spark, tables_dir)
    month = F.coalesce(F.date_format(parse_date("ordersdate", "yyyyMMdd"), "yyyyMM"), F.lit("undated"))
    feed = PartitionedTable(spark, f"{root}/order_feed", month)
    customers = PartitionedTable(spark, f"{root}/customers", F.pmod(F.hash("cus_id"), F.lit(_CUSTOMER_PARTS)))
    known_feed, known_customers = feed.read(), customers.read()
    erased = pin(inactive_customers(t.customers if known_customers is None else known_customers, t.invoices,
                                    t.order_feed if known_feed is None else known_feed), "erased")
    deleted = erased.filter("action = 'deleted'").select("cus_id")
    anonymised = erased.filter("action = 'anonymised'").select("cus_id")
    their_orders = deleted.withColumnRenamed("cus_id", "idcus")
    # Id and city stay, so sales by region stay as they are.
    nothing = F.lit(None).cast("string")
    anonymous = {"cus_name": F.lit("N/A"), "cus_lastname": F.lit("N/A"), "add_street": nothing, "add_zipcode": nothing}
    if known_feed is None:
        feed.publish(without(t.order_feed, their_orders))
    else:
        feed.delete(their_orders)
    if known_customers is None:
        customers.publish(with_values(without(t.customers, deleted), anonymised, anonymous))
    else:
        customers.delete(deleted)
        customers.update(anonymised, anonymous)
    left = [(folder,) for folder in feed.superseded() + customers.superseded()]
    SnapshotTable(spark, f"{root}/folders_to_remove").publish(spark.createDataFrame(left, "folder string"))
    return erased


def run_erase_inactive_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return erase_inactive_customers(spark, tables_dir, root or run_folder(spark, "erase_inactive_customers"))
