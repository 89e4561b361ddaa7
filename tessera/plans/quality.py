"""Data quality and catalogue maintenance: declared table rules, orphan counts, region
workbook checks, catalogue change batches and bulk inserts with defaults."""

from __future__ import annotations


from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import with_dense_index
from tessera.operators.tables import TableSpec, insert_with_defaults, orphan_count, rule_violations
from tessera.plans.warehouse import net_changes
from tessera.sources.snapshots import SnapshotTable
from tessera.sources.tables import Tables, table_path
from tessera.session import run_folder

# Declared rules of the shop's source tables: key, nullable columns, CHAR widths.
SOURCE_SPECS = [
    TableSpec("products", ("pro_code", "man_code"),
              frozenset({"pro_description", "pro_theme", "pro_pieces", "pro_packaging", "pro_shape", "pro_style"}),
              {"pro_code": 12, "man_code": 3, "pro_name": 35, "pro_type": 10, "pro_theme": 50,
               "pro_packaging": 20, "pro_shape": 20, "pro_style": 20}),
    TableSpec("customers", ("cus_id",), frozenset({"add_street", "add_zipcode"}),
              {"cus_name": 30, "cus_lastname": 30, "add_street": 50, "add_zipcode": 10}),
    TableSpec("cities", ("city_id",), frozenset(), {"city_name": 30}),
    TableSpec("countries", ("cou_id",), frozenset(), {"country_name": 30}),
    TableSpec("manufacturers", ("man_code",), frozenset(), {"man_code": 3, "man_desc": 25}),
    TableSpec("invoices", ("invoice_number",)),
    TableSpec("invoice_lines", ("invoice_number", "linenr"), frozenset(), {"pro_code": 12, "man_code": 3}),
]

# Column defaults of the products table, applied to inserts that omit the column.
PRODUCT_DEFAULTS = {"pro_type": "PUZZLE", "pro_buy_price": 0, "pro_stock": 0, "pro_stock_min": 0,
                    "pro_stock_max": 0}

PRODUCTS_LAYOUT = T.StructType([
    T.StructField("pro_code", T.StringType()), T.StructField("man_code", T.StringType()),
    T.StructField("pro_name", T.StringType()), T.StructField("pro_description", T.StringType()),
    T.StructField("pro_type", T.StringType()), T.StructField("pro_theme", T.StringType()),
    T.StructField("pro_pieces", T.IntegerType()), T.StructField("pro_packaging", T.StringType()),
    T.StructField("pro_shape", T.StringType()), T.StructField("pro_style", T.StringType()),
    T.StructField("pro_buy_price", T.DecimalType(6, 2)), T.StructField("pro_sel_price", T.DecimalType(6, 2)),
    T.StructField("pro_stock", T.IntegerType()), T.StructField("pro_stock_min", T.IntegerType()),
    T.StructField("pro_stock_max", T.IntegerType())])



def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [rule_violations(tables[spec.name], spec) for spec in SOURCE_SPECS]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphan rows for every reference between the source tables (0 when none)."""
    element = ["feed_file", "line_in_file"]
    parts = [
        orphan_count("order_feed.idcus->customers", t.order_feed, t.customers, [("idcus", "cus_id")],
                     distinct_by=element),
        orphan_count("order_feed.man_code,prod_code->products", t.order_feed, t.products,
                     [("man_code", "man_code"), ("prod_code", "pro_code")], trim=True, distinct_by=element),
        orphan_count("customers.city_id->cities", t.customers, t.cities, [("city_id", "city_id")]),
        orphan_count("cities.cou_id->countries", t.cities, t.countries, [("cou_id", "cou_id")]),
        orphan_count("products.man_code->manufacturers", t.products, t.manufacturers,
                     [("man_code", "man_code")], trim=True),
        orphan_count("invoices.cus_id->customers", t.invoices, t.customers, [("cus_id", "cus_id")]),
        orphan_count("invoice_lines.invoice_number->invoices", t.invoice_lines, t.invoices,
                     [("invoice_number", "invoice_number")]),
        orphan_count("invoice_lines.pro_code,man_code->products", t.invoice_lines, t.products,
                     [("pro_code", "pro_code"), ("man_code", "man_code")], trim=True),
        orphan_count("product_changes.pro_code,man_code->products", t.product_changes, t.products,
                     [("pro_code", "pro_code"), ("man_code", "man_code")], trim=True, distinct_by=["change_id"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_region_sheets(region_sheets: DataFrame, countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Problems of each workbook edition: 'repeated', 'unknown', 'no_region' sheet
    countries, and 'missing' countries that have cities but no sheet row."""
    rows = region_sheets.filter(F.col("country").isNotNull()).select(
        "edition", F.rtrim("country").alias("country"), "region")
    known = countries.select(F.rtrim("country_name").alias("country")).distinct()
    with_cities = (cities.join(countries, "cou_id").select(F.rtrim("country_name").alias("country")).distinct())
    per_country = rows.groupBy("edition", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("region").isNull()).alias("no_region"))
    repeated = per_country.filter(F.col("rows") > 1).select("edition", "country", F.lit("repeated").alias("issue"))
    no_region = per_country.filter(F.col("no_region") > 0).select("edition", "country",
                                                                  F.lit("no_region").alias("issue"))
    unknown = (per_country.join(known, "country", "left_anti")
               .select("edition", "country", F.lit("unknown").alias("issue")))
    # Editions are run parameters (one per workbook): few values reach the driver.
    editions = [r["edition"] for r in region_sheets.select("edition").distinct().collect()]
    expected = with_cities.select("country", F.explode(F.array(*[F.lit(e) for e in editions]).cast("array<int>"))
                                  .alias("edition"))
    missing = (expected.join(per_country.select("edition", "country"), ["edition", "country"], "left_anti")
               .select("edition", "country", F.lit("missing").alias("issue")))
    return repeated.unionByName(no_region).unionByName(unknown).unionByName(missing)


def product_change_misses(product_changes: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct changes addressing no catalogue product, codes as received."""
    changes = product_changes.dropDuplicates(["change_id"])
    cat = products.select(F.rtrim("pro_code").alias("_p"), F.rtrim("man_code").alias("_m"))
    hit = (F.rtrim(changes["pro_code"]) == cat["_p"]) & (F.rtrim(changes["man_code"]) == cat["_m"])
    return changes.join(cat, hit, "left_anti").select("change_id", "batch_no", "pro_code", "man_code")


def apply_product_changes(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """The products table after all change batches: the last non-null new theme and
    name in (batch, time, change id) order replace the stored ones; nothing is added."""
    net = net_changes(product_changes, by_batch=False).select(
        F.col("pro_code").alias("_p"), F.col("man_code").alias("_m"), "new_theme", "new_name")
    joined = products.join(net, (F.rtrim(products["pro_code"]) == net["_p"])
                           & (F.rtrim(products["man_code"]) == net["_m"]), "left")
    out = (joined.withColumn("pro_theme", F.coalesce("new_theme", "pro_theme"))
           .withColumn("pro_name", F.coalesce("new_name", "pro_name")))
    return out.select(*products.columns)


def insert_products(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk insert of partial catalogue rows into the products layout with defaults."""
    return insert_with_defaults(rows, PRODUCTS_LAYOUT, PRODUCT_DEFAULTS)


def publish_inserted_products(rows: DataFrame, root: str) -> DataFrame:
    """Insert partial catalogue rows; publish the complete rows and the rejected ones as two tables below
    ``root`` and return the former."""
    inserted, rejected = insert_products(rows)
    SnapshotTable(rows.sparkSession, f"{root}/rejected_products").publish(rejected)
    return SnapshotTable(rows.sparkSession, f"{root}/inserted_products").publish(inserted)


def number_customers_dense(customers: DataFrame) -> DataFrame:
    """Customers numbered 1..n by (last name, name, id)."""
    order = [F.rtrim("cus_lastname"), F.rtrim("cus_name"), F.col("cus_id")]
    return with_dense_index(customers.select("cus_id", "cus_lastname", "cus_name"), order, "seq").select("cus_id", "seq")


# -- wrappers ---------------------------------------------------------------------------------

def run_check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return check_primary_keys({spec.name: getattr(t, spec.name) for spec in SOURCE_SPECS})


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_foreign_keys(Tables(spark, tables_dir))


def run_check_region_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return check_region_sheets(t.region_sheets, t.countries, t.cities)


def run_product_change_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return product_change_misses(t.product_changes, t.products)


def run_apply_product_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the managed products table with its next state, staged as a new
    version, and publish the changes that name no product."""
    t = Tables(spark, tables_dir)
    root = root or run_folder(spark, "apply_product_changes")
    table = SnapshotTable(spark, f"{root}/products")
    current = table.read()
    if current is None:
        current = table.publish(spark.read.parquet(table_path(tables_dir, "products")), 1)
    SnapshotTable(spark, f"{root}/missed_changes").publish(product_change_misses(t.product_changes, current))
    return table.publish(apply_product_changes(current, t.product_changes), cluster_by=["pro_code", "man_code"])


def run_number_customers_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_customers_dense(Tables(spark, tables_dir).customers)
