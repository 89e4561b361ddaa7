"""Order handling: what to restock, what can be delivered, what to offer instead.

An *order line* is one element of the order feed, identified by (feed_file,
line_in_file); reloaded files repeat elements, and repeats are exact copies. Codes in
the catalogue are blank-padded CHAR values, so every comparison is made on codes with
trailing blanks removed (``rtrim``), case-sensitively.

Each job is a function of DataFrames; the ``run_*`` wrappers read the parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import with_dense_index
from tessera.operators.matches import first_matches
from tessera.operators.rows import chunked_ordered_concat, first_row, route
from tessera.sources.tables import Tables

ELEMENT = ["feed_file", "line_in_file"]
CODES = ["man_code", "prod_code"]
# Candidate lists are split over this many salts so that one very large theme does not
# land in a single join task.
CANDIDATE_SALTS = 16
# Repeats are removed in tasks of about so many lines. Spark writes rows for up to 200 tasks straight to their
# files; for more it would gather a whole input split in memory first.
LINES_PER_TASK = 250_000
MOST_TASKS = 200


def order_lines(order_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order element, with ``columns`` (default: all) besides the element
    key. Repeats of a reloaded element are exact copies, so a ``distinct`` over the key
    and the needed columns collapses them. Few lines are repeats, so lines are dealt out
    by element first: a ``distinct`` alone would hold each input split in memory before
    the shuffle, and those unpack to many times their size."""
    wanted = [c for c in (order_feed.columns if columns is None else columns) if c not in ELEMENT]
    tasks = min(order_feed.count() // LINES_PER_TASK + 1, MOST_TASKS)
    return order_feed.select(*ELEMENT, *wanted).repartition(tasks, *ELEMENT).distinct()


def looked_up(rows: DataFrame) -> DataFrame:
    """``rows``, with one row per key, as the side of a join that is held in memory. The order lines on the other
    side stream past it unsorted, so a product with a tenth of all lines needs no more memory than others."""
    return rows.hint("shuffle_hash")


def coded_lines(order_feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order lines with both codes present, codes trimmed, plus ``columns``. Filtering
    before the de-duplication is safe because repeats are exact copies."""
    lines = order_feed.filter(F.col("man_code").isNotNull() & F.col("prod_code").isNotNull())
    extra = [c for c in (columns or []) if c not in CODES]
    return (order_lines(lines, [*CODES, *extra])
            .withColumn("man_code", F.rtrim("man_code"))
            .withColumn("prod_code", F.rtrim("prod_code")))


def catalogue(products: DataFrame) -> DataFrame:
    """Products with trimmed text; (man_code, prod_code) is the key."""
    return products.select(
        F.rtrim("man_code").alias("man_code"),
        F.rtrim("pro_code").alias("prod_code"),
        F.rtrim("pro_name").alias("pro_name"),
        F.rtrim("pro_theme").alias("pro_theme"),
        F.rtrim("pro_type").alias("pro_type"),
        "pro_stock", "pro_stock_min", "pro_stock_max",
    )


def product_demand(order_feed: DataFrame) -> DataFrame:
    """quantity = number of order lines per trimmed (man_code, prod_code)."""
    return coded_lines(order_feed).groupBy(*CODES).agg(F.count(F.lit(1)).alias("quantity"))


def short_products(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products whose stock is below their demand, with product details."""
    return (product_demand(order_feed)
            .join(catalogue(products), CODES)
            .filter(F.col("pro_stock") < F.col("quantity")))


def products_to_buy(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Products to buy in: demand (order lines) exceeds stock."""
    return short_products(order_feed, products).select(*CODES, "pro_name", "quantity")


def invalid_orders(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Order elements naming no catalogue product (or missing a code), as received.

    Known products are dropped first, so repeats are looked for among the few lines left."""
    lines = order_feed.select(*ELEMENT, "ordernumber", "idcus", *CODES)
    cat = catalogue(products).select(F.col("man_code").alias("_m"), F.col("prod_code").alias("_p"))
    matched = (F.rtrim(lines["man_code"]) == cat["_m"]) & (F.rtrim(lines["prod_code"]) == cat["_p"])
    return lines.join(looked_up(cat), matched, "left_anti").distinct()


def _first_orders(order_feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product: quantity and the first order (smallest ordernumber) of lines whose
    customer is known. Unknown customers are dropped before counting."""
    known = (coded_lines(order_feed.filter(F.col("idcus").isNotNull()), ["ordernumber", "idcus"])
             .join(looked_up(customers.select(F.col("cus_id").alias("idcus"))), "idcus", "left_semi"))
    return first_row(known, CODES, ["ordernumber", "idcus"], ["ordernumber", "idcus"],
                     aggs={"quantity": F.count(F.lit(1))})


def _with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    cus = customers.select(
        F.col("cus_id"), F.rtrim("cus_name").alias("name"), F.rtrim("cus_lastname").alias("lastname"),
        F.rtrim("add_street").alias("street"), F.rtrim("add_zipcode").alias("zipcode"), "city_id")
    return df.join(cus, df["idcus"] == cus["cus_id"])


def _with_geography(df: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Left lookups customer city -> city -> country; misses give nulls (rows kept)."""
    city = cities.select(F.col("city_id").alias("_city_id"), F.rtrim("city_name").alias("city_name"),
                         F.col("cou_id").alias("_cou_id"))
    country = countries.select(F.col("cou_id").alias("_country_id"),
                               F.rtrim("country_name").alias("country_name"))
    out = df.join(city, df["city_id"] == city["_city_id"], "left")
    out = out.join(country, out["_cou_id"] == country["_country_id"], "left")
    return out.drop("_city_id", "_cou_id", "_country_id")


def delivery_split(order_feed: DataFrame, customers: DataFrame, products: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Products stock can cover (pro_stock >= quantity) and those it cannot, each with
    the first order's customer. Every product with orders lands in exactly one branch."""
    firsts = _first_orders(order_feed, customers).join(
        catalogue(products).select(*CODES, "pro_name", "pro_stock"), CODES)
    enriched = _with_customer(firsts, customers)
    return route(enriched, F.col("pro_stock") >= F.col("quantity"))


def _case_free_country_order() -> list[Column]:
    return [F.lower(F.col("country_name")).asc_nulls_last(), F.col("ordernumber").asc(),
            F.col("_man").asc(), F.col("_prod").asc()]


def delivery_list(order_feed: DataFrame, customers: DataFrame, products: DataFrame,
                  cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Delivery address of each coverable product's first order, numbered by country
    (case-insensitive, nulls last) then ordernumber."""
    deliver, _ = delivery_split(order_feed, customers, products)
    rows = _with_geography(deliver, cities, countries).select(
        "name", "lastname", "zipcode", "street", "city_name", "country_name", "ordernumber",
        F.col("man_code").alias("_man"), F.col("prod_code").alias("_prod"))
    numbered = with_dense_index(rows, _case_free_country_order(), index_col="position")
    return numbered.select("name", "lastname", "zipcode", "street", "city_name", "country_name",
                           "ordernumber", F.col("position").cast("int").alias("position"))


def empty_stock_list(order_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered products whose stock cannot cover demand, with the first order's customer."""
    _, empty = delivery_split(order_feed, customers, products)
    return empty.select(
        "man_code", "prod_code", "quantity", "street", "zipcode",
        F.col("city_id").alias("cityid"), F.col("cus_id").alias("cusid"), "lastname", "name",
        "ordernumber", "pro_name", "pro_stock")


CUSTOMER_ORDER = ["ordernumber", "line_in_file", "feed_file"]


def customers_per_product(order_feed: DataFrame) -> DataFrame:
    """Order lines per product and its ordering customers as one text, in order."""
    lines = coded_lines(order_feed, ["idcus", "ordernumber"])
    return chunked_ordered_concat(lines, CODES, "idcus", CUSTOMER_ORDER, "customers", count_col="order_lines")


def _substitute_pool(products: DataFrame) -> DataFrame:
    return (catalogue(products).filter(F.col("pro_theme").isNotNull())
            .select(F.col("pro_theme").alias("theme"), F.col("prod_code").alias("pro_code"),
                    "man_code", "pro_name", "pro_stock"))


def recommend_substitutes(order_feed: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """For every short product with a theme, the first ``n`` same-theme products (by
    pro_code, man_code) whose stock covers its demand.

    Substitutes are chosen once per distinct (theme, quantity) and joined back."""
    short = (short_products(order_feed, products).filter(F.col("pro_theme").isNotNull())
             .select(*CODES, "quantity", F.col("pro_theme").alias("theme"), F.col("pro_name").alias("puzz_name")))
    chosen = first_matches(short, _substitute_pool(products), ["theme"], "quantity", "pro_stock",
                           ["pro_code", "man_code"], n).drop("pro_stock", "position")
    lines = coded_lines(order_feed, ["idcus", "ordernumber"])
    return chunked_ordered_concat(lines, CODES, "idcus", CUSTOMER_ORDER, "customers", count_col="order_lines")


def _substitute_pool(products: DataFrame) -> DataFrame:
    return (catalogue(products).filter(F.col("pro_theme").isNotNull())
            .select(F.col("pro_theme").alias("theme"), F.col("prod_code").alias("pro_code"),
                    "man_code", "pro_name", "pro_stock"))


def recommend_substitutes(order_feed: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """For every short product with a theme, the first ``n`` same-theme products (by
    pro_code, man_code) whose stock covers its demand.

    The plain join pairs every short product with its whole theme. Instead: among
    products of equal (theme, stock) only the first ``n`` by code can ever be chosen, so
    the pool is cut to those first; the choice is then solved once per distinct (theme,
    quantity) and joined back. The intermediate size depends on the number of distinct
    stock and demand values, not on the number of rows."""
    short = (short_products(order_feed, products).filter(F.col("pro_theme").isNotNull())
             .select(*CODES, "quantity", F.col("pro_theme").alias("theme"), F.col("pro_name").alias("puzz_name")))
    by_code = [F.col("pro_code"), F.col("man_code")]
    pool = (_substitute_pool(products)
            .withColumn("_r", F.row_number().over(Window.partitionBy("theme", "pro_stock").orderBy(*by_code)))
            .filter(F.col("_r") <= n).drop("_r"))
    asks = short.select("theme", "quantity").distinct()
    pairs = asks.join(pool, (asks["theme"] == pool["theme"]) & (pool["pro_stock"] >= asks["quantity"]))
    chosen = (pairs.select(asks["theme"], asks["quantity"], pool["pro_code"], pool["man_code"], pool["pro_name"])
              .withColumn("_r", F.row_number().over(Window.partitionBy("theme", "quantity").orderBy(*by_code)))
              .filter(F.col("_r") <= n).drop("_r"))
    lines = coded_lines(order_feed, ["idcus", "ordernumber"]).join(short.select(*CODES), CODES, "left_semi")
    customers = chunked_ordered_concat(lines, CODES, "idcus", CUSTOMER_ORDER, "customers")
    result = short.join(chosen.withColumnRenamed("man_code", "cand_man").withColumnRenamed("pro_code", "cand_pro"),
                        ["theme", "quantity"])
    result = result.join(customers, CODES, "left")
    return result.select(
        "customers", F.col("quantity").alias("quantity_param"), F.col("theme").alias("theme_param"),
        "puzz_name", F.col("cand_man").alias("man_code"), F.col("cand_pro").alias("pro_code"), "pro_name")


def substitute_candidate_pairs(order_feed: DataFrame, products: DataFrame,
                               salts: int = CANDIDATE_SALTS) -> DataFrame:
    """Every (short product, same-theme product with stock > demand) pair, unlimited.

    The output is inherently as large as the pairs. The candidate side is spread over
    ``salts`` buckets and each short product is repeated once per bucket, so a very
    common theme is joined by many tasks instead of one."""
    short = (short_products(order_feed, products).filter(F.col("pro_theme").isNotNull())
             .select(F.col("man_code").alias("short_man_code"), F.col("prod_code").alias("short_prod_code"),
                     "quantity", F.col("pro_theme").alias("theme"))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    pool = (_substitute_pool(products)
            .withColumn("_salt", F.pmod(F.xxhash64("pro_code", "man_code"), F.lit(salts)).cast("int")))
    pairs = short.join(pool, (short["theme"] == pool["theme"]) & (short["_salt"] == pool["_salt"])
                       & (pool["pro_stock"] > short["quantity"]))
    return pairs.select("short_man_code", "short_prod_code", "quantity", short["theme"],
                        "man_code", "pro_code", "pro_stock")


def ordering_customers(order_feed: DataFrame, customers: DataFrame, cities: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """Every known customer who ordered, with address and number of distinct orders,
    numbered by country (case-insensitive, nulls last) then cus_id."""
    counts = (order_feed.filter(F.col("idcus").isNotNull()).groupBy("idcus")
              .agg(F.countDistinct("ordernumber").alias("orders")))
    rows = _with_customer(counts, customers)
    rows = _with_geography(rows, cities, countries).select(
        "cus_id", "name", "lastname", "street", "zipcode", "city_name", "country_name", "orders")
    order = [F.lower(F.col("country_name")).asc_nulls_last(), F.col("cus_id").asc()]
    return (with_dense_index(rows, order, index_col="position")
            .withColumn("position", F.col("position").cast("int")))


def order_lines_with_product(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Every order element with its product's name, theme and stock (nulls when unknown)."""
    lines = (order_lines(order_feed, ["ordernumber", "man_code", "prod_code"])
             .select(*ELEMENT, "ordernumber", F.rtrim("man_code").alias("man_code"),
                     F.rtrim("prod_code").alias("prod_code")))
    cat = catalogue(products).select(*CODES, "pro_name", "pro_theme", "pro_stock", F.lit(True).alias("_hit"))
    return (lines.join(looked_up(cat), CODES, "left")
                 .select(*ELEMENT, "ordernumber", *CODES, F.coalesce("_hit", F.lit(False)).alias("matched"),
                         "pro_name", "pro_theme", "pro_stock"))


def order_lines_with_address(order_feed: DataFrame, customers: DataFrame, cities: DataFrame,
                             countries: DataFrame) -> DataFrame:
    """Every order element through the chain customer -> city -> country; a miss
    empties that step and all later ones."""
    lines = order_lines(order_feed, ["idcus"])
    cus = customers.select("cus_id", F.rtrim("cus_lastname").alias("lastname"),
                           F.rtrim("add_street").alias("street"), "city_id")
    located = looked_up(_with_geography(cus, cities, countries))
    out = lines.join(located, lines["idcus"] == located["cus_id"], "left")
    return out.select(*ELEMENT, "idcus", "lastname", "street", "city_name", "country_name")


def code_substring_matches(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered codes matched to catalogue codes containing them (the loose match).

    A ``contains`` join condition is a nested loop. Catalogue codes are short, so each
    one is expanded into its distinct substrings and the match becomes an equi-join."""
    ordered = (order_feed.select(F.rtrim("prod_code").alias("prod_code"))
               .filter(F.col("prod_code").isNotNull() & (F.length("prod_code") > 0)).distinct())
    cat = products.select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"))
    subs = cat.select("pro_code", "man_code", F.explode(F.expr(
        "array_distinct(flatten(transform(sequence(1, length(pro_code)), i -> "
        "transform(sequence(i, length(pro_code)), j -> substring(pro_code, i, j - i + 1)))))"
    )).alias("prod_code"))
    return (ordered.join(subs, "prod_code")
                   .select("prod_code", "pro_code", "man_code", (F.col("prod_code") == F.col("pro_code")).alias("exact")))


def top_stock_per_theme(products: DataFrame, n: int = 4) -> DataFrame:
    """Best-stocked products per theme; ties share a rank, so a theme may give more
    than ``n`` rows. The rank filter lets Spark cut each theme to its top rows before
    the shuffle (a partial window group limit), so a huge theme stays cheap."""
    cat = catalogue(products).filter(F.col("pro_theme").isNotNull())
    ranked = cat.withColumn("rank", F.rank().over(
        Window.partitionBy("pro_theme").orderBy(F.col("pro_stock").desc())))
    return ranked.filter(F.col("rank") <= n).select(
        F.col("pro_theme").alias("theme"), F.col("prod_code").alias("pro_code"), "man_code", "pro_stock",
        F.col("rank").cast("int").alias("rank"))


def products_below_minimum_stock(products: DataFrame) -> DataFrame:
    """Products under their minimum stock with the units needed to refill to maximum."""
    return (products.filter(F.col("pro_stock") < F.col("pro_stock_min"))
            .select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"),
                    F.rtrim("pro_name").alias("pro_name"), "pro_stock", "pro_stock_min", "pro_stock_max",
                    (F.col("pro_stock_max") - F.col("pro_stock")).alias("reorder_units")))


def manufacturer_shortage_summary(order_feed: DataFrame, products: DataFrame,
                                  manufacturers: DataFrame) -> DataFrame:
    """Per maker: short products and missing units (demand minus stock)."""
    short = short_products(order_feed, products)
    per_maker = short.groupBy("man_code").agg(
        F.count(F.lit(1)).alias("short_products"),
        F.sum(F.col("quantity") - F.col("pro_stock")).cast("bigint").alias("missing_units"))
    makers = manufacturers.select(F.rtrim("man_code").alias("man_code"), F.rtrim("man_desc").alias("maker"))
    return (per_maker.join(makers, "man_code", "left")
            .select("man_code", F.coalesce("maker", F.lit("N/A")).alias("maker"), "short_products", "missing_units"))


def order_date(col: str = "ordersdate") -> Column:
    """The feed's yyyyMMdd text as a date; null when it is not a valid date."""
    return F.try_to_date(F.col(col), "yyyyMMdd")


def late_file_report(order_feed: DataFrame) -> DataFrame:
    """Order files that arrived one or more days after their order date."""
    per_file = order_feed.groupBy("feed_file").agg(
        F.min("ordersdate").alias("ordersdate"),
        F.min("received_at").alias("first_received"),
        F.countDistinct("line_in_file").alias("lines"))
    out = per_file.select(
        "feed_file", order_date().alias("order_date"), "first_received",
        F.datediff(F.to_date("first_received"), order_date()).alias("days_late"), "lines")
    return out.filter(F.col("days_late") >= 1)


def order_lines_by_country_month(order_feed: DataFrame, customers: DataFrame, cities: DataFrame,
                                 countries: DataFrame) -> DataFrame:
    """Order lines and distinct ordering customers per customer country and month."""
    lines = order_lines(order_feed, ["idcus", "ordersdate"])
    located = looked_up(_with_geography(customers.select("cus_id", "city_id"), cities, countries)
                        .select("cus_id", "country_name"))
    out = lines.join(located, lines["idcus"] == located["cus_id"], "left")
    month = F.date_format(order_date(), "yyyy-MM")
    return (out.groupBy(F.coalesce("country_name", F.lit("N/A")).alias("country"), month.alias("month"))
               .agg(F.count(F.lit(1)).alias("order_lines"), F.countDistinct("idcus").alias("customers")))


def classify_order_lines(order_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order element with ``reason`` = the first failing check, or null when clean:
    missing_code, bad_date, unknown_product, unknown_customer."""
    lines = order_lines(order_feed)
    cat = catalogue(products).select(F.col("man_code").alias("_m"), F.col("prod_code").alias("_p"),
                                     F.lit(True).alias("_product"))
    cus = customers.select(F.col("cus_id").alias("_cus"), F.lit(True).alias("_customer"))
    m, p = F.rtrim(lines["man_code"]), F.rtrim(lines["prod_code"])
    out = lines.join(looked_up(cat), (m == cat["_m"]) & (p == cat["_p"]), "left")
    out = out.join(looked_up(cus), out["idcus"] == cus["_cus"], "left")
    reason = (F.when(F.col("man_code").isNull() | F.col("prod_code").isNull()
                     | (F.length(F.trim("man_code")) == 0) | (F.length(F.trim("prod_code")) == 0), "missing_code")
              .when(order_date().isNull(), "bad_date")
              .when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("_customer").isNull(), "unknown_customer"))
    return out.select(*lines.columns, reason.alias("reason"))


def validate_order_feed(order_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Quarantined elements with their reason."""
    checked = classify_order_lines(order_feed, customers, products)
    return checked.filter(F.col("reason").isNotNull()).select(*ELEMENT, "reason")


# -- wrappers reading the shop's parquet tables -------------------------------------------

def export_list(df: DataFrame, out_dir: str, order_by: list[str] | None = None) -> DataFrame:
    """Compute a result list once, write it as one ';'-separated UTF-8 text file with a
    header and DOS line ends (quotes only where needed) under ``out_dir/text``, and
    return the list read back from its parquet copy."""
    from tessera.sources.delimited import write_delimited
    df.write.parquet(f"{out_dir}/table")
    saved = df.sparkSession.read.parquet(f"{out_dir}/table")
    write_delimited(saved, f"{out_dir}/text", sep=";", line_sep="\r\n", single_file=True, order_by=order_by)
    return saved


def run_products_to_buy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from tessera.session import run_folder
    t = Tables(spark, tables_dir)
    return export_list(products_to_buy(t.order_feed, t.products), out_dir or run_folder(spark, "products_to_buy"))


def run_invalid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invalid_orders(t.order_feed, t.products)


def run_delivery_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from tessera.session import run_folder
    t = Tables(spark, tables_dir)
    rows = delivery_list(t.order_feed, t.customers, t.products, t.cities, t.countries)
    return export_list(rows, out_dir or run_folder(spark, "delivery_list"), order_by=["position"])


def run_empty_stock_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from tessera.session import run_folder
    t = Tables(spark, tables_dir)
    rows = empty_stock_list(t.order_feed, t.customers, t.products)
    return export_list(rows, out_dir or run_folder(spark, "empty_stock_list"))


def run_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_per_product(Tables(spark, tables_dir).order_feed)


def run_recommend_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recommend_substitutes(t.order_feed, t.products)


def run_substitute_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return substitute_candidate_pairs(t.order_feed, t.products)


def run_ordering_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ordering_customers(t.order_feed, t.customers, t.cities, t.countries)


def run_order_lines_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_lines_with_product(t.order_feed, t.products)


def run_order_lines_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_lines_with_address(t.order_feed, t.customers, t.cities, t.countries)


def run_code_substring_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return code_substring_matches(t.order_feed, t.products)


def run_top_stock_per_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_stock_per_theme(Tables(spark, tables_dir).products)


def run_products_below_minimum_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_below_minimum_stock(Tables(spark, tables_dir).products)


def run_manufacturer_shortage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return manufacturer_shortage_summary(t.order_feed, t.products, t.manufacturers)


def run_late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_file_report(Tables(spark, tables_dir).order_feed)


def run_order_lines_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_lines_by_country_month(t.order_feed, t.customers, t.cities, t.countries)


def run_dedup_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Tables(spark, tables_dir).order_feed
    return order_lines(feed).select(*feed.columns)


def run_validate_order_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every element once and write clean and quarantined lines as two tables
    in one pass (a folder per status), and the number of quarantined lines per reason as
    a table beside them; return the quarantined lines."""
    from tessera.session import run_folder
    from tessera.sources.snapshots import write_split
    t = Tables(spark, tables_dir)
    out_dir = out_dir or run_folder(spark, "validate_order_feed")
    checked = classify_order_lines(t.order_feed, t.customers, t.products)
    split = write_split(checked.withColumn("_bad", F.col("reason").isNotNull()), out_dir,
                        "_bad", "quarantine", "clean")
    quarantined = split["quarantine"]
    (quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
     .write.parquet(f"{out_dir}-report"))
    return quarantined.select(*ELEMENT, "reason")
