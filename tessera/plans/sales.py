"""Sales facts and reports over invoices, resolved against the warehouse dimensions.

Invoices keep the grouping that was valid on their date: the region of the customer's
city and the puzzle version are found with point-in-time lookups against the Type 2
histories. Lines are pre-aggregated before the joins wherever the result allows, so
the big shuffles carry one row per (key, date) instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import date_key
from tessera.operators.dimensions import as_of_lookup
from tessera.operators.rows import route
from tessera.plans import warehouse as wh
from tessera.plans.orders import looked_up
from tessera.sources.histories import HistoryTable
from tessera.sources.snapshots import SnapshotTable, write_split
from tessera.sources.tables import Tables
from tessera.session import pin, run_folder

AMOUNT = "decimal(18,2)"


def invoice_regions(invoices: DataFrame, customers: DataFrame, city_history: DataFrame) -> DataFrame:
    """Every invoice with the id of its customer's city-region version valid on the
    invoice date (0 when the customer, city or version is unknown)."""
    inv = invoices.select("invoice_number", "cus_id", "inv_date", "buy_code", "pay_code")
    cus = customers.select("cus_id", "city_id")
    located = inv.join(cus, "cus_id", "left")
    return as_of_lookup(located, city_history, [("city_id", "id_js")], "inv_date", "id_region")


def region_as_of_lookup(invoices: DataFrame, customers: DataFrame, city_history: DataFrame) -> DataFrame:
    return invoice_regions(invoices, customers, city_history).select("invoice_number", "id_region")


def _line_totals(invoice_lines: DataFrame) -> DataFrame:
    return invoice_lines.groupBy("invoice_number").agg(
        F.sum("cant_prod").cast("bigint").alias("units"), F.sum("price").cast(AMOUNT).alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def sales_by_region_and_year(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame,
                             city_history: DataFrame) -> DataFrame:
    """Invoices, units and amount per (region valid on the invoice date, year)."""
    regions = city_history.select(F.col("id").alias("id_region"), F.col("region"))
    inv = invoice_regions(invoices, customers, city_history).join(regions, "id_region", "left")
    inv = inv.join(_line_totals(invoice_lines), "invoice_number", "left")
    return (inv.groupBy(F.coalesce("region", F.lit(wh.NA)).alias("region"), F.year("inv_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("invoices"),
                    F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("amount")))


def _dated_lines(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Lines with their invoice's date and codes trimmed; lines without invoice drop."""
    return (invoice_lines.join(invoices.select("invoice_number", "inv_date"), "invoice_number")
            .withColumn("pro_code", F.rtrim("pro_code")).withColumn("man_code", F.rtrim("man_code")))


def sales_by_puzzle_version(invoices: DataFrame, invoice_lines: DataFrame, puzzle_history: DataFrame) -> DataFrame:
    """Lines, units and amount per puzzle version valid on the invoice date (0 when
    none is: accessories and unknown products). Lines are first summed per (product,
    day), so the point-in-time join sees one row per product and day."""
    daily = _dated_lines(invoices, invoice_lines).groupBy("pro_code", "man_code", "inv_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cant_prod").alias("units"), F.sum("price").alias("amount"))
    versioned = as_of_lookup(daily, puzzle_history, [("pro_code", "id_js_prod"), ("man_code", "id_js_man")],
                             "inv_date", "id_puzzle")
    return versioned.groupBy("id_puzzle").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast(AMOUNT).alias("amount"))


def load_sales_fact(invoices: DataFrame, invoice_lines: DataFrame, products: DataFrame,
                    customers: DataFrame, city_history: DataFrame, manufacturer_dim: DataFrame,
                    junk_sales_dim: DataFrame) -> DataFrame:
    """Units and amount per (day, manufacturer, region version, sales junk member,
    product type). Lines of an unknown product still load as product type 'N/A'."""
    makers = (manufacturer_dim.filter(F.col("id") != 0).groupBy("id_js")
              .agg(F.max("id").alias("id_manufacturer")))
    types = products.select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"),
                            F.rtrim("pro_type").alias("product_type"))
    lines = (invoice_lines.select("invoice_number", F.rtrim("pro_code").alias("pro_code"),
                                  F.rtrim("man_code").alias("man_code"), "cant_prod", "price")
             .join(looked_up(types), ["pro_code", "man_code"], "left")
             .join(looked_up(makers), F.col("man_code") == makers["id_js"], "left")
             .select("invoice_number", F.coalesce("id_manufacturer", F.lit(0)).cast("bigint").alias("id_manufacturer"),
                     F.coalesce("product_type", F.lit(wh.NA)).alias("product_type"), "cant_prod", "price"))
    junk = junk_sales_dim.select(F.col("id").alias("id_junk_sales"), F.col("buy_method").alias("buy_code"),
                                 F.col("payment_method").alias("pay_code"))
    inv = (invoice_regions(invoices, customers, city_history)
           .join(junk, ["buy_code", "pay_code"], "left")
           .select("invoice_number", date_key("inv_date").alias("date"), "id_region",
                   F.coalesce("id_junk_sales", F.lit(0)).cast("bigint").alias("id_junk_sales")))
    return (lines.join(inv, "invoice_number")
            .groupBy("date", "id_manufacturer", "id_region", "id_junk_sales", "product_type")
            .agg(F.sum("cant_prod").cast("bigint").alias("quantity"), F.sum("price").cast(AMOUNT).alias("amount")))


def load_puzzle_sales_fact(invoices: DataFrame, invoice_lines: DataFrame, products: DataFrame,
                           customers: DataFrame, city_history: DataFrame, manufacturer_dim: DataFrame,
                           puzzle_history: DataFrame, junk_product_dim: DataFrame, product_sheets: DataFrame,
                           piece_bands: DataFrame) -> DataFrame:
    """Units of puzzles sold per (day, manufacturer, region version, puzzle version,
    product junk member, piece band); lines of other products are not puzzle sales."""
    makers = (manufacturer_dim.filter(F.col("id") != 0).groupBy("id_js")
              .agg(F.max("id").alias("id_manufacturer")))
    flags = wh.product_flags(products, product_sheets).join(junk_product_dim, wh.JUNK_PRODUCT_KEY, "left").select(
        "pro_code", "man_code", F.coalesce("id", F.lit(0)).alias("id_junk_prod"))
    bands = wh.assign_piece_bands(products, wh.piece_band_list(piece_bands)).select(
        "pro_code", "man_code", "id_pieces")
    puzzles = flags.join(bands, ["pro_code", "man_code"])
    # Summed only at the end: lines lie together by product here, and sums per invoice would hold all of a product's.
    sold = _dated_lines(invoices, invoice_lines).join(looked_up(puzzles), ["pro_code", "man_code"]).select(
        "invoice_number", "inv_date", "pro_code", "man_code", "id_junk_prod", "id_pieces", "cant_prod")
    versioned = as_of_lookup(sold, puzzle_history, [("pro_code", "id_js_prod"), ("man_code", "id_js_man")],
                             "inv_date", "id_puzzle")
    versioned = versioned.join(looked_up(makers), versioned["man_code"] == makers["id_js"], "left")
    regions = invoice_regions(invoices, customers, city_history).select("invoice_number", "id_region")
    return (versioned.join(regions, "invoice_number")
            .groupBy(date_key("inv_date").alias("date"),
                     F.coalesce("id_manufacturer", F.lit(0)).cast("bigint").alias("id_manufacturer"),
                     "id_region", "id_puzzle", F.col("id_junk_prod").cast("bigint").alias("id_junk_prod"),
                     F.col("id_pieces").cast("bigint").alias("id_pieces"))
            .agg(F.sum("cant_prod").cast("bigint").alias("quantity")))


def sales_cube(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame, city_history: DataFrame,
               puzzle_history: DataFrame) -> DataFrame:
    """Invoices, units and amount for every subset of {region, theme, year}; null stands for all.

    An invoice has one region and one year but lines of several themes. So invoices are counted twice, per
    (region, theme, year) and per (region, year); both counts add up over the other columns, and only these two
    small tables are expanded into subtotals."""
    regions = city_history.select(F.col("id").alias("id_region"), "region")
    inv = (invoice_regions(invoices, customers, city_history).join(regions, "id_region", "left")
           .select("invoice_number", F.coalesce("region", F.lit(wh.NA)).alias("region"), F.year("inv_date").alias("year")))
    lines = _dated_lines(invoices, invoice_lines)
    product_day = ["pro_code", "man_code", "inv_date"]
    versions = as_of_lookup(lines.select(*product_day).distinct(), puzzle_history,
                            [("pro_code", "id_js_prod"), ("man_code", "id_js_man")], "inv_date", "id_puzzle")
    themes = puzzle_history.filter("id <> 0").select(F.col("id").alias("id_puzzle"), "theme")
    themed = versions.join(themes, "id_puzzle", "left").select(*product_day, "theme")
    per_invoice = (lines.join(themed, product_day)
                   .groupBy("invoice_number", F.coalesce("theme", F.lit(wh.NA)).alias("theme"))
                   .agg(F.sum("cant_prod").alias("units"), F.sum("price").alias("amount")))
    sums = [F.sum("invoices").cast("bigint").alias("invoices"), F.sum("units").cast("bigint").alias("units"),
            F.sum("amount").cast(AMOUNT).alias("amount")]
    cells = pin(per_invoice.withColumn("invoices", F.lit(1)).join(inv, "invoice_number")
                .groupBy("region", "theme", "year").agg(*sums), "sales_cells")
    counts = (inv.join(invoice_lines, "invoice_number", "left_semi").groupBy("region", "year")
              .agg(F.count(F.lit(1)).alias("invoices")))
    all_themes = cells.groupBy("region", "year").agg(*sums[1:]).join(counts, ["region", "year"])
    out = ["region", "theme", "year", "invoices", "units", "amount"]
    by_theme = cells.groupingSets([["region", "theme", "year"], ["region", "theme"], ["theme", "year"], ["theme"]],
                                  "region", "theme", "year").agg(*sums)
    return by_theme.select(*out).union(
        all_themes.cube("region", "year").agg(*sums).withColumn("theme", F.lit(None).cast("string")).select(*out))


def bought_together(invoice_lines: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` products most often on the same invoices as each product, ties by code.

    A pair is counted once, in code order, and mirrored after counting. The work grows with the pairs on
    single invoices, which hold few products each."""
    def codes(rows: DataFrame) -> list:
        return [F.rtrim(rows["pro_code"]).alias("pro_code"), F.rtrim(rows["man_code"]).alias("man_code")]

    sold = invoice_lines.filter("cant_prod > 0").select("invoice_number", *codes(invoice_lines))
    held = (sold.join(products.select(*codes(products)), ["pro_code", "man_code"], "left_semi").distinct()
            .select("invoice_number", F.struct("pro_code", "man_code").alias("one")))
    other = held.select(F.col("invoice_number").alias("_invoice"), F.col("one").alias("other"))
    pairs = (held.join(other, (F.col("invoice_number") == F.col("_invoice")) & (F.col("one") < F.col("other")))
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("invoices")))
    both = pairs.union(pairs.select("other", "one", "invoices"))
    order = Window.partitionBy("one").orderBy(F.desc("invoices"), "other")
    kept = both.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= n).select(
        "one.*", "position", F.col("other.man_code").alias("with_man_code"), F.col("other.pro_code").alias("with_pro_code"),
        "invoices")
    names = products.select(F.rtrim("man_code").alias("with_man_code"), F.rtrim("pro_code").alias("with_pro_code"),
                            F.rtrim("pro_name").alias("with_name"))
    return kept.join(names, ["with_man_code", "with_pro_code"]).select(
        "man_code", "pro_code", "position", "with_man_code", "with_pro_code", "with_name", "invoices")


def invoice_total_mismatch(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Invoices whose stated total differs from the sum of their line amounts."""
    totals = _line_totals(invoice_lines)
    joined = invoices.select("invoice_number", "inv_price").join(totals, "invoice_number", "left")
    out = joined.select("invoice_number", "inv_price",
                        F.coalesce("amount", F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("lines_total"),
                        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    return out.filter(F.col("inv_price") != F.col("lines_total"))


REJECT_CODES = {
    "unknown_invoice": ("invoice_number", "INV01", "invoice number names no invoice"),
    "unknown_product": ("pro_code,man_code", "PRD01", "product codes name no catalogue product"),
    "bad_quantity": ("cant_prod", "QTY01", "quantity is zero or negative"),
}


def check_invoice_lines(invoice_lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Every invoice line with ``reason`` = its first failing check (null when it loads)
    plus the error field, code and description of rejected lines."""
    inv = invoices.select(F.col("invoice_number").alias("_inv"), F.lit(True).alias("_has_invoice"))
    cat = products.select(F.rtrim("pro_code").alias("_p"), F.rtrim("man_code").alias("_m"),
                          F.lit(True).alias("_has_product"))
    out = invoice_lines.join(inv, invoice_lines["invoice_number"] == inv["_inv"], "left")
    out = out.join(cat, (F.rtrim(out["pro_code"]) == cat["_p"]) & (F.rtrim(out["man_code"]) == cat["_m"]), "left")
    reason = (F.when(F.col("_has_invoice").isNull(), "unknown_invoice")
              .when(F.col("_has_product").isNull(), "unknown_product")
              .when(F.col("cant_prod") <= 0, "bad_quantity"))
    codes = F.create_map(*[x for r, (f, c, d) in REJECT_CODES.items()
                           for x in (F.lit(r), F.struct(F.lit(f).alias("f"), F.lit(c).alias("c"), F.lit(d).alias("d")))])
    checked = out.select(*invoice_lines.columns, reason.alias("reason"))
    info = codes[F.col("reason")]
    return checked.select("*", info["f"].alias("err_field"), info["c"].alias("err_code"),
                          info["d"].alias("err_desc"))


def reject_invoice_lines(invoice_lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    checked = check_invoice_lines(invoice_lines, invoices, products)
    rejected, _ = route(checked, F.col("reason").isNotNull())
    return rejected.select("invoice_number", "linenr", "reason")


# -- wrappers ---------------------------------------------------------------------------------------

def _city_history(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    return wh.build_region_history(t.cities, t.countries, t.region_sheets,
                                   HistoryTable(spark, f"{root}/lk_regions_2"), city_grain=True)


def run_region_as_of_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "region_as_of_lookup")
    return region_as_of_lookup(t.invoices, t.customers, _city_history(spark, t, root))


def run_sales_by_region_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "sales_by_region_and_year")
    return sales_by_region_and_year(t.invoices, t.invoice_lines, t.customers, _city_history(spark, t, root))


def run_sales_by_puzzle_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "sales_by_puzzle_version")
    history = wh.build_product_history(t.products, t.product_changes, HistoryTable(spark, f"{root}/lk_puzzles"))
    return sales_by_puzzle_version(t.invoices, t.invoice_lines, history)


def run_load_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dimensions the fact needs, then append the fact rows of the invoices."""
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "load_sales_fact")
    makers = SnapshotTable(spark, f"{root}/lk_manufacturers").publish(wh.load_manufacturer_dim(t.manufacturers))
    junk = SnapshotTable(spark, f"{root}/lk_junk_sales").publish(wh.load_junk_sales_dim(t.invoices))
    fact = load_sales_fact(t.invoices, t.invoice_lines, t.products, t.customers, _city_history(spark, t, root),
                           makers, junk)
    fact.write.mode("append").parquet(f"{root}/ft_sales")
    return spark.read.parquet(f"{root}/ft_sales")


def run_load_puzzle_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "load_puzzle_sales_fact")
    makers = SnapshotTable(spark, f"{root}/lk_manufacturers").publish(wh.load_manufacturer_dim(t.manufacturers))
    junk = SnapshotTable(spark, f"{root}/lk_junk_prod").publish(
        wh.load_junk_product_dim(t.products, t.product_sheets))
    puzzles = wh.build_product_history(t.products, t.product_changes, HistoryTable(spark, f"{root}/lk_puzzles"))
    fact = load_puzzle_sales_fact(t.invoices, t.invoice_lines, t.products, t.customers,
                                  _city_history(spark, t, root), makers, puzzles, junk, t.product_sheets, t.piece_bands)
    fact.write.mode("append").parquet(f"{root}/ft_puzz_sales")
    return spark.read.parquet(f"{root}/ft_puzz_sales")


def run_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "sales_cube")
    puzzles = wh.build_product_history(t.products, t.product_changes, HistoryTable(spark, f"{root}/lk_puzzles"))
    return sales_cube(t.invoices, t.invoice_lines, t.customers, _city_history(spark, t, root), puzzles)


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bought_together(t.invoice_lines, t.products)


def run_invoice_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return invoice_total_mismatch(t.invoices, t.invoice_lines)


def run_reject_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every line once; write loadable lines and rejects (with error field, code
    and description) as two folders in one pass; return the rejects."""
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "reject_invoice_lines")
    checked = check_invoice_lines(t.invoice_lines, t.invoices, t.products)
    split = write_split(checked.withColumn("_rejected", F.col("reason").isNotNull()), root,
                        "_rejected", "rejected", "loaded")
    return split["rejected"].select("invoice_number", "linenr", "reason")
