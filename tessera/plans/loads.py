"""The whole warehouse in one run, at a location that outlives the run.

Dimensions are loaded before the facts that use them. Every table is a snapshot table, so readers never
see half a load. Histories resume after their last published load. The facts take in only invoices that are not
in them yet: the list of loaded invoices has the version number of the fact that holds them, and the sales
fact is published last, so a run stopped anywhere in between is simply repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import sales
from tessera.plans import warehouse as wh
from tessera.session import pin, run_folder
from tessera.sources.histories import HistoryTable
from tessera.sources.snapshots import SnapshotTable
from tessera.sources.tables import Tables


def load_dimensions(t: Tables, root: str) -> dict[str, DataFrame]:
    """Bring every dimension up to date; members keep their ids."""
    def grown(name: str, load) -> DataFrame:
        table = SnapshotTable(t.spark, f"{root}/{name}")
        return table.publish(load(table.read()))

    return {
        "lk_time": grown("lk_time", lambda _: wh.load_time_dim(t.invoices)),
        "lk_manufacturers": grown("lk_manufacturers", lambda dim: wh.load_manufacturer_dim(t.manufacturers, dim)),
        "lk_regions": grown("lk_regions", lambda dim: wh.refresh_region_dim(
            t.cities, t.countries, dim, wh.sheet_regions(t.region_sheets, 1))),
        "lk_regions_2": wh.build_region_history(t.cities, t.countries, t.region_sheets,
                                                HistoryTable(t.spark, f"{root}/lk_regions_2"), city_grain=True),
        "lk_themes": grown("lk_themes", lambda dim: wh.load_theme_dim(t.products, dim)),
        "lk_junk_sales": grown("lk_junk_sales", lambda dim: wh.load_junk_sales_dim(t.invoices, dim)),
        "lk_junk_prod": grown("lk_junk_prod", lambda dim: wh.load_junk_product_dim(t.products, t.product_sheets, dim)),
        "lk_pieces": grown("lk_pieces", lambda _: wh.pieces_dim(t.piece_bands)),
        "lk_puzzles": wh.build_product_history(t.products, t.product_changes,
                                               HistoryTable(t.spark, f"{root}/lk_puzzles")),
    }


def check_references(fact: DataFrame, references: dict[str, DataFrame]) -> None:
    """Fail when a non-zero id of ``fact`` is missing from the dimension that ``references`` names for it."""
    for column, dim in references.items():
        used = fact.filter(F.col(column) != 0).select(F.col(column).alias("id")).distinct()
        if not used.join(dim.select("id"), "id", "left_anti").isEmpty():
            raise ValueError(f"{column} holds ids that its dimension does not have")


def _merged(fact: DataFrame | None, added: DataFrame, measures: list[str]) -> DataFrame:
    """``fact`` with the rows of ``added``; rows of the same key become one."""
    if fact is None:
        return added
    keys = [c for c in added.columns if c not in measures]
    types = dict(added.dtypes)
    return fact.unionByName(added).groupBy(*keys).agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures])


def load_facts(t: Tables, root: str, dims: dict[str, DataFrame]) -> DataFrame:
    """Add the invoices that are not loaded yet to both sales facts; returns the sales fact."""
    fact, puzzle_fact, loaded = (SnapshotTable(t.spark, f"{root}/{name}")
                                 for name in ("ft_sales", "ft_puzz_sales", "loaded_invoices"))
    done = fact.latest()
    known = loaded.read(done) if done else None
    fresh = t.invoices if known is None else t.invoices.join(known, "invoice_number", "left_anti")
    fresh = pin(fresh, "new_invoices")
    if done and fresh.isEmpty():
        return fact.read(done)
    added = pin(sales.load_sales_fact(fresh, t.invoice_lines, t.products, t.customers, dims["lk_regions_2"],
                                      dims["lk_manufacturers"], dims["lk_junk_sales"]), "new_sales")
    puzzles = pin(sales.load_puzzle_sales_fact(
        fresh, t.invoice_lines, t.products, t.customers, dims["lk_regions_2"], dims["lk_manufacturers"],
        dims["lk_puzzles"], dims["lk_junk_prod"], t.product_sheets, t.piece_bands), "new_puzzle_sales")
    shared = {"id_manufacturer": dims["lk_manufacturers"], "id_region": dims["lk_regions_2"]}
    check_references(added, {**shared, "id_junk_sales": dims["lk_junk_sales"]})
    check_references(puzzles, {**shared, "id_puzzle": dims["lk_puzzles"], "id_junk_prod": dims["lk_junk_prod"],
                               "id_pieces": dims["lk_pieces"]})
    version = (done or 0) + 1
    numbers = fresh.select("invoice_number")
    loaded.publish(numbers if known is None else known.union(numbers), version)
    puzzle_fact.publish(_merged(puzzle_fact.read(done) if done else None, puzzles, ["quantity"]), version)
    return fact.publish(_merged(fact.read(done) if done else None, added, ["quantity", "amount"]), version)


REPORTED = ("lk_time", "lk_manufacturers", "lk_regions", "lk_regions_2", "lk_themes", "lk_junk_sales", "lk_puzzles")


def load_warehouse(t: Tables, root: str) -> DataFrame:
    """Load all tables below ``root`` and report the rows of each, with the totals of the sales fact."""
    dims = load_dimensions(t, root)
    fact = load_facts(t, root, dims)
    rows = F.count(F.lit(1)).alias("rows")
    reports = [dims[name].agg(rows).select(
        F.lit(name).alias("table_name"), "rows", F.lit(None).cast("bigint").alias("units"),
        F.lit(None).cast(sales.AMOUNT).alias("amount")) for name in REPORTED]
    totals = fact.agg(rows, F.sum("quantity").alias("units"), F.sum("amount").cast(sales.AMOUNT).alias("amount"))
    return reduce(DataFrame.union, [*reports, totals.select(F.lit("ft_sales").alias("table_name"), "rows", "units", "amount")])


def member_sales(t: Tables, root: str) -> DataFrame:
    """Every version in the puzzle and city-region histories below ``root``, with the units sold under it. Regions
    take theirs from the sales fact, puzzles from the invoice lines, since the fact does not split them."""
    puzzles, regions = (HistoryTable(t.spark, f"{root}/{name}").read() for name in ("lk_puzzles", "lk_regions_2"))
    by_puzzle = sales.sales_by_puzzle_version(t.invoices, t.invoice_lines, puzzles).select(F.col("id_puzzle").alias("id"), "units")
    by_region = (SnapshotTable(t.spark, f"{root}/ft_sales").read().groupBy(F.col("id_region").alias("id"))
                 .agg(F.sum("quantity").alias("units")))

    def report(name: str, dim: DataFrame, value: str, sold: DataFrame) -> DataFrame:
        return dim.join(sold, "id", "left").select(
            F.lit(name).alias("table_name"), "id", "version", "start_date", "end_date", F.col(value).alias("value"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))

    return report("lk_puzzles", puzzles, "theme", by_puzzle).unionByName(report("lk_regions_2", regions, "region", by_region))


def run_load_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return load_warehouse(Tables(spark, tables_dir), root or run_folder(spark, "load_warehouse"))
