"""Dimension loads of the shop's star schema.

City (region) dimension, manufacturer dimension, the puzzle history (Type 2 over the
catalogue and its change batches), region histories over the workbook editions, and
the small calendar, theme, junk and piece-band dimensions. Each load returns the next
state of its table; the ``run_*`` wrappers publish every state as a new version of a
snapshot table under the session's shared checkpoint folder, so a failed load leaves the
previous state readable and a multi-load job resumes after its last published load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import effective_date, load_stamp
from tessera.operators.dimensions import (
    OPEN_START, Scd2Spec, add_new_members, empty_like, scd1_merge, scd2_load, with_unknown_member,
)
from tessera.operators.keys import with_dense_index
from tessera.operators.tables import update_by_key
from tessera.sources.histories import HistoryTable
from tessera.sources.snapshots import SnapshotTable
from tessera.sources.tables import Tables
from tessera.sources.workbooks import read_sheet
from tessera.session import pin, run_folder

NA = "N/A"

REGION_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("id_js", T.LongType()), T.StructField("lastupdate", T.DateType())])

MANUFACTURER_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("id_js", T.StringType()), T.StructField("lastupdate", T.DateType())])

_HISTORY_TAIL = [
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
    T.StructField("version", T.IntegerType()), T.StructField("current", T.StringType()),
    T.StructField("lastupdate", T.DateType())]

PUZZLE_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("theme", T.StringType()), T.StructField("id_js_prod", T.StringType()),
    T.StructField("id_js_man", T.StringType()), *_HISTORY_TAIL])

COUNTRY_REGION_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()), *_HISTORY_TAIL])

CITY_REGION_HISTORY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("id_js", T.LongType()), *_HISTORY_TAIL])

PUZZLE_SPEC = Scd2Spec(key=("id_js_prod", "id_js_man"), tracked=("name", "theme"))
COUNTRY_REGION_SPEC = Scd2Spec(key=("country",), tracked=("region",))
CITY_REGION_SPEC = Scd2Spec(key=("id_js",), tracked=("region",), carried=("city", "country"))


# -- sources --------------------------------------------------------------------------------

def city_source(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per city whose country is known: id_js, city, country (trimmed)."""
    cou = countries.select("cou_id", F.rtrim("country_name").alias("country"))
    return cities.join(cou, "cou_id").select(
        F.col("city_id").alias("id_js"), F.rtrim("city_name").alias("city"), "country")


def sheet_regions(region_sheets: DataFrame, edition: int | None = None) -> DataFrame:
    """Country -> region of one workbook edition: rows with both values, country
    trimmed; when a country repeats, the smallest sheet row wins."""
    rows = region_sheets
    if edition is not None:
        rows = rows.filter(F.col("edition") == edition)
    rows = rows.filter(F.col("country").isNotNull() & F.col("region").isNotNull())
    return rows.groupBy(F.rtrim("country").alias("country")).agg(
        F.min_by("region", "sheet_row").alias("region"))


def with_region(source: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Look up each row's region by country; 'N/A' on a miss (a matched region is never
    null, since sheet rows without a region are not candidates)."""
    if regions is None:
        return source.withColumn("region", F.lit(NA))
    out = source.join(regions.withColumnRenamed("region", "_region"), "country", "left")
    return out.withColumn("region", F.coalesce("_region", F.lit(NA))).drop("_region")


def edition_dates(region_sheets: DataFrame, mask: str = "dd/MM/yyyy",
                  today: dt.date | None = None) -> list[tuple[int, dt.date]]:
    """(edition, effective date) for each workbook edition, oldest edition first. One row
    per edition reaches the driver: these are the run parameters of the loads."""
    per_edition = region_sheets.groupBy("edition").agg(F.min("effective_arg").alias("arg"))
    rows = per_edition.select("edition", effective_date("arg", mask, today).alias("d")).orderBy("edition").collect()
    return [(int(r["edition"]), r["d"]) for r in rows]


# -- city dimension --------------------------------------------------------------------------

def load_region_dim(cities: DataFrame, countries: DataFrame, dim: DataFrame | None = None,
                    regions: DataFrame | None = None, today: dt.date | None = None) -> DataFrame:
    """City dimension after one load: a member per unseen city (ids continue in city_id
    order), region from ``regions`` or 'N/A', plus the unknown member exactly once."""
    spark = cities.sparkSession
    dim = dim if dim is not None else empty_like(spark, REGION_DIM)
    source = with_region(city_source(cities, countries), regions)
    grown = add_new_members(dim, source, ["id_js"], {"lastupdate": load_stamp(today)})
    return with_unknown_member(grown, {"city": NA, "country": NA, "region": NA, "id_js": 0, "lastupdate": None})


def refresh_region_dim(cities: DataFrame, countries: DataFrame, dim: DataFrame | None,
                       regions: DataFrame | None, today: dt.date | None = None) -> DataFrame:
    """The city dimension with new cities, and with the changed names, countries and regions of known cities
    updated in place by key; other members keep every value."""
    columns = ["city", "country", "region"]
    if dim is not None:
        known = dim.select("id_js", *[F.col(c).alias(f"_{c}") for c in columns])
        source = with_region(city_source(cities, countries), regions).join(known, "id_js")
        changed = source.filter(" OR ".join(f"NOT {c} <=> _{c}" for c in columns)).withColumn("lastupdate", load_stamp(today))
        dim, _ = update_by_key(dim, changed, ["id_js"], [*columns, "lastupdate"])
    return load_region_dim(cities, countries, dim, regions, today)


def reload_region_dim_type1(dim: DataFrame, cities: DataFrame, countries: DataFrame,
                            regions: DataFrame | None, today: dt.date | None = None) -> DataFrame:
    """Type 1 reload: present cities take the new city, country and region in place and
    keep their ids; unseen cities get the next ids; nothing is deleted."""
    source = with_region(city_source(cities, countries), regions)
    merged = scd1_merge(dim, source, ["id_js"], ["city", "country", "region"], "lastupdate", load_stamp(today))
    return with_unknown_member(merged, {"city": NA, "country": NA, "region": NA, "id_js": 0, "lastupdate": None})


# -- manufacturer dimension -----------------------------------------------------------------

def manufacturer_source(manufacturers: DataFrame) -> DataFrame:
    return manufacturers.select(F.col("man_code").alias("id_js"), F.rtrim("man_desc").alias("name"))


def load_manufacturer_dim(manufacturers: DataFrame, dim: DataFrame | None = None,
                          today: dt.date | None = None) -> DataFrame:
    """Get-or-create on the pair (code, name): a renamed maker becomes a new member;
    existing ids never change; no unknown member."""
    spark = manufacturers.sparkSession
    dim = dim if dim is not None else empty_like(spark, MANUFACTURER_DIM)
    return add_new_members(dim, manufacturer_source(manufacturers), ["id_js", "name"],
                           {"lastupdate": load_stamp(today)}, order_by=["id_js", "name"])


def rebuild_manufacturer_dim(manufacturers: DataFrame, today: dt.date | None = None) -> DataFrame:
    """The whole dimension renumbered 1..n in code order, plus the unknown member."""
    numbered = with_dense_index(manufacturer_source(manufacturers), ["id_js", "name"], index_col="id")
    dim = numbered.select("id", "name", "id_js", load_stamp(today).alias("lastupdate"))
    return with_unknown_member(dim, {"name": NA, "id_js": "0", "lastupdate": None})


def extend_manufacturer_dim(products: DataFrame, dim: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Get-or-create on the maker code: every trimmed product maker code that is no
    member yet becomes one named 'N/A', with the next ids in code order."""
    codes = products.select(F.rtrim("man_code").alias("id_js"))
    return add_new_members(dim, codes, ["id_js"], {"name": NA, "lastupdate": load_stamp(today)})


def manufacturer_keys(products: DataFrame, dim: DataFrame) -> DataFrame:
    """The maker member of every product (the latest member of its code)."""
    latest = dim.filter(F.col("id") != 0).groupBy("id_js").agg(F.max("id").alias("id_manufacturer"))
    keyed = products.select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"))
    return (keyed.join(latest, keyed["man_code"] == latest["id_js"], "left")
            .select("pro_code", "man_code", "id_manufacturer"))


# -- puzzle history ---------------------------------------------------------------------------

def puzzle_source(products: DataFrame) -> DataFrame:
    """Puzzles only, keyed by trimmed codes; name and theme trimmed (nulls kept)."""
    return (products.filter(F.rtrim("pro_type") == "PUZZLE")
            .select(F.rtrim("pro_code").alias("id_js_prod"), F.rtrim("man_code").alias("id_js_man"),
                    F.rtrim("pro_name").alias("name"), F.rtrim("pro_theme").alias("theme")))


def net_changes(product_changes: DataFrame, by_batch: bool = True, with_counts: bool = True) -> DataFrame:
    """Net effect of the changes per product (per batch, or over all batches in batch
    order): the last non-null new_theme and new_name in (changed_at, change_id) order,
    and (``with_counts``) the number of distinct changes and the last change id.
    Repeated change rows do not count twice."""
    order = (["batch_no"] if not by_batch else []) + ["changed_at", "change_id"]

    def last_non_null(col: str) -> Column:
        picked = F.max(F.when(F.col(col).isNotNull(), F.struct(*order, F.col(col).alias("_v"))))
        return picked["_v"]

    keys = (["batch_no"] if by_batch else []) + [F.rtrim("pro_code").alias("pro_code"),
                                                   F.rtrim("man_code").alias("man_code")]
    values = [last_non_null("new_theme").alias("new_theme"), last_non_null("new_name").alias("new_name")]
    if with_counts:
        values += [F.countDistinct("change_id").alias("changes"),
                   F.max(F.struct(*order))["change_id"].alias("last_change_id")]
    return product_changes.groupBy(*keys).agg(*values)


def apply_changes(state: DataFrame, changes: DataFrame, only_named: bool = True) -> DataFrame:
    """The puzzles of ``state`` (id_js_prod, id_js_man, name, theme) as they are after net ``changes``: those
    that the changes name, or all; changes naming no puzzle are ignored."""
    c = changes.select(F.col("pro_code").alias("id_js_prod"), F.col("man_code").alias("id_js_man"),
                       "new_theme", "new_name")
    return (state.join(c, ["id_js_prod", "id_js_man"], "inner" if only_named else "left")
            .select("id_js_prod", "id_js_man", F.coalesce("new_name", "name").alias("name"),
                    F.coalesce("new_theme", "theme").alias("theme")))


def change_batches(product_changes: DataFrame) -> list[tuple[int, dt.date]]:
    """(batch_no, effective_date) of every batch in order; one row per batch reaches the
    driver as the parameters of the loads."""
    rows = (product_changes.groupBy("batch_no").agg(F.min("effective_date").alias("d"))
            .orderBy("batch_no").collect())
    return [(int(r["batch_no"]), r["d"]) for r in rows]


def _puzzle_unknown() -> dict:
    return {"name": NA, "theme": NA, "id_js_prod": "0", "id_js_man": "0", "version": 1, "current": "Y"}


def first_puzzle_load(products: DataFrame, today: dt.date | None = None) -> DataFrame:
    spark = products.sparkSession
    current, _ = scd2_load(empty_like(spark, PUZZLE_HISTORY), puzzle_source(products), PUZZLE_SPEC, OPEN_START,
                           load_stamp(today))
    return with_unknown_member(current, {**_puzzle_unknown(), "lastupdate": load_stamp(today)})


def next_puzzle_load(current: DataFrame, changes_of_batch: DataFrame, effective: dt.date, today: dt.date | None = None,
                     unseen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one batch's net changes to the current versions and load the puzzles that it names, with puzzles
    ``unseen`` so far. Returns the next current versions and those that were closed."""
    state = current.filter("id <> 0").select("id_js_prod", "id_js_man", "name", "theme")
    source = apply_changes(state, changes_of_batch)
    return scd2_load(current, source if unseen is None else source.unionByName(unseen), PUZZLE_SPEC, effective,
                     load_stamp(today))


def build_product_history(products: DataFrame, product_changes: DataFrame, table: HistoryTable,
                          today: dt.date | None = None, batches: list[tuple[int, dt.date]] | None = None
                          ) -> DataFrame:
    """Bring the history up to date: load the catalogue first, then every change batch that ``table`` does not
    cover yet, in order, publishing after each. A restart resumes after the last published load, and repeating it
    changes nothing.

    Puzzles that came into the catalogue later enter with the next batch (or on their own, if none waits), as
    version 1 with the values that all changes so far give them."""
    through = table.through()
    first = through is None
    if first:
        table.publish(first_puzzle_load(products, today), None, 0)
        through = 0
    batches = batches if batches is not None else change_batches(product_changes)
    waiting = [(batch_no, effective) for batch_no, effective in batches if batch_no > through]
    unseen = None
    if not first:
        known = table.read_current().select("id_js_prod", "id_js_man")
        upto = waiting[0][0] if waiting else through
        so_far = net_changes(product_changes.filter(F.col("batch_no") <= upto), by_batch=False, with_counts=False)
        late = puzzle_source(products).join(known, ["id_js_prod", "id_js_man"], "left_anti")
        unseen = pin(apply_changes(late, so_far, only_named=False), "unseen-puzzles")
        if not waiting and not unseen.isEmpty():
            table.publish(*scd2_load(table.read_current(), unseen, PUZZLE_SPEC, OPEN_START, load_stamp(today)), through)
    if waiting:
        # Net changes of every batch, computed once; each load reads its batch from them.
        per_batch = pin(net_changes(product_changes, with_counts=False), "net-changes")
        for batch_no, effective in waiting:
            changes = per_batch.filter(F.col("batch_no") == batch_no)
            table.publish(*next_puzzle_load(table.read_current(), changes, effective, today, unseen), batch_no)
            unseen = None
    return table.read()


def changed_product_keys(history: DataFrame) -> DataFrame:
    """Natural keys with more than one version."""
    return (history.filter(F.col("id") != 0)
            .groupBy(F.col("id_js_prod").alias("pro_code"), F.col("id_js_man").alias("man_code"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1))


# -- region histories ----------------------------------------------------------------------------

def country_source(cities: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per trimmed country name that has at least one city."""
    return city_source(cities, countries).select("country").distinct()


def build_region_history(cities: DataFrame, countries: DataFrame, region_sheets: DataFrame,
                         table: HistoryTable, city_grain: bool = False, today: dt.date | None = None
                         ) -> DataFrame:
    """Type 2 history of regions over the workbook editions, loaded in order at each edition's effective date and
    published after each; reloading an edition changes nothing. Country grain by default, city grain (key id_js)
    with ``city_grain``.

    Places that came later enter with the next edition, or with the last one's regions if none waits."""
    if city_grain:
        schema, spec = CITY_REGION_HISTORY, CITY_REGION_SPEC
        source = city_source(cities, countries)
        unknown = {"city": NA, "country": NA, "region": NA, "id_js": 0, "lastupdate": load_stamp(today)}
    else:
        schema, spec = COUNTRY_REGION_HISTORY, COUNTRY_REGION_SPEC
        source = country_source(cities, countries)
        unknown = {"country": NA, "region": NA, "lastupdate": None}
    through = table.through()
    editions = edition_dates(region_sheets, today=today)
    waiting = [(edition, effective) for edition, effective in editions if edition > (through or 0)]
    if through is not None and not waiting:
        late = pin(source.join(table.read_current().select(*spec.key), list(spec.key), "left_anti"), "unseen-places")
        if not late.isEmpty():
            regions = with_region(late, sheet_regions(region_sheets, through))
            table.publish(*scd2_load(table.read_current(), regions, spec, OPEN_START, load_stamp(today)), through)
    for edition, effective in waiting:
        current = table.read_current()
        loaded, closed = scd2_load(empty_like(cities.sparkSession, schema) if current is None else current,
                                   with_region(source, sheet_regions(region_sheets, edition)), spec, effective,
                                   load_stamp(today))
        table.publish(with_unknown_member(loaded, {**unknown, "version": 1, "current": "Y"}), closed, edition)
    return table.read()


# -- small dimensions ------------------------------------------------------------------------

def load_time_dim(invoices: DataFrame) -> DataFrame:
    """Every day from the first to the last invoice date, with English names."""
    bounds = invoices.agg(F.min("inv_date").alias("lo"), F.max("inv_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(
        F.date_format("d", "yyyyMMdd").alias("dateid"), F.year("d").alias("year"), F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"), F.dayofweek("d").alias("week_day"),
        F.date_format("d", "EEEE").alias("week_desc"), F.date_format("d", "EEE").alias("week_short_desc"),
        F.date_format("d", "MMMM").alias("month_desc"), F.date_format("d", "MMM").alias("month_short_desc"))


THEME_DIM = T.StructType([T.StructField("id", T.LongType()), T.StructField("theme", T.StringType())])


def load_theme_dim(products: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """One member per distinct trimmed puzzle theme, ids in theme order; later loads only add unseen themes."""
    themes = (products.filter(F.rtrim("pro_type") == "PUZZLE")
              .select(F.rtrim("pro_theme").alias("theme")).filter(F.col("theme").isNotNull()))
    return add_new_members(dim if dim is not None else empty_like(products.sparkSession, THEME_DIM), themes, ["theme"])


JUNK_SALES_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("buy_method", T.StringType()),
    T.StructField("payment_method", T.StringType())])


def load_junk_sales_dim(invoices: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Purchase channel x payment method pairs seen on invoices; later loads only add
    unseen pairs with the next ids."""
    spark = invoices.sparkSession
    dim = dim if dim is not None else empty_like(spark, JUNK_SALES_DIM)
    pairs = invoices.select(F.col("buy_code").alias("buy_method"), F.col("pay_code").alias("payment_method"))
    return add_new_members(dim, pairs, ["buy_method", "payment_method"])


def piece_band_list(piece_bands: DataFrame) -> list[tuple]:
    """(band_no, band_min, band_max, band_desc) of the shop's few bands, the parameters of the assignment."""
    return [tuple(r) for r in piece_bands.select("band_no", "band_min", "band_max", F.rtrim("band_desc"))
            .distinct().orderBy("band_no").collect()]


def pieces_dim(piece_bands: DataFrame) -> DataFrame:
    """The band dimension with its unknown member."""
    bands = piece_bands.select(F.col("band_no").cast("bigint").alias("id"), F.col("band_min").alias("min"),
                               F.col("band_max").alias("max"), F.rtrim("band_desc").alias("description")).distinct()
    return with_unknown_member(bands, {"description": NA})


def assign_piece_bands(products: DataFrame, bands: list[tuple]) -> DataFrame:
    """Each puzzle with its piece band id and label (0 and 'N/A' when the piece count is unknown or in no
    band). ``bands`` is a short list, so the lookup is a CASE expression in the scan, not a join."""
    band_id, label = F.lit(0).cast("bigint"), F.lit(NA)
    for band, low, high, text in reversed(bands):
        inside = F.col("pro_pieces") >= low
        if high is not None:
            inside &= F.col("pro_pieces") <= high
        band_id, label = F.when(inside, F.lit(band).cast("bigint")).otherwise(band_id), \
            F.when(inside, F.lit(text)).otherwise(label)
    puzzles = products.filter(F.rtrim("pro_type") == "PUZZLE")
    return puzzles.select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"),
                          "pro_pieces", band_id.alias("id_pieces"), label.alias("band"))


def product_flags(products: DataFrame, product_sheets: DataFrame) -> DataFrame:
    """Junk attributes of each puzzle from its maker's data sheet: glows in the dark, 3D, wooden, panoramic
    ('N/A' when unknown), and the number of puzzles in the box (0 when unknown)."""
    puzzles = products.filter(F.rtrim("pro_type") == "PUZZLE").select(
        F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"))
    flags = {"glows_in_dark": "glows_in_dark", "is_3d": "is_3d", "is_wooden": "wooden", "is_panoramic": "is_panoramic"}
    sheets = product_sheets.select(F.rtrim("pro_code").alias("pro_code"), F.rtrim("man_code").alias("man_code"),
                                   *[F.col(c).alias(name) for c, name in flags.items()], "nr_puzzles").distinct()
    return puzzles.join(sheets, ["pro_code", "man_code"], "left").select(
        "pro_code", "man_code", *[F.coalesce(name, F.lit(NA)).alias(name) for name in flags.values()],
        F.coalesce("nr_puzzles", F.lit(0)).alias("nr_puzzles"))


JUNK_PRODUCT_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("glows_in_dark", T.StringType()),
    T.StructField("is_3d", T.StringType()), T.StructField("wooden", T.StringType()),
    T.StructField("is_panoramic", T.StringType()), T.StructField("nr_puzzles", T.IntegerType())])
JUNK_PRODUCT_KEY = ["glows_in_dark", "is_3d", "wooden", "is_panoramic", "nr_puzzles"]


def load_junk_product_dim(products: DataFrame, product_sheets: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """One member per flag combination seen among puzzles; later loads add unseen ones."""
    spark = products.sparkSession
    dim = dim if dim is not None else empty_like(spark, JUNK_PRODUCT_DIM)
    return add_new_members(dim, product_flags(products, product_sheets).select(*JUNK_PRODUCT_KEY), JUNK_PRODUCT_KEY)


# -- wrappers ---------------------------------------------------------------------------------

def _table(spark: SparkSession, job: str, name: str, root: str | None = None) -> SnapshotTable:
    return SnapshotTable(spark, f"{root or run_folder(spark, job)}/{name}")


def _history(spark: SparkSession, job: str, name: str, root: str | None = None) -> HistoryTable:
    return HistoryTable(spark, f"{root or run_folder(spark, job)}/{name}")


def run_load_region_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = _table(spark, "load_region_dim", "lk_regions", root)
    return table.publish(load_region_dim(t.cities, t.countries, table.read()))


def load_region_dim_from_workbook(spark: SparkSession, tables_dir: str, workbook: str,
                                  root: str | None = None) -> DataFrame:
    """Load the city dimension with the regions that the 'regions' sheet of ``workbook`` (.xlsx) gives countries."""
    t = Tables(spark, tables_dir)
    table = _table(spark, "load_region_dim_from_workbook", "lk_regions", root)
    regions = sheet_regions(read_sheet(spark, workbook, "regions", ["country", "region"]))
    return table.publish(load_region_dim(t.cities, t.countries, table.read(), regions))


def run_load_manufacturer_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = _table(spark, "load_manufacturer_dim", "lk_manufacturers", root)
    return table.publish(load_manufacturer_dim(t.manufacturers, table.read()))


def run_rebuild_manufacturer_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = _table(spark, "rebuild_manufacturer_dim", "lk_manufacturers", root)
    return table.publish(rebuild_manufacturer_dim(t.manufacturers))


def run_assign_manufacturer_keys(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = _table(spark, "assign_manufacturer_keys", "lk_manufacturers", root)
    dim = table.read()
    if dim is None:
        dim = table.publish(load_manufacturer_dim(t.manufacturers))
    extended = table.publish(extend_manufacturer_dim(t.products, dim))
    return manufacturer_keys(t.products, extended)


def run_load_product_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_product_history(t.products, t.product_changes, _history(spark, "load_product_history", "lk_puzzles", root))


def run_changed_product_keys(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return changed_product_keys(run_load_product_history(spark, tables_dir, root))


def run_load_region_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_region_history(t.cities, t.countries, t.region_sheets,
                                _history(spark, "load_region_history", "lk_regions_country", root))


def run_load_city_region_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_region_history(t.cities, t.countries, t.region_sheets,
                                _history(spark, "load_city_region_history", "lk_regions_2", root), city_grain=True)


def run_load_time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_time_dim(Tables(spark, tables_dir).invoices)


def run_load_theme_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    table = _table(spark, "load_theme_dim", "lk_themes", root)
    return table.publish(load_theme_dim(Tables(spark, tables_dir).products, table.read()))


def run_load_junk_sales_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    table = _table(spark, "load_junk_sales_dim", "lk_junk_sales", root)
    return table.publish(load_junk_sales_dim(Tables(spark, tables_dir).invoices, table.read()))


def run_load_junk_product_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    table = _table(spark, "load_junk_product_dim", "lk_junk_prod", root)
    t = Tables(spark, tables_dir)
    return table.publish(load_junk_product_dim(t.products, t.product_sheets, table.read()))


def run_load_pieces_dim(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the band dimension and return the band of every puzzle."""
    t = Tables(spark, tables_dir)
    _table(spark, "load_pieces_dim", "lk_pieces", root).publish(pieces_dim(t.piece_bands))
    return assign_piece_bands(t.products, piece_band_list(t.piece_bands))


def run_latest_change_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_changes(Tables(spark, tables_dir).product_changes)
