"""Database tables through Spark's JDBC source.

Reads can be split into parallel range queries on a numeric column; a query can be
pushed to the database whole. Writes either replace all rows while keeping the table's
definition (``truncate``) or append in batches, leaving omitted columns to their
database defaults. A single bad row aborts a JDBC write, so rows that would be refused
(null or too wide values, keys already present) are split off first with
``split_rejects`` and written to a reject table with an error description, field and
code, while the load continues with the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.tables import TableSpec


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Let the database run ``sql`` (a projection, join or filter) and read the result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
                properties: Mapping[str, str] | None = None, num_partitions: int | None = None) -> None:
    """``mode='overwrite'`` truncates and keeps the definition (keys, defaults);
    ``mode='append'`` inserts in batches of ``batch_size`` rows."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", mode == "overwrite"))
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def split_rejects(rows: DataFrame, spec: TableSpec, existing_keys: DataFrame | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(rows to write, rejected rows with err_desc, err_field, err_code). The first
    failing rule wins: a null in a NOT NULL column, a value wider than its column, a key
    already in the target, a key repeated within ``rows`` (every copy after the first
    by the remaining columns)."""
    checks: list[tuple[Column, str, str, str]] = []
    for c in rows.columns:
        if c not in spec.nullable:
            checks.append((F.col(c).isNull(), f"{c} may not be null", c, "NULL"))
    for c, width in spec.widths.items():
        checks.append((F.length(F.rtrim(F.col(c))) > width, f"{c} is wider than {width}", c, "WIDTH"))
    marked = rows
    key_text = ",".join(spec.key)
    if existing_keys is not None:
        present = existing_keys.select(*spec.key).distinct().withColumn("_present", F.lit(True))
        marked = marked.join(present, list(spec.key), "left")
        checks.append((F.col("_present"), "key already in the target", key_text, "DUPLICATE"))
    others = [c for c in rows.columns if c not in spec.key]
    rank = F.row_number().over(Window.partitionBy(*spec.key).orderBy(*[F.col(c).asc_nulls_first() for c in others]
                                                                      or [F.lit(1)]))
    marked = marked.withColumn("_copy", rank)
    checks.append((F.col("_copy") > 1, "key repeated in the load", key_text, "DUPLICATE"))
    desc = field = code = None
    for cond, d, f, c in checks:
        cond = F.coalesce(cond, F.lit(False))
        desc = F.when(cond, d) if desc is None else desc.when(cond, d)
        field = F.when(cond, f) if field is None else field.when(cond, f)
        code = F.when(cond, c) if code is None else code.when(cond, c)
    checked = marked.select(*rows.columns, desc.alias("err_desc"), field.alias("err_field"), code.alias("err_code"))
    ok = checked.filter(F.col("err_code").isNull()).select(*rows.columns)
    rejected = checked.filter(F.col("err_code").isNotNull())
    return ok, rejected
