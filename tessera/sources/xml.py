"""XML order files: one row per repeated record element.

Uses Spark's built-in XML source, so files are split across tasks and parsed on the
executors. With a declared schema, codes stay text exactly as written (surrounding
blanks and leading zeros kept); without one, types are inferred (a code such as
``00000101`` then becomes the number 101). Attributes become ``_``-prefixed columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Layout of an order element: attribute ordernumber, child elements idcus, man_code, prod_code.
ORDER_XML_SCHEMA = T.StructType([
    T.StructField("_ordernumber", T.LongType()), T.StructField("idcus", T.LongType()),
    T.StructField("man_code", T.StringType()), T.StructField("prod_code", T.StringType())])


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The listed files that exist, checked with one directory listing per folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    by_folder: dict[str, list[str]] = defaultdict(list)
    for p in paths:
        folder, _, _ = p.rstrip("/").rpartition("/")
        by_folder[folder].append(p)
    found = []
    for folder, members in by_folder.items():
        jfolder = jvm.org.apache.hadoop.fs.Path(folder or "/")
        fs = jfolder.getFileSystem(conf)
        if not fs.exists(jfolder):
            continue
        names = {s.getPath().getName() for s in fs.listStatus(jfolder)}
        found.extend(p for p in members if p.rstrip("/").rpartition("/")[2] in names)
    return found


def read_xml(spark: SparkSession, paths: Sequence[str], row_tag: str, schema: T.StructType | None = None,
             missing_ok: bool = True) -> DataFrame:
    """Rows of ``row_tag`` elements from ``paths`` plus ``source_file`` (file name
    without folder). With ``missing_ok`` a listed file that does not exist yields no
    rows instead of failing the read."""
    wanted = existing_paths(spark, paths) if missing_ok else list(paths)
    if not wanted:
        if schema is None:
            raise FileNotFoundError("none of the listed XML files exists")
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("source_file", F.lit(None).cast("string"))
    reader = (spark.read.format("xml").option("rowTag", row_tag).option("encoding", "UTF-8")
              .option("ignoreSurroundingSpaces", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.load(wanted).withColumn("source_file", F.col("_metadata.file_name"))


def read_order_xml(spark: SparkSession, paths: Sequence[str], typed: bool = True) -> DataFrame:
    """Order elements of the daily order files: ordernumber, idcus, man_code, prod_code
    and source_file; typed (codes as untrimmed text) or with inferred types."""
    rows = read_xml(spark, paths, "order", ORDER_XML_SCHEMA if typed else None)
    return rows.withColumnRenamed("_ordernumber", "ordernumber")
