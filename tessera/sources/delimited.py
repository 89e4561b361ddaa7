"""Delimited text output: ';'-separated, UTF-8, header, quotes only where needed.

Fields are written as they are (no trimming by the writer); a quote inside a value is
doubled. ``single_file`` coalesces to one part file after the optional sort, which keeps
the sorted order because range partitions are concatenated in order; use it only for
result lists, never for fact-sized output. Folders to write to must be new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = ";", header: bool = True,
                    line_sep: str = "\n", single_file: bool = False,
                    order_by: Sequence[str | Column] | None = None) -> None:
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    (out.write
        .option("sep", sep)
        .option("header", header)
        .option("lineSep", line_sep)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_lines_per_group(df: DataFrame, path: str, group: str, order: str, line: str, header: str) -> None:
    """One UTF-8 text file per value of ``group``, in the folder ``<group>=<value>``: the header, then the finished
    lines by the number ``order``, each with a DOS line end. A file is written by one task, row by row."""
    heads = df.select(group).distinct().select(group, F.lit(None).cast(df.schema[order].dataType).alias(order),
                                               F.lit(header).alias(line))
    (df.select(group, order, line).unionByName(heads)
     .repartition(group).sortWithinPartitions(group, F.col(order).asc_nulls_first()).select(group, line)
     .write.partitionBy(group).option("lineSep", "\r\n").option("encoding", "UTF-8").text(path))


def read_delimited(spark, path: str, schema, sep: str = ";", header: bool = True,
                   line_sep: str | None = None) -> DataFrame:
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)
