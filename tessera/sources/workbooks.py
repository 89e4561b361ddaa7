"""Spreadsheet (.xlsx) input, decoded on the executors.

Workbooks are read with Spark's ``binaryFile`` source, one file per row, and decoded by
``mapInPandas`` with the standard library's ``zipfile`` and ``ElementTree`` (an .xlsx is
a zip of XML parts), so many workbooks are decoded in parallel. One named sheet is
read; the first row can be a header; rows whose cells are all empty are skipped; an
empty cell reads as null and text is kept exactly (trailing blanks and case included).
The older binary .xls format is not supported.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The decoder runs in Python workers: ship this module's functions with the task so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of every row of ``sheet`` in one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rel_id = None
        for node in workbook.iter(f"{_MAIN}sheet"):
            if node.get("name") == sheet:
                rel_id = node.get(f"{_REL}id")
        if rel_id is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
        rows = []
        for row in ElementTree.fromstring(book.read(part)).iter(f"{_MAIN}row"):
            cells: dict[int, str | None] = {}
            for c in row.iter(f"{_MAIN}c"):
                kind, value = c.get("t"), c.find(f"{_MAIN}v")
                if kind == "s" and value is not None:
                    text = shared[int(value.text)]
                elif kind == "inlineStr":
                    text = _text(c)
                elif value is not None:
                    text = value.text
                else:
                    text = None
                cells[_column_index(c.get("r"))] = text if text != "" else None
            width = max(cells) + 1 if cells else 0
            rows.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
        return rows


def read_sheet(spark: SparkSession, paths: str | Sequence[str], sheet: str, columns: Sequence[str],
               header: bool = True) -> DataFrame:
    """Rows of ``sheet`` from every workbook in ``paths``: ``columns`` as text (from the
    sheet's first columns, in order), plus ``source_file`` and ``sheet_row``. The header
    row, when present, and blank rows give no output."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    out_schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType()),
                               *[T.StructField(c, T.StringType()) for c in columns]])
    width = len(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rstrip("/").rpartition("/")[2]
                rows = sheet_rows(bytes(content), sheet)
                for i, (number, cells) in enumerate(rows):
                    if header and i == 0:
                        continue
                    values = (cells + [None] * width)[:width]
                    if all(v is None for v in cells):
                        continue
                    out.append((name, number, *values))
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return files.select("path", "content").mapInPandas(decode, out_schema)


def read_region_workbooks(spark: SparkSession, paths: str | Sequence[str],
                          edition_pattern: str = r"(\d+)\.xlsx$") -> DataFrame:
    """Country-to-region workbooks, one per edition (the number at the end of the file
    name): edition, country and region exactly as in the 'regions' sheet."""
    from pyspark.sql import functions as F
    rows = read_sheet(spark, paths, "regions", ["country", "region"])
    return rows.select(F.regexp_extract("source_file", edition_pattern, 1).cast("int").alias("edition"),
                       "country", "region")
