import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tessera.operators.tables import TableSpec
from tessera.sources.delimited import read_delimited, write_delimited
from tessera.sources.jdbc import split_rejects
from tessera.sources.snapshots import SnapshotTable, write_split
from tessera.sources.tables import Tables
from tessera.sources.workbooks import read_sheet, sheet_rows
from tessera.sources.xml import read_order_xml


def test_delimited_round_trip_keeps_separators_quotes_and_accents(spark, tmp_path):
    rows = [("Müller; & Söhne", 'The "Big" One', 1), ("  padded  ", None, 2), ("plain", "", 3)]
    df = spark.createDataFrame(rows, "name string, note string, position int")
    out = str(tmp_path / "list")
    write_delimited(df, out, sep=";", line_sep="\r\n", single_file=True, order_by=["position"])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    raw = open(os.path.join(out, parts[0]), "rb").read().decode("utf-8")
    assert raw.startswith("name;note;position\r\n") and '"The ""Big"" One"' in raw and "\r\n" in raw
    back = read_delimited(spark, out, "name string, note string, position int", line_sep="\r\n")
    assert sorted((r["name"], r["position"]) for r in back.collect()) == [
        ("  padded  ", 2), ("Müller; & Söhne", 1), ("plain", 3)]


def test_failed_publish_leaves_the_previous_version_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(3))
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                   .alias("id"))
    with pytest.raises(Exception):
        table.publish(broken)
    assert table.versions() == [1] and table.read().count() == 3
    table.publish(spark.range(5))
    assert table.versions() == [1, 2] and table.read().count() == 5 and table.read(1).count() == 3


def test_a_job_can_replace_the_table_it_reads(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(4))
    current = table.read()
    table.publish(current.withColumn("id", F.col("id") * 10))
    assert sorted(r["id"] for r in table.read().collect()) == [0, 10, 20, 30]


def test_split_writes_both_branches_even_when_one_is_empty(spark, tmp_path):
    df = spark.range(4).withColumn("bad", F.lit(False))
    parts = write_split(df, str(tmp_path / "s"), "bad", "rejected", "loaded")
    assert parts["rejected"].count() == 0 and parts["loaded"].count() == 4


def test_xml_reader_keeps_codes_as_written_and_tolerates_missing_files(spark, tmp_path):
    path = tmp_path / "orders_1.xml"
    path.write_text('<?xml version="1.0" encoding="UTF-8"?>\n<orders ordersdate="20240101">'
                    '<order ordernumber="1"><idcus>7</idcus><man_code>ABC </man_code><prod_code>007</prod_code></order>'
                    '<order ordernumber="2"><man_code>X&amp;Y</man_code></order></orders>', encoding="utf-8")
    df = read_order_xml(spark, [str(path), str(tmp_path / "orders_missing.xml")])
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, 7, "ABC ", "007", "orders_1.xml"), (2, None, "X&Y", None, "orders_1.xml")]
    inferred = read_order_xml(spark, [str(path)], typed=False)
    assert dict(inferred.dtypes)["prod_code"] != "string"


def workbook_of(rows):
    sheet = "".join(
        f'<row r="{i}">' + "".join(
            f'<c r="{col}{i}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
            for col, v in zip("AB", row) if v is not None) + "</row>"
        for i, row in enumerate(rows, start=1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="other" sheetId="1" r:id="rId1"/><sheet name="regions" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                   'spreadsheetml/2006/main"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/'
                   'spreadsheetml/2006/main"><sheetData>' + sheet + "</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_reader_picks_the_named_sheet_and_skips_blank_rows(spark, tmp_path):
    content = workbook_of([("country", "region"), ("Norvania  ", "North"), (None, None), ("Estmark", None)])
    assert sheet_rows(content, "regions")[0] == (1, ["country", "region"])
    (tmp_path / "regions_2.xlsx").write_bytes(content)
    df = read_sheet(spark, str(tmp_path / "*.xlsx"), "regions", ["country", "region"])
    assert sorted((r["sheet_row"], r["country"], r["region"]) for r in df.collect()) == [
        (2, "Norvania  ", "North"), (4, "Estmark", None)]


def test_rejects_are_split_off_before_a_database_write(spark):
    spec = TableSpec("lk", ("id",), frozenset({"note"}), {"name": 5})
    rows = spark.createDataFrame([(1, "ok", None), (2, None, "x"), (3, "toolong", None), (4, "dup", None),
                                  (5, "a", None), (5, "b", None)], "id int, name string, note string")
    existing = spark.createDataFrame([(4,)], "id int")
    ok, rejected = split_rejects(rows, spec, existing)
    assert sorted(r["id"] for r in ok.collect()) == [1, 5]
    assert sorted((r["id"], r["err_code"], r["err_field"]) for r in rejected.collect()) == [
        (2, "NULL", "name"), (3, "WIDTH", "name"), (4, "DUPLICATE", "id"), (5, "DUPLICATE", "id")]


def test_the_order_feed_is_read_by_its_declared_columns(spark, tmp_path):
    rows = spark.createDataFrame([(1, "ABC", "20240101")], "ordernumber long, man_code string, ordersdate string")
    rows.withColumn("comment", F.lit("not declared")).write.parquet(str(tmp_path / "order_feed.parquet"))
    feed = Tables(spark, str(tmp_path)).order_feed
    assert feed.columns == ["ordernumber", "idcus", "man_code", "prod_code", "ordersdate", "feed_file", "received_at",
                            "line_in_file"]
    assert [(r["ordernumber"], r["idcus"], r["man_code"]) for r in feed.collect()] == [(1, None, "ABC")]
