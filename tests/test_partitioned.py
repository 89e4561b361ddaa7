import os

import pytest
from pyspark.sql import functions as F

from tessera.sources.partitioned import PartitionedTable


@pytest.fixture
def stock(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "stock"), F.col("shelf"))
    table.publish(spark.createDataFrame([(1, 10, "a"), (1, 11, None), (2, 20, "b"), (3, 30, "c")],
                                        "shelf int, id int, name string"))
    return table


def rows(df):
    return sorted(tuple(r) for r in df.select("shelf", "id", F.coalesce("name", F.lit("-"))).collect())


def data_files(table):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(f"{table.root}/rows") for f in files if f.endswith(".parquet")}


def test_a_change_by_condition_writes_only_partitions_that_match(stock):
    before = data_files(stock)
    stock.update(F.col("name") == "b", {"name": F.upper("name")})
    after = data_files(stock)
    assert before.items() <= after.items()
    assert {f.split("part=")[1][0] for f in after.keys() - before.keys()} == {"2"}
    assert rows(stock.read()) == [(1, 10, "a"), (1, 11, "-"), (2, 20, "B"), (3, 30, "c")]
    assert [f.split("part=")[1] for f in stock.superseded()] == ["2"]


def test_null_conditions_match_nothing_and_earlier_versions_stay_readable(stock):
    stock.delete(F.col("name") < "b")
    assert rows(stock.read()) == [(1, 11, "-"), (2, 20, "b"), (3, 30, "c")]
    assert len(rows(stock.read(1))) == 4


def test_changes_by_key_and_changes_that_alter_nothing(spark, stock):
    keys = spark.createDataFrame([(30,), (30,), (None,), (99,)], "id int")
    stock.update(keys, {"name": F.lit("c")})
    assert stock.state.latest() == 1
    stock.delete(keys)
    assert rows(stock.read()) == [(1, 10, "a"), (1, 11, "-"), (2, 20, "b")]


def test_an_emptied_table_keeps_its_columns_and_takes_rows_again(spark, stock):
    columns = stock.read().columns
    assert stock.delete(F.lit(True)).columns == columns and stock.read().count() == 0
    assert stock.delete(F.lit(True)).count() == 0
    assert stock.publish(spark.createDataFrame([(7, 1, "x")], "shelf int, id int, name string")).count() == 1
