import pytest
from pyspark.errors import AnalysisException

from tessera.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "products_to_buy" in listed and "load_product_history" in listed and listed == sorted(jobs())
    out = str(tmp_path / "ptb")
    assert main(["products_to_buy", sf001, out]) == 0
    assert spark.read.parquet(out).count() == jobs()["products_to_buy"](spark, sf001).count()


def test_an_existing_output_folder_is_left_alone(spark, sf001, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "letter.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        main(["products_below_minimum_stock", sf001, str(tmp_path / "out")])
    assert (tmp_path / "out" / "letter.txt").read_text() == "keep me"
