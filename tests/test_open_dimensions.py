"""Dimensions and facts whose exact output is this library's own design, checked
against plain statements in DuckDB."""

from oracle import duckdb_rows
from tessera.plans import sales, warehouse


def test_piece_bands_match_a_range_join(spark, odd, tmp_path):
    got = {(r["pro_code"], r["man_code"]): r["id_pieces"]
           for r in warehouse.run_load_pieces_dim(spark, odd, str(tmp_path)).collect()}
    _, rows = duckdb_rows(
        "SELECT rtrim(pro_code), rtrim(man_code), coalesce(band_no, 0) FROM products LEFT JOIN piece_bands "
        "ON pro_pieces >= band_min AND pro_pieces <= coalesce(band_max, pro_pieces) WHERE rtrim(pro_type) = 'PUZZLE'", odd)
    assert got == {(code, man): band for code, man, band in rows}
    dim = spark.read.parquet(f"{tmp_path}/lk_pieces/v=000001")
    assert {r["id"] for r in dim.collect()} >= set(got.values()) | {0}


def test_junk_product_members_are_the_distinct_flag_combinations(spark, odd, tmp_path):
    dim = warehouse.run_load_junk_product_dim(spark, odd, str(tmp_path / "wh"))
    rows = [tuple(r) for r in dim.collect()]
    combos = [r[1:] for r in rows]
    assert len(combos) == len(set(combos)) and sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
    _, expected = duckdb_rows(
        "SELECT DISTINCT coalesce(glows_in_dark, 'N/A'), coalesce(is_3d, 'N/A'), coalesce(is_wooden, 'N/A'), "
        "coalesce(is_panoramic, 'N/A'), coalesce(nr_puzzles, 0) FROM products p LEFT JOIN product_sheets s "
        "ON rtrim(s.pro_code) = rtrim(p.pro_code) AND rtrim(s.man_code) = rtrim(p.man_code) "
        "WHERE rtrim(pro_type) = 'PUZZLE'", odd)
    assert set(combos) == set(expected)
    again = warehouse.run_load_junk_product_dim(spark, odd, str(tmp_path / "wh"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(rows)


def test_puzzle_sales_fact_keeps_every_unit_of_puzzle_lines(spark, sf001):
    fact = sales.run_load_puzzle_sales_fact(spark, sf001)
    total = fact.agg({"quantity": "sum"}).first()[0]
    _, rows = duckdb_rows(
        "SELECT sum(l.cant_prod) FROM invoice_lines l JOIN invoices i ON i.invoice_number = l.invoice_number "
        "JOIN products p ON rtrim(p.pro_code) = rtrim(l.pro_code) AND rtrim(p.man_code) = rtrim(l.man_code) "
        "WHERE rtrim(p.pro_type) = 'PUZZLE'", sf001)
    assert total == rows[0][0]
    keys = ["date", "id_manufacturer", "id_region", "id_puzzle", "id_junk_prod", "id_pieces"]
    assert fact.select(*keys).distinct().count() == fact.count()
