import numpy as np
import pytest
from tessera.operators.matches import first_matches, thin_out


def test_first_matches_equal_a_nested_loop(spark):
    rng = np.random.default_rng(8)
    pool = [(str(rng.choice(["a", "b"])), f"p{i:03d}", int(rng.integers(0, 60))) for i in range(300)] + [(None, "x", 5), ("a", "y", None)]
    asks = [(group, need) for group in ("a", "b", "c", None) for need in (*range(0, 60, 7), None)]
    stored = spark.createDataFrame(pool, "kind string, code string, stock int").repartition(3)
    got = first_matches(spark.createDataFrame(asks * 2, "kind string, need int"), stored, ["kind"], "need", "stock", ["code"], 3)
    expected = set()
    for group, need in asks:
        fit = sorted(code for kind, code, stock in pool if None not in (group, need, stock) and kind == group and stock >= need)
        expected |= {(group, need, code, place) for place, code in enumerate(fit[:3], 1)}
    assert sorted(map(tuple, got.select("kind", "need", "code", "position").collect())) == sorted(expected)
    assert thin_out(stored, ["kind"], "stock", ["code"], 3).count() < 60
