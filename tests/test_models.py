import datetime as dt

import numpy as np

from oracle import duckdb_rows
from tessera.plans import models


def test_forecast_equals_a_least_squares_fit_with_zero_weeks(spark, sf001):
    got = {(r["man_code"], r["prod_code"], r["horizon"]): r["forecast_lines"]
           for r in models.run_demand_forecast(spark, sf001).collect()}
    _, rows = duckdb_rows(
        "WITH l AS (SELECT DISTINCT ON (feed_file, line_in_file) * FROM order_feed "
        "WHERE man_code IS NOT NULL AND prod_code IS NOT NULL) "
        "SELECT rtrim(man_code), rtrim(prod_code), date_trunc('week', CAST(strptime(ordersdate, '%Y%m%d') AS DATE)), "
        "count(*) FROM l GROUP BY 1, 2, 3", sf001)
    _, days = duckdb_rows("SELECT max(CAST(strptime(ordersdate, '%Y%m%d') AS DATE)) FROM order_feed", sf001)
    last = max(r[2] for r in rows)
    last -= dt.timedelta(days=7 * (days[0][0].weekday() != 6))
    n = (last - min(r[2] for r in rows)).days // 7 + 1
    series: dict = {}
    for man, prod, week, lines in rows:
        x = n - 1 - (last - week).days // 7
        if x < n:
            series.setdefault((man, prod), np.zeros(n))[x] = lines
    _, catalogue = duckdb_rows("SELECT rtrim(man_code), rtrim(pro_code) FROM products", sf001)
    checked = 0
    for key in {tuple(r) for r in catalogue}:
        slope, intercept = np.polyfit(np.arange(n), series.get(key, np.zeros(n)), 1)
        for h in range(1, models.HORIZON_WEEKS + 1):
            expected = max(0.0, intercept + slope * (n - 1 + h))
            assert abs(got[(*key, h)] - expected) < 1e-9
            checked += 1
    assert checked > 0


def _puzzles(spark, rows):
    schema = ("pro_code string, man_code string, pro_name string, pro_description string, pro_type string, "
              "pro_theme string")
    return spark.createDataFrame(rows, schema)


def test_theme_suggestions_learn_words_that_carry_the_theme(spark):
    # Made-up catalogue rows for the test: each theme has its own words plus shared noise.
    words = {"Ocean": ["wave", "reef", "coral"], "Castles": ["tower", "knight", "moat"],
             "Space": ["rocket", "planet", "orbit"]}
    rows, held_out = [], []
    for t, (theme, vocab) in enumerate(sorted(words.items())):
        for i in range(40):
            name = f"{vocab[i % 3]} {vocab[(i + 1) % 3]} puzzle"
            row = (f"P{t}_{i:03d}  ", "ABC", name, "family box " * (i % 3) + vocab[i % 3], "PUZZLE    ", theme)
            (held_out if i % 5 == 0 else rows).append(row)
    rows.append(("ODD1", "ABC", None, None, "PUZZLE", "Ocean"))
    rows.append(("GLUE1", "ABC", "wave glue", None, "GLUE", None))
    test = [(code, man, name, desc, kind, None) for code, man, name, desc, kind, _ in held_out]
    truth = {code.rstrip(): theme for code, _, _, _, _, theme in held_out}
    got = {r["pro_code"]: r["suggested_theme"]
           for r in models.theme_classifier(_puzzles(spark, rows + test)).collect()}
    assert "GLUE1" not in got
    accuracy = sum(got.get(code) == theme for code, theme in truth.items()) / len(truth)
    assert accuracy >= 0.9, accuracy


def test_theme_suggestions_equal_a_brute_force_naive_bayes(spark, sf01):
    import math
    import re
    from collections import Counter
    _, rows = duckdb_rows("SELECT rtrim(pro_code), rtrim(man_code), pro_name, pro_description, "
                          "rtrim(pro_theme) FROM products WHERE rtrim(pro_type) = 'PUZZLE'", sf01)
    docs = {}
    for code, man, name, desc, theme in rows:
        text = " ".join(x for x in (name, desc) if x is not None).lower()
        docs[(code, man)] = (theme, Counter(t for t in re.split(r"[^\w]+|_", text) if t))
    counts, n_docs = {}, Counter()
    for theme, tokens in docs.values():
        if theme is not None:
            n_docs[theme] += 1
            counts.setdefault(theme, Counter()).update(tokens)
    vocabulary = {t for c in counts.values() for t in c}
    expected = {}
    for key, (theme, tokens) in docs.items():
        if theme is not None:
            continue
        scores = {}
        for th, c in counts.items():
            if not any(t in c for t in tokens):
                continue
            norm = math.log(sum(c.values()) + len(vocabulary))
            scores[th] = (math.log(n_docs[th] / sum(n_docs.values()))
                          + sum(n * math.log(c[t] + 1) for t, n in tokens.items() if t in c)
                          - sum(tokens.values()) * norm)
        expected[key] = max(scores.values(), default=None)
    got = {(r["pro_code"], r["man_code"]): r["score"]
           for r in models.run_theme_classifier(spark, sf01).collect()}
    assert set(got) == set(expected) and expected
    for key, score in expected.items():
        assert got[key] is score is None or abs(got[key] - score) < 1e-6
