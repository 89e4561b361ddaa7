import pytest


@pytest.fixture
def odd_docs(spark):
    """Documents made up for the tests: nulls, blanks, repeats and a long text."""
    plain = " ".join(f"word{i % 90} of{i % 7}" for i in range(60))
    rows = [(1, plain, "en", "a"), (2, plain, "en", "a"), (3, None, None, None), (4, "", "en", "b"), (5, " \n\t ", "de", "b"),
            (6, "Ärger über Öl", "de", None), (7, plain.upper() + " more", "en", "a"), (8, "x" * 5000 + " y" * 3000, "en", "c"),
            (9, "a\nb  c\n\nd", "en", "c"), (9, "a\nb  c\n\nd", "en", "c"), (None, plain + " end", "en", "a")]
    return spark.createDataFrame([(*row, 0) for row in rows],
                                 "doc_id long, text string, lang string, source string, score int").repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
