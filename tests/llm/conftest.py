import pytest

#: Made-up texts with the odd cases every operator must take.
ODD_TEXTS = [None, "", " \t\n", "one", "two words", "…!? 123", "é" * 700, "x" * 100_000,
             "The same line, again and again. " * 60, "The same line, again and again. " * 60]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, null ids and columns whose names operators also use."""
    rows = [(i, t, "en" if i % 2 else None, None, i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "a row without an id", None, "s", 1), (None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, score bigint")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
