import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "same text here", "same text here", "long " * 5000]


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows: null, empty, blank, short, repeated and very long texts,
    null columns, and a column whose name an operator also uses."""
    rows = [(i, t, None if i % 2 else "a", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key int")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
