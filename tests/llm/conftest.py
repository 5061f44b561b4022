import pytest


@pytest.fixture()
def documents(spark):
    """Rows of a documents table, with two more columns that could clash with internal names."""

    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, key string, ranges int"
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "k", 1) for i, t in rows], schema)

    return make


#: Texts that every operator has to cope with; repeated rows among them.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "é"), (4, "é"), (5, "a " * 30_000), (None, "no id here, but words")]


@pytest.fixture()
def odd_documents(documents):
    return documents(ODD_TEXTS)


@pytest.fixture()
def no_documents(documents):
    return documents([])
