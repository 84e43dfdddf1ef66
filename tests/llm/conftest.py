import pytest

SCHEMA = "doc_id long, text string, lang string, source string, ids string, _row string"

# Invented rows: nulls, empty and repeated rows, white space only, a long text, near and exact copies,
# and two columns whose names clash with what the operators add or use inside.
BASE = "the quick brown fox jumps over the lazy dog and runs far away from the old farm house near the river bank"
ROWS = [
    (1, BASE, "en", "b", "x", "y"),
    (2, BASE.upper(), "en", "a", None, None),
    (3, None, None, None, None, None),
    (4, "", "en", "a", "x", None),
    (5, " \t\n ", None, "b", None, "y"),
    (6, "one", "en", "a", "x", "y"),
    (6, "one", "en", "a", "x", "y"),
    (7, "two words", "fr", None, "x", "y"),
    (None, "no id here", "en", "c", None, None),
    (8, "ñandú 日本 🙂 " + "long text " * 20_000, "es", "c", "x", "y"),
    (9, "x" * 30_000, "en", "c", "x", "y"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
