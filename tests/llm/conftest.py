import pytest

# Texts made up for the tests: null, empty, without words, repeated, near copies and a long one.
ROWS = [(1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "web", "x"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "web", "x"),
        (3, None, None, None, None), (4, "", "en", None, "y"), (5, " \t\n", None, "books", "y"),
        (6, "Der schnelle braune Fuchs springt über den faulen Hund am Ufer", "de", "books", "z"),
        (7, "word " * 50_000, "en", "web", "z"), (7, "word " * 50_000, "en", "web", "z"),
        (8, "short", "en", "a", None)]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd rows and columns named like results."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, score string").selectExpr(
        "*", "cast(length(text) as long) as n_chars", "'old' as shard", "1 as fingerprint")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
