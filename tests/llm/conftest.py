import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, node string, line string"

# Made-up texts for the tests: NULL and empty ones, no letters, one very long word, copies and near copies.
PROSE = " ".join(f"word{k % 37} and thing{k % 11}" for k in range(120))
ODD_TEXTS = [None, "", "  \n ", "1234 !!", "x" * 50_000, PROSE, PROSE, PROSE + " end", "Ein kurzer Satz.", "a b c d", "A B c d",
             "\n".join(["This line is on every page of the site."] * 9)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows, with columns whose names operators might use themselves."""
    rows = [(k, text, [None, "en", "de"][k % 3], [None, "s1", "s2"][k % 3], None if text is None else len(text), "s", "n", "l")
            for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark):
    import os
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
