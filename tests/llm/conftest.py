import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and very long texts, repeated rows, and columns named like internal ones."""
    rows = [(1, "one two three four five six seven eight nine ten eleven", "a"), (1, "one two three four five six seven eight nine ten eleven", "a"),
            (2, None, "a"), (3, "", None), (None, "a text without an id", None), (4, " \n\t ", "b"), (5, "x" * 50_000, "b"),
            (6, "long text " * 8_000, "c"), (7, "Ünï çödé \U0001f600 <|endoftext|> ***", "c"), (8, "one two three four five six seven eight nine ten twelve", None)]
    return spark.createDataFrame([(*r, 0, 0.5, "s", 1, "t", 2) for r in rows],
                                 "doc_id long, text string, source string, n_chars long, rate double, seed string, size long, component_id string, row int")
