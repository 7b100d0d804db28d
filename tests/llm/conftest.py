import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with null, empty, blank, repeated, long and non-ASCII ones."""
    long = " ".join(f"word{i % 977} and{i % 13}" for i in range(4000))
    return [None, "", " \n\t", "One", "Éléphant Σίσυφος İstanbul", long, long + " more", long, "a" * 3000,
            "the quick brown fox jumps over the lazy dog again and again until the evening comes"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a column whose name an operator also uses, and a row without a key."""
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "One", "x"), (3, "One", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
