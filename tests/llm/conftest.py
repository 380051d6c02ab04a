import pytest

from tests import conftest as base

spark = base.spark
sf0001 = base.sf0001

SCHEMA = "doc_id long, text string, uri string, part int, toxicity string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: missing values, repeats, a very long text, columns with names the operators use."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(60_000))
    texts = [(1, "One two three four five six"), (1, "One two three four five six"), (2, None), (3, ""),
             (4, " \n\t "), (None, "no id here at all"), (5, long), (6, "x" * 30_000), (7, "ÄÖ é 日本 <|endoftext|>!  a"),
             (8, "one TWO three four five six"), (9, "a\nb\na\nb\n\n\na b a b a b"), (10, "two")]
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
