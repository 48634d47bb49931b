import pytest

from tests.support import local_spark

# Documents made up for the tests: nulls, empty, repeated and very long texts, a repeated id, and an
# extra column whose name operators use themselves.
PROSE = " ".join(f"word{i} and" for i in range(40))
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, PROSE, "b"), (5, PROSE, "b"),
    (6, PROSE.upper(), None), (7, PROSE + " one more", "c"), (8, "x" * 300_000, None),
    (9, "é 你好 😀 \x00", "c"), (9, "another text under a known id", "c"), (10, "a " * 50_000, None),
]
ODD_SCHEMA = "doc_id bigint, text string, digest string"


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
