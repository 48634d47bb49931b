import pytest

from tests.support import local_spark


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    session.sparkContext.setLogLevel("ERROR")
    yield session
