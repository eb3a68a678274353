import pytest

from tallyhouse import build_session
from tests.odd_tables import odd_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The fault-tolerance tests trigger far more stage failures than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            # This zone has DST transitions within the test data, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test twice to cover both the small-input and large-input code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Create a source directory with every edge-case table from `odd_tables`, each split into three files."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables().items():
        for part in range(3):
            write_table(folder, name, rows[part::3], part)
    return str(folder)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in odd_tables():
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "source"
    folder.mkdir()
    return folder


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"
