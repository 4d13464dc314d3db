import os

import pytest

from cornerlot.session import start_session
from tests.limits import limits_tightened
from tests.made_up import write_town_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def tight_limits(spark):
    with limits_tightened(spark):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    """Run a test once with the strategies for small inputs and once with those for large, skewed inputs."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory):
    """Write small synthetic tables covering edge cases and return their directory."""
    town_dir = str(tmp_path_factory.mktemp("town"))
    write_town_tables(town_dir)
    return town_dir
