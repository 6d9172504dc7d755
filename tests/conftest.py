import pytest
from pyspark.sql import SparkSession

from claimloom import build_session
from claimloom.sources.storage import Folder
from tests.odd_data import generate_edge_case_plan
from tests.support import LARGE_SCALE_SETTINGS, settings, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            # Hundreds of short queries don't benefit from the optimizing JIT compiler or a large young generation.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Return edge-case rows for a small plan: nulls, duplicates, boundary dates and hot keys."""
    return generate_edge_case_plan()


@pytest.fixture(scope="session")
def odd_folder(odd_rows, tmp_path_factory) -> str:
    """Write ``odd_rows`` to a data folder and return its path."""
    return write_folder(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Write empty tables to a data folder and return its path."""
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return an empty folder for test output."""
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def large_scale(spark):
    """Force the code paths for large and skewed tables."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_scale(request, spark):
    """Run the test on both the small-table and large-table code paths."""
    with settings(spark, LARGE_SCALE_SETTINGS if request.param == "large" else {}):
        yield
