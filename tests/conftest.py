import os
from pathlib import Path

import pytest

from axlewise.operators.slices import MIN_SLICE_ROWS_SETTING
from axlewise.session import build_session, using_settings
from axlewise.sources.files import Location
from tests.awkward_tables import write_edge_case_tables

# Jobs on small inputs finish too quickly to benefit from the optimizing JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Duser.timezone=UTC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # This variable overrides spark.local.dir, and some tests need the shuffle files in a dedicated directory.
    os.environ["SPARK_LOCAL_DIRS"] = str(temp_dir / "executor")
    session = build_session(
        "axlewise-tests",
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.local.dir": str(temp_dir / "executor"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even short sequences are split into slices."""
    with using_settings(spark, {MIN_SLICE_ROWS_SETTING: 3}):
        yield
