import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up_shop
from tillhouse.storage.folders import Folder
from tillhouse.storage.lake import Lake

# The suite runs thousands of tiny jobs, which don't benefit from the JVM's optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC and with DST, because results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    yield session
    session.stop()


def _sample_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_tables():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up_shop.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up_shop.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_shop.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(Folder(spark, tmp_path / "lake"))


@pytest.fixture
def jdbc_options():
    """Return options for an empty in-memory database in the driver JVM. Derby ships with Spark and opens no port."""
    return {"url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"}
