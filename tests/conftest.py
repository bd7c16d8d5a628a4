import os

import pytest

from orderstar.session import get_local_session
from orderstar.sources.warehouse import Warehouse
from tests import datasets
from tests.builders import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def dataset_dirs(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, datasets.LARGE_DATA_CONF):
        yield


@pytest.fixture(params=datasets.SESSION_SETTINGS)
def data_dir(request, spark, dataset_dirs):
    """Yield each dataset directory with its session settings applied."""
    with settings(spark, datasets.SESSION_SETTINGS[request.param]):
        yield dataset_dirs[request.param]
