import os
from pathlib import Path

import hypothesis
import pytest

from ratemill.session import get_session
from ratemill.sources.datasets import DataFolder
from ratemill.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_data, write_empty_data
from tests.helpers import SMALL_MODEL

# Each example is a whole batch of rows and runs a Spark job, so a few deterministic examples are
# enough. Shrinking is disabled because it would take minutes per failure.
hypothesis.settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A UTC offset that is not a whole hour exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    return get_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return write_empty_data(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def live_model(spark, sample_dir):
    return DataFolder(spark, sample_dir).model()


@pytest.fixture
def model_file(tmp_path):
    (tmp_path / "small_model.json").write_text(SMALL_MODEL.to_json())
    return str(tmp_path / "small_model.json")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")
