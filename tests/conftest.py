from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from lotwise.jobs.training import train
from lotwise.model.registry import ModelRegistry
from lotwise.plans.models import RUN_DATE
from lotwise.session import build_session
from lotwise.sources.store import Store
from tests.builders import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a DST time zone, to catch code that relies on the session zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def first_model(spark, odd_dir, tmp_path_factory) -> Path:
    model_dir = tmp_path_factory.mktemp("model")
    train(Store(spark, odd_dir), RUN_DATE, ModelRegistry(spark, model_dir))
    return model_dir


@pytest.fixture
def trained(spark, first_model, tmp_path) -> ModelRegistry:
    """Return a registry with a per-test copy of the model trained on the edge-case tables."""
    return ModelRegistry(spark, shutil.copytree(first_model, tmp_path / "model"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
