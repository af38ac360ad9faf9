"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from homestage.operators.sequences import HOT_GROUP_SETTING
from homestage.runtime import build_session
from tests.support.awkward_data import write_edge_case_tables
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start from an empty directory so that Python workers can't import the library, just as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("elsewhere"))
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(sample_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def tiny_hot_groups(spark):
    """Lower the hot-key threshold and disable AQE partition coalescing to simulate skew handling at scale."""
    with settings(
        spark,
        {
            HOT_GROUP_SETTING: "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_root) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    if request.param == "sample":
        return str(sample_root / "sf0.01")
    request.getfixturevalue("tiny_hot_groups")
    return request.getfixturevalue("awkward_dir")
