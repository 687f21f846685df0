"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from quoteloom.session import local_session
from quoteloom.sources.lake import Lake
from tests.builders import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = local_session(cores=8, memory="6g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["as_small_data", "as_huge_data"])
def either_size(request):
    """Run a test twice: with defaults, and with thresholds that force the large-data code paths."""
    with settings(LARGE_SCALE_CONF if request.param == "as_huge_data" else {}):
        yield
