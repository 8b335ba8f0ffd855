from __future__ import annotations

import os
import sys

import pytest

from forumflow.session import build_session
from tests.messy import MessyCapture
from tests.model.crawl import CrawlModel
from tests.support import write_tables

# The reference model recursively traverses the deeply nested trees that unclosed tags produce.
sys.setrecursionlimit(20_000)


def pytest_addoption(parser):
    parser.addoption(
        "--captures",
        default="sf0.01,messy1",
        help="the inputs to check every job on: folders in TEST_DATA_DIR, or messy<seed>",
    )
    parser.addini(
        "spark_settings", "further settings of the session, as name=value", "linelist"
    )


def pytest_generate_tests(metafunc):
    if "capture" in metafunc.fixturenames:
        names = metafunc.config.getoption("captures").split(",")
        metafunc.parametrize("capture", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    """Create a non-UTC Spark session to verify that results do not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Seoul",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        **dict(
            setting.split("=", 1) for setting in pytestconfig.getini("spark_settings")
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def capture(request, data_root, tmp_path_factory):
    """Return the data directory for each input listed in ``--captures``."""
    if not request.param.startswith("messy"):
        return f"{data_root}/{request.param}"
    return _write_messy_capture(
        tmp_path_factory, seed=int(request.param.removeprefix("messy"))
    )


@pytest.fixture(scope="session")
def model(capture):
    return CrawlModel(capture)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the reference model for a messy capture, stored in the model's ``data_dir``."""
    return CrawlModel(_write_messy_capture(tmp_path_factory, seed=1))


def _write_messy_capture(tmp_path_factory, seed):
    return write_tables(tmp_path_factory.mktemp("messy"), **MessyCapture(seed).tables())
