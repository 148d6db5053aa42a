"""Shared fixtures for the Spark session and input datasets."""

import contextlib
import os
from pathlib import Path

import pytest

from billwright.session import start_session
from tests import odd_tables
from tests.support import Dataset, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="made,sf0.01",
        help="inputs on which every job is compared: 'made' or 'made<seed>', 'empty', or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        help="NAME=VALUE, to test under other settings",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--datasets", "made,sf0.01").split(",")
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone or on small inputs being coalesced into one partition.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        **dict(
            setting.split("=", 1)
            for setting in pytestconfig.getoption("--spark-conf", [])
        ),
    }
    # Start Spark outside the repository so that Python workers cannot import this package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = start_session("billwright-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def made(tmp_path_factory):
    return Dataset(
        write_tables(tmp_path_factory.mktemp("made"), **odd_tables.build_tables(seed=0))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Dataset(
        write_tables(
            tmp_path_factory.mktemp("empty"), **odd_tables.build_config_only_tables()
        )
    )


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    name = request.param
    if name in ("made", "empty"):
        return request.getfixturevalue(name)
    if name.startswith("made"):
        tables = odd_tables.build_tables(seed=int(name.removeprefix("made")))
        return Dataset(write_tables(tmp_path_factory.mktemp(name), **tables))
    return Dataset(str(request.getfixturevalue("data_dir") / name))
