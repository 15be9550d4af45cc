from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import made_up
from tests.support.exports import write_export
from tradehall import build_session
from tradehall.settings import BLOCK_ROWS_SETTING

pytest.register_assert_rewrite("tests.support.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the slowest variants of the tests",
    )
    parser.addoption("--seed", type=int, default=1, help="draw other made-up data")


def pytest_generate_tests(metafunc):
    if "export" in metafunc.fixturenames:
        include_sample = metafunc.config.getoption(
            "thorough"
        ) or metafunc.definition.get_closest_marker("on_sample")
        metafunc.parametrize(
            "export",
            ["sample", "unruly"] if include_sample else ["unruly"],
            indirect=True,
        )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("thorough"):
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to a realistic sample export."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly(tmp_path_factory, pytestconfig) -> str:
    """Return the path to a synthetic export with duplicate keys, rule violations and orphaned records."""
    tables = made_up.generate_marketplace_with_conflicts(pytestconfig.getoption("seed"))
    return write_export(tmp_path_factory.mktemp("unruly"), **tables)


@pytest.fixture(scope="session")
def export(request) -> str:
    """Parametrize a test over the synthetic export and, with `--thorough`, the sample export."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_overrides(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=[100_000, 60], ids=["one block", "many blocks"])
def any_block_size(request, configure):
    configure({BLOCK_ROWS_SETTING: request.param})
