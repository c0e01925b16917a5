import os
from contextlib import contextmanager

import pytest

from stayscore.runtime.session import build_session
from tests.awkward_data import write_edge_case_warehouse

# Low thresholds force small test tables to use the query plans intended for large inputs.
_LARGE_INPUT_SETTINGS = {
    "smallInputBytes": 0,
    "largeFileBytes": 1_000,
    "inlineCategories": 12,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stayscore-tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def warehouse() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_warehouse() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(warehouse, tmp_path_factory) -> str:
    return write_edge_case_warehouse(warehouse, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def limits(spark):
    """Return a context manager that temporarily overrides size limits in the session config."""

    @contextmanager
    def override_limits(**overrides):
        for name, value in overrides.items():
            spark.conf.set(f"spark.stayscore.{name}", str(value))
        try:
            yield
        finally:
            for name in overrides:
                spark.conf.unset(f"spark.stayscore.{name}")

    return override_limits


@pytest.fixture
def at_scale(limits):
    with limits(**_LARGE_INPUT_SETTINGS):
        yield
