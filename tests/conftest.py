from __future__ import annotations

import os
from pathlib import Path

import pytest

from threatsift import build_session
from threatsift.operators.running import ROWS_PER_SLICE_SETTING

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_site_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_site() -> str:
    return sample_site_path("sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    return sample_site_path("sf0.01")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["one window", "sliced"])
def either_layout(request, settings):
    """Run a test with a single window, then with the slicing used when input exceeds one task."""
    if request.param == "sliced":
        settings({ROWS_PER_SLICE_SETTING: "20"})
