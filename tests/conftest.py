import contextlib
import os

import pytest

from jobmill.session import build_session
from jobmill.storage.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that mimics a cluster: workers cannot import this package, and the time zone is not UTC."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with contextlib.chdir(temp_dir):
        session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as temp_workspace:
        yield temp_workspace


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(autouse=True)
def without_ambient_settings(monkeypatch):
    for name in [name for name in os.environ if name.startswith("JOBMILL_")]:
        monkeypatch.delenv(name)
