from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from grantlake.session import build_session
from grantlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone. The session time zone is deliberately far
    # from UTC so that tests fail if a result depends on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
