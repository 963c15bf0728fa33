import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def tables() -> dict[str, str]:
    d = data_dir()
    out = {sf: f"{d}/{sf}" for sf in ("sf0.001", "sf0.01", "sf0.1")}
    if os.path.isdir(f"{d}/odd"):
        out["odd"] = f"{d}/odd"
    return out


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chainlens-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("chainlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="chainlens-run-")
