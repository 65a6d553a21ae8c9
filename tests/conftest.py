import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallymill.session import build_session, temporary_settings
from tallymill.workspace import CHECKPOINT_DIR_SETTING
from tests.awkward_bank import write_edge_case_bank
from tests.support import (
    NON_UTC_TIMEZONE,
    NO_BROADCASTS,
    LOW_HOT_KEY_THRESHOLD,
    SMALL_TASKS,
    get_formatted_plan,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must also be correct in sessions that use Spark's default for this setting.
        "spark.sql.unionOutputPartitioning": "true",
    }
    session = build_session("tallymill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Plan joins as if the tables were too large to broadcast."""
    with temporary_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def small_hot_keys(spark):
    """Lower the hot key threshold so that small tables trigger skew handling."""
    with temporary_settings(spark, LOW_HOT_KEY_THRESHOLD):
        yield


@pytest.fixture
def small_tasks(spark):
    """Limit each task to 100 rows."""
    with temporary_settings(spark, SMALL_TASKS):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame that is written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(get_formatted_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


@pytest.fixture
def queried_plans(spark, monkeypatch):
    """Capture the query plan of every count, collect or checkpoint call, excluding plans with a CollectLimit."""
    plans, dataframe_cls = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(df):
            if "CollectLimit" not in (plan := get_formatted_plan(df)):
                plans.append(plan)
            return action(df)

        return wrapper

    for name in ("count", "collect", "checkpoint"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_action(getattr(dataframe_cls, name))
        )
    return plans


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small datasets span multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def far_from_utc(spark):
    with temporary_settings(spark, NON_UTC_TIMEZONE):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"))
