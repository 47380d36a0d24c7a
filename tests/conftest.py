import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally.operators.broadcasts import MAX_BROADCAST_BYTES_KEY
from airtally.session import ROWS_PER_TASK_KEY, build_session, temporary_settings
from airtally.sources.tables import Tables
from tests.builders import flight, write_tables
from tests.odd_tables import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a half-hour offset and DST to expose any use of local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("airtally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Provide a factory that writes lists of rows, keyed by table name, and returns ``Tables``."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so a test's small shuffle partitions stay separate."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def forty_tasks_of_flights(spark, tables_of, tmp_path_factory):
    """Yield ``Tables`` with 4,000 distinct flights in 40 files, targeting 100 rows per task."""
    folder = tmp_path_factory.mktemp("many")
    record = tables_of(flights=[flight()]).flights.first().asDict()
    columns = {name: F.lit(value) for name, value in record.items()}
    columns |= {"flight_id": F.col("id"), "flight_number": F.col("id").cast("string")}
    flights = spark.range(0, 4000, 1, 40).withColumns(columns).drop("id")
    flights.write.parquet(str(folder / "flights.parquet"))
    with temporary_settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        yield Tables(spark, str(folder))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins, as if every join side exceeded the size threshold."""
    thresholds = {
        MAX_BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, thresholds):
        yield
