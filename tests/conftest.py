"""Shared test fixtures: one local Spark session and the small golden fleet."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest

from wattrail.session import build_session

BASE = 1700000040  # 2023-11-14 22:14:00 UTC, a whole minute

# Collected timestamps come back as naive local times; run the tests in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    """A folder of the shared test tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wattrail-tests-")
    session = build_session("local[4]", "wattrail-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch + "/checkpoints",
                                   "spark.driver.memory": "4g",
                                   "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def at(seconds: float) -> datetime.datetime:
    """The naive UTC instant BASE + seconds, as Spark returns timestamps."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=BASE + seconds)


# A small fleet of two vehicles whose expected trips, stops and traces are worked out by hand.
GOLDEN = {
    "A": {
        "ignition_status": [(0, "run"), (10, "run"), (120, "off"), (600, "run")],
        "odometer": [(0, "100.0"), (120, "102.5")],
        "vehicle_speed": [(5, "20"), (65, "60")],
        "fuel_level": [(10, "80"), (110, "79.5")],
        "fuel_consumed_since_restart": [(110, "0.25")],
        "battery_level": [(10, "90"), (60, "82"), (110, "84")],
        "electric_range": [(10, "30")],
        "range_per_charge_available": [(110, "27")],
        "latitude": [(10, "38.5"), (29, "38.75"), (30, "39.0"), (100, "38.25"), (200, "38.25")],
        "longitude": [(10, "-121.5"), (100, "-121.25"), (200, "-121.25")],
        "charger_type": [(200, "AC_Level1_120v"), (300, "AC_Level2_120v")],
        "charge_ready_status": [(500, "ChargeComplete")],
    },
    "B": {
        "ignition_status": [(50, "off"), (80.5, "run"), (200.25, "off")],
        "vehicle_speed": [(80.5, "99"), (81, "10"), (200.75, "30")],
        "charge_ready_status": [(60, "Faulted")],
    },
}


def event_rows(fleet=GOLDEN):
    rows = []
    for vehicle, signals in fleet.items():
        for wire, samples in signals.items():
            for t, value in samples:
                rows.append((vehicle, at(t), wire, value, f"digested/{vehicle}/trace.json.gz"))
    return rows


EVENT_SCHEMA = "vehicle_id string, event_time timestamp, signal string, value string, source_file string"


@pytest.fixture(scope="session")
def golden_events(spark):
    return spark.createDataFrame(event_rows(), EVENT_SCHEMA)
