"""Statistics, ranges, traces, custom signals and merges, with expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import at, data_dir, event_rows
from wattrail.functions.catalog import CATALOG, CustomSignal
from wattrail.operators import stats
from wattrail.operators.gps import gps_endpoints, gps_trace
from wattrail.operators.intervals import ignition_intervals, raw_state_intervals, state_intervals
from wattrail.operators.typed import typed_samples
from wattrail.plans import energy, store


@pytest.fixture(scope="module")
def samples(golden_events):
    return typed_samples(golden_events)


@pytest.fixture(scope="module")
def stored(spark, golden_events, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    golden_events.write.parquet(f"{root}/signal_events.parquet")
    return root


def test_statistics_of_every_vehicle_and_float_signal(samples, golden_events):
    rows = {(r["vehicle_id"], r["signal"]): r for r in stats.signal_statistics(samples, golden_events).collect()}
    assert len(rows) == 2 * len(CATALOG.names("float"))
    soc = rows["A", "BatterySOC"]
    assert (soc["n"], soc["min"], soc["max"], soc["delta"]) == (3, 82, 90, 8)
    assert soc["mean"] == pytest.approx(256 / 3)
    assert rows["B", "Odometer"]["n"] == 0 and rows["B", "Odometer"]["max"] is None


def test_range_truncates_samples_to_whole_seconds(samples):
    found = stats.range_samples(samples, "VehicleSpeed", "B", at(80.5), at(200.25)).collect()
    assert [r["value_num"] for r in found] == [10, 30]
    newest = stats.range_samples(samples, "VehicleSpeed", "B", order="desc").collect()
    assert [r["value_num"] for r in newest] == [30, 10, 99]


def test_counts_of_labels(samples, golden_events):
    n = {(r["vehicle_id"], r["signal"], r["label"]): r["n"] for r in stats.count_values(samples, golden_events).collect()}
    assert n["A", "IgnitionRunStatus", "run"] == 3 and n["A", "IgnitionRunStatus", "off"] == 1
    assert n["B", "IgnitionRunStatus", "start"] == 0


def test_gps_trace_needs_both_coordinates(samples):
    trace = [(r["trace_time"], r["latitude"], r["longitude"], r["total_signals"]) for r in gps_trace(samples).orderBy("trace_time").collect()]
    # Buckets are rounded to the nearest minute, so the latitude at 30 s has no longitude beside it.
    assert trace == [(at(0), 38.625, -121.5, 3), (at(120), 38.25, -121.25, 2), (at(180), 38.25, -121.25, 2)]
    assert gps_endpoints(samples).count() == 1


def test_sequence_follows_time(spark, stored):
    seq = store.sequence_samples(spark, stored).where("vehicle_id = 'A' and signal = 'BatterySOC'").orderBy("seq").collect()
    assert [(r["seq"], r["value_num"]) for r in seq] == [(1, 90), (2, 82), (3, 84)]


def test_intervals_of_a_time_range_start_inside_it(samples, golden_events):
    found = state_intervals(samples, ["IgnitionRunStatus"], begin=at(5), end=at(300)).where("vehicle_id = 'A'").orderBy("start_time")
    assert [(r["label"], r["start_time"], r["end_time"]) for r in found.collect()] == [("run", at(10), at(120)), ("off", at(120), None)]
    raw = raw_state_intervals(golden_events, begin=at(5), end=at(300)).where("vehicle_id = 'A'").orderBy("start_time")
    assert [(r["value"], r["start_time"]) for r in raw.collect()] == [("run", at(10)), ("off", at(120))]


def test_signal_filters_reach_the_scan(spark, stored):
    def scan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan[plan.index("PushedFilters"):]
    assert "ignition_status" in scan(ignition_intervals(store.samples_of(spark, stored))).split("ReadSchema")[0]
    assert "vehicle_speed" in scan(stats.speed_quantiles(store.samples_of(spark, stored))).split("ReadSchema")[0]


def test_custom_signal_converts_and_validates(spark):
    celsius = CustomSignal("CabinCelsius", "float", ("cabin_fahrenheit",), parse=F.trim,
                           convert=lambda text: (text.try_cast("double") - 32) / 1.8, valid=lambda v: v < 60, reason="too_hot")
    events = spark.createDataFrame(event_rows({"A": {"cabin_fahrenheit": [(0, " 50 "), (1, "212"), (2, "warm")]}}),
                                   "vehicle_id string, event_time timestamp, signal string, value string, source_file string")
    found = typed_samples(events, CATALOG.with_signal(celsius)).collect()
    assert [(r["signal"], r["value_num"]) for r in found] == [("CabinCelsius", pytest.approx(10))]


def test_only_vehicles_that_plug_in_save_fuel(spark):
    root = data_dir("sf0.001")
    plugged = (spark.read.parquet(f"{root}/fleet_vehicles.parquet").join(spark.read.parquet(f"{root}/vehicle_models.parquet"), "model_id")
               .where("vehicle_type in ('BEV', 'PHEV')").select("vehicle_id"))
    saved = energy.fuel_savings(spark, root).select("vehicle_id")
    assert not saved.isEmpty() and saved.join(plugged, "vehicle_id", "left_anti").isEmpty()
