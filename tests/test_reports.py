"""Trips and stops of the golden fleet, checked against values worked out by hand."""

from __future__ import annotations

import re

import pytest

from conftest import at
from wattrail.operators.typed import typed_samples
from wattrail.functions.catalog import CATALOG
from wattrail.plans.reports import TRIP_SIGNALS, stops, stops_report, trips, trips_report
from wattrail.plans.store import write_typed_samples


def by_vehicle(df):
    return {r["vehicle_id"]: r.asDict() for r in df.collect()}


def test_golden_trips(golden_events):
    t = by_vehicle(trips(typed_samples(golden_events)))
    assert set(t) == {"A", "B"}
    a, b = t["A"], t["B"]
    assert a["start_time"] == at(0) and a["end_time"] == at(120)
    assert a["duration"] == 2.0
    assert a["fuel_consumed"] == 0.25 and a["tank_consumed"] == 0.5
    assert (a["battery_soc_max"], a["battery_soc_min"], a["battery_soc_delta"]) == (90, 82, 8)
    assert a["distance"] == 2.5
    assert (a["speed_max"], a["speed_avg"]) == (60, 40)
    assert a["electric_range_consumed"] == 3
    assert (a["start_latitude"], a["start_longitude"]) == (38.625, -121.5)
    assert (a["end_latitude"], a["end_longitude"]) == (38.25, -121.25)
    assert a["start_lat_long"] == "38.625000,-121.500000"
    assert a["end_lat_long"] == "38.250000,-121.250000"
    assert b["start_time"] == at(80.5) and b["end_time"] == at(200.25)
    assert b["duration"] == pytest.approx(1.995833, abs=1e-6)
    assert b["fuel_consumed"] is None and b["distance"] is None and b["battery_soc_max"] is None
    assert (b["speed_max"], b["speed_avg"]) == (30, 20)
    assert b["start_latitude"] is None and b["start_lat_long"] is None


def test_golden_stops(golden_events):
    s = by_vehicle(stops(typed_samples(golden_events)))
    a, b = s["A"], s["B"]
    assert a["start_time"] == at(120) and a["end_time"] == at(600)
    assert a["duration"] == 8.0
    assert a["charged"] is True and a["highest_charge_level"] == 2
    assert a["charge_completed"] is True and a["charge_fault"] is False
    assert (a["latitude"], a["longitude"], a["lat_long"]) == (38.25, -121.25, "38.250000,-121.250000")
    assert b["start_time"] == at(50) and b["end_time"] == at(80.5)
    assert b["duration"] == pytest.approx(0.508333, abs=1e-6)
    assert b["charged"] is False and b["highest_charge_level"] == 0
    assert b["charge_completed"] is False and b["charge_fault"] is True
    assert b["latitude"] is None and b["lat_long"] is None


def test_reports_from_stored_samples_read_only_their_signals(spark, golden_events, tmp_path):
    samples_dir, _ = write_typed_samples(golden_events, f"{tmp_path}/store")
    stored = spark.read.parquet(samples_dir)
    plan = CATALOG.select_signals(stored, TRIP_SIGNALS)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[signal#\d+ IN ", plan)

    report = trips_report(spark, "unused", f"{tmp_path}/reports", "202501010000", samples_dir)
    assert (tmp_path / "reports" / "Report_202501010000" / "trips").is_dir()
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(report) == rows(trips(typed_samples(golden_events)))
    stops_report(spark, "unused", f"{tmp_path}/reports", "202501010000", samples_dir)
    again = stops_report(spark, "unused", f"{tmp_path}/reports", "202501010000", samples_dir)
    assert rows(again) == rows(stops(typed_samples(golden_events))), "a report with the same label is replaced"
