"""Typing rules of the event store, with odd values made up for the test."""

from __future__ import annotations

from conftest import EVENT_SCHEMA, at
from wattrail.operators.typed import classify_events, decode_enum_codes, typed_samples


def _rows(values):
    return [("V", at(i), wire, value, "f") for i, (wire, value) in enumerate(values)]


def test_numbers_enums_and_reasons(spark):
    cases = [("vehicle_speed", " 42 "), ("vehicle_speed", "1e3"), ("vehicle_speed", "NaN"), ("vehicle_speed", "inf"),
             ("vehicle_speed", "12,5"), ("vehicle_speed", "0x1F"), ("vehicle_speed", ""), ("vehicle_speed", None),
             ("ignition_status", "run"), ("ignition_status", "RUN"), ("ignition_status", " run"),
             ("ignition_status", "3"), ("Vehicle_Speed", "5"), ("odometer ", "5"), ("vehicle_speed", "1e400")]
    df = classify_events(spark.createDataFrame(_rows(cases), EVENT_SCHEMA)).orderBy("event_time").collect()
    got = [(r["value_num"], r["value_code"], r["reason"]) for r in df]
    assert got == [(42.0, None, None), (1000.0, None, None), (None, None, "bad_number"), (None, None, "bad_number"),
                   (None, None, "bad_number"), (None, None, "bad_number"), (None, None, "bad_number"),
                   (None, None, "null_value"), (None, 3, None), (None, 0, None), (None, 0, None), (None, 0, None),
                   (None, None, "unknown_signal"), (None, None, "unknown_signal"), (None, None, "bad_number")]


def test_typed_and_rejects_partition_the_input(spark):
    cases = [("vehicle_speed", "abc"), ("vehicle_speed", "7"), ("charger_type", "DC_Fast_Charging"),
             ("tire_pressure_fl", "30"), ("battery_level", None)]
    ev = spark.createDataFrame(_rows(cases) * 2, EVENT_SCHEMA)
    c = classify_events(ev)
    assert c.filter("reason is null").count() + c.filter("reason is not null").count() == ev.count()
    assert typed_samples(ev).count() == 4


def test_decode_law(spark):
    cases = [("charger_type", "DC_Fast_Charging"), ("charger_type", "dc"), ("engine_start", "off")]
    dec = decode_enum_codes(typed_samples(spark.createDataFrame(_rows(cases), EVENT_SCHEMA))).orderBy("event_time")
    assert [(r["value_code"], r["label"]) for r in dec.collect()] == [(4, "DC_Fast_Charging"), (0, None), (1, "off")]
