"""Parsing landing-zone log lines; the broken and odd lines are made up for the test."""

from __future__ import annotations

import datetime

from wattrail.functions import text

LINES = [
    '{"name":"vehicle_speed","value":20.50,"timestamp":1700000040.5}',
    '{"timestamp":"1700000040.5","name":"ignition_status","value":"RUN","unit":"raw"}',
    '{"name":"vehicle_speed","value":"abc","timestamp":1745712001000}',
    '', '{"name":"a"', '{}', '[1]', 'null',
    '{"name":"vehicle_speed","value":null,"timestamp":1}',
    '{"name":"vehicle_speed","value":3,"timestamp":"soon"}',
    '  {"name":"brake","value":true,"timestamp":9999999999}  ',
    '{"name":"odometer","value":10,"timestamp":10000000000}',
]


FLOAT_WIRES = {"electric_range", "range_per_charge_available", "vehicle_speed", "fuel_consumed_since_restart",
               "odometer", "latitude", "longitude", "fuel_level", "engine_speed", "battery_level"}


def _python_reason(line):
    """The same rules written with Python's json module, line by line."""
    import json
    import math
    import re
    dec = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    try:
        o = json.loads(line.strip())
    except ValueError:
        return "not_json", None
    if not isinstance(o, dict):
        return "not_json", None
    if any(o.get(k) is None for k in ("name", "value", "timestamp")):
        return "missing_field", None
    ts = o["timestamp"]
    if isinstance(ts, bool) or not (isinstance(ts, (int, float)) or (isinstance(ts, str) and dec.match(ts))):
        return "bad_timestamp", None
    v = o["value"]
    if isinstance(v, bool):
        text = "true" if v else "false"
    elif isinstance(v, (int, float)):
        text = re.search(r'"value"\s*:\s*(-?[0-9][0-9.eE+-]*)', line).group(1)
    elif isinstance(v, str):
        text = v
    else:
        text = json.dumps(v, separators=(",", ":"))
    if o["name"] in FLOAT_WIRES:
        s = text.strip(" \t\n\r\f\v")
        if not (dec.match(s) and math.isfinite(float(s))):
            return "bad_value", text
    return None, text


def test_a_final_line_break_makes_a_string_unsafe(spark):
    df = spark.createDataFrame([("Eco",), ("Eco\n",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(text.is_safe_string(df["text"])).collect()] == [True, False, False, False]
