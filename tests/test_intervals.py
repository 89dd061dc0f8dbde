"""State intervals and the matching of samples to intervals, against brute force on made-up fleets."""

from __future__ import annotations

import random

from conftest import EVENT_SCHEMA, at
from wattrail.operators.intervals import assign_to_intervals, state_intervals
from wattrail.operators.sequence import ordinal, with_neighbour
from wattrail.operators.typed import typed_samples

STATES = ["off", "accessory", "run", "start", "RUN"]


def _fleet(seed=7, vehicles=3, n=120):
    rnd = random.Random(seed)
    rows = []
    for v in range(vehicles):
        for _ in range(n):
            t = rnd.choice([rnd.randint(0, 20000) + rnd.choice([0, 0.25, 0.5]), 0, 7200, 7200.5])
            rows.append((f"V{v}", at(t), "ignition_status", rnd.choice(STATES), "f"))
            rows.append((f"V{v}", at(t + rnd.choice([0, 0.4, 1.7, 3600])), "vehicle_speed", str(rnd.randint(0, 90)), "f"))
    rows += rows[:15]  # exact repeats
    return rows


def _brute_runs(points):
    """Runs from the sorted distinct (time, code) points of one vehicle."""
    pts = sorted(set(points))
    runs = []
    for t, c in pts:
        if not runs or runs[-1][1] != c:
            runs.append([t, c, None])
    for i in range(len(runs) - 1):
        runs[i][2] = runs[i + 1][0]
    return runs


def test_intervals_equal_brute_force(spark):
    rows = _fleet()
    s = typed_samples(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = {(r["vehicle_id"], r["start_time"], r["value_code"], r["end_time"])
           for r in state_intervals(s, ["IgnitionRunStatus"], bucket_seconds=600).collect()}
    codes = {"off": 1, "accessory": 2, "run": 3, "start": 4}
    want = set()
    for v in {r[0] for r in rows}:
        pts = [(r[1], codes.get(r[3], 0)) for r in rows if r[0] == v and r[2] == "ignition_status"]
        want |= {(v, t, c, e) for t, c, e in _brute_runs(pts)}
    assert got == want


def test_assignment_equals_brute_force_range_test(spark):
    rows = _fleet(seed=11)
    s = typed_samples(spark.createDataFrame(rows, EVENT_SCHEMA))
    iv = state_intervals(s, ["IgnitionRunStatus"], bucket_seconds=900)
    speed = s.filter("signal = 'VehicleSpeed'")
    got = sorted((r["vehicle_id"], r["event_time"], r["value_num"], r["interval_start"], r["interval_code"])
                 for r in assign_to_intervals(speed, iv, ["vehicle_id", "event_time", "value_num"], 900).collect())
    ivs = iv.filter("end_time is not null").collect()
    want = []
    for r in speed.collect():
        whole = r["event_time"].replace(microsecond=0)
        for i in ivs:
            if i["vehicle_id"] == r["vehicle_id"] and i["start_time"] <= whole <= i["end_time"]:
                want.append((r["vehicle_id"], r["event_time"], r["value_num"], i["start_time"], i["value_code"]))
    assert got == sorted(want)


def test_neighbour_and_ordinal_ignore_bucket_width(spark):
    rows = _fleet(seed=3)
    s = typed_samples(spark.createDataFrame(rows, EVENT_SCHEMA)).select("vehicle_id", "signal", "event_time",
                                                                        "value_num", "value_code")
    a = ordinal(s, ["vehicle_id", "signal"], ["event_time", "value_num", "value_code"], "event_time", "seq", 60)
    b = ordinal(s, ["vehicle_id", "signal"], ["event_time", "value_num", "value_code"], "event_time", "seq", 86400)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == s.count()
    p1 = with_neighbour(s.distinct(), ["vehicle_id", "signal"], ["event_time", "value_num", "value_code"],
                        ["event_time"], "event_time", bucket_seconds=60)
    p2 = with_neighbour(s.distinct(), ["vehicle_id", "signal"], ["event_time", "value_num", "value_code"],
                        ["event_time"], "event_time", bucket_seconds=100000)
    assert sorted(map(tuple, p1.collect())) == sorted(map(tuple, p2.collect()))
