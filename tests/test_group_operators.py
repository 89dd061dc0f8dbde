"""Overlaps, medians, prices and carried values against plain Python on made-up rows."""

from __future__ import annotations

import datetime
import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import at
from wattrail.operators import medians
from wattrail.operators.overlap import peak_overlap
from wattrail.operators.prices import with_price
from wattrail.operators.sequence import fill_forward
from wattrail.plans import quality


def test_peak_overlap(spark):
    rng = random.Random(2)
    spans = [(k, t := rng.randrange(20000), t + rng.choice([0, 1, 50, 9000])) for k in "ab" for _ in range(150)]
    spans += [("c", 5, 5), ("d", 0, 10), ("d", 10, 20), (None, 0, 9), (None, 1, 2)]
    df = spark.createDataFrame([(k, at(s), at(e)) for k, s, e in spans], "k string, start_time timestamp, end_time timestamp")
    found = {r["k"]: r["peak"] for r in peak_overlap(df, ["k"], bucket_seconds=600).collect()}
    under_way = lambda k, t: sum(x == k and s <= t < e for x, s, e in spans)
    assert found == {k: max(under_way(k, s) for x, s, _ in spans if x == k) for k in ("a", "b", "c", "d", None)}
    assert found["c"] == 0 and found["d"] == 1 and found[None] == 2


@pytest.mark.parametrize("misleading", [False, True])
def test_exact_medians(spark, monkeypatch, misleading):
    if misleading:  # a sketch that misses the middle
        monkeypatch.setattr(medians.F, "percentile_approx", lambda *_: F.array(F.max("x"), F.max("x")))
    rng = random.Random(3)
    rows = [(k, rng.choice([None, 1.0, rng.random() * 9, rng.gauss(0, 1)]), None) for k in ("a", "b", None) for _ in range(3001)]
    rows += [("c", None, None), ("d", 4.0, 1.0), ("d", 2.0, None)]
    found = medians.exact_medians(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], ["x", "y"]).collect()
    want = {k: statistics.median([x for a, x, _ in rows if a == k and x is not None] or [0]) for k in ("a", "b", "d", None)}
    assert {r["k"]: r["x"] for r in found} == want | {"c": None}
    assert {r["k"]: r["y"] for r in found if r["y"] is not None} == {"d": 1.0}


def test_price_in_force(spark):
    prices = [("gas", at(10 * i), float(i)) for i in range(1, 40)] * 2 + [("dc", at(0), 7.0)]
    df = spark.createDataFrame([(e, at(t)) for e in ("gas", "dc", "none", None) for t in (0, 9, 10, 11, 255, 999)] + [("dc", None)],
                               "energy string, t timestamp")
    found = with_price(df, spark.createDataFrame(prices, "energy string, valid_from timestamp, price double"), F.col("energy"), F.col("t"))
    for r in found.collect():
        valid = [(v, p) for e, v, p in prices if e == r["energy"] and r["t"] and v <= r["t"]]
        assert r["price"] == (max(valid)[1] if valid else None)


def test_fill_forward(spark):
    rng = random.Random(4)
    rows = [(k, t, rng.choice([None, None, 1, 2]), rng.choice([None] * 9 + [3])) for k in "ab" for t in range(0, 9000, 300)]
    df = spark.createDataFrame([(k, at(t), a, b) for k, t, a, b in rows], "k string, t timestamp, a int, b int")
    found = {(r["k"], r["t"]): (r["a"], r["b"]) for r in fill_forward(df, ["k"], "t", ["a", "b"], bucket_seconds=1000).collect()}
    for k in "ab":
        last = [None, None]
        for _, t, *values in (r for r in rows if r[0] == k):
            last = [v if v is not None else old for v, old in zip(values, last)]
            assert found[k, at(t)] == tuple(last)


EVENTS = "vehicle_id string, event_time timestamp, signal string, value string, source_file string"


def test_copies_are_grouped_in_even_parts(spark):
    time = datetime.datetime(2025, 2, 3)
    events = spark.createDataFrame([("A", time, "speed", None, "f")] * 3 + [("A", time, "speed", "1", "f")], EVENTS)
    found = quality._copies(events)
    assert sorted((r["value"] or "", r["n_copies"]) for r in found.collect()) == [("", 3), ("1", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and "RebalancePartitions" not in plan


def test_more_rows_are_grouped_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_ROWS", 10, raising=False)
    time = datetime.datetime(2025, 2, 3)
    events = spark.createDataFrame([("A", time, "speed", str(i % 50), "f") for i in range(200)], EVENTS)
    found = quality._copies(events)
    assert found.rdd.getNumPartitions() == 21
    assert sorted((int(r["value"]), r["n_copies"]) for r in found.collect()) == [(i, 4) for i in range(50)]
