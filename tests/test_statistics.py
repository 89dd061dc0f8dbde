"""Statistics of the golden fleet against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import at
from wattrail.functions.text import integer_numeral
from wattrail.functions.timecols import minutes_between, seconds_between, whole_seconds_between
from wattrail.operators import stats
from wattrail.operators.gps import gps_endpoints
from wattrail.operators.typed import typed_samples


@pytest.fixture(scope="module")
def samples(golden_events):
    return typed_samples(golden_events)


def test_resampled_means(samples):
    found = stats.resample(samples, signals=["VehicleSpeed"]).collect()
    assert sorted((r["vehicle_id"], r["bucket_time"], r["mean"], r["n_samples"]) for r in found) == [
        ("A", at(0), 20, 1), ("A", at(60), 60, 1), ("B", at(60), 54.5, 2), ("B", at(180), 30, 1)]


def test_bands_overlap_and_count(spark, samples):
    bands = spark.createDataFrame([("slow", "VehicleSpeed", 0.0, 20.0), ("any", "VehicleSpeed", 0.0, 100.0), ("any", "VehicleSpeed", 0.0, 100.0),
                                   ("none", "VehicleSpeed", 50.0, 40.0)], "band_name string, signal string, min_value double, max_value double")
    found = stats.band_counts(samples, bands).collect()
    assert sorted((r["vehicle_id"], r["band_name"], r["n_samples"], round(r["share"], 3)) for r in found) == [
        ("A", "any", 2, 1), ("A", "slow", 1, 0.5), ("B", "any", 3, 1), ("B", "slow", 1, 0.333)]


def test_endpoints_of_a_trace(samples):
    r, = gps_endpoints(samples).collect()
    assert tuple(r) == ("A", at(0), 38.625, -121.5, at(180), 38.25, -121.25)


def test_times_between_and_numerals(spark):
    row = spark.createDataFrame([(at(80.5), at(200.25))], "a timestamp, b timestamp").select(
        whole_seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("a"), F.col("b")), minutes_between(F.col("b"), F.col("a"))).first()
    assert tuple(row) == (119, 119.75, pytest.approx(-119.75 / 60))
    texts = spark.createDataFrame([(" 42 ",), ("-7",), ("3.7",), ("",), ("1e3",), (None,)], "t string")
    assert [r[0] for r in texts.select(integer_numeral(F.col("t"))).collect()] == [42, -7, None, None, None, None]


def test_matrix_deals_samples_out_before_it_groups_them(samples, monkeypatch):
    plans, keep = [], stats.materialize
    monkeypatch.setattr(stats, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    assert stats.matrix(samples).count() == samples.select("vehicle_id", stats.resample_bucket(F.col("event_time"), 60)).distinct().count()
    lines = plans[0].splitlines()
    first = lambda name: next(i for i, line in enumerate(lines) if name in line)
    assert first("Aggregate") < first("RebalancePartitions")
