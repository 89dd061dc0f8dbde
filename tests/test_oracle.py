"""The trip report against its DuckDB reference SQL on the shared test tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from wattrail.operators.typed import typed_samples
from wattrail.plans.reports import TRIPS_SQL, trips
from wattrail.sources.tables import read_events


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_trips_match_reference_sql(spark, scale):
    root = data_dir(scale)
    got = trips(typed_samples(read_events(spark, root))).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW signal_events AS SELECT * FROM '{root}/signal_events.parquet'")
    want = con.execute(TRIPS_SQL).df()
    want["start_time"] = pd.to_datetime(want["start_time"]).dt.tz_convert("UTC").dt.tz_localize(None)
    got["start_time"] = pd.to_datetime(got["start_time"])
    assert len(got) == len(want) > 0
    m = got.merge(want, on=["vehicle_id", "start_time"], suffixes=("", "_sql"))
    assert len(m) == len(got)
    for col in ["duration", "fuel_consumed", "tank_consumed", "battery_soc_max", "battery_soc_min", "distance",
                "speed_max", "speed_avg", "electric_range_consumed", "start_latitude", "start_longitude",
                "end_latitude", "end_longitude"]:
        a, b = m[col].astype(float), m[col + "_sql"].astype(float)
        same = ((a - b).abs() <= 1e-9 * (1 + b.abs())) | (a.isna() & b.isna())
        assert same.all(), (col, m.loc[~same, ["vehicle_id", "start_time", col, col + "_sql"]].head())
