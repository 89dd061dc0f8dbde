"""Fleet jobs over the shared tables against plain pandas, given the trip and stop reports and the typed samples."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from wattrail.operators.typed import typed_samples
from wattrail.plans import energy, fleet, procurement, store, utilisation
from wattrail.plans.reports import stops, trips
from wattrail.sources.tables import read_events, read_table

SCALE = "sf0.001"
LITRES = 3.785411784


@pytest.fixture(scope="module")
def root():
    return data_dir(SCALE)


@pytest.fixture(scope="module")
def samples(spark, root):
    return typed_samples(read_events(spark, root)).toPandas()


@pytest.fixture(scope="module")
def table(spark, root):
    return lambda name: read_table(spark, root, name).toPandas().drop_duplicates()


@pytest.fixture(scope="module")
def price(table):
    prices = table("energy_prices").sort_values("valid_from")

    def at(energy_name, time):
        valid = prices[(prices["energy"] == energy_name) & (prices["valid_from"] <= time)]
        return valid["price"].iloc[-1] if len(valid) else math.nan
    return at


@pytest.fixture(scope="module")
def trip_rows(spark, root, table):
    report = trips(typed_samples(read_events(spark, root))).toPandas()
    return report.merge(table("fleet_vehicles")[["vehicle_id", "model_id"]], how="left").merge(table("model_energy"), on="model_id", how="left")


def same(a, b) -> bool:
    return pd.isna(a) and pd.isna(b) or a == b or isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9)


def median(values):
    known = [v for v in values if not pd.isna(v)]
    return statistics.median(known) if known else math.nan


def check(found, want: dict, keys: list[str]) -> None:
    """``want`` maps key tuples to their other columns; NULL keys are None."""
    clean = lambda v: None if pd.isna(v) else v
    rows = {tuple(clean(r[k]) for k in keys): r for r in found.toPandas().to_dict("records")}
    assert rows.keys() == want.keys() and want
    for key, columns in want.items():
        for name, value in columns.items():
            assert same(rows[key][name], value), (key, name, rows[key][name], value)


def test_minute_matrix(spark, root, samples):
    minute = lambda t: (t.dt.floor("s") + pd.Timedelta(seconds=30)).dt.floor("60s")
    s = samples.assign(minute=minute(samples["event_time"])).sort_values(["event_time", "value_code"])
    want, names = {}, {"speed": "VehicleSpeed", "soc": "BatterySOC"}
    for vehicle, own in s.groupby("vehicle_id"):
        state = {"IgnitionRunStatus": math.nan, "EngineStatus": math.nan}
        for at, rows in own.groupby("minute"):
            for name in state:
                codes = rows.loc[rows["signal"] == name, "value_code"]
                state[name] = max(codes.iloc[-1] - 1, 0) if len(codes) else state[name]
            mean = {k: rows.loc[rows["signal"] == v, "value_num"].mean() for k, v in names.items()}
            want[vehicle, at] = {"vehicle_speed": mean["speed"], "battery_soc": mean["soc"],
                                 "ignition_run_status": state["IgnitionRunStatus"], "engine_status": state["EngineStatus"]}
    check(store.minute_matrix(spark, root), want, ["vehicle_id", "minute"])


def test_refuel_events(spark, table, price):
    root = data_dir("sf0.01")  # the smallest tables hold no refuelling
    samples = typed_samples(read_events(spark, root)).where("signal = 'FuelLevel'").toPandas()
    tanks = read_table(spark, root, "fleet_vehicles").toPandas().merge(table("model_energy"), on="model_id").set_index("vehicle_id")["tank_gallons"]
    s = samples[(samples["signal"] == "FuelLevel") & samples["value_num"].between(0, 100) & samples["event_time"].between("2000", "2026")]
    want = {}
    for vehicle, own in s.sort_values(["event_time", "value_num"]).groupby("vehicle_id"):
        levels = list(zip(own["event_time"], own["value_num"]))
        for (_, before), (time, after) in zip(levels, levels[1:]):
            if after - before >= 10:
                gallons = (after - before) / 100 * tanks.get(vehicle, math.nan)
                want[vehicle, time, after] = {"level_before": before, "gallons": gallons, "cost": gallons * price("gasoline", time)}
    check(energy.refuel_events(spark, root), want, ["vehicle_id", "refuel_time", "level_after"])


def test_trip_efficiency(spark, root, trip_rows):
    ratio = lambda per: (trip_rows["distance"] / trip_rows[per]).where(trip_rows[per] > 0)
    t = trip_rows.assign(fuel=ratio("fuel_consumed"), soc=ratio("battery_soc_delta"), model=trip_rows["model_id"].fillna(""))
    typical = t.groupby("model")[["fuel", "soc"]].agg(median)
    want = {(r.vehicle_id, r.start_time): {"distance_per_fuel": r.fuel, "distance_per_soc": r.soc, "model_distance_per_fuel": typical["fuel"][r.model],
                                           "model_distance_per_soc": typical["soc"][r.model]} for r in t.itertuples()}
    check(procurement.trip_efficiency(spark, root), want, ["vehicle_id", "start_time"])


def test_model_running_costs(spark, root, trip_rows, price, tmp_path):
    fuel = [r.fuel_consumed / LITRES * price("gasoline", r.start_time) for r in trip_rows.itertuples()]
    power = [r.battery_soc_delta / 100 * r.battery_kwh * price("electric_l2", r.start_time) for r in trip_rows.itertuples()]
    t = trip_rows.assign(fuel=fuel, power=power)
    t["both"] = t[["fuel", "power"]].sum(axis=1, min_count=1)
    want = {}
    for model, own in t.groupby(t["model_id"].fillna("")):
        driven = own[own["distance"] > 0]
        rate = lambda c: median(100 * driven[c] / driven["distance"])
        want[model or None,] = {"n_vehicles": own["vehicle_id"].nunique(), "n_trips": len(own), "fuel_per_100km": rate("fuel"),
                                "electricity_per_100km": rate("power"), "total_per_100km": rate("both")}
    check(procurement.model_running_costs(spark, root, str(tmp_path)), want, ["model_id"])
    written = spark.read.parquet(f"{tmp_path}/trip_costs").toPandas()
    assert len(written) == len(t) and math.isclose(written["fuel_cost"].sum(), np.nansum(fuel))


def test_electrification_report(spark, root, table, price):
    types = table("vehicle_models").drop_duplicates("model_id").set_index("model_id")["vehicle_type"]
    register = table("fleet_vehicles")
    vehicles = set(register.loc[register["model_id"].map(types).isin(["ICEV", "HEV"]), "vehicle_id"])
    days = fleet.daily_vehicle_summary(spark, root).toPandas()
    sheets = table("model_energy").dropna(subset=["battery_kwh", "km_per_kwh"])
    want = {}
    for vehicle, own in days[days["vehicle_id"].isin(vehicles) & (days["distance"] > 0)].groupby("vehicle_id"):
        for m in sheets[sheets["model_id"].map(types) == "BEV"].itertuples():
            covered = own[own["distance"] <= m.battery_kwh * m.km_per_kwh]
            rows = [(r.fuel_consumed / LITRES * price("gasoline", pd.Timestamp(r.day)), r.distance / m.km_per_kwh * price("electric_l2", pd.Timestamp(r.day)))
                    for r in covered.itertuples()]
            known = [r for r in rows if not any(map(pd.isna, r))]
            want[vehicle, m.model_id] = {"n_days": len(own), "n_days_covered": len(covered), "fuel_cost": median([r[0] for r in known]),
                                         "electric_cost": median([r[1] for r in known])}
    check(procurement.electrification_report(spark, root), want, ["vehicle_id", "candidate_model_id"])


def months_of(spark, root, report):
    """The report of each month's events alone."""
    events = read_events(spark, root).where("event_time between '2000-01-01' and '2026-01-01'")
    for (month,) in events.selectExpr("trunc(event_time, 'month') m").distinct().collect():
        rows = report(typed_samples(events.where(f"trunc(event_time, 'month') = '{month}'"))).toPandas()
        yield month, rows


def busiest(rows) -> int:
    """Most distinct vehicles at one instant."""
    return max((rows.loc[(rows["start_time"] <= t) & (t < rows["end_time"]), "vehicle_id"].nunique() for t in rows["start_time"]), default=0)


def test_fleet_utilisation(spark, root, table, tmp_path):
    register = table("fleet_vehicles").assign(department=lambda d: d["department"].str.strip(" ").str.lower().fillna(""))
    logs = table("log_files")["file_path"].str.extract(r"^ingest/([^/]+)/(?:.+/)?[^/]*\.gz$")[0]
    own = register.set_index("vehicle_id")["department"]
    want = {}
    for month, rows in months_of(spark, root, trips):
        for name, used in rows.groupby(rows["vehicle_id"].map(own).fillna("")):
            members = register[register["department"] == name]
            want[name or None, month] = {
                "n_registered": len(members), "n_reporting": int(members["vehicle_id"].isin(logs).sum()), "n_used": used["vehicle_id"].nunique(),
                "driving_minutes": used["duration"].sum(), "peak_in_use": busiest(used)}
    check(utilisation.fleet_utilisation(spark, root, str(tmp_path)), want, ["department", "month"])


def test_station_load(spark, root, table):
    stations = table("charging_stations").dropna(subset=["latitude", "longitude"])

    def nearest(lat, lon):
        a, b = np.radians(stations["latitude"]), np.radians(lat)
        h = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(stations["longitude"] - lon) / 2) ** 2
        km = 2 * 6371.0 * np.arcsin(np.sqrt(h))
        found = stations.assign(km=km).sort_values(["km", "station_id"]).iloc[0]
        return found["station_id"] if found["km"] <= 3 else None

    want = {}
    for month, rows in months_of(spark, root, stops):
        rows = rows[rows["charged"] & rows["latitude"].notna() & rows["longitude"].notna()]
        for station, here in rows.groupby(pd.Series([nearest(r.latitude, r.longitude) for r in rows.itertuples()], rows.index, dtype=object)):
            ports = stations.loc[stations["station_id"] == station, "ports"].iloc[0]
            want[station, month] = {"n_stops": len(here), "n_vehicles": here["vehicle_id"].nunique(), "peak_vehicles": busiest(here),
                                    "ports": ports, "crowded": busiest(here) > ports}
    check(utilisation.station_load(spark, root, radius_km=3), want, ["station_id", "month"])


def test_battery_health(spark, root, samples, table):
    s = samples[samples["event_time"].between("2000-01-01", "2026-01-01")]
    of = lambda signal: s[s["signal"] == signal][["vehicle_id", "event_time", "value_num"]].sort_values(["event_time", "value_num"])
    ranges, charge = of("ElectricRange"), of("BatterySOC")
    pairs = pd.merge_asof(ranges[ranges["value_num"] >= 0], charge[(charge["value_num"] > 0) & (charge["value_num"] <= 100)],
                          on="event_time", by="vehicle_id", tolerance=pd.Timedelta(seconds=300), suffixes=("", "_charge")).dropna()
    pairs["full"] = pairs["value_num"] / pairs["value_num_charge"] * 100
    pairs["month"] = pairs["event_time"].dt.date.map(lambda d: d.replace(day=1))
    pairs = pairs.merge(table("fleet_vehicles")[["vehicle_id", "model_id"]], how="left")
    typical = pairs.groupby("model_id")["full"].median()
    want = {}
    for (vehicle, month), rows in pairs.groupby(["vehicle_id", "month"]):
        model = typical.get(rows["model_id"].iloc[0], math.nan)
        want[vehicle, month] = {"n_pairs": len(rows), "full_range": rows["full"].median(), "model_full_range": model,
                                "health": rows["full"].median() / model if model else math.nan}
    check(fleet.battery_health(spark, root), want, ["vehicle_id", "month"])
