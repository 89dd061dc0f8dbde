"""The trip and stop reports: one fleet-wide plan each, not one query per vehicle or interval.

Trips are closed ignition ``run`` intervals, stops closed ``off`` intervals. Samples
are matched to intervals with :func:`assign_to_intervals` (whole-second rule, both
ends included), then measured with conditional aggregation. The trip's start and
end positions come from its own 60-second GPS trace, so trips aggregate in two
levels: per (trip, GPS bucket), then per trip.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import (CATALOG, CHARGE_STATUS, CHARGER, IGNITION_OFF, IGNITION_RUN, Catalog)
from wattrail.functions.geo import lat_long_label
from wattrail.functions.timecols import minutes_between, resample_bucket
from wattrail.operators.intervals import assign_to_intervals, ignition_intervals
from wattrail.operators.sequence import DEFAULT_BUCKET_SECONDS
from wattrail.operators.typed import typed_samples
from wattrail.session import materialize, output_dir
from wattrail.sources.tables import read_events

TRIP_SIGNALS = ("FuelSinceRestart", "FuelLevel", "BatterySOC", "Odometer", "VehicleSpeed", "ElectricRange",
                "Latitude", "Longitude")
STOP_SIGNALS = (CHARGER, CHARGE_STATUS, "Latitude", "Longitude")

TRIP_COLUMNS = ("vehicle_id", "start_time", "end_time", "duration", "fuel_consumed", "tank_consumed",
                "battery_soc_max", "battery_soc_min", "battery_soc_delta", "distance", "speed_max", "speed_avg",
                "electric_range_consumed", "start_latitude", "start_longitude", "end_latitude", "end_longitude",
                "start_lat_long", "end_lat_long")
STOP_COLUMNS = ("vehicle_id", "start_time", "end_time", "duration", "charged", "charge_completed",
                "highest_charge_level", "charge_fault", "latitude", "longitude", "lat_long")


REPORT_SIGNALS = tuple(dict.fromkeys(TRIP_SIGNALS + STOP_SIGNALS))


def matched_samples(samples: DataFrame, intervals: DataFrame, signals=REPORT_SIGNALS,
                    codes=(IGNITION_RUN, IGNITION_OFF), bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    include_empty: bool = True, catalog: Catalog = CATALOG) -> DataFrame:
    """Samples of the named signals matched to the ignition intervals of the given codes."""
    needed = catalog.select_signals(samples, signals)
    runs = intervals.select("vehicle_id", "start_time", "end_time", "value_code")
    a = assign_to_intervals(needed, runs, ["vehicle_id", "signal", "event_time", "value_num", "value_code"],
                            bucket_seconds, include_empty=include_empty)
    return a.filter(F.col("interval_code").isin(list(codes)))


def bucket_measures(matched: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Partial measures per (interval, 60-second GPS bucket): the first of two aggregation levels."""
    sig, v, code = F.col("signal"), F.col("value_num"), F.col("value_code")
    charger_labels = catalog[CHARGER].labels
    status_labels = catalog[CHARGE_STATUS].labels
    l1, l2, dc = (charger_labels.index(x) + 1 for x in ("AC_Level1_120v", "AC_Level2_120v", "DC_Fast_Charging"))
    done, fault = (status_labels.index(x) + 1 for x in ("ChargeComplete", "Faulted"))
    is_charger, is_status = sig == CHARGER, sig == CHARGE_STATUS
    level = (F.when(is_charger & (code == dc), 3).when(is_charger & (code == l2), 2)
             .when(is_charger & (code == l1), 1).otherwise(0))

    def of(name):
        return F.when(sig == name, v)

    return (matched.groupBy("vehicle_id", "interval_start", "interval_end", "interval_code",
                            resample_bucket(F.col("event_time"), 60, "nearest").alias("gps_bucket"))
            .agg(F.max(of("FuelSinceRestart")).alias("fuel_max"),
                 F.max(of("FuelLevel")).alias("tank_max"), F.min(of("FuelLevel")).alias("tank_min"),
                 F.max(of("BatterySOC")).alias("soc_max"), F.min(of("BatterySOC")).alias("soc_min"),
                 F.count(of("BatterySOC")).alias("soc_n"),
                 F.max(of("Odometer")).alias("odo_max"), F.min(of("Odometer")).alias("odo_min"),
                 F.max(of("VehicleSpeed")).alias("speed_max"), F.sum(of("VehicleSpeed")).alias("speed_sum"),
                 F.count(of("VehicleSpeed")).alias("speed_n"),
                 F.max(of("ElectricRange")).alias("range_max"), F.min(of("ElectricRange")).alias("range_min"),
                 F.sum(of("Latitude")).alias("lat_sum"), F.count(of("Latitude")).alias("lat_n"),
                 F.sum(of("Longitude")).alias("lon_sum"), F.count(of("Longitude")).alias("lon_n"),
                 F.max(level).alias("charge_level"),
                 F.bool_or(is_status & (code == done)).alias("completed"),
                 F.bool_or(is_status & (code == fault)).alias("faulted")))


def interval_measures(per_bucket: DataFrame) -> DataFrame:
    """Trip and stop measures per interval, from the per-bucket partials.

    Start and end positions are the first and last bucket having both coordinates
    (bucket means); stop positions are plain means over all the stop's samples.
    """
    lat = F.try_divide(F.col("lat_sum"), F.col("lat_n"))
    lon = F.try_divide(F.col("lon_sum"), F.col("lon_n"))
    has_fix = (F.col("lat_n") > 0) & (F.col("lon_n") > 0)
    point = F.struct(lat.alias("lat"), lon.alias("lon"))
    fix_time = F.when(has_fix, F.col("gps_bucket"))
    return (per_bucket.groupBy("vehicle_id", "interval_start", "interval_end", "interval_code")
            .agg(F.max("fuel_max").alias("fuel_consumed"),
                 (F.max("tank_max") - F.min("tank_min")).alias("tank_consumed"),
                 F.max("soc_max").alias("battery_soc_max"), F.min("soc_min").alias("battery_soc_min"),
                 F.sum("soc_n").alias("soc_n"),
                 (F.max("odo_max") - F.min("odo_min")).alias("distance"),
                 F.max("speed_max").alias("speed_max"),
                 F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("speed_avg"),
                 (F.max("range_max") - F.min("range_min")).alias("electric_range_consumed"),
                 F.min_by(point, fix_time).alias("first_fix"), F.max_by(point, fix_time).alias("last_fix"),
                 F.try_divide(F.sum("lat_sum"), F.sum("lat_n")).alias("latitude"),
                 F.try_divide(F.sum("lon_sum"), F.sum("lon_n")).alias("longitude"),
                 F.max("charge_level").alias("charge_level"),
                 F.bool_or("completed").alias("completed"), F.bool_or("faulted").alias("faulted")))


def trip_rows(measures: DataFrame) -> DataFrame:
    t = measures.filter(F.col("interval_code") == IGNITION_RUN)
    return t.select(
        "vehicle_id", F.col("interval_start").alias("start_time"), F.col("interval_end").alias("end_time"),
        minutes_between(F.col("interval_start"), F.col("interval_end")).alias("duration"),
        "fuel_consumed", "tank_consumed", "battery_soc_max", "battery_soc_min",
        (F.col("battery_soc_max") - F.col("battery_soc_min")).alias("battery_soc_delta"),
        "distance", "speed_max", "speed_avg", "electric_range_consumed",
        F.col("first_fix.lat").alias("start_latitude"), F.col("first_fix.lon").alias("start_longitude"),
        F.col("last_fix.lat").alias("end_latitude"), F.col("last_fix.lon").alias("end_longitude"),
        lat_long_label(F.col("first_fix.lat"), F.col("first_fix.lon")).alias("start_lat_long"),
        lat_long_label(F.col("last_fix.lat"), F.col("last_fix.lon")).alias("end_lat_long"))


def stop_rows(measures: DataFrame, with_battery: bool = False) -> DataFrame:
    s = measures.filter(F.col("interval_code") == IGNITION_OFF)
    lvl = F.coalesce(F.col("charge_level"), F.lit(0)).cast("long")
    extra = [F.col("battery_soc_min").alias("soc_min"), F.col("battery_soc_max").alias("soc_max"),
             F.col("soc_n").alias("soc_n")] if with_battery else []
    return s.select(
        "vehicle_id", F.col("interval_start").alias("start_time"), F.col("interval_end").alias("end_time"),
        minutes_between(F.col("interval_start"), F.col("interval_end")).alias("duration"),
        (lvl > 0).alias("charged"), F.coalesce(F.col("completed"), F.lit(False)).alias("charge_completed"),
        lvl.alias("highest_charge_level"), F.coalesce(F.col("faulted"), F.lit(False)).alias("charge_fault"),
        "latitude", "longitude", lat_long_label(F.col("latitude"), F.col("longitude")).alias("lat_long"), *extra)


def report_measures(samples: DataFrame, intervals: DataFrame | None = None, catalog: Catalog = CATALOG,
                    codes=(IGNITION_RUN, IGNITION_OFF), bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Measures of every closed trip and stop interval, from one sweep and two aggregation levels."""
    if intervals is None:
        intervals = materialize(ignition_intervals(samples, catalog, bucket_seconds))
    signals = REPORT_SIGNALS if IGNITION_OFF in codes else TRIP_SIGNALS
    if IGNITION_RUN not in codes:
        signals = STOP_SIGNALS + ("BatterySOC",)
    m = matched_samples(samples, intervals, signals, codes, bucket_seconds, catalog=catalog)
    return interval_measures(bucket_measures(m, catalog))


def trips(samples: DataFrame, intervals: DataFrame | None = None, catalog: Catalog = CATALOG,
          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per closed ignition run interval with its trip measures.

    Measures over the trip's samples: fuel_consumed = max FuelSinceRestart;
    tank_consumed, battery_soc_delta, distance and electric_range_consumed are max -
    min of FuelLevel, BatterySOC, Odometer and ElectricRange; speed_max and speed_avg
    are the max and per-sample mean of VehicleSpeed; NULL without samples. Start and
    end positions are the first and last bucket of the trip's own GPS trace.
    """
    return trip_rows(report_measures(samples, intervals, catalog, (IGNITION_RUN,), bucket_seconds))


def stops(samples: DataFrame, intervals: DataFrame | None = None, catalog: Catalog = CATALOG,
          bucket_seconds: int = DEFAULT_BUCKET_SECONDS, with_battery: bool = False) -> DataFrame:
    """One row per closed ignition off interval with its charging outcome and mean position.

    charged: some ChargerType sample is a Level 1, Level 2 or DC fast charger;
    highest_charge_level: 3 for DC fast, else 2 for Level 2, else 1 for Level 1, else
    0; charge_completed and charge_fault: some ChargeStatus ChargeComplete or Faulted.
    Position: plain means of the stop's Latitude and Longitude samples.
    """
    return stop_rows(report_measures(samples, intervals, catalog, (IGNITION_OFF,), bucket_seconds), with_battery)


def trips_and_stops(samples: DataFrame, catalog: Catalog = CATALOG,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Both reports from one sweep; the per-interval measures are checkpointed once and split."""
    measures = materialize(report_measures(samples, None, catalog, (IGNITION_RUN, IGNITION_OFF), bucket_seconds))
    return trip_rows(measures), stop_rows(measures, with_battery=True)


def report_label(now: datetime.datetime | None = None) -> str:
    """The default report label: the run's start minute as YYYYMMDDHHMM (UTC)."""
    now = now or datetime.datetime.now(datetime.timezone.utc)
    return now.astimezone(datetime.timezone.utc).strftime("%Y%m%d%H%M")


def write_report(df: DataFrame, reports_dir: str, label: str, table: str) -> str:
    """Write one report table into ``<reports_dir>/Report_<label>/<table>``, replacing it."""
    path = f"{reports_dir.rstrip('/')}/Report_{label}/{table}"
    df.write.mode("overwrite").parquet(path)
    return path


def _report_job(spark: SparkSession, root: str, build, table: str, reports_dir: str | None,
                label: str | None, samples_dir: str | None) -> DataFrame:
    """Without a folder of stored samples, the event store is typed on the way."""
    samples = spark.read.parquet(samples_dir) if samples_dir else typed_samples(read_events(spark, root))
    reports_dir = reports_dir or output_dir(spark, root, "reports")
    path = write_report(build(samples), reports_dir, label or report_label(), table)
    return spark.read.parquet(path)


def trips_report(spark: SparkSession, root: str, reports_dir: str | None = None,
                 label: str | None = None, samples_dir: str | None = None) -> DataFrame:
    """Whole trip report job: build trips fleet-wide, write them, return the table.

    ``samples_dir`` holds typed samples partitioned by signal, of which only the report's signals are read.
    """
    return _report_job(spark, root, trips, "trips", reports_dir, label, samples_dir)


def stops_report(spark: SparkSession, root: str, reports_dir: str | None = None,
                 label: str | None = None, samples_dir: str | None = None) -> DataFrame:
    """Whole stop report job: build stops fleet-wide, write them, return the table; see :func:`trips_report`."""
    return _report_job(spark, root, stops, "stops", reports_dir, label, samples_dir)


def trip_basics(spark: SparkSession, root: str) -> DataFrame:
    """For every trip in the fleet: how long, how far and how fast."""
    t = trips(typed_samples(read_events(spark, root)))
    return t.select("vehicle_id", "start_time", "end_time", "duration", "distance", "speed_max", "speed_avg")


def _sql_text(relative: str) -> str:
    from pathlib import Path
    return (Path(__file__).resolve().parent.parent / relative).read_text()


# Reference SQL for DuckDB over the event store (registered as view signal_events):
# typed samples, ignition intervals by row numbers and self-joins, and trips by a plain
# range join; it shares no method with the Spark plan above.
TRIPS_SQL = (_sql_text("operators/typed_samples.sql") + _sql_text("operators/state_intervals.sql")
             + _sql_text("plans/trips.sql") + "\nSELECT * FROM trips")
TRIP_BASICS_SQL = (_sql_text("operators/typed_samples.sql") + _sql_text("operators/state_intervals.sql")
                   + _sql_text("plans/trips.sql")
                   + "\nSELECT vehicle_id, start_time, end_time, duration, distance, speed_max, speed_avg FROM trips")
