"""Fleet analyses built on the trip and stop reports.

Daily summaries, department roll-ups, charging habits, per-trip traces, profiles
and statistics, battery gain at stops, and electric versus fuel distance. Every job
computes the reports fleet-wide once and groups them; no job loops over vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, ENGINE, FLOAT, IGNITION_RUN
from wattrail.functions.timecols import seconds_between, utc_day
from wattrail.operators.intervals import ignition_intervals
from wattrail.operators.medians import exact_medians
from wattrail.operators.sequence import as_of, with_neighbour
from wattrail.plans.quality import plausible
from wattrail.plans.reports import bucket_measures, matched_samples, stops, trips, trips_and_stops
from wattrail.plans.store import samples_of
from wattrail.session import materialize
from wattrail.sources.tables import read_table


def daily_vehicle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and UTC day of a trip's or stop's start: trips, minutes, distance, fuel, stops."""
    t, s = trips_and_stops(samples_of(spark, root))
    td = t.groupBy("vehicle_id", utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("duration").alias("driving_minutes"),
        F.sum("distance").alias("distance"), F.sum("fuel_consumed").alias("fuel_consumed"))
    sd = s.groupBy("vehicle_id", utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_stops"), F.count_if(F.col("charged")).alias("n_charged_stops"))
    j = td.join(sd, ["vehicle_id", "day"], "full")
    return j.select("vehicle_id", "day", F.coalesce(F.col("n_trips"), F.lit(0)).alias("n_trips"),
                    F.coalesce(F.col("driving_minutes"), F.lit(0.0)).alias("driving_minutes"),
                    "distance", "fuel_consumed", F.coalesce(F.col("n_stops"), F.lit(0)).alias("n_stops"),
                    F.coalesce(F.col("n_charged_stops"), F.lit(0)).alias("n_charged_stops"))


def fleet_summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trips rolled up by department and model: level 0 per (department, model), 1 per department, 2 total.

    Departments compare trimmed and case-folded and are reported in lower case.
    """
    t = trips(samples_of(spark, root))
    fleet = read_table(spark, root, "fleet_vehicles").select(
        "vehicle_id", "model_id", F.lower(F.trim(F.col("department"))).alias("department"))
    j = t.join(fleet, "vehicle_id", "left")
    g = j.rollup("department", "model_id").agg(
        F.grouping_id().alias("gid"), F.countDistinct("vehicle_id").alias("n_vehicles"),
        F.count(F.lit(1)).alias("n_trips"), F.sum("distance").alias("total_distance"),
        F.sum("duration").alias("total_minutes"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "department", "model_id", "n_vehicles", "n_trips", "total_distance",
                    "total_minutes")


def charging_habits(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: how often stops charge, at which level, and how often charging completes or faults."""
    s = stops(samples_of(spark, root))
    lvl = F.col("highest_charge_level")
    return s.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_stops"), F.count_if(F.col("charged")).alias("n_charged"),
        F.count_if(lvl == 1).alias("n_level1"), F.count_if(lvl == 2).alias("n_level2"),
        F.count_if(lvl == 3).alias("n_level3"), F.count_if(F.col("charge_completed")).alias("n_completed"),
        F.count_if(F.col("charge_fault")).alias("n_faulted"),
        (F.count_if(F.col("charged")) / F.count(F.lit(1))).alias("charged_share"))


def charging_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Stop charging outcomes per vehicle model and type; unregistered or unknown models group as NULL."""
    s = stops(samples_of(spark, root))
    models = read_table(spark, root, "vehicle_models").groupBy("model_id").agg(
        F.first("vehicle_type").alias("vehicle_type"))
    fleet = read_table(spark, root, "fleet_vehicles").select("vehicle_id", "model_id")
    known = fleet.join(models, "model_id", "inner")
    j = s.join(known, "vehicle_id", "left")
    return j.groupBy("model_id", "vehicle_type").agg(
        F.countDistinct("vehicle_id").alias("n_vehicles"), F.count(F.lit(1)).alias("n_stops"),
        F.count_if(F.col("charged")).alias("n_charged"),
        (F.count_if(F.col("charged")) / F.count(F.lit(1))).alias("charged_share"),
        F.count_if(F.col("highest_charge_level") == 3).alias("n_dc_fast"))


def stop_battery_gain(spark: SparkSession, root: str) -> DataFrame:
    """Battery state-of-charge range during every stop: min, max, gain (max - min) and sample count."""
    s = stops(samples_of(spark, root), with_battery=True)
    return s.select("vehicle_id", "start_time", "soc_min", "soc_max",
                    (F.col("soc_max") - F.col("soc_min")).alias("soc_gain"),
                    F.coalesce(F.col("soc_n"), F.lit(0)).alias("n_samples"))


def _trip_buckets(spark: SparkSession, root: str, signals) -> DataFrame:
    s = samples_of(spark, root)
    iv = materialize(ignition_intervals(s))
    m = matched_samples(s, iv, signals, (IGNITION_RUN,), include_empty=False)
    return bucket_measures(m)


def trip_gps_traces(spark: SparkSession, root: str) -> DataFrame:
    """The 60-second GPS trace of every trip, from that trip's own samples; buckets need both coordinates."""
    b = _trip_buckets(spark, root, ("Latitude", "Longitude"))
    kept = b.filter((F.col("lat_n") > 0) & (F.col("lon_n") > 0))
    return kept.select("vehicle_id", F.col("interval_start").alias("trip_start"),
                       F.col("gps_bucket").alias("trace_time"), (F.col("lat_sum") / F.col("lat_n")).alias("latitude"),
                       (F.col("lon_sum") / F.col("lon_n")).alias("longitude"),
                       (F.col("lat_n") + F.col("lon_n")).alias("total_signals"))


def trip_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed and sample count per trip and 60-second bucket."""
    b = _trip_buckets(spark, root, ("VehicleSpeed",)).filter(F.col("speed_n") > 0)
    return b.select("vehicle_id", F.col("interval_start").alias("trip_start"), F.col("gps_bucket").alias("bucket_time"),
                    (F.col("speed_sum") / F.col("speed_n")).alias("speed_mean"), F.col("speed_n").alias("n_samples"))


def trip_signal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every float signal within every trip; signals without samples get n = 0."""
    s = samples_of(spark, root)
    iv = materialize(ignition_intervals(s))
    names = CATALOG.names(FLOAT)
    m = matched_samples(s, iv, names, (IGNITION_RUN,), include_empty=False)
    v = F.col("value_num")
    stats = m.groupBy("vehicle_id", "interval_start", "signal").agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), (F.max(v) - F.min(v)).alias("delta"),
        F.sum(v).alias("sum"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev_pop"),
        F.stddev_samp(v).alias("stddev_samp"))
    trips_iv = iv.filter((F.col("value_code") == IGNITION_RUN) & F.col("end_time").isNotNull())
    grid = trips_iv.select("vehicle_id", F.col("start_time").alias("interval_start"),
                           F.explode(F.array(*[F.lit(n) for n in names])).alias("signal"))
    j = grid.join(stats, ["vehicle_id", "interval_start", "signal"], "left")
    return j.select("vehicle_id", F.col("interval_start").alias("trip_start"), "signal",
                    F.coalesce(F.col("n"), F.lit(0)).alias("n"), "min", "max", "delta", "sum", "mean",
                    "stddev_pop", "stddev_samp")


ELECTRIC_STATES = ("off", "engine_disabled")
FUEL_STATES = ("engine_start", "engine_run_CSER", "engine_running", "engine_start_cold_cat")


def electric_fuel_miles(spark: SparkSession, root: str) -> DataFrame:
    """Split trip distance into electric and fuel distance by the engine state at each odometer step.

    A step joins consecutive Odometer samples of a trip; its state is the vehicle's last
    EngineStatus sample at or before the later sample's time, over the whole history
    (an as-of lookup by sort-based sweep, not a join against every earlier sample).
    """
    s = samples_of(spark, root)
    iv = materialize(ignition_intervals(s))
    m = matched_samples(s, iv, ("Odometer",), (IGNITION_RUN,), include_empty=False)
    odo = m.select("vehicle_id", "interval_start", "event_time", "value_num")
    steps = with_neighbour(odo, ["vehicle_id", "interval_start"], ["event_time", "value_num"], ["value_num"],
                           "event_time", "previous", "prev_", keep=lambda p: p("value_num").isNotNull())
    steps = steps.select("vehicle_id", "event_time",
                         F.greatest(F.col("value_num") - F.col("prev_value_num"), F.lit(0.0)).alias("step"))
    engine = CATALOG.select_signals(s, [ENGINE]).select("vehicle_id", "event_time", "value_code")
    located = as_of(steps, engine, ["vehicle_id"], "event_time", "event_time", ["value_code"], ["value_code"])
    labels = CATALOG[ENGINE].labels
    electric = [labels.index(x) + 1 for x in ELECTRIC_STATES]
    fuel = [labels.index(x) + 1 for x in FUEL_STATES]
    code = F.col("asof_value_code")
    per_vehicle = located.groupBy("vehicle_id").agg(
        F.sum(F.when(code.isin(electric), F.col("step")).otherwise(0.0)).alias("electric_distance"),
        F.sum(F.when(code.isin(fuel), F.col("step")).otherwise(0.0)).alias("fuel_distance"),
        F.sum(F.when(~code.isin(electric + fuel) | code.isNull(), F.col("step")).otherwise(0.0))
        .alias("unknown_distance"))
    with_trip = (iv.filter((F.col("value_code") == IGNITION_RUN) & F.col("end_time").isNotNull())
                 .select("vehicle_id").distinct())
    j = with_trip.join(per_vehicle, "vehicle_id", "left")
    e = F.coalesce(F.col("electric_distance"), F.lit(0.0))
    f = F.coalesce(F.col("fuel_distance"), F.lit(0.0))
    return j.select("vehicle_id", e.alias("electric_distance"), f.alias("fuel_distance"),
                    F.coalesce(F.col("unknown_distance"), F.lit(0.0)).alias("unknown_distance"),
                    F.when(e + f > 0, e / (e + f)).alias("electric_share"))


def battery_health(spark: SparkSession, root: str, max_age_seconds: float = 300) -> DataFrame:
    """Per vehicle and month: its median electric range on a full charge, against that of all vehicles of its model.

    Each logged range is scaled up by the charge last logged before it, unless that is too old.
    """
    samples = samples_of(spark, root).where(plausible(F.col("event_time")))
    number = F.col("value_num")
    ranges = CATALOG.select_signals(samples, ["ElectricRange"]).where(number >= 0).select("vehicle_id", "event_time", number.alias("range"))
    charge = CATALOG.select_signals(samples, ["BatterySOC"]).where((number > 0) & (number <= 100)).select(
        "vehicle_id", F.col("event_time").alias("charge_time"), number.alias("charge"))
    models = read_table(spark, root, "fleet_vehicles").select("vehicle_id", "model_id")
    paired = as_of(ranges, charge, ["vehicle_id"], "event_time", "charge_time", ["charge"], ["charge_time", "charge"], prefix="last_")
    full = materialize(paired.where(seconds_between(F.col("last_charge_time"), F.col("event_time")) <= max_age_seconds)
                       .join(models, "vehicle_id", "left")
                       .select("vehicle_id", "model_id", F.trunc(utc_day(F.col("event_time")), "month").alias("month"),
                               (F.col("range") / F.col("last_charge") * 100).alias("full_range")))
    keys = ["vehicle_id", "month"]
    typical = exact_medians(full.where("model_id is not null"), ["model_id"], ["full_range"]).withColumnRenamed("full_range", "model_full_range")
    return (full.groupBy(*keys, "model_id").agg(F.count("*").alias("n_pairs")).join(exact_medians(full, keys, ["full_range"]), keys)
            .join(typical, "model_id", "left")
            .select(*keys, "n_pairs", "full_range", "model_full_range", F.try_divide("full_range", "model_full_range").alias("health")))
