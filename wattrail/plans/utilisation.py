"""How many vehicles are on the road, and how many charge, at once: month by month, to size a fleet and its stations.

Every month stands for itself: trips and stops are formed from its events alone. All
months go through the same plan, as a vehicle in a month counts as a vehicle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, IGNITION, IGNITION_RUN
from wattrail.functions.timecols import minutes_between, utc_day
from wattrail.operators.intervals import ignition_intervals
from wattrail.operators.overlap import peak_overlap
from wattrail.operators.spatial import nearest_within
from wattrail.plans.ingest import discover_vehicles, read_vehicle_list
from wattrail.plans.quality import plausible
from wattrail.plans.reports import stops
from wattrail.plans.store import samples_of
from wattrail.session import materialize, output_dir
from wattrail.sources.tables import read_table


def split_months(samples: DataFrame) -> DataFrame:
    """Puts the first day of each sample's UTC month before its vehicle, which parts the months."""
    month = F.trunc(utc_day(F.col("event_time")), "month")
    return samples.withColumn("vehicle_id", F.concat(month.cast("string"), F.lit(" "), F.col("vehicle_id")))


def join_months(df: DataFrame) -> DataFrame:
    """Takes the month off the vehicle again, as a column ``month``."""
    return df.withColumns({"month": F.substring("vehicle_id", 1, 10).cast("date"), "vehicle_id": F.expr("substring(vehicle_id, 12)")})


def department(column: str = "department"):
    """A department's name, as spaces around it and its case vary."""
    return F.lower(F.trim(F.col(column)))


def fleet_utilisation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per department and month with a trip: vehicles registered, reporting and driven, minutes driven, and most vehicles out at once.

    Vehicles without a department, registered or not, count as one. A vehicle reports if it
    is in the vehicle list that the landing zone's logs give, which is stored and read back.
    """
    out_dir = out_dir or output_dir(spark, root, "ingest")
    discover_vehicles(spark, root, out_dir)
    ignition = CATALOG.select_signals(samples_of(spark, root), [IGNITION]).where(plausible(F.col("event_time")))
    runs = join_months(ignition_intervals(split_months(ignition))).where((F.col("value_code") == IGNITION_RUN) & F.col("end_time").isNotNull())

    register = read_table(spark, root, "fleet_vehicles").select("vehicle_id", department().alias("department"))
    reporting = read_vehicle_list(spark, out_dir).withColumn("reports", F.lit(True))
    size = register.join(reporting, "vehicle_id", "left").groupBy("department").agg(
        F.count("*").alias("n_registered"), F.count("reports").alias("n_reporting"))

    trips = materialize(runs.join(register, "vehicle_id", "left").select("department", "month", "vehicle_id", "start_time", "end_time"))
    keys = ["department", "month"]
    use = trips.groupBy(*keys).agg(F.count_distinct("vehicle_id").alias("n_used"),
                                   F.sum(minutes_between(F.col("start_time"), F.col("end_time"))).alias("driving_minutes"))
    peak = peak_overlap(trips, keys, name="peak_in_use").withColumnsRenamed({"department": "d", "month": "m"})
    return (use.join(peak, F.col("department").eqNullSafe(F.col("d")) & (F.col("month") == F.col("m")))
            .join(size.withColumnRenamed("department", "own"), F.col("department").eqNullSafe(F.col("own")), "left")
            .select(*keys, F.coalesce("n_registered", F.lit(0)).alias("n_registered"), F.coalesce("n_reporting", F.lit(0)).alias("n_reporting"),
                    "n_used", "driving_minutes", "peak_in_use"))


def station_load(spark: SparkSession, root: str, radius_km: float = 0.5) -> DataFrame:
    """Per charging station and month: stops that charged there, their vehicles, and the most at once against the station's ports.

    A stop belongs to its nearest station, if that is within ``radius_km``.
    """
    samples = samples_of(spark, root).where(plausible(F.col("event_time")))
    charged = materialize(join_months(stops(split_months(samples)).where("charged and latitude is not null and longitude is not null"))
                          .select("vehicle_id", "month", "start_time", "end_time", "latitude", "longitude"))
    stations = read_table(spark, root, "charging_stations")
    near = nearest_within(charged, stations, radius_km).select("latitude", "longitude", "station_id")
    here = materialize(charged.join(near, ["latitude", "longitude"]))
    keys = ["station_id", "month"]
    return (here.groupBy(*keys).agg(F.count("*").alias("n_stops"), F.count_distinct("vehicle_id").alias("n_vehicles"))
            .join(peak_overlap(here, keys, name="peak_vehicles"), keys).join(stations.select("station_id", "ports"), "station_id")
            .select(*keys, "n_stops", "n_vehicles", "peak_vehicles", "ports", (F.col("peak_vehicles") > F.col("ports")).alias("crowded")))
