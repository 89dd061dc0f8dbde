"""Comparisons that help to choose vehicles: efficiency and running costs by model, and days that a battery would have covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.operators.medians import exact_medians
from wattrail.operators.prices import with_price
from wattrail.plans.energy import GASOLINE, LITRES_PER_GALLON, TARIFFS, trip_costs, vehicle_types
from wattrail.plans.fleet import daily_vehicle_summary
from wattrail.plans.reports import trips
from wattrail.plans.store import samples_of
from wattrail.session import materialize
from wattrail.sources.tables import read_table


def _ratio(of: str, per: str):
    return F.when(F.col(per) > 0, F.col(of) / F.col(per))


def trip_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's distance per unit of fuel and per point of battery charge, beside the medians of its vehicle model.

    Trips of vehicles without a known model are compared with each other.
    """
    models = read_table(spark, root, "fleet_vehicles").select("vehicle_id", "model_id")
    t = materialize(trips(samples_of(spark, root)).join(models, "vehicle_id", "left").select(
        "vehicle_id", "start_time", "model_id", _ratio("distance", "fuel_consumed").alias("distance_per_fuel"),
        _ratio("distance", "battery_soc_delta").alias("distance_per_soc")))
    typical = exact_medians(t, ["model_id"], ["distance_per_fuel", "distance_per_soc"]).select(
        F.col("model_id").alias("model"), F.col("distance_per_fuel").alias("model_distance_per_fuel"), F.col("distance_per_soc").alias("model_distance_per_soc"))
    return t.join(typical, F.col("model_id").eqNullSafe(F.col("model")), "left").drop("model")


def model_running_costs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per vehicle model: vehicles, trips, and the median cost of fuel, electricity and both per 100 km of a trip.

    Vehicles without a known model make up one row. The trips' costs are written as a table.
    """
    costs = trip_costs(spark, root, out_dir)
    per_100km = lambda cost: F.when(F.col("distance") > 0, 100 * cost / F.col("distance"))
    fuel, electricity = F.col("fuel_cost"), F.col("electricity_cost")
    both = F.coalesce(fuel + electricity, fuel, electricity)
    names = ["fuel_per_100km", "electricity_per_100km", "total_per_100km"]
    rated = costs.select("model_id", *(per_100km(c).alias(n) for c, n in zip((fuel, electricity, both), names, strict=True)))
    medians = exact_medians(rated, ["model_id"], names).withColumnRenamed("model_id", "model")
    counts = costs.groupBy("model_id").agg(F.count_distinct("vehicle_id").alias("n_vehicles"), F.count("*").alias("n_trips"))
    return counts.join(medians, F.col("model_id").eqNullSafe(F.col("model"))).drop("model")


def electrification_report(spark: SparkSession, root: str) -> DataFrame:
    """For each vehicle without a plug and each battery-electric model: driving days that one charge would have covered, and a day's cost.

    Both costs are medians over the covered days whose fuel and prices are known, at the
    prices of the day's beginning. A vehicle has one row for each day, so its days are few.
    """
    types = vehicle_types(spark, root)
    unplugged = read_table(spark, root, "fleet_vehicles").join(types.where("vehicle_type in ('ICEV', 'HEV')"), "model_id").select("vehicle_id")
    candidates = (read_table(spark, root, "model_energy").dropDuplicates(["model_id"]).join(types.where("vehicle_type = 'BEV'"), "model_id")
                  .where("battery_kwh is not null and km_per_kwh is not null")
                  .agg(F.collect_list(F.struct("model_id", "km_per_kwh", (F.col("battery_kwh") * F.col("km_per_kwh")).alias("reach"))).alias("candidates")))
    days = daily_vehicle_summary(spark, root).where("distance > 0").join(unplugged, "vehicle_id")
    prices, day = read_table(spark, root, "energy_prices"), F.timestamp_seconds(F.unix_date("day").cast("long") * 86_400)
    days = with_price(with_price(days, prices, F.lit(GASOLINE), day, "gallon_price"), prices, F.lit(TARIFFS[1]), day, "kwh_price")
    fuel = F.col("fuel_consumed") / LITRES_PER_GALLON * F.col("gallon_price")
    electric = F.col("distance") / F.col("c.km_per_kwh") * F.col("kwh_price")
    covered = F.col("distance") <= F.col("c.reach")
    known = covered & fuel.isNotNull() & electric.isNotNull()
    # The candidates are one row: a list of the few models on offer.
    return (days.join(candidates).withColumn("c", F.explode("candidates")).groupBy("vehicle_id", F.col("c.model_id").alias("candidate_model_id"))
            .agg(F.count("*").alias("n_days"), F.count_if(covered).alias("n_days_covered"),
                 F.median(F.when(known, fuel)).alias("fuel_cost"), F.median(F.when(known, electric)).alias("electric_cost")))
