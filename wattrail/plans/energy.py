"""What fuel and electricity cost the fleet: trips, charges and refuelling at the prices of the time, and savings by charging.

Distances are in km, fuel consumed on a trip in litres, and batteries' charge in per
cent. What a vehicle's battery and tank hold comes from its model's energy data sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG
from wattrail.operators.prices import with_price
from wattrail.operators.sequence import with_neighbour
from wattrail.plans.quality import plausible
from wattrail.plans.reports import trips, trips_and_stops
from wattrail.plans.spatial import classify_stops
from wattrail.plans.store import samples_of
from wattrail.session import output_dir
from wattrail.sources.tables import read_table

LITRES_PER_GALLON = 3.785411784
GASOLINE = "gasoline"
#: Tariffs by a stop's highest charge level; the second also stands for energy whose charger isn't known.
TARIFFS = ("electric_l1", "electric_l2", "dc_fast")


def vehicle_energy(spark: SparkSession, root: str) -> DataFrame:
    """Every registered vehicle with its model's energy data sheet; NULLs where either is unknown."""
    sheets = read_table(spark, root, "model_energy").dropDuplicates(["model_id"])
    return read_table(spark, root, "fleet_vehicles").select("vehicle_id", "model_id").join(sheets, "model_id", "left")


def vehicle_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicle_models").select("model_id", "vehicle_type").dropDuplicates(["model_id"])


def priced_trips(report: DataFrame, vehicles: DataFrame, prices: DataFrame) -> DataFrame:
    """The trips of a report with ``model_id``, ``gallons``, ``kwh``, ``fuel_cost`` and ``electricity_cost``.

    Prices are those at the trip's start, for electricity the Level 2 tariff. A cost is
    NULL where any factor is.
    """
    t = report.join(vehicles.select("vehicle_id", "model_id", "battery_kwh"), "vehicle_id", "left")
    t = with_price(t, prices, F.lit(GASOLINE), F.col("start_time"), "gallon_price")
    t = with_price(t, prices, F.lit(TARIFFS[1]), F.col("start_time"), "kwh_price")
    return (t.withColumns({"gallons": F.col("fuel_consumed") / LITRES_PER_GALLON, "kwh": F.col("battery_soc_delta") / 100 * F.col("battery_kwh")})
            .withColumns({"fuel_cost": F.col("gallons") * F.col("gallon_price"), "electricity_cost": F.col("kwh") * F.col("kwh_price")})
            .drop("gallon_price", "kwh_price", "battery_kwh"))


def trip_costs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the trip report with every trip's fuel and electricity cost as a table, and returns it."""
    path = f"{out_dir or output_dir(spark, root, 'energy')}/trip_costs"
    priced = priced_trips(trips(samples_of(spark, root)), vehicle_energy(spark, root), read_table(spark, root, "energy_prices"))
    priced.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _tariff(level: Column) -> Column:
    return F.get(F.array(*map(F.lit, TARIFFS)), (level - 1).cast("int"))


def energy_costs(spark: SparkSession, root: str) -> DataFrame:
    """What every trip consumed and every charging stop took up, and what that cost at the time.

    A ``trip`` has gallons and kWh; a ``charge`` has the kWh of the battery's gain at the
    tariff of the stop's highest charge level.
    """
    t, s = trips_and_stops(samples_of(spark, root))
    vehicles, prices = vehicle_energy(spark, root), read_table(spark, root, "energy_prices")
    charges = with_price(s.where("charged").join(vehicles, "vehicle_id", "left"), prices, _tariff(F.col("highest_charge_level")), F.col("start_time"))
    kwh = (F.col("soc_max") - F.col("soc_min")) / 100 * F.col("battery_kwh")
    columns = ["vehicle_id", "model_id", "start_time", "kind", "gallons", "kwh", "fuel_cost", "electricity_cost"]
    rows = priced_trips(t, vehicles, prices).withColumn("kind", F.lit("trip")).select(*columns).unionByName(
        charges.withColumns({"kind": F.lit("charge"), "kwh": kwh, "electricity_cost": kwh * F.col("price")}).select(*columns[:4], "kwh", "electricity_cost"),
        allowMissingColumns=True)
    return rows.join(vehicle_types(spark, root), "model_id", "left").select(*columns, "vehicle_type")


def fuel_savings(spark: SparkSession, root: str, km_per_gallon: float = 60.0, radius_km: float = 0.5) -> DataFrame:
    """Per plug-in vehicle: fuel and money saved by charging, and the savings missed at stops that could have charged.

    A charge replaces the fuel for the distance it is good for, at the prices of the time.
    A stop with a missed opportunity could have filled the battery from its highest charge
    at the Level 2 tariff. Vehicles without a tank are compared with one of
    ``km_per_gallon``. Only stops with a known battery charge count.
    """
    _, s = trips_and_stops(samples_of(spark, root))
    prices = read_table(spark, root, "energy_prices")
    outcomes = classify_stops(s, read_table(spark, root, "charging_stations"), radius_km)
    plugged = vehicle_energy(spark, root).join(vehicle_types(spark, root).where("vehicle_type in ('BEV', 'PHEV')"), "model_id")
    is_charged = F.col("outcome") == "charged"
    gain = F.when(is_charged, F.col("soc_max") - F.col("soc_min")).otherwise(100 - F.col("soc_max"))
    tariff = F.when(is_charged, _tariff(F.col("highest_charge_level"))).otherwise(TARIFFS[1])
    st = (s.join(outcomes.where("outcome in ('charged', 'missed_opportunity')"), ["vehicle_id", "start_time"]).join(plugged, "vehicle_id")
          .withColumn("kwh", gain / 100 * F.col("battery_kwh")).where("kwh is not null"))
    st = with_price(with_price(st, prices, tariff, F.col("start_time"), "kwh_price"), prices, F.lit(GASOLINE), F.col("start_time"), "gallon_price")
    st = st.withColumn("gallons", F.col("kwh") * F.col("km_per_kwh") / F.coalesce("km_per_gallon", F.lit(km_per_gallon)))
    saved = F.col("gallons") * F.col("gallon_price") - F.col("kwh") * F.col("kwh_price")
    return st.groupBy("vehicle_id").agg(
        F.count_if(is_charged).alias("n_charged_stops"),
        F.sum(F.when(is_charged, F.col("kwh"))).alias("kwh_charged"),
        F.sum(F.when(is_charged, F.col("gallons"))).alias("gallons_saved"),
        F.sum(F.when(is_charged, saved)).alias("savings_usd"),
        F.count_if(~is_charged).alias("n_missed_stops"),
        F.sum(F.when(~is_charged, F.col("kwh"))).alias("kwh_missed"),
        F.sum(F.when(~is_charged, F.col("gallons"))).alias("gallons_missed"),
        F.sum(F.when(~is_charged, saved)).alias("missed_savings_usd"))


def refuellings(samples: DataFrame, rise: float = 10.0) -> DataFrame:
    """Every sample of a tank whose level is at least ``rise`` points above the sample before it, by time and level.

    Levels outside 0 to 100 per cent are left out, and repeated samples count once.
    """
    levels = (CATALOG.select_signals(samples, ["FuelLevel"]).where(F.col("value_num").between(0, 100))
              .select("vehicle_id", "event_time", "value_num").distinct())
    risen = with_neighbour(levels, ["vehicle_id"], ["event_time", "value_num"], ["value_num"], "event_time",
                           keep=lambda before: F.col("value_num") - before("value_num") >= rise)
    return risen.select("vehicle_id", F.col("event_time").alias("refuel_time"), F.col("prev_value_num").alias("level_before"),
                        F.col("value_num").alias("level_after"))


def refuel_events(spark: SparkSession, root: str, rise: float = 10.0) -> DataFrame:
    """Every refuelling of the fleet: levels before and after in per cent of the tank, gallons, and their cost at the time."""
    found = refuellings(samples_of(spark, root).where(plausible(F.col("event_time"))), rise)
    filled = found.join(vehicle_energy(spark, root).select("vehicle_id", "tank_gallons"), "vehicle_id", "left").withColumn(
        "gallons", (F.col("level_after") - F.col("level_before")) / 100 * F.col("tank_gallons"))
    priced = with_price(filled, read_table(spark, root, "energy_prices"), F.lit(GASOLINE), F.col("refuel_time"))
    return priced.select("vehicle_id", "refuel_time", "level_before", "level_after", "gallons", (F.col("gallons") * F.col("price")).alias("cost"))
