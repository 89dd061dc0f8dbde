"""Vehicle-model profiles as JSON files, one for each model and named after it.

A profile has an object ``meta`` that describes the model, and an object ``signals``
that maps each signal to its type, wire names, labels and bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.text import split_list
from wattrail.sources.files import list_files, path_below

META = """make string, model string, mod_year long, description string, vehicle_type string, vehicle_class string,
    energy_fuels string, energy_ports string"""
SIGNAL = """type string, signal_strings string, enum_vals string, range_min double, range_max double, true_strings string,
    false_strings string, default boolean"""


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """``model_id``, ``meta`` and ``signals`` of every ``<model_id>.json``; any other content than a whole profile raises an error."""
    texts = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    # Spark gives no text for an empty file, so the listing says which files there are.
    files = list_files(spark, folder, "*.json").join(texts.select(path_below(F.col("_metadata.file_path"), 1).alias("file_path"), "value"), "file_path", "left")
    # Spark reads the first JSON value of a text; as an element of a list, it must also be the last.
    profile = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<struct<meta: struct<{META}>, signals: map<string, struct<{SIGNAL}>>>>",
                          {"mode": "FAILFAST"})
    read = files.select(F.regexp_replace("file_path", "[.]json$", "").alias("model_id"), profile.alias("p"))
    whole = (F.size("p") == 1) & F.col("p")[0]["meta"].isNotNull() & F.col("p")[0]["signals"].isNotNull()
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("p")[0]).otherwise(
        F.raise_error(F.concat(F.lit("not a vehicle profile with meta and signals: "), "model_id")))
    return read.select("model_id", checked.alias("p")).select("model_id", "p.meta", "p.signals")


def signal_rows(profiles: DataFrame, added: Mapping[str, Sequence[str]] | None = None,
                replaced: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row for each model and signal, with its definition as text.

    ``added`` names further wire names of a signal, and ``replaced`` those to use instead of
    the profiles' own.
    """
    rows = profiles.select("model_id", F.explode("signals").alias("signal_name", "s")).select(
        "model_id", "signal_name", F.col("s.type").alias("table_type"), "s.*", F.col("s.default").alias("default_value")).drop("type", "default")
    name, wires = F.col("signal_name"), F.col("signal_strings")
    for signal, own in (replaced or {}).items():
        wires = F.when(name == signal, F.lit(",".join(own))).otherwise(wires)
    for signal, more in (added or {}).items():
        wires = F.when(name == signal, F.concat_ws(",", wires, F.lit(",".join(more)))).otherwise(wires)
    return rows.withColumn("signal_strings", wires)


def model_rows(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each model: what it is, and how many signals and wire names it has.

    ``contested`` lists the wire names that two or more of its signals claim. ``catalog``
    has a row for each model, signal and wire name.
    """
    claims = catalog.groupBy("model_id", "wire_name").agg(F.count_distinct("signal_name").alias("n"))
    names = claims.groupBy("model_id").agg(F.count("*").alias("n_wire_names"), F.sort_array(F.collect_list(F.when(F.col("n") > 1, F.col("wire_name")))).alias("contested"))
    listed = lambda column: F.coalesce(split_list(F.col(column)), F.array().cast("array<string>"))
    return profiles.join(names, "model_id", "left").select(
        "model_id", "meta.make", "meta.model", "meta.mod_year", "meta.vehicle_type", listed("meta.energy_fuels").alias("fuels"),
        listed("meta.energy_ports").alias("ports"), F.size("signals").cast("long").alias("n_signals"),
        F.coalesce("n_wire_names", F.lit(0)).alias("n_wire_names"), F.coalesce("contested", F.array().cast("array<string>")).alias("contested"))
