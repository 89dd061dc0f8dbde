"""Jobs over the event store: typing, quarantine, sequences, intervals, statistics.

Each job takes a session and the folder holding the tables and returns a DataFrame.
Jobs that persist a table write it under the session's storage folder and return
the written table, so later steps read files rather than repeating the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, IGNITION, Catalog
from wattrail.functions.timecols import utc_day
from wattrail.operators import stats
from wattrail.operators.gps import gps_endpoints as trace_endpoints_of
from wattrail.operators.gps import gps_trace as trace_of
from wattrail.operators.intervals import (ignition_intervals, interval_samples as match_samples,
                                          raw_state_intervals, state_changes as changes_of,
                                          state_intervals as intervals_of)
from wattrail.operators.sequence import ordinal
from wattrail.operators.typed import SAMPLE_COLUMNS, decode_enum_codes as decode_of
from wattrail.operators.typed import classify_events, sample_rejects as rejects_of, typed_samples as typed_of
from wattrail.session import materialize, output_dir
from wattrail.sources.sinks import write_partitioned
from wattrail.sources.tables import read_events, read_table


def samples_of(spark: SparkSession, root: str, catalog: Catalog = CATALOG) -> DataFrame:
    """Typed samples of the event store, as a lazy plan."""
    return typed_of(read_events(spark, root), catalog)


def write_typed_samples(events: DataFrame, out_dir: str, catalog: Catalog = CATALOG) -> tuple[str, str]:
    """Type the events and write samples and rejects as two tables, replacing earlier output.

    Samples are partitioned by signal and UTC event date and sorted by vehicle and time
    inside each file, so readers prune by signal and date and skip row groups by
    vehicle. The classification is checkpointed once and feeds both writes.
    """
    classified = materialize(classify_events(events, catalog))
    samples_path = f"{out_dir}/typed_samples"
    rejects_path = f"{out_dir}/sample_rejects"
    good = (classified.filter(F.col("reason").isNull())
            .select("vehicle_id", "event_time", F.col("catalog_signal").alias("signal"), "wire_name", "value_num",
                    "value_code", "source_file", utc_day(F.col("event_time")).alias("event_date"))
            )
    write_partitioned(good, samples_path, ["signal", "event_date"], ["vehicle_id", "event_time"])
    bad = classified.filter(F.col("reason").isNotNull()).select(
        "vehicle_id", "event_time", F.col("wire_name").alias("signal"), "value", "source_file", "reason")
    bad.write.mode("overwrite").parquet(rejects_path)
    return samples_path, rejects_path


def read_typed_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS)


def typed_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Type the event store, write samples (by signal and date) and rejects, return the samples."""
    out_dir = out_dir or output_dir(spark, root, "store")
    samples_path, _ = write_typed_samples(read_events(spark, root), out_dir)
    return read_typed_samples(spark, samples_path)


def sample_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of events that cannot be typed, written as its own table."""
    out_dir = out_dir or output_dir(spark, root, "store")
    path = f"{out_dir}/sample_rejects"
    rejects_of(read_events(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_enum_codes(spark: SparkSession, root: str) -> DataFrame:
    return decode_of(samples_of(spark, root))


def distinct_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles of the raw event store, whatever their rows hold."""
    return read_events(spark, root).select("vehicle_id").distinct()


def sequence_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's 1-based position among its vehicle's samples of the signal, in time order."""
    s = samples_of(spark, root).select("vehicle_id", "signal", "event_time", "value_num", "value_code")
    return ordinal(s, ["vehicle_id", "signal"], ["event_time", "value_num", "value_code"], "event_time", "seq")


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes_of(samples_of(spark, root))


def state_intervals(spark: SparkSession, root: str, states=None, begin=None, end=None) -> DataFrame:
    return intervals_of(samples_of(spark, root), states=states, begin=begin, end=end)


def state_intervals_raw(spark: SparkSession, root: str, wire_name: str = "ignition_status",
                        begin=None, end=None) -> DataFrame:
    return raw_state_intervals(read_events(spark, root), wire_name, begin=begin, end=end)


def interval_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every typed sample matched to each closed ignition interval of its vehicle that contains it."""
    s = samples_of(spark, root)
    iv = materialize(ignition_intervals(s))
    return match_samples(s, iv)


def state_durations(spark: SparkSession, root: str) -> DataFrame:
    """Total time per vehicle in each ignition state, over closed intervals."""
    iv = intervals_of(samples_of(spark, root), [IGNITION]).filter(F.col("end_time").isNotNull())
    return (iv.groupBy("vehicle_id", "value_code")
            .agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("n_intervals"),
                 F.sum("duration_s").alias("total_seconds")))


def latest_vehicle_state(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return stats.latest_state(samples_of(spark, root), as_of)


def range_samples(spark: SparkSession, root: str, signal: str = "VehicleSpeed", vehicle: str | None = None,
                  begin=None, end=None, order: str = "asc") -> DataFrame:
    """One signal's samples in a whole-second time range, in time order (all vehicles unless one is named)."""
    return stats.range_samples(samples_of(spark, root), signal, vehicle, begin, end, order)


def signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of each float signal for every vehicle of the event store, whole history."""
    return stats.signal_statistics(samples_of(spark, root), read_events(spark, root))


def range_stats(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Statistics of each float signal for every registered vehicle within [begin, end]."""
    return stats.signal_statistics(samples_of(spark, root), read_table(spark, root, "fleet_vehicles"),
                                   begin=begin, end=end)


def count_values(spark: SparkSession, root: str) -> DataFrame:
    return stats.count_values(samples_of(spark, root), read_events(spark, root))


def resample_avg(spark: SparkSession, root: str, width_seconds: int = 60, align: str = "nearest") -> DataFrame:
    return stats.resample(samples_of(spark, root), width_seconds, align)


def gps_trace(spark: SparkSession, root: str, width_seconds: int = 60, begin=None, end=None) -> DataFrame:
    t = trace_of(samples_of(spark, root), ("vehicle_id",), width_seconds, "nearest", begin, end)
    return t.orderBy("vehicle_id", "trace_time")


def gps_endpoints(spark: SparkSession, root: str, width_seconds: int = 60, begin=None, end=None) -> DataFrame:
    return trace_endpoints_of(samples_of(spark, root), width_seconds, begin, end)


def value_band_tagging(spark: SparkSession, root: str) -> DataFrame:
    t = stats.tag_bands(samples_of(spark, root), read_table(spark, root, "value_bands"))
    return t.select("vehicle_id", "event_time", "signal", "value_num", "band_name")


def band_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.band_counts(samples_of(spark, root), read_table(spark, root, "value_bands"))


def odometer_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    return stats.odometer_daily_distance(samples_of(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.speed_quantiles(samples_of(spark, root))


def approx_daily_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return stats.daily_vehicles(read_events(spark, root))


def approx_sample_interval(spark: SparkSession, root: str) -> DataFrame:
    return stats.sample_interval(samples_of(spark, root))


def signal_gaps(spark: SparkSession, root: str, threshold_seconds: float = 3600) -> DataFrame:
    return stats.signal_gaps(samples_of(spark, root), threshold_seconds)


def minute_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide table for analysts: per vehicle and minute every float signal's mean and the enum states then in force."""
    return stats.matrix(samples_of(spark, root))
