"""Structured Streaming jobs: typing, per-minute means, live state, ignition intervals, trips, file ingest.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where
it stopped and a run with no new input adds nothing. No watermark is set: no row is
ever dropped for arriving late, and aggregation state keeps every key.

Outputs that only grow use Spark's file sink (exactly once through its commit log).
Outputs whose rows change (means, latest state, intervals, trips) are written per
micro-batch into ``batch_id=<n>`` folders, replaced if a batch is replayed after a
failure; the current table is the newest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, FLOAT, IGNITION, Catalog
from wattrail.functions.timecols import resample_bucket, utc_day
from wattrail.operators.intervals import state_intervals
from wattrail.operators.typed import classify_events, typed_samples
from wattrail.plans.reports import trips
from wattrail.session import output_dir
from wattrail.sources.tables import EVENT_COLUMNS, table_path

TRIP_STREAM_COLUMNS = ("vehicle_id", "start_time", "end_time", "duration", "distance", "speed_max", "speed_avg",
                       "fuel_consumed")


def table_stream(spark: SparkSession, root: str, name: str = "signal_events",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream of arriving files: the parts of its folder, or its single file."""
    table = spark.read.parquet(table_path(root, name))
    reader = spark.readStream.schema(table.schema)
    single = all(f.rstrip("/").endswith(f"/{name}.parquet") for f in table.inputFiles())
    if single:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root if single else table_path(root, name))


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (a restart later resumes from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as version ``batch_id`` of a table; a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_current(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest version of each key across the batch folders of a table."""
    t = spark.read.parquet(table)
    newest = F.max_by(F.struct(*[F.col(c) for c in columns if c not in keys]), F.col("batch_id"))
    g = t.groupBy(*keys).agg(newest.alias("r"))
    return g.select(*keys, *[F.col("r")[c].alias(c) for c in columns if c not in keys])


def read_current_groups(spark: SparkSession, table: str, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """All rows of the newest batch of each group (a group's rows are replaced together)."""
    t = spark.read.parquet(table)
    newest = t.groupBy(*group).agg(F.max("batch_id").alias("newest"))
    j = t.join(newest, list(group)).filter(F.col("batch_id") == F.col("newest"))
    return j.select(*columns).filter(F.col(columns[1]).isNotNull())


# Typed samples -----------------------------------------------------------------------

def stream_typed_samples(spark: SparkSession, root: str, out_dir: str | None = None,
                         catalog: Catalog = CATALOG) -> DataFrame:
    """Append typed samples as events arrive, with rejects set aside; restartable without loss or repeats.

    Writing by signal and date sorts every task's rows, so these are first dealt out in
    parts that don't grow with the files.
    """
    out = out_dir or output_dir(spark, root, "stream_typed_samples")
    classified = classify_events(table_stream(spark, root), catalog)
    good = classified.filter(F.col("reason").isNull()).select(
        "vehicle_id", "event_time", F.col("catalog_signal").alias("signal"), "wire_name", "value_num", "value_code",
        "source_file", utc_day(F.col("event_time")).alias("event_date"))
    bad = classified.filter(F.col("reason").isNotNull()).select(
        "vehicle_id", "event_time", F.col("wire_name").alias("signal"), "value", "source_file", "reason")
    run_until_caught_up(good.hint("rebalance", "signal", "event_date").writeStream.format("parquet").partitionBy("signal", "event_date")
                        .option("path", f"{out}/samples").option("checkpointLocation", f"{out}/_progress/samples"))
    run_until_caught_up(bad.writeStream.format("parquet").option("path", f"{out}/rejects")
                        .option("checkpointLocation", f"{out}/_progress/rejects"))
    return spark.read.parquet(f"{out}/samples").select(
        "vehicle_id", "event_time", "signal", "wire_name", "value_num", "value_code", "source_file")


# Aggregations with changing rows -----------------------------------------------------

def _keyed_aggregate(spark: SparkSession, agg: DataFrame, out: str) -> None:
    def sink(df, batch_id):
        write_batch_version(df, f"{out}/table", batch_id)
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(sink)
                        .option("checkpointLocation", f"{out}/_progress"))


def stream_minute_means(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-minute tumbling windows [T, T + 60 s) of every float signal per vehicle: mean and count."""
    out = out_dir or output_dir(spark, root, "stream_minute_means")
    s = typed_samples(table_stream(spark, root)).filter(F.col("signal").isin(CATALOG.names(FLOAT)))
    agg = (s.groupBy("vehicle_id", "signal", resample_bucket(F.col("event_time"), 60, "floor").alias("bucket_time"))
           .agg(F.sum("value_num").alias("total"), F.count(F.lit(1)).alias("n_samples")))
    _keyed_aggregate(spark, agg, out)
    cur = read_current(spark, f"{out}/table", ["vehicle_id", "signal", "bucket_time"],
                       ["vehicle_id", "signal", "bucket_time", "total", "n_samples"])
    return cur.select("vehicle_id", "signal", "bucket_time", (F.col("total") / F.col("n_samples")).alias("mean"),
                      "n_samples")


def stream_latest_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Live fleet status: the last value of every signal per vehicle; a late row wins only if later."""
    out = out_dir or output_dir(spark, root, "stream_latest_state")
    s = typed_samples(table_stream(spark, root))
    last = F.struct("event_time", "value_num", "value_code")
    agg = s.groupBy("vehicle_id", "signal").agg(F.max_by(last, last).alias("l")).select(
        "vehicle_id", "signal", F.col("l.event_time").alias("event_time"), F.col("l.value_num").alias("value_num"),
        F.col("l.value_code").alias("value_code"))
    _keyed_aggregate(spark, agg, out)
    cur = read_current(spark, f"{out}/table", ["vehicle_id", "signal"],
                       ["vehicle_id", "signal", "event_time", "value_num", "value_code"])
    return cur.withColumn("label", CATALOG.decode(F.col("signal"), F.col("value_code")))


# Per-vehicle recomputation -----------------------------------------------------------

def _recompute_touched(spark: SparkSession, root: str, out: str, select_rows: Callable[[DataFrame], DataFrame],
                       build: Callable[[DataFrame], DataFrame], columns: Sequence[str]) -> DataFrame:
    """Keep a per-vehicle derived table current as rows arrive.

    Each micro-batch appends its rows to a store (a batch folder), then rebuilds the
    derived rows of only the vehicles it touched, with the batch operators, from
    that store, and writes them as the vehicles' new version. A vehicle with no
    derived rows gets one marker row with NULLs, so its older rows are superseded.
    """
    store = f"{out}/store"

    def sink(df, batch_id):
        write_batch_version(df.drop("batch_id"), store, batch_id)
        touched = df.select("vehicle_id").distinct()
        history = spark.read.parquet(store).drop("batch_id").join(touched, "vehicle_id", "left_semi")
        derived = build(history)
        marker = touched.select("vehicle_id", *[F.lit(None).cast(derived.schema[c].dataType).alias(c)
                                                for c in columns if c != "vehicle_id"])
        write_batch_version(derived.select(*columns).unionByName(marker), f"{out}/table", batch_id)

    rows = select_rows(typed_samples(table_stream(spark, root)))
    run_until_caught_up(rows.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_progress"))
    return read_current_groups(spark, f"{out}/table", ["vehicle_id"], list(columns))


INTERVAL_COLUMNS = ("vehicle_id", "signal", "value_code", "label", "start_time", "end_time", "duration_s")


def stream_ignition_intervals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each vehicle's ignition intervals kept current; a late row re-forms the intervals around it."""
    out = out_dir or output_dir(spark, root, "stream_ignition_intervals")
    return _recompute_touched(
        spark, root, out,
        lambda s: s.filter(F.col("signal") == IGNITION),
        lambda h: state_intervals(h, [IGNITION]),
        INTERVAL_COLUMNS)


def stream_trips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Trip rows of each vehicle kept current: a trip appears once a later state closes its interval."""
    out = out_dir or output_dir(spark, root, "stream_trips")
    return _recompute_touched(spark, root, out, lambda s: s, lambda h: trips(h), TRIP_STREAM_COLUMNS)


__all__ = ["table_stream", "stream_typed_samples", "stream_minute_means", "stream_latest_state",
           "stream_ignition_intervals", "stream_trips", "EVENT_COLUMNS", "Window"]
