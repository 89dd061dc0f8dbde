"""State changes, state intervals, and matching samples to the intervals that contain them.

An interval ("run") is a maximal stretch in which a signal holds one value: it
starts at its first sample and ends at the next run's first sample; the last run of
a vehicle is open (NULL end). Samples are ordered by time, then value, so two values
at the same instant make a zero-length run with the lower value first, and repeated
rows never start a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattrail.functions.catalog import CATALOG, ENUM, IGNITION, Catalog
from wattrail.functions.timecols import in_whole_second_range, time_bucket, whole_second_time, whole_seconds_between
from wattrail.operators.sequence import DEFAULT_BUCKET_SECONDS, with_neighbour


def runs(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Run starts of ``value_col`` per ``keys``: (keys, start_time, value, prev_value).

    Exact repeats are collapsed first (a group of copies never starts a run), then a
    row starts a run when it is the first or its value differs from the previous row's
    in (time, value) order. Rows with a NULL value are ignored.
    """
    points = (df.filter(F.col(value_col).isNotNull())
              .select(*keys, F.col(time_col).alias("start_time"), F.col(value_col).alias("value"))
              .distinct())
    changes = with_neighbour(
        points, keys, ["start_time", "value"], ["value"], "start_time", "previous", "prev_",
        bucket_seconds, keep=lambda prev: prev("value").isNull() | (prev("value") != F.col("value")))
    return changes.select(*keys, "start_time", "value", F.col("prev_value"))


def close_runs(changes: DataFrame, keys: Sequence[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Give each run start its end (the next run's start) and whole-second duration."""
    nxt = with_neighbour(changes, keys, ["start_time", "value"], ["start_time"], "start_time", "next", "next_",
                         bucket_seconds)
    return nxt.select(*keys, "value", "start_time", F.col("next_start_time").alias("end_time"),
                      whole_seconds_between(F.col("start_time"), F.col("next_start_time")).alias("duration_s"))


def state_changes(samples: DataFrame, signals: Sequence[str] | None = None, catalog: Catalog = CATALOG,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Samples at which an enum signal changes state, with the previous code."""
    names = list(signals) if signals else catalog.names(ENUM)
    enum = catalog.select_signals(samples, names)
    ch = runs(enum, ["vehicle_id", "signal"], "event_time", "value_code", bucket_seconds)
    return ch.select("vehicle_id", "signal", F.col("start_time").alias("event_time"),
                     F.col("value").alias("value_code"), F.col("prev_value").alias("prev_code"))


def state_intervals(samples: DataFrame, signals: Sequence[str] | None = None, states: Sequence[int] | None = None,
                    catalog: Catalog = CATALOG, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    begin=None, end=None) -> DataFrame:
    """Intervals of constant enum code per vehicle and signal; the last one is open.

    ``begin`` and ``end`` keep the samples of a whole-second range before changes are
    found, so the first interval starts at the first sample of the range.

    Code 0 (a text that is no label) is a state of its own, so it ends the current
    interval. ``states`` filters by code only after the runs are formed, so filtering
    never merges neighbouring runs.
    """
    names = list(signals) if signals else catalog.names(ENUM)
    enum = catalog.select_signals(samples, names)
    enum = enum.filter(in_whole_second_range(F.col("event_time"), begin, end))
    keys = ["vehicle_id", "signal"]
    ch = runs(enum, keys, "event_time", "value_code", bucket_seconds)
    iv = close_runs(ch.select(*keys, "start_time", "value"), keys, bucket_seconds)
    out = iv.select("vehicle_id", "signal", F.col("value").alias("value_code"),
                    catalog.decode(F.col("signal"), F.col("value")).alias("label"),
                    "start_time", "end_time", "duration_s")
    if states is not None:
        out = out.filter(F.col("value_code").isin(list(states)))
    return out


def ignition_intervals(samples: DataFrame, catalog: Catalog = CATALOG,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return state_intervals(samples, [IGNITION], catalog=catalog, bucket_seconds=bucket_seconds)


def raw_state_intervals(events: DataFrame, wire_name: str = "ignition_status",
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS, begin=None, end=None) -> DataFrame:
    """Intervals of constant raw value text for one wire name, on the untyped events.

    Texts compare exactly, so 'RUN', 'run' and ' run' are different states. ``begin`` and
    ``end`` keep the rows of a whole-second range before changes are found.
    """
    rows = events.filter((F.col("signal") == wire_name) & F.col("value").isNotNull()
                         & in_whole_second_range(F.col("event_time"), begin, end))
    keys = ["vehicle_id"]
    ch = runs(rows, keys, "event_time", "value", bucket_seconds)
    iv = close_runs(ch.select(*keys, "start_time", "value"), keys, bucket_seconds)
    return iv.select("vehicle_id", F.lit(wire_name).alias("wire_name"), "value", "start_time", "end_time",
                     "duration_s")


_MARK = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("value_code", T.LongType()),
    T.StructField("end_time", T.TimestampType()),
])
_MARKER = T.StructType(_MARK.fields + [T.StructField("ends_here", T.ArrayType(_MARK))])


def assign_to_intervals(samples: DataFrame, intervals: DataFrame, sample_cols: Sequence[str],
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS, include_empty: bool = False) -> DataFrame:
    """Match each sample to every closed interval of its vehicle that contains it.

    A sample belongs to [start, end] when its time truncated to a whole second lies in
    it, both ends included and the bounds keeping their fractions; so a sample on a
    boundary belongs to both neighbours. ``intervals`` are one vehicle's tiling runs
    (vehicle_id, start_time, end_time, value_code), open last run included.

    Because the runs tile the timeline, this is an as-of lookup, not a range join:
    the containing run is the last one starting at or before the sample's whole
    second (found by a sort-based sweep over samples and run starts, bucketed in
    time so no task holds a whole vehicle), plus the runs that end exactly on that
    second (precomputed per run, a handful at most). No sample is paired with an
    interval it does not belong to.

    Output: the sample columns plus interval_start, interval_end, interval_code. With
    ``include_empty``, each closed interval also gets one row whose sample columns are
    NULL, so intervals without samples survive a later aggregation without a join.
    """
    b = "__b"
    cols = [c for c in sample_cols if c != "vehicle_id"]
    closed = intervals.filter(F.col("end_time").isNotNull())
    ends = (closed.groupBy(F.col("vehicle_id").alias("__v"), F.col("end_time").alias("__at"))
            .agg(F.collect_list(F.struct("start_time", "value_code", "end_time")).alias("ends_here")))
    runs_ = intervals.select("vehicle_id", "start_time", "value_code", "end_time")
    markers = (runs_.join(ends, (F.col("vehicle_id") == F.col("__v")) & (F.col("start_time") == F.col("__at")), "left")
               .select("vehicle_id", "start_time", "value_code", "end_time",
                       F.coalesce(F.col("ends_here"), F.array().cast(T.ArrayType(_MARK))).alias("ends_here")))
    mark = F.struct("start_time", "value_code", "end_time", "ends_here")

    s_rows = samples.select("vehicle_id", whole_second_time(F.col("event_time")).alias("__t"),
                            F.lit(1).alias("__kind"), F.lit(None).cast("long").alias("__code"),
                            F.lit(None).cast(_MARKER).alias("__m"), *cols)
    m_rows = markers.select("vehicle_id", F.col("start_time").alias("__t"), F.lit(0).alias("__kind"),
                            F.col("value_code").alias("__code"), mark.alias("__m"),
                            *[F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in cols])
    both = s_rows.unionByName(m_rows).withColumn(b, time_bucket(F.col("__t"), bucket_seconds))
    w = (Window.partitionBy("vehicle_id", b).orderBy("__t", "__kind", "__code")
         .rowsBetween(Window.unboundedPreceding, 0))
    swept = both.withColumn("__hit", F.last("__m", ignorenulls=True).over(w)).filter(F.col("__kind") == 1)

    # The run in force when each bucket begins: the last run start in any earlier bucket.
    last_mark = (markers.withColumn(b, time_bucket(F.col("start_time"), bucket_seconds))
                 .groupBy("vehicle_id", b).agg(F.max_by(mark, F.struct("start_time", "value_code")).alias("__lm")))
    sample_buckets = (samples.select("vehicle_id", time_bucket(whole_second_time(F.col("event_time")),
                                                               bucket_seconds).alias(b)).distinct()
                      .withColumn("__lm", F.lit(None).cast(_MARKER)))
    wb = Window.partitionBy("vehicle_id").orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = (last_mark.unionByName(sample_buckets).groupBy("vehicle_id", b).agg(F.first("__lm", ignorenulls=True).alias("__lm"))
             .select("vehicle_id", b, F.last("__lm", ignorenulls=True).over(wb).alias("__in")))

    hit = F.coalesce(F.col("__hit"), F.col("__in"))
    located = swept.join(carry, on=["vehicle_id", b], how="left").withColumn("__hit", hit)
    h = F.col("__hit")
    own = F.when(h["end_time"].isNotNull(), F.array(F.struct(h["start_time"], h["value_code"], h["end_time"])))
    edge = F.when(h["start_time"] == F.col("__t"), h["ends_here"])
    matches = F.concat(F.coalesce(own, F.array().cast(T.ArrayType(_MARK))),
                       F.coalesce(edge, F.array().cast(T.ArrayType(_MARK))))
    exploded = located.filter(h.isNotNull()).select("vehicle_id", *cols, F.explode(matches).alias("__iv"))
    out = exploded.select("vehicle_id", *cols, F.col("__iv.start_time").alias("interval_start"),
                          F.col("__iv.end_time").alias("interval_end"),
                          F.col("__iv.value_code").alias("interval_code"))
    if include_empty:
        # One value-less row per closed interval, so every interval reaches the aggregation.
        own_rows = markers.filter(F.col("end_time").isNotNull()).select(
            "vehicle_id", *[F.lit(None).cast(samples.schema[c].dataType).alias(c) for c in cols],
            F.col("start_time").alias("interval_start"), F.col("end_time").alias("interval_end"),
            F.col("value_code").alias("interval_code"))
        out = out.unionByName(own_rows)
    return out


def interval_samples(samples: DataFrame, intervals: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every (closed interval, sample) pair of a vehicle where the interval contains the sample."""
    a = assign_to_intervals(samples, intervals, ["vehicle_id", "signal", "event_time", "value_num", "value_code"],
                            bucket_seconds)
    return a.select("vehicle_id", "interval_start", "interval_code", "signal", "event_time", "value_num",
                    "value_code")
