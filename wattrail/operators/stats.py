"""Per-vehicle statistics, value counts, resampling, value bands and approximate aggregates.

Everything here is a grouped aggregation, so Spark combines partial results on the
map side before shuffling and a busy vehicle costs no more than a quiet one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, ENUM, FLOAT, Catalog, zero_based
from wattrail.functions.timecols import (in_whole_second_range, resample_bucket, seconds_between, utc_day)
from wattrail.operators.sequence import DEFAULT_BUCKET_SECONDS, fill_forward, with_neighbour
from wattrail.session import materialize

STAT_COLUMNS = ("n", "min", "max", "delta", "sum", "mean", "var_pop", "var_samp", "stddev_pop", "stddev_samp")


def _stat_aggs(v):
    return [F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
            (F.max(v) - F.min(v)).alias("delta"), F.sum(v).alias("sum"), F.avg(v).alias("mean"),
            F.var_pop(v).alias("var_pop"), F.var_samp(v).alias("var_samp"),
            F.stddev_pop(v).alias("stddev_pop"), F.stddev_samp(v).alias("stddev_samp")]


def _grid(vehicles: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Every vehicle paired with every named signal, by exploding a literal list (no join)."""
    return vehicles.select("vehicle_id", F.explode(F.array(*[F.lit(s) for s in signals])).alias("signal"))


def signal_statistics(samples: DataFrame, vehicles: DataFrame, signals: Sequence[str] | None = None,
                      begin=None, end=None, catalog: Catalog = CATALOG) -> DataFrame:
    """count, min, max, delta (max - min), sum, mean, variances and standard deviations.

    One row per (vehicle of ``vehicles``, float signal); a pair without samples in the
    whole-second range [begin, end] has n = 0 and NULL statistics.
    """
    names = list(signals) if signals else catalog.names(FLOAT)
    s = catalog.select_signals(samples, names).filter(in_whole_second_range(F.col("event_time"), begin, end))
    stats = s.groupBy("vehicle_id", "signal").agg(*_stat_aggs(F.col("value_num")))
    grid = _grid(vehicles.select("vehicle_id").distinct(), names)
    out = grid.join(stats, ["vehicle_id", "signal"], "left")
    return out.select("vehicle_id", "signal", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
                      *[F.col(c) for c in STAT_COLUMNS[1:]])


def count_values(samples: DataFrame, vehicles: DataFrame, catalog: Catalog = CATALOG,
                 begin=None, end=None) -> DataFrame:
    """Per vehicle, enum signal and label: how many samples carry that label's code (0 if none)."""
    enums = [s for s in catalog.signals if s.kind == ENUM and s.labels]
    s = (catalog.select_signals(samples, [e.name for e in enums])
         .filter(in_whole_second_range(F.col("event_time"), begin, end)))
    counts = s.groupBy("vehicle_id", "signal", F.col("value_code").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    labels = F.array(*[F.struct(F.lit(e.name).alias("signal"), F.lit(lab).alias("label"), F.lit(i + 1).cast("long")
                                .alias("code")) for e in enums for i, lab in enumerate(e.labels)])
    grid = vehicles.select("vehicle_id").distinct().select("vehicle_id", F.explode(labels).alias("l")).select(
        "vehicle_id", "l.signal", "l.label", "l.code")
    out = grid.join(counts, ["vehicle_id", "signal", "code"], "left")
    return out.select("vehicle_id", "signal", "label", "code", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def resample(samples: DataFrame, width_seconds: int = 60, align: str = "nearest",
             signals: Sequence[str] | None = None, begin=None, end=None, catalog: Catalog = CATALOG) -> DataFrame:
    """Mean and sample count per (vehicle, float signal, bucket); empty buckets are absent."""
    names = list(signals) if signals else catalog.names(FLOAT)
    s = catalog.select_signals(samples, names).filter(in_whole_second_range(F.col("event_time"), begin, end))
    return (s.groupBy("vehicle_id", "signal",
                      resample_bucket(F.col("event_time"), width_seconds, align).alias("bucket_time"))
            .agg(F.avg("value_num").alias("mean"), F.count(F.lit(1)).alias("n_samples")))


def matrix(samples: DataFrame, width_seconds: int = 60, catalog: Catalog = CATALOG) -> DataFrame:
    """One row per vehicle and bucket with a sample, and one column per catalog signal, named in snake case.

    Float signals hold their mean in the bucket, enum signals the state in force at its end
    as a zero-based code, which may stem from an earlier bucket.

    A file of compressed events holds far more samples than a task can sort in memory, so
    they are first dealt out in even parts.
    """
    column = {s.name: re.sub(r"(?<=[a-z])(?=[A-Z])", "_", s.name).lower() for s in catalog.signals}
    floats, enums = catalog.names(FLOAT), catalog.names(ENUM)
    of = lambda name, c: F.when(F.col("signal") == name, F.col(c))
    last = F.struct("event_time", "value_code")
    placed = samples.withColumn("minute", resample_bucket(F.col("event_time"), width_seconds))
    dealt = placed.withColumn("__part", F.xxhash64("vehicle_id", "minute")).hint("rebalance", "__part")
    cells = materialize(dealt.groupBy("vehicle_id", "minute").agg(
        *[F.avg(of(n, "value_num")).alias(column[n]) for n in floats],
        *[F.max_by(zero_based(F.col("value_code")), F.when(F.col("signal") == n, last)).alias(column[n]) for n in enums]))
    return fill_forward(cells, ["vehicle_id"], "minute", [column[n] for n in enums])


def range_samples(samples: DataFrame, signal: str, vehicle: str | None = None, begin=None, end=None,
                  order: str = "asc", catalog: Catalog = CATALOG) -> DataFrame:
    """Samples of one signal (and one vehicle, when given) in a whole-second range, in time order."""
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    cond = in_whole_second_range(F.col("event_time"), begin, end)
    if vehicle is not None:
        cond = cond & (F.col("vehicle_id") == vehicle)
    cols = ["event_time", "value_num", "value_code"]
    sort = [F.col(c).asc_nulls_first() if order == "asc" else F.col(c).desc_nulls_last() for c in cols]
    return catalog.select_signals(samples, [signal]).filter(cond).select("vehicle_id", "signal", *cols).orderBy(*sort)


def distinct_bands(bands: DataFrame) -> DataFrame:
    """One band per name (a repeated row counts once)."""
    return bands.groupBy("band_name").agg(F.first("signal").alias("band_signal"),
                                          F.first("min_value").alias("min_value"),
                                          F.first("max_value").alias("max_value"))


def tag_bands(samples: DataFrame, bands: DataFrame) -> DataFrame:
    """Each sample paired with every band of its signal that contains it (overlaps all match).

    The band table is a small reference list, joined by broadcast on the signal with a
    range residual; a band with min above max holds nothing.
    """
    b = distinct_bands(bands)
    s = samples.filter(F.col("value_num").isNotNull())
    cond = ((s["signal"] == b["band_signal"]) & (s["value_num"] >= b["min_value"])
            & (s["value_num"] <= b["max_value"]))
    return s.join(b, cond, "inner")


def band_counts(samples: DataFrame, bands: DataFrame) -> DataFrame:
    """Per vehicle and band: samples inside it and their share of the vehicle's samples of that signal."""
    tagged = tag_bands(samples, bands)
    per_band = tagged.groupBy("vehicle_id", "band_name", F.col("signal")).agg(F.count(F.lit(1)).alias("n_samples"))
    totals = samples.groupBy("vehicle_id", "signal").agg(F.count(F.lit(1)).alias("n_total"))
    j = per_band.join(totals, ["vehicle_id", "signal"], "inner")
    return j.select("vehicle_id", "band_name", "signal", "n_samples",
                    (F.col("n_samples") / F.col("n_total")).alias("share"))


def odometer_daily_distance(samples: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: the spread (max - min) of the day's Odometer samples."""
    s = CATALOG.select_signals(samples, ["Odometer"])
    return (s.groupBy("vehicle_id", utc_day(F.col("event_time")).alias("day"))
            .agg((F.max("value_num") - F.min("value_num")).alias("distance"), F.count(F.lit(1)).alias("n_samples")))


def speed_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of VehicleSpeed per vehicle (rank error 1/accuracy)."""
    s = CATALOG.select_signals(samples, ["VehicleSpeed"])
    q = s.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("value_num", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("vehicle_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def daily_vehicles(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per UTC day (HyperLogLog++), with the exact row count."""
    return (events.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("n_vehicles_est"),
                 F.count(F.lit(1)).alias("n_rows")))


def sample_interval(samples: DataFrame, accuracy: int = 10_000,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Approximate median time between consecutive samples per (vehicle, signal); repeats give zeros."""
    s = samples.select("vehicle_id", "signal", "event_time")
    prev = with_neighbour(s, ["vehicle_id", "signal"], ["event_time"], ["event_time"], "event_time", "previous",
                          "prev_", bucket_seconds, keep=lambda p: p("event_time").isNotNull())
    gaps = prev.select("vehicle_id", "signal", seconds_between(F.col("prev_event_time"), F.col("event_time"))
                       .alias("gap"))
    return (gaps.groupBy("vehicle_id", "signal")
            .agg(F.count(F.lit(1)).alias("n_gaps"), F.percentile_approx("gap", 0.5, accuracy).alias("median_gap")))


def signal_gaps(samples: DataFrame, threshold_seconds: float = 3600,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Gaps longer than the threshold between consecutive samples of a vehicle's signal.

    Repeated times are collapsed first, so repeated rows make no gap.
    """
    s = samples.select("vehicle_id", "signal", "event_time").distinct()
    prev = with_neighbour(s, ["vehicle_id", "signal"], ["event_time"], ["event_time"], "event_time", "previous",
                          "prev_", bucket_seconds, keep=lambda p: p("event_time").isNotNull())
    gap = seconds_between(F.col("prev_event_time"), F.col("event_time"))
    return prev.filter(gap > threshold_seconds).select(
        "vehicle_id", "signal", F.col("prev_event_time").alias("gap_start"), F.col("event_time").alias("gap_end"),
        gap.alias("gap_seconds"))


def latest_state(samples: DataFrame, as_of=None, catalog: Catalog = CATALOG) -> DataFrame:
    """Last sample per (vehicle, signal) in (event_time, value_num, value_code) order, up to ``as_of``."""
    s = samples
    if as_of is not None:
        from wattrail.functions.timecols import instant
        s = s.filter(F.col("event_time") <= instant(as_of))
    last = F.max_by(F.struct("event_time", "value_num", "value_code"),
                    F.struct("event_time", "value_num", "value_code"))
    g = s.groupBy("vehicle_id", "signal").agg(last.alias("l"))
    return g.select("vehicle_id", "signal", F.col("l.event_time").alias("event_time"),
                    F.col("l.value_num").alias("value_num"), F.col("l.value_code").alias("value_code"),
                    catalog.decode(F.col("signal"), F.col("l.value_code")).alias("label"))
