"""GPS traces: mean position per time bucket, and the first and last point of a trace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG
from wattrail.functions.timecols import in_whole_second_range, resample_bucket

LATITUDE = "Latitude"
LONGITUDE = "Longitude"


def gps_trace(samples: DataFrame, keys: Sequence[str] = ("vehicle_id",), width_seconds: int = 60,
              align: str = "nearest", begin=None, end=None) -> DataFrame:
    """Mean latitude and longitude per (keys, bucket); buckets lacking either are dropped.

    One aggregation with conditional means: the latitude and longitude series are
    never joined. ``total_signals`` adds both sample counts.
    """
    s = (CATALOG.select_signals(samples, [LATITUDE, LONGITUDE])
         .filter(in_whole_second_range(F.col("event_time"), begin, end)))
    is_lat = F.col("signal") == LATITUDE
    is_lon = F.col("signal") == LONGITUDE
    g = (s.groupBy(*keys, resample_bucket(F.col("event_time"), width_seconds, align).alias("trace_time"))
         .agg(F.avg(F.when(is_lat, F.col("value_num"))).alias("latitude"),
              F.avg(F.when(is_lon, F.col("value_num"))).alias("longitude"),
              F.count(F.when(is_lat, F.lit(1))).alias("n_lat"),
              F.count(F.when(is_lon, F.lit(1))).alias("n_lon")))
    return (g.filter((F.col("n_lat") > 0) & (F.col("n_lon") > 0))
            .select(*keys, "trace_time", "latitude", "longitude",
                    (F.col("n_lat") + F.col("n_lon")).alias("total_signals")))


def trace_endpoints(trace: DataFrame, keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """First and last bucket of each trace, with their bucket times and mean positions."""
    point = F.struct("trace_time", "latitude", "longitude")
    g = trace.groupBy(*keys).agg(F.min_by(point, F.col("trace_time")).alias("s"),
                                 F.max_by(point, F.col("trace_time")).alias("e"))
    return g.select(*keys, F.col("s.trace_time").alias("start_time"), F.col("s.latitude").alias("start_latitude"),
                    F.col("s.longitude").alias("start_longitude"), F.col("e.trace_time").alias("end_time"),
                    F.col("e.latitude").alias("end_latitude"), F.col("e.longitude").alias("end_longitude"))


def gps_endpoints(samples: DataFrame, width_seconds: int = 60, begin=None, end=None) -> DataFrame:
    """First and last point of each vehicle's bucketed trace."""
    return trace_endpoints(gps_trace(samples, ("vehicle_id",), width_seconds, "nearest", begin, end))
