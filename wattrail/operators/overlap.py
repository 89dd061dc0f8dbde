"""How many intervals are under way at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattrail.functions.timecols import time_bucket
from wattrail.operators.sequence import DEFAULT_BUCKET_SECONDS


def peak_overlap(intervals: DataFrame, keys: Sequence[str], start: str = "start_time", end: str = "end_time",
                 name: str = "peak", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The most intervals of each key that hold one instant; an interval holds its start but not its end.

    Starts count +1 and ends -1, so their running sum is the number under way. It is taken
    within time buckets, to which the sums of earlier buckets are added: a key's intervals
    need not fit into one task.
    """
    steps = (intervals.select(*keys, F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
                                                       F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy(*keys, "s.at").agg(F.sum("s.step").alias("step")).withColumn("bucket", time_bucket(F.col("at"), bucket_seconds)))
    running = F.sum("step").over(Window.partitionBy(*keys, "bucket").orderBy("at"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    highs = (steps.withColumn("running", running).groupBy(*keys, "bucket").agg(F.sum("step").alias("total"), F.max("running").alias("high"))
             .withColumn("high", F.col("high") + F.coalesce(F.sum("total").over(earlier), F.lit(0))))
    return highs.groupBy(*keys).agg(F.greatest(F.max("high"), F.lit(0)).cast("long").alias(name))
