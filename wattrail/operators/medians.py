"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sketch finds values this far below and above the middle rank, as a share of all; its own error is a tenth of it.
MARGIN = 1e-3
ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key (NULL is a key too) with the median of each value column: the middle value, or the mean of the two middle ones.

    NULLs are left out; without any values the median is NULL. A sketch of each group
    brackets its middle, and only the values in between are sorted, after the others have
    been counted. If a sketch should miss the middle, all of the group is sorted, so the
    result is exact in any case.
    """
    column = lambda v: F.struct(F.lit(v).alias("name"), F.col(v).cast("double").alias("x"))
    # Within a struct, NULL keys are equal to each other.
    tall = rows.select(F.struct(*keys).alias("key"), F.explode(F.array(*map(column, values))).alias("v")).select("key", "v.name", "v.x")
    bracket = F.percentile_approx("x", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    groups = tall.groupBy("key", "name").agg(F.count("x").alias("n"), bracket.alias("bracket"))
    known = groups.where("n > 0").select("key", "name", ((F.col("n") + 1) / 2).cast("long").alias("first"), (F.col("n") / 2 + 1).cast("long").alias("second"),
                                         F.col("bracket")[0].alias("low"), F.col("bracket")[1].alias("high"))
    counted = (tall.where("x is not null").join(known, ["key", "name"])
               .groupBy("key", "name", "first", "second", "low", "high")
               .agg(F.count_if(F.col("x") < F.col("low")).alias("below"), F.count_if(F.col("x") <= F.col("high")).alias("upto")))
    missed = (F.col("below") >= F.col("first")) | (F.col("upto") < F.col("second"))
    sure = counted.select("key", "name", "first", "second", F.when(~missed, F.col("low")).alias("low"), F.when(~missed, F.col("high")).alias("high"),
                          F.when(missed, 0).otherwise(F.col("below")).alias("below"))
    middle = (tall.where("x is not null").join(sure, ["key", "name"]).where("low is null or x between low and high")
              .groupBy("key", "name", "first", "second", "below", "x").agg(F.count("*").alias("n")))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("key", "name").orderBy("x"))
    at = lambda rank: F.max(F.when((F.col("upto") - F.col("n") < F.col(rank)) & (F.col(rank) <= F.col("upto")), F.col("x")))
    found = middle.withColumn("upto", upto).groupBy("key", "name").agg(((at("first") + at("second")) / 2).alias("median"))
    wide = groups.join(found, ["key", "name"], "left").groupBy("key").agg(
        *(F.max(F.when(F.col("name") == v, F.col("median"))).alias(v) for v in values))
    return wide.select("key.*", *values)
