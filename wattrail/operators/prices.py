"""Prices in force at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Halving steps of the search; they reach two million prices of one energy.
_STEPS = [1 << i for i in range(20, -1, -1)]


def with_price(rows: DataFrame, prices: DataFrame, energy: Column, at: Column, name: str = "price") -> DataFrame:
    """Adds the price that was valid for an energy at a time: the one with the latest ``valid_from`` not after it, else NULL.

    The price list has a few kinds of energy, so each one's prices travel as one sorted
    array to wherever the rows are, which are neither sorted nor shuffled. A repeated
    price counts once.
    """
    lists = (prices.groupBy(F.col("energy").alias("__energy"))
             .agg(F.sort_array(F.collect_set(F.struct("valid_from", "price"))).alias("__prices")))
    joined = rows.withColumns({"__energy": energy, "__at": at}).join(lists, "__energy", "left")
    # The number of prices not after the time, built up from its highest binary digit.
    count = F.aggregate(F.array(*map(F.lit, _STEPS)), F.lit(0), lambda n, step: F.when(
        F.get("__prices", n + step - 1)["valid_from"] <= F.col("__at"), n + step).otherwise(n))
    return joined.withColumn(name, F.get("__prices", count - 1)["price"]).drop("__energy", "__at", "__prices")
