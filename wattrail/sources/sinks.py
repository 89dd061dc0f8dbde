"""Writers for the tables the jobs produce."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

COALESCE_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def _without_coalescing(spark: SparkSession):
    before = spark.conf.get(COALESCE_KEY, None)
    spark.conf.set(COALESCE_KEY, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(COALESCE_KEY)
        else:
            spark.conf.set(COALESCE_KEY, before)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str] = ()) -> str:
    """Write a table partitioned by ``partition_cols``, replacing what was there.

    The rows are laid out by a rebalance on the partition columns: one shuffle that
    sends each partition value to few tasks, while adaptive execution splits any hot
    value over several. Coalescing is off for this write, because a folder per value
    makes the file count, not the byte count, the cost of a small write.
    """
    spark = df.sparkSession
    laid_out = df.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols, *sort_cols)
    with _without_coalescing(spark):
        laid_out.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    return path
