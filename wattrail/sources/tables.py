"""Readers for the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: the event store
(``signal_events``), the landing-zone listing and lines (``log_files``,
``log_lines``), the fleet register and the small reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = ("vehicle_id", "event_time", "signal", "value", "source_file")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw event store: vehicle, time, wire name, value text and source file."""
    return read_table(spark, root, "signal_events").select(*EVENT_COLUMNS)
