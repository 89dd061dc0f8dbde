"""Typing the raw event store into samples, and the quarantine of rows that cannot be typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, ENUM, FLOAT, Catalog
from wattrail.functions.text import finite_number

SAMPLE_COLUMNS = ("vehicle_id", "event_time", "signal", "wire_name", "value_num", "value_code", "source_file")
REJECT_COLUMNS = ("vehicle_id", "event_time", "signal", "value", "source_file", "reason")


def _typed_values(catalog: Catalog, signal: Column, value: Column) -> tuple[Column, Column, Column]:
    """(value_num, value_code, valid) for a value of a catalog signal."""
    kind = catalog.kind_of(signal)
    num = F.when(kind == F.lit(FLOAT), finite_number(value))
    code = F.when(kind == F.lit(ENUM), catalog.encode(signal, value))
    valid = (kind == F.lit(ENUM)) | num.isNotNull()
    reason = F.when(kind == F.lit(FLOAT), F.lit("bad_number"))
    for custom in catalog.custom():
        is_it = signal == F.lit(custom.name)
        parsed = custom.parse(value) if custom.parse is not None else value
        if custom.kind == FLOAT:
            converted = (custom.convert(parsed) if custom.convert is not None else finite_number(parsed)).cast("double")
            num = F.when(is_it, converted).otherwise(num)
        else:
            converted = (custom.convert(parsed) if custom.convert is not None
                         else F.array_position(F.array(*[F.lit(x) for x in custom.labels]), parsed)).cast("long")
            code = F.when(is_it, converted).otherwise(code)
        ok = custom.valid(converted) if custom.valid is not None else F.lit(True)
        valid = F.when(is_it, F.coalesce(ok, F.lit(False)) & converted.isNotNull()).otherwise(valid)
        reason = F.when(is_it, F.lit(custom.reason)).otherwise(reason)
    return num, code, valid, reason


def classify_events(events: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Every event with its catalog signal, typed value, and the first reason it fails (NULL if none).

    Reasons in order: ``unknown_signal`` (the wire name is not in the catalog, compared
    exactly), ``null_value``, ``bad_number`` (a float whose trimmed text is not a finite
    decimal number). Enum values never fail: an unknown text has code 0.
    """
    wire = F.col("signal")
    sig = catalog.signal_of(wire)
    num, code, valid, bad = _typed_values(catalog, sig, F.col("value"))
    reason = (F.when(sig.isNull(), F.lit("unknown_signal"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(~valid, bad))
    return events.select(
        "vehicle_id", "event_time", F.col("signal").alias("wire_name"), "value", "source_file",
        sig.alias("catalog_signal"), num.alias("value_num"), code.cast("long").alias("value_code"),
        reason.alias("reason"))


def typed_samples(events: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """The typed samples every report reads: one row per event that types, repeats kept.

    A narrow, per-row plan (no shuffle, no join): the catalog is a literal map inside
    the expressions.
    """
    c = classify_events(events, catalog)
    return c.filter(F.col("reason").isNull()).select(
        "vehicle_id", "event_time", F.col("catalog_signal").alias("signal"), "wire_name",
        "value_num", "value_code", "source_file")


def sample_rejects(events: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Events left out of the typed samples, each with the first reason it fails."""
    c = classify_events(events, catalog)
    return c.filter(F.col("reason").isNotNull()).select(
        "vehicle_id", "event_time", F.col("wire_name").alias("signal"), "value", "source_file", "reason")


def decode_enum_codes(samples: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Enum samples with their label; NULL for code 0 and codes outside 1..n."""
    enums = catalog.select_signals(samples, catalog.names(ENUM))
    return enums.select("vehicle_id", "event_time", "signal", "value_code",
                        catalog.decode(F.col("signal"), F.col("value_code")).alias("label"))
