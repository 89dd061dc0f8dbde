"""Data-quality jobs over the raw event store: inventories, coverage, duplicates, stray clocks, late rows."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, Catalog
from wattrail.functions.text import INTEGER_PATTERN, finite_number, strip_space
from wattrail.functions.timecols import instant, seconds_between, utc_day
from wattrail.session import output_dir
from wattrail.sources.tables import EVENT_COLUMNS, read_events, read_table

PLAUSIBLE_FROM = "2000-01-01T00:00:00+00:00"
#: Event rows that a task groups, and tasks that first count the copies of one row.
PART_ROWS, SPREAD = 500_000, 16


def wire_name_inventory(spark: SparkSession, root: str, catalog: Catalog = CATALOG) -> DataFrame:
    """Per exact wire name: rows, vehicles, NULL values, time span, and whether the catalog knows it."""
    e = read_events(spark, root)
    g = e.groupBy(F.col("signal").alias("wire_name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("vehicle_id").alias("n_vehicles"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    return g.withColumn("in_catalog", F.col("wire_name").isin(catalog.wire_names()))


def signal_candidates(spark: SparkSession, root: str, catalog: Catalog = CATALOG) -> DataFrame:
    """For each wire name that the catalog lacks: its vehicles and values, and the type of signal that would fit it.

    A type fits if 95% of the values do; the strictest one is named. Enum labels are the
    texts without white space that make up 1% of the values each, so there are at most 100.
    """
    events = read_events(spark, root).where(~F.col("signal").isin(catalog.wire_names()))
    text, number = F.col("value"), finite_number(F.col("value"))
    # Every distinct value is looked at once, however often it was logged.
    values = events.where("value is not null").groupBy("signal", "value").agg(F.count("*").alias("n"))
    totals = values.groupBy("signal").agg(F.sum("n").alias("n_values"))
    is_label = (100 * F.col("n") >= F.col("n_values")) & (text != "") & ~text.rlike(r"\s")
    fits = {"BooleanTable": text.isin("true", "false"), "IntegerTable": strip_space(text).rlike(INTEGER_PATTERN),
            "FloatTable": number.isNotNull(), "EnumTable": is_label}
    share = {kind: F.coalesce(F.sum(F.when(fit, F.col("n"))), F.lit(0)) for kind, fit in fits.items()}
    span = lambda pick, kind: pick(F.when(fits[kind], number))
    judged = values.join(totals, "signal").groupBy("signal", "n_values").agg(
        F.coalesce(*(F.when(100 * n >= 95 * F.col("n_values"), F.lit(kind)) for kind, n in share.items()), F.lit("StringTable")).alias("table_type"),
        F.array_sort(F.collect_list(F.when(is_label, text))).alias("labels"),
        *(span(pick, kind).alias(f"{name}_{kind}") for kind in ("IntegerTable", "FloatTable") for name, pick in (("min", F.min), ("max", F.max))))
    bound = lambda name: F.coalesce(*(F.when(F.col("table_type") == kind, F.col(f"{name}_{kind}")) for kind in ("IntegerTable", "FloatTable")))
    return (events.groupBy("signal").agg(F.count_distinct("vehicle_id").alias("n_vehicles")).join(judged, "signal", "left")
            .select(F.col("signal").alias("wire_name"), "n_vehicles", F.coalesce("n_values", F.lit(0)).alias("n_values"), "table_type",
                    F.when(F.col("table_type") == "EnumTable", F.col("labels")).alias("labels"),
                    bound("min").alias("min_value"), bound("max").alias("max_value")))


def vehicle_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: rows, distinct wire names and files, first and last event time."""
    e = read_events(spark, root)
    return e.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("signal").alias("n_wire_names"),
        F.countDistinct("source_file").alias("n_files"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def daily_signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per vehicle, UTC day and exact wire name: the coverage matrix."""
    e = read_events(spark, root)
    return (e.groupBy("vehicle_id", utc_day(F.col("event_time")).alias("day"), F.col("signal").alias("wire_name"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _copies(events: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies; NULLs compare equal, as grouping does.

    The number of parts grows with the rows, so that each task groups about as many in
    memory whatever the size of the store. Copies of a row are first counted in up to
    ``SPREAD`` parts, so a large group of them never reaches one task whole.
    """
    parts = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // PART_ROWS + 1)
    spread = events.withColumn("__spread", F.monotonically_increasing_id() % SPREAD)
    counted = (spread.repartition(parts, *EVENT_COLUMNS, "__spread").groupBy(*EVENT_COLUMNS, "__spread")
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.repartition(parts, *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.sum("n").alias("n_copies"))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Per source file with repeated rows: rows, distinct rows, and the excess."""
    c = _copies(read_events(spark, root))
    per_file = c.groupBy("source_file").agg(F.sum("n_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_file.filter(F.col("n_rows") > F.col("n_distinct"))
            .withColumn("n_excess", F.col("n_rows") - F.col("n_distinct")))


def dedupe_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the event store without exact duplicate rows, keeping one copy and the copy count.

    Only rows equal in all five columns merge; grouping combines copies map-side, so a
    large group of copies never reaches one task whole.
    """
    out_dir = out_dir or output_dir(spark, root, "store")
    path = f"{out_dir}/deduplicated_events"
    _copies(read_events(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plausible(time: Column, upper=None) -> Column:
    """Whether a time lies from 2000-01-01 UTC to the upper bound (default: now)."""
    upper = upper if upper is not None else datetime.datetime.now(datetime.timezone.utc)
    return time.between(instant(PLAUSIBLE_FROM), instant(upper))


def clock_outliers(spark: SparkSession, root: str, upper=None) -> DataFrame:
    """Rows timed before 2000-01-01 UTC or after the upper bound (default: the job's start time)."""
    upper = upper if upper is not None else datetime.datetime.now(datetime.timezone.utc)
    e = read_events(spark, root)
    lo, hi = instant(PLAUSIBLE_FROM), instant(upper)
    reason = F.when(F.col("event_time") < lo, F.lit("before_range")).when(F.col("event_time") > hi,
                                                                           F.lit("after_range"))
    return e.filter((F.col("event_time") < lo) | (F.col("event_time") > hi)).withColumn("reason", reason)


SLOT_PATTERN = r"(?:^|/)trace_([0-9]{8})_([0-9]{4})\.json\.gz$"


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose event time lies before the time slot named by their file (trace_YYYYMMDD_HHMM.json.gz)."""
    e = read_events(spark, root)
    day = F.regexp_extract("source_file", SLOT_PATTERN, 1)
    hm = F.regexp_extract("source_file", SLOT_PATTERN, 2)
    slot = F.try_to_timestamp(F.concat(day, hm, F.lit("+0000")), F.lit("yyyyMMddHHmmZ"))
    named = e.filter(F.col("source_file").rlike(SLOT_PATTERN)).withColumn("slot_start", slot)
    late = named.filter(F.col("slot_start").isNotNull() & (F.col("event_time") < F.col("slot_start")))
    return late.select("vehicle_id", "event_time", "signal", "source_file", "slot_start",
                       seconds_between(F.col("event_time"), F.col("slot_start")).alias("lateness_seconds"))


def registry_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle of the register or the event store: registered, event count, model, model known."""
    counts = read_events(spark, root).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_events"))
    fleet = read_table(spark, root, "fleet_vehicles").select("vehicle_id", "model_id",
                                                              F.lit(True).alias("registered"))
    models = read_table(spark, root, "vehicle_models").select("model_id").distinct().withColumn("known", F.lit(True))
    j = fleet.join(counts, "vehicle_id", "full").join(models, "model_id", "left")
    return j.select("vehicle_id", F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
                    F.coalesce(F.col("n_events"), F.lit(0)).alias("n_events"), "model_id",
                    F.coalesce(F.col("known"), F.lit(False)).alias("model_known"))
