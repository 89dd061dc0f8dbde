"""Restartable ingest of landing-zone log files: each file is processed exactly once.

The stream's micro-batches hold whole files (the file source never splits a file
across batches), so a file's rows are either all in the output or not yet there.
Each batch writes its samples and its rejected lines into ``batch_id=<n>`` folders,
replaced if the batch is replayed; the checkpoint records which files are done, so
a rerun without new files adds nothing and a new file is picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattrail.functions.catalog import CATALOG, Catalog
from wattrail.session import output_dir, path_exists
from wattrail.sources import logs
from wattrail.sources.tables import read_table
from wattrail.streaming.jobs import run_until_caught_up, write_batch_version

FILES_PER_BATCH = 64
INGEST_COLUMNS = ("vehicle_id", "event_time", "signal", "wire_name", "value_num", "value_code", "file_path", "line_no")


def landing_file_stream(spark: SparkSession, bucket_root: str) -> DataFrame:
    """Lines of ``<bucket_root>/ingest/<vehicle>/*.gz`` files as they arrive, in read order."""
    root = bucket_root.rstrip("/")
    raw = spark.readStream.option("pathGlobFilter", "*.gz").text(f"{root}/ingest/*/")
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"(ingest/[^/]+/[^/]+)$", 1)
    return raw.select(rel.alias("file_path"), F.col("value").alias("line"),
                      F.monotonically_increasing_id().alias("read_pos"))


def _numbered(batch: DataFrame) -> DataFrame:
    if "line_no" in batch.columns:
        return batch
    w = Window.partitionBy("file_path").orderBy("read_pos")
    return batch.withColumn("line_no", F.row_number().over(w).cast("long")).drop("read_pos")


def ingest_stream(lines: DataFrame, out_dir: str, catalog: Catalog = CATALOG) -> str:
    """Process a stream of landing-zone lines file by file; returns the samples folder.

    ``lines`` has file_path and line, plus line_no (or read_pos, from which line
    numbers are taken within each file of the batch). Only ingest/<vehicle>/<name>.gz
    paths are read; the vehicle comes from the folder.
    """
    samples, rejects = f"{out_dir}/samples", f"{out_dir}/rejects"

    def sink(batch, batch_id):
        b = _numbered(batch).filter(F.col("file_path").rlike(logs.READ_PATTERN)).withColumn(
            "vehicle_id", F.regexp_extract("file_path", logs.READ_PATTERN, 1))
        b = b.select("vehicle_id", "file_path", "line_no", "line")
        write_batch_version(logs.typed_lines(b, catalog), samples, batch_id)
        write_batch_version(logs.line_rejects(b, catalog), rejects, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir}/_progress"))
    return samples


def read_ingested(spark: SparkSession, samples: str) -> DataFrame:
    return spark.read.parquet(samples).select(*INGEST_COLUMNS)


def stage_landing_files(listing: DataFrame, lines: DataFrame, stage: str) -> str:
    """Adds the lines of files that aren't staged yet; all lines of one file lie in the same part file."""
    spark = lines.sparkSession
    new = logs.scan_lines(listing, lines).select("file_path", "line_no", "line")
    if path_exists(spark, stage):
        new = new.join(spark.read.parquet(stage).select("file_path").distinct(), "file_path", "left_anti")
    new.repartition("file_path").sortWithinPartitions("file_path", "line_no").write.mode("append").parquet(stage)
    return stage


def ingest_incremental(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingests every landing-zone file once; a later run adds the files that have arrived since.

    The landing zone is given as a listing and its decompressed lines, so the lines of
    new files are staged by file first and the stream takes the files up from there.
    """
    out = out_dir or output_dir(spark, root, "ingest_incremental")
    stage = stage_landing_files(read_table(spark, root, "log_files"), read_table(spark, root, "log_lines"), f"{out}/stage")
    stream = spark.readStream.schema("file_path string, line_no long, line string").option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stage)
    return read_ingested(spark, ingest_stream(stream.select("file_path", "line_no", "line"), out))
