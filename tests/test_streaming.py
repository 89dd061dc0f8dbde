"""Streaming jobs end where the batch jobs are, and a rerun adds nothing."""

from __future__ import annotations

import tempfile

from conftest import data_dir
from pyspark.sql import functions as F

from wattrail.operators.intervals import state_intervals
from wattrail.operators.stats import latest_state
from wattrail.operators.typed import typed_samples
from wattrail.sources.tables import read_events
from wattrail.streaming import jobs
from wattrail.streaming.ingest import ingest_incremental


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_streams_equal_batch(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="stream-test-")
    s = typed_samples(read_events(spark, root))
    cols = ["vehicle_id", "signal", "event_time", "value_num", "value_code"]
    t1 = jobs.stream_typed_samples(spark, root, out + "/typed")
    assert t1.count() == s.count()
    assert jobs.stream_typed_samples(spark, root, out + "/typed").count() == s.count()
    live = jobs.stream_latest_state(spark, root, out + "/latest")
    assert _rows(live, cols) == _rows(latest_state(s), cols)
    iv_cols = ["vehicle_id", "value_code", "start_time", "end_time", "duration_s"]
    streamed = jobs.stream_ignition_intervals(spark, root, out + "/intervals")
    assert _rows(streamed, iv_cols) == _rows(state_intervals(s, ["IgnitionRunStatus"]), iv_cols)


def test_streams_follow_a_folder_of_part_files(spark):
    events = read_events(spark, data_dir("sf0.001")).limit(4000).cache()
    root = tempfile.mkdtemp(prefix="stream-parts-")
    late = F.pmod(F.xxhash64("event_time"), F.lit(3)) == 0
    for part in (~late, late):
        events.where(part).write.mode("append").parquet(f"{root}/signal_events.parquet")
        live = jobs.stream_latest_state(spark, root, root + "/latest")
        cols = ["vehicle_id", "signal", "event_time", "value_num", "value_code"]
        assert _rows(live, cols) == _rows(latest_state(typed_samples(read_events(spark, root))), cols)


def test_typed_stream_brings_each_signal_together(spark, golden_events):
    """Four arriving files that all hold the same signals end in one file for each signal and date."""
    root = tempfile.mkdtemp(prefix="stream-dealt-")
    golden_events.repartition(4).write.parquet(f"{root}/signal_events.parquet")
    typed = jobs.stream_typed_samples(spark, root, root + "/typed")
    assert typed.count() == typed_samples(golden_events).count()
    files = [f.rsplit("/", 1)[0] for f in typed.inputFiles()]
    assert len(files) == len(set(files))
