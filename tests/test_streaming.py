"""Stage extracts arriving as several files, with copies split across files and a restart."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from diaryfuse.plans.stages import join_trip_stages, stage_totals_per_trip
from diaryfuse.sources.sinks import folder_names
from diaryfuse.sources.stage_extract import read_stage_extract
from diaryfuse.sources.tables import read_table
from diaryfuse.streaming.stage_stream import ingest_stage_stream, read_ingested, stream_stage_totals
from helpers import rows_of_spark


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """The odd stage table cut into four files; some delivered rows appear in two files."""
    raw = read_table(spark, f"{data_root}/odd", "stages")
    # Unreadable distance and time text, made up for the test, so that the quarantine has rows.
    corrupt = (raw.orderBy("StageID").limit(3)
               .withColumn("StageID", F.col("StageID") + F.lit(10**12))
               .withColumn("StageDistance", F.lit("1.2.3"))
               .withColumn("StageTime", F.when(F.col("StageSeq") % 2 == 0, F.lit("ten")).otherwise(F.col("StageTime"))))
    raw = raw.unionByName(corrupt)
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=5)
    repeat = raw.sample(fraction=0.05, seed=9)
    folder = str(tmp_path_factory.mktemp("arrivals"))
    for i, part in enumerate(parts):
        (part.unionByName(repeat) if i % 2 else part).coalesce(1).write.parquet(f"{folder}/batch{i}")
    return folder, raw


def _copy_files(spark, src, dst, names):
    for name in names:
        spark.read.parquet(f"{src}/{name}").coalesce(1).write.parquet(f"{dst}/{name}")


def test_ingest_equals_batch_read_after_restart(spark, arrivals, scratch):
    folder, raw = arrivals
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    _copy_files(spark, folder, landing, ["batch0", "batch1"])
    ingest_stage_stream(spark, f"{landing}/*", out, max_files_per_trigger=1)
    _copy_files(spark, folder, landing, ["batch2", "batch3"])  # files that land after a stop
    got = ingest_stage_stream(spark, f"{landing}/*", out, max_files_per_trigger=1)
    batch = read_stage_extract(raw)
    assert rows_of_spark(got) == rows_of_spark(batch.stages)
    quarantined = read_ingested(spark, out, "quarantine", batch.quarantine.schema)
    assert quarantined.count() > 0
    assert rows_of_spark(quarantined) == rows_of_spark(batch.quarantine)


def _forget_last_commit(out, stream):
    """Leave the checkpoint as a stop between a batch's writes and its commit leaves it."""
    commits = Path(f"{out}/_checkpoints/{stream}/commits")
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    last.rename(commits.parent / "forgotten")
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    return int(last.name)


def test_ingest_repeats_a_batch_stopped_between_its_two_writes(spark, arrivals, scratch):
    folder, raw = arrivals
    ingest_stage_stream(spark, f"{folder}/*", scratch, max_files_per_trigger=1)
    batch_id = _forget_last_commit(scratch, "extract")
    Path(f"{scratch}/quarantine/batch_id={batch_id}").rename(f"{scratch}/lost")
    got = ingest_stage_stream(spark, f"{folder}/*", scratch, max_files_per_trigger=1)
    batch = read_stage_extract(raw)
    assert rows_of_spark(got) == rows_of_spark(batch.stages)
    assert rows_of_spark(read_ingested(spark, scratch, "quarantine", batch.quarantine.schema)) == rows_of_spark(batch.quarantine)


def test_totals_survive_a_stop_and_are_read_from_snapshots(spark, data_root, arrivals, scratch):
    folder, raw = arrivals
    trips = read_table(spark, f"{data_root}/odd", "trips")
    _copy_files(spark, folder, f"{scratch}/landing", ["batch0", "batch1"])
    run = lambda: stream_stage_totals(spark, f"{scratch}/landing/*", trips, f"{scratch}/out", max_files_per_trigger=1,
                                      batches_per_snapshot=2)
    run()
    assert _forget_last_commit(f"{scratch}/out", "totals") == 1  # its snapshot is written again
    _copy_files(spark, folder, f"{scratch}/landing", ["batch2", "batch3"])
    got = run()
    want = stage_totals_per_trip(join_trip_stages(read_stage_extract(raw).stages.where("SurveyYear >= 2004"), trips))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert {"upto=1", "upto=3"} <= set(folder_names(spark, f"{scratch}/out/snapshots"))


def test_streamed_totals_equal_batch_totals(spark, data_root, arrivals, scratch):
    folder, raw = arrivals
    trips = read_table(spark, f"{data_root}/odd", "trips")
    got = stream_stage_totals(spark, f"{folder}/*", trips, f"{scratch}/totals", max_files_per_trigger=2)
    stages = read_stage_extract(raw).stages.where("SurveyYear >= 2004")
    want = stage_totals_per_trip(join_trip_stages(stages, trips))
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)
