"""Stage extracts arriving as files, processed with Structured Streaming.

Both jobs read new files of the extract as they land (in batches of any size
and order), drop rows delivered twice with a streaming ``dropDuplicates`` over
every column (so copies arriving in different batches still count once), and
type distance and time exactly as the batch reader does. Progress and state
live in a checkpoint below the output folder, so a stopped job restarts where
it left off; each micro-batch writes only folders named by its batch id, so a
replayed batch replaces its own output and nothing lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaryfuse.config import DEFAULT_CONFIG, SurveyConfig
from diaryfuse.plans.stages import six_total_aggregates
from diaryfuse.schemas import STAGES_RAW
from diaryfuse.sources.sinks import exists, folder_names, is_complete
from diaryfuse.sources.stage_extract import RAW_COLUMNS, parsed_stage_sql, read_stage_extract


def read_stage_files(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of the stage extract.

    ``source`` is a folder where extract files land, or one file (then its
    folder is watched for files of that name).
    """
    reader = spark.readStream.schema(STAGES_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def distinct_rows(raw_stream: DataFrame) -> DataFrame:
    """Each delivered row once; the stream's state holds a 256-bit hash of a row, not its columns."""
    row = F.sha2(F.to_json(F.struct(*RAW_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return raw_stream.select(*RAW_COLUMNS, F.unhex(row).alias("_row")).dropDuplicates(["_row"]).drop("_row")


def distinct_typed_stages(raw_stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed distinct stages, distinct rows with unreadable distance or time)."""
    distinct = distinct_rows(raw_stream)
    cols, unreadable = parsed_stage_sql()
    return distinct.selectExpr(*cols), distinct.where(unreadable)


def _write_extract_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One pass over the batch's new distinct rows feeds both tables, typed and set aside exactly as
        # the batch reader does; each batch overwrites only its own folders, so a batch replayed after
        # a failure replaces what it wrote before.
        batch.persist()
        try:
            extract = read_stage_extract(batch, dedupe=False)
            extract.stages.write.mode("overwrite").parquet(f"{out}/stages/batch_id={batch_id}")
            extract.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def read_ingested(spark: SparkSession, out: str, table: str, schema) -> DataFrame:
    """``stages`` or ``quarantine`` as ingested so far (all batches), with ``schema``'s columns."""
    path = f"{out}/{table}"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def ingest_stage_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                        run_to_end: bool = True) -> DataFrame:
    """Append typed, de-duplicated stages to ``out/stages`` (quarantine to ``out/quarantine``).

    One streaming query reads each file once and keeps one de-duplication
    state; every micro-batch writes its new rows to both tables, in folders
    named by batch, so the tables hold each row once even across restarts.
    With ``run_to_end`` all files present are processed and the stage table
    as read back is returned.
    """
    raw = read_stage_files(spark, source, max_files_per_trigger)
    distinct = distinct_rows(raw)
    cols, _ = parsed_stage_sql()
    trigger = {"availableNow": True} if run_to_end else {"processingTime": "1 minute"}
    q = (distinct.writeStream.foreachBatch(_write_extract_batch(out))
         .option("checkpointLocation", f"{out}/_checkpoints/extract").trigger(**trigger).start())
    if run_to_end:
        q.awaitTermination()
    return read_ingested(spark, out, "stages", distinct.selectExpr(*cols).schema)


def _last_snapshot(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    """The batch that the newest complete snapshot of the totals ends with."""
    batches = [int(name.removeprefix("upto=")) for name in folder_names(spark, f"{out}/snapshots")]
    batches = sorted((b for b in batches if before is None or b < before), reverse=True)
    return next((b for b in batches if is_complete(spark, f"{out}/snapshots/upto={b}")), None)


def _write_updates(out: str, batches_per_snapshot: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folders makes a replayed batch harmless.
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")
        if (batch_id + 1) % batches_per_snapshot == 0:
            latest = _latest_totals(batch.sparkSession, out, batch_id)
            latest.write.mode("overwrite").parquet(f"{out}/snapshots/upto={batch_id}")
    return write


def _latest_totals(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Each trip's row from its latest update: those since the last snapshot (before batch ``upto``), and the snapshot."""
    snapshot = _last_snapshot(spark, out, upto)
    updates = spark.read.parquet(f"{out}/updates").withColumn("batch_id", F.col("batch_id").cast("long"))
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    if snapshot is not None:
        updates = updates.where(F.col("batch_id") > snapshot).unionByName(
            spark.read.parquet(f"{out}/snapshots/upto={snapshot}").withColumn("batch_id", F.lit(snapshot).cast("long")))
    value_cols = [c for c in updates.columns if c not in ("TripID", "batch_id")]
    latest = updates.groupBy("TripID").agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select("TripID", *[F.col("_v")[c].alias(c) for c in value_cols])


def read_latest_totals(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The current totals: for each trip, its row from the latest batch that updated it."""
    if not exists(spark, f"{out}/updates"):
        if schema is None:
            raise FileNotFoundError(f"no totals written under {out}")
        return spark.createDataFrame([], schema)
    return _latest_totals(spark, out)


def stream_stage_totals(spark: SparkSession, source: str, trips: DataFrame, out: str,
                        config: SurveyConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None,
                        run_to_end: bool = True, batches_per_snapshot: int = 100) -> DataFrame:
    """Per-trip walking, utility walking and cycling totals kept up to date from a stage stream.

    Stages from the start year are joined to the (static) trips for their
    purpose and summed per ``TripID`` in a streaming aggregation; each batch
    writes the trips it changed (update mode). Every ``batches_per_snapshot`` batches
    the totals of all trips are written as well, so a reader needs only the last such
    snapshot and the updates after it. Older folders are no longer read and may be removed.
    """
    typed, _ = distinct_typed_stages(read_stage_files(spark, source, max_files_per_trigger))
    typed = typed.where(F.col("SurveyYear") >= config.start_year)
    joined = typed.join(trips.select("TripID", "TripPurpose_B01ID"), "TripID", "inner")
    totals = joined.groupBy("TripID").agg(*six_total_aggregates(config))
    trigger = {"availableNow": True} if run_to_end else {"processingTime": "1 minute"}
    q = (totals.writeStream.outputMode("update").foreachBatch(_write_updates(out, batches_per_snapshot))
         .option("checkpointLocation", f"{out}/_checkpoints/totals").trigger(**trigger).start())
    if run_to_end:
        q.awaitTermination()
    return read_latest_totals(spark, out, totals.schema)
