"""Incremental ingestion of yearly daily files as they arrive.

A file-stream source picks up new files in the landing folder; each micro-batch is
validated exactly as the batch load does and appended to the archive, partitioned by
year, through Spark's file sink. The sink commits each batch's files in its metadata
log together with the source offsets in the checkpoint, so after a stop or a lost
executor the restarted query neither skips nor repeats a file, and readers of the
archive folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wxarchive.schema import DAILY_COLUMNS, RAW_OBSERVATION_SCHEMA
from wxarchive.sources.daily import read_daily_archive, validate_daily


def daily_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """New daily files in ``landing_dir`` as a stream with the fixed raw schema.

    ``fmt`` is ``parquet`` for converted deliveries or ``csv`` for the headerless yearly
    files (whose ``file_year`` then comes from a ``file_year=`` folder, if any).
    """
    reader = spark.readStream.schema(RAW_OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        return reader.option("header", "false").csv(landing_dir)
    return reader.parquet(landing_dir)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the ingestion query; with ``available_now`` it stops once caught up.

    ``fmt`` is ``csv`` for the headerless yearly files as delivered, ``parquet`` for
    converted ones.
    """
    validated = validate_daily(daily_file_stream(spark, landing_dir, max_files_per_trigger, fmt)).select(*DAILY_COLUMNS)
    writer = (
        validated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("year")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(archive_dir)


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> int:
    """Ingest every file present now, then stop; returns the number of batches run."""
    query = start_ingest(spark, landing_dir, archive_dir, checkpoint_dir, max_files_per_trigger, available_now=True, fmt=fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(query.recentProgress)


def read_ingested_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive as committed by the stream (files of failed attempts are not listed)."""
    return read_daily_archive(spark, archive_dir)
