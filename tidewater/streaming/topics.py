"""Archiving every topic continuously, each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import utc_day
from tidewater.session import job_dir
from tidewater.sources.records import RECORD_TABLES, read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import read_batches, read_folder, run_available

ARCHIVE_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING, topic STRING, day DATE"
#: Offsets of a partition that go to one file.
FILE_OFFSETS = 1 << 20


def run_archive_records(records: DataFrame, work_dir: str) -> DataFrame:
    """Archive a streaming record frame of any topics; returns the archive.

    A micro-batch goes to ``archive/batch_id=<n>/topic=<t>/day=<d>``. Its rows are grouped
    by topic, day and range of offsets first, so that each task writes few files and a
    busy topic is still written by many tasks. The first micro-batch, often all of a topic's
    past, has no earlier one to compare with: its copies are dropped where the files are written.
    """
    log = f"{work_dir}/positions"

    def store(batch: DataFrame, batch_id: int) -> None:
        folder, files = f"{work_dir}/archive/batch_id={batch_id}", ["topic", "day", "block"]
        placed = batch.withColumn("day", utc_day(F.col("timestamp"))).withColumn("block", F.floor(F.col("offset") / FILE_OFFSETS))
        fresh = unseen(placed, batch_id, log).repartition(*files) if batch_id else unseen(placed.repartition(*files), batch_id, log)
        fresh.drop("block").write.mode("overwrite").partitionBy("topic", "day").parquet(folder)
        remember(read_folder(batch.sparkSession, folder, ARCHIVE_SCHEMA), batch_id, log)

    run_available(records.writeStream.foreachBatch(store), f"{work_dir}/checkpoint")
    return read_batches(records.sparkSession, f"{work_dir}/archive", ARCHIVE_SCHEMA).select(
        "topic", "day", "partition", "offset", "timestamp", "key", "value")


def run_archive(spark: SparkSession, source_dir: str, work_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_archive_records`` over all six topic dumps in ``source_dir``, unioned."""
    streams = [read_stream_dump(spark, source_dir, t, max_files_per_trigger) for t in RECORD_TABLES]
    records = streams[0]
    for s in streams[1:]:
        records = records.unionByName(s)
    return run_archive_records(records, work_dir)


def topic_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_archive(spark, source_dir, job_dir(spark, "topic_archive"))
