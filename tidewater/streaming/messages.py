"""Message ingestion on a stream, with progress committed after storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.messages import decode_message
from tidewater.plans.messages import MESSAGE_COLUMNS, MESSAGES, consume
from tidewater.session import job_dir
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import read_batches, run_available

QUARANTINE_SCHEMA = "partition INT, offset BIGINT, value STRING"


def _store_batch(work_dir: str):
    log = f"{work_dir}/positions"

    def store(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_message(unseen(batch, batch_id, log), F.col("value"), "send_time").persist()
        (decoded.where(~F.col("is_corrupt")).select(*MESSAGE_COLUMNS)
         .write.mode("overwrite").parquet(f"{work_dir}/messages/batch_id={batch_id}"))
        (decoded.where(F.col("is_corrupt")).select("partition", "offset", "value")
         .write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch_id={batch_id}"))
        remember(decoded, batch_id, log)
        decoded.unpersist()
    return store


def run_ingest_records(records: DataFrame, work_dir: str) -> DataFrame:
    """Ingest a streaming record frame of messages: decoded rows to ``messages``,
    malformed ones to ``quarantine``.

    Both outputs of a micro-batch are written before the trigger commits, and
    a retried micro-batch overwrites its own folders; a log of stored
    positions keeps copies out. Returns the ingested table.
    """
    spark = records.sparkSession
    present = records.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "value")
    run_available(present.writeStream.foreachBatch(_store_batch(work_dir)),
                  f"{work_dir}/checkpoint")
    return read_batches(spark, f"{work_dir}/messages",
                        "partition INT, offset BIGINT, id STRING, msg STRING, send_time STRING"
                        ).select(*MESSAGE_COLUMNS)


def run_ingest(spark: SparkSession, source_dir: str, work_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_ingest_records`` over the message topic dump in ``source_dir``."""
    return run_ingest_records(read_stream_dump(spark, source_dir, MESSAGES, max_files_per_trigger),
                              work_dir)


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/quarantine", QUARANTINE_SCHEMA)


def message_ingest_resumable(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_ingest(spark, source_dir, job_dir(spark, "message_ingest_resumable"))


PUBLISHED_SCHEMA = "source_partition INT, source_offset BIGINT, key STRING, value STRING"


def consume_published(spark: SparkSession, topic_path: str, out_path: str, checkpoint: str) -> None:
    """Consume a published topic folder as a stream into ``out_path``, committing after each store."""
    published = spark.readStream.schema(PUBLISHED_SCHEMA).parquet(topic_path)
    writer = (consume(published).writeStream.outputMode("append").format("parquet")
              .option("path", out_path))
    run_available(writer, checkpoint)
