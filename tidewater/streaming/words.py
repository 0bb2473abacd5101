"""Running word counts from the line topic read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.binary import upper_hex
from tidewater.functions.text import tokens
from tidewater.plans.words import count_records
from tidewater.session import job_dir
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import Publisher, UpdateTable, read_batches, run_available, topic_folder

LINES = "line_records"


def count_table(work_dir: str) -> UpdateTable:
    return UpdateTable(f"{work_dir}/counts", "word STRING, cnt BIGINT", ["word"])


def run_word_count(lines: DataFrame, work_dir: str, publish: Publisher | None = None) -> DataFrame:
    """Count the words of a streaming record frame of lines (a dump folder or Kafka).

    Each trigger adds its new lines to the stored counts and stores, and publishes, the
    words whose count changed. Returns the count table. ``work_dir`` holds the checkpoint,
    the counts and the positions counted; running again with it resumes.
    """
    table, log = count_table(work_dir), f"{work_dir}/positions"

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, log).persist()
        before = table.read(batch.sparkSession, upto=batch_id - 1).withColumnRenamed("cnt", "before")
        counts = fresh.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").agg(F.count("*").alias("cnt"))
        changed = (counts.join(before, "word", "left")
                   .select("word", (F.col("cnt") + F.coalesce("before", F.lit(0))).alias("cnt")))
        stored = table.write(changed, batch_id)
        if publish:
            publish(count_records(stored), batch_id)
        remember(fresh, batch_id, log)
        fresh.unpersist()

    present = lines.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "value")
    run_available(present.writeStream.foreachBatch(count), f"{work_dir}/checkpoint")
    return table.read(lines.sparkSession)


def run_word_count_stream(spark: SparkSession, source_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_word_count`` over the line topic dump in ``source_dir``."""
    return run_word_count(read_stream_dump(spark, source_dir, LINES, max_files_per_trigger), work_dir)


def word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_word_count_stream(spark, source_dir, job_dir(spark, "word_count_stream"))


def run_publish_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish every changed count to a topic folder; returns each word's last published record."""
    run_word_count(read_stream_dump(spark, source_dir, LINES, max_files_per_trigger), work_dir, topic_folder(f"{work_dir}/topic"))
    published = read_batches(spark, f"{work_dir}/topic", "key BINARY, value BINARY")
    last = published.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return last.select(F.decode("key", "UTF-8").alias("key"), upper_hex(F.col("value")).alias("value_hex"))


def word_count_publish_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_publish_stream(spark, source_dir, job_dir(spark, "word_count_publish_stream"))
