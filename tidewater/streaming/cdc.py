"""Change-event jobs on a stream: routing and the mirror tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.cdc import CHANGES, MIRROR_KEY, MIRROR_ORDER, ROUTE_COLUMNS, decode, mirror_changes, routed
from tidewater.session import job_dir
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import UpdateTable, read_folder, run_available


ROUTED_SCHEMA = ("partition INT, offset BIGINT, batch_id INT, database STRING, table_name STRING, type STRING, "
                 "route STRING, trigger BIGINT")


def run_routing(changes: DataFrame, work_dir: str) -> DataFrame:
    """Route a streaming record frame of change events into ``routes/trigger=<n>/route=<route>``;
    returns the routed events.

    A log of positions keeps copies out, and a trigger that is tried again overwrites its
    own folder, so restarts neither lose nor repeat events.
    """
    log = f"{work_dir}/positions"

    def store(batch: DataFrame, trigger: int) -> None:
        fresh = unseen(batch, trigger, log).persist()
        (routed(decode(fresh, dedupe=False)).write.mode("overwrite").partitionBy("route")
         .parquet(f"{work_dir}/routes/trigger={trigger}"))
        remember(fresh, trigger, log)
        fresh.unpersist()

    records = changes.select("topic", "partition", "offset", "timestamp", "value")
    run_available(records.writeStream.foreachBatch(store), f"{work_dir}/checkpoint")
    return read_folder(changes.sparkSession, f"{work_dir}/routes", ROUTED_SCHEMA).select(*ROUTE_COLUMNS)


def run_routing_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_routing`` over the change topic dump in ``source_dir``."""
    return run_routing(read_stream_dump(spark, source_dir, CHANGES, max_files_per_trigger), work_dir)


def cdc_routing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_routing_stream(spark, source_dir, job_dir(spark, "cdc_routing_stream"))


MIRROR_SCHEMA = ("database STRING, table_name STRING, pk STRING, row MAP<STRING,STRING>, "
                 "deleted BOOLEAN, es BIGINT, partition INT, offset BIGINT, row_index INT")


def mirror_updates(changes: DataFrame) -> DataFrame:
    """Streaming mirror: per (database, table_name, pk), the last change by (es, partition, offset, row_index)."""
    last = (mirror_changes(changes).groupBy(*MIRROR_KEY)
            .agg(F.max_by(F.struct("row", "deleted", *MIRROR_ORDER), F.struct(*MIRROR_ORDER)).alias("c")))
    return last.select(*MIRROR_KEY, "c.row", "c.deleted", *[f"c.{c}" for c in MIRROR_ORDER])


def run_apply(changes: DataFrame, work_dir: str) -> DataFrame:
    """Merge a streaming record frame of change events into the mirror; returns the mirror table."""
    table = UpdateTable(f"{work_dir}/mirror", MIRROR_SCHEMA, MIRROR_KEY)
    writer = mirror_updates(changes).writeStream.outputMode("update").foreachBatch(table.write)
    run_available(writer, f"{work_dir}/checkpoint")
    return table.read(changes.sparkSession).where(~F.col("deleted")).select(*MIRROR_KEY, "row", F.col("es").alias("last_es"))


def run_apply_stream(spark: SparkSession, source_dir: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_apply`` over the change topic dump in ``source_dir``."""
    return run_apply(read_stream_dump(spark, source_dir, CHANGES, max_files_per_trigger), work_dir)


def cdc_apply_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_apply_stream(spark, source_dir, job_dir(spark, "cdc_apply_stream"))
