"""Warnings of phones used on devices never seen with them before, while activity arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.identity import decode_identity
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.plans.identity import ACTIVITY, REGISTRATIONS
from tidewater.session import job_dir, scratch
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.runner import Publisher, UpdateTable, read_batches, run_available

WARNING_SCHEMA = "partition INT, offset BIGINT, timestamp TIMESTAMP, phone STRING, device_id STRING, known_devices BIGINT"
KNOWN_SCHEMA = "phone STRING, device_id STRING, since TIMESTAMP"
_ORDER = ["timestamp", "side", "partition", "offset"]


def new_pairs(known: DataFrame, records: DataFrame) -> DataFrame:
    """The first record of each phone and device among ``records`` that isn't ``known``.

    ``records`` have a ``side``, 0 for registrations and 1 for activity. Copies and
    re-delivered records never count as new. The minimum combines map-side.
    """
    decoded = decode_identity(records.select(*_ORDER, "value"), F.col("value"))
    pairs = (decoded.where(~F.col("is_corrupt") & (F.col("phone") != "") & (F.col("device_id") != ""))
             .groupBy("phone", "device_id").agg(F.min(F.struct(*_ORDER)).alias("first")))
    return pairs.join(known, ["phone", "device_id"], "left_anti").select("phone", "device_id", "first.*")


def device_warnings(known: DataFrame, fresh: DataFrame, folder: str) -> DataFrame:
    """New pairs that activity brought, of phones with other devices, and how many those are.

    A phone's devices are counted along an ordered scan that starts from its stored ones, so
    a phone with very many new devices is spread over tasks.
    """
    stored = (known.join(fresh.select("phone").distinct(), "phone", "left_semi")
              .groupBy("phone").agg(F.count(F.lit(1)).alias("devices")).withColumn("new", F.lit(False)))
    rows = fresh.withColumn("devices", F.lit(1).cast("long")).withColumn("new", F.lit(True)).unionByName(stored, allowMissingColumns=True)
    counted = ordered_scan(rows, ["phone"], ["new", *_ORDER], {"known_devices": Running(F.col("devices"), "sum", exclusive=True)}, folder)
    return (counted.where("new AND side = 1 AND known_devices > 0")
            .select("partition", "offset", "timestamp", "phone", "device_id", "known_devices"))


def warning_records(warnings: DataFrame) -> DataFrame:
    """Warnings as records keyed by phone with a JSON value."""
    return warnings.select(F.col("phone").alias("key"), F.to_json(F.struct("phone", "device_id", "known_devices", "timestamp")).alias("value"))


def run_device_warnings(regs: DataFrame, acts: DataFrame, work_dir: str, publish: Publisher | None = None) -> DataFrame:
    """Warn of new devices in streaming frames of registrations and activity; returns all warnings.

    Each trigger stores, and publishes, its warnings and then adds its phones and devices to
    the stored ones. A trigger that is tried again sees the same known devices. A phone's
    records are expected in order across triggers; later ones never change a warning.
    """
    spark, known = regs.sparkSession, UpdateTable(f"{work_dir}/known", KNOWN_SCHEMA, ["phone", "device_id"])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session, path = batch.sparkSession, f"{work_dir}/warnings/batch_id={batch_id}"
        earlier = known.read(session, upto=batch_id - 1)
        with scratch(session, "device_warnings") as folder:
            new_pairs(earlier, batch).write.parquet(f"{folder}/fresh")
            fresh = session.read.parquet(f"{folder}/fresh")
            device_warnings(earlier, fresh, folder).write.mode("overwrite").parquet(path)
            if publish:
                publish(warning_records(session.read.schema(WARNING_SCHEMA).parquet(path)), batch_id)
            known.write(fresh.select("phone", "device_id", F.col("timestamp").alias("since")), batch_id)

    both = regs.withColumn("side", F.lit(0)).unionByName(acts.withColumn("side", F.lit(1)))
    run_available(both.writeStream.foreachBatch(take_in), f"{work_dir}/checkpoint")
    return read_batches(spark, f"{work_dir}/warnings", WARNING_SCHEMA).drop("batch_id")


def run_device_warnings_stream(spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                               publish: Publisher | None = None) -> DataFrame:
    """``run_device_warnings`` over both identity topic dumps in ``source_dir``."""
    regs, acts = [read_stream_dump(spark, source_dir, table, max_files_per_trigger) for table in (REGISTRATIONS, ACTIVITY)]
    return run_device_warnings(regs, acts, work_dir, publish)


def new_device_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warnings of new devices over both identity topic dumps, read as streams."""
    return run_device_warnings_stream(spark, source_dir, job_dir(spark, "new_device_alerts_stream"))
