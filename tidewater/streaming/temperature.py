"""The temperature alert job on a stream, with a late-data cutoff.

Windows are kept in the state store until the watermark (the greatest
timestamp seen minus the allowed lateness, one day by default) passes their
end; readings for a window already dropped are ignored. Every trigger emits
the windows whose maximum changed and is above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.binary import upper_hex
from tidewater.functions.calendar import window_start_ms
from tidewater.plans.temperature import (ALERT_KEY, ALERT_THRESHOLD, ALERT_WINDOW_MS, READINGS, alert_records,
                                         valid_readings)
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.session import job_dir, scratch
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import Publisher, UpdateTable, read_batches, run_available, topic_folder


def window_maxima(readings: DataFrame, window: str = "5 seconds", lateness: str = "1 day",
                  threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Streaming window maxima above ``threshold``: window_start_ms, max_temp."""
    valid = valid_readings(readings.select("timestamp", "value"))
    maxima = (valid.withWatermark("timestamp", lateness)
              .groupBy(F.window("timestamp", window))
              .agg(F.max("reading").alias("max_temp")))
    return (maxima.where(F.col("max_temp") > threshold)
            .select(F.unix_millis(F.col("window.start")).alias("window_start_ms"), "max_temp"))


def run_alerts(readings: DataFrame, work_dir: str, lateness: str = "1 day",
               publish: Publisher | None = None) -> DataFrame:
    """Consume a streaming record frame of readings, storing and publishing each trigger's
    changed alert windows; returns the alert table (latest maximum per window)."""
    table = UpdateTable(f"{work_dir}/alerts", "window_start_ms BIGINT, max_temp INT", ["window_start_ms"])

    def store(batch: DataFrame, batch_id: int) -> None:
        stored = table.write(batch, batch_id)
        if publish:
            publish(alert_records(stored.withColumn("key", F.lit(ALERT_KEY))), batch_id)

    run_available(window_maxima(readings, lateness=lateness).writeStream.outputMode("update").foreachBatch(store),
                  f"{work_dir}/checkpoint")
    return table.read(readings.sparkSession).select(F.lit(ALERT_KEY).alias("key"), "window_start_ms", "max_temp")


def run_alert_stream(spark: SparkSession, source_dir: str, work_dir: str,
                     max_files_per_trigger: int | None = None,
                     lateness: str = "1 day") -> DataFrame:
    """``run_alerts`` over the reading topic dump in ``source_dir``."""
    readings = read_stream_dump(spark, source_dir, READINGS, max_files_per_trigger)
    return run_alerts(readings, work_dir, lateness)


def temperature_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_alert_stream(spark, source_dir, job_dir(spark, "temperature_alerts_stream"))


# ---------------------------------------------------------------- every reading's maximum

def run_max_changelog(readings: DataFrame, work_dir: str, publish: Publisher,
                      window_ms: int = ALERT_WINDOW_MS, threshold: int = ALERT_THRESHOLD) -> None:
    """Publish, for each valid reading, its window's maximum so far if above ``threshold``.

    Within a trigger, readings count in order of (timestamp, partition, offset). The maximum
    goes on from the one stored for the window by earlier triggers, so where a trigger ends
    makes no difference. Records have ``key`` and ``value`` and the reading's position.
    """
    table, log = UpdateTable(f"{work_dir}/maxima", "window_start_ms BIGINT, max_temp INT", ["window_start_ms"]), f"{work_dir}/positions"

    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = unseen(batch, batch_id, log).persist()
        valid = valid_readings(fresh).select(window_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"),
                                             "timestamp", "partition", "offset", "reading")
        with scratch(spark, "max_changelog_stream") as folder:
            own = ordered_scan(valid, ["window_start_ms"], ["timestamp", "partition", "offset"],
                               {"own": Running(F.col("reading"), "max")}, folder)
            before = table.read(spark, upto=batch_id - 1).withColumnRenamed("max_temp", "before")
            maxima = own.join(before, "window_start_ms", "left").select(
                "window_start_ms", "partition", "offset", F.greatest("own", "before").alias("max_temp")).persist()
            table.write(maxima.groupBy("window_start_ms").agg(F.max("max_temp").alias("max_temp")), batch_id)
            high = maxima.where(F.col("max_temp") > threshold).withColumn("key", F.lit(ALERT_KEY))
            publish(alert_records(high, "partition", "offset"), batch_id)
            maxima.unpersist()
        remember(fresh, batch_id, log)
        fresh.unpersist()

    records = readings.select("topic", "partition", "offset", "timestamp", "value")
    run_available(records.writeStream.foreachBatch(take_in), f"{work_dir}/checkpoint")


def run_max_publish_stream(spark: SparkSession, source_dir: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_max_changelog`` over the reading topic dump, published to a topic folder and read back."""
    readings = read_stream_dump(spark, source_dir, READINGS, max_files_per_trigger)
    run_max_changelog(readings, work_dir, topic_folder(f"{work_dir}/topic"))
    return read_batches(spark, f"{work_dir}/topic", "key BINARY, value BINARY, partition INT, offset BIGINT").select(
        "partition", "offset", upper_hex(F.col("key")).alias("key_hex"), F.decode("value", "UTF-8").alias("value"))


def temperature_max_publish_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_max_publish_stream(spark, source_dir, job_dir(spark, "temperature_max_publish_stream"))
