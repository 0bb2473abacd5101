"""Temperature forecasts per sensor and hour, learned from past readings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import MICROS_PER_HOUR, utc_hour
from tidewater.plans.temperature import READINGS, distinct_typed
from tidewater.session import job_dir, materialize
from tidewater.sources.records import read_dump

DEFAULT_CUTOFF = datetime.datetime(2026, 3, 22, tzinfo=datetime.timezone.utc)
FORECAST_DAYS = 7
#: A sensor's own level counts as much in an hour's forecast as so many readings of that hour.
LEVEL_WEIGHT = 3


def hourly_forecast(records: DataFrame, cutoff: datetime.datetime = DEFAULT_CUTOFF, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected readings of every sensor for each hour from ``cutoff`` on, beside what came.

    Columns: sensor, hour_start, forecast, actual (the median of that hour's readings, null if
    there are none). Sensors without a valid reading before the cutoff are left out.

    The forecast is the sensor's median at that hour of the day, drawn towards its overall
    median where that hour has few readings. Readings are first counted per sensor, hour and
    value, which combines map-side, so a busy sensor comes down to its distinct temperatures.
    """
    readings = distinct_typed(records, keyed=True, valid_only=True)
    start, end = F.lit(cutoff), F.lit(cutoff + datetime.timedelta(days=days))
    hour_of_day = F.pmod(F.floor(F.unix_micros("hour_start") / MICROS_PER_HOUR), F.lit(24)).cast("int")
    counted = materialize(
        readings.where(F.col("timestamp") < end).withColumn("past", F.col("timestamp") < start)
        .withColumn("hour_start", utc_hour(F.col("timestamp"))).withColumn("slot", F.when(F.col("past"), hour_of_day))
        .withColumn("hour_start", F.when(~F.col("past"), F.col("hour_start")))
        .groupBy(F.col("key").alias("sensor"), "past", "slot", "hour_start", "reading").agg(F.count(F.lit(1)).alias("n")),
        job_dir(records.sparkSession, "hourly_forecast"))
    past, median = counted.where("past"), F.percentile("reading", F.lit(0.5), F.col("n"))
    level = past.groupBy("sensor").agg(median.alias("level"))
    slots = past.groupBy("sensor", "slot").agg(median.alias("usual"), F.sum("n").alias("n"))
    actual = counted.where("NOT past").groupBy("sensor", "hour_start").agg(median.alias("actual"))
    last = F.lit(cutoff + datetime.timedelta(days=days, hours=-1))
    hours = level.select("*", F.explode(F.sequence(start, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")).withColumn("slot", hour_of_day)
    drawn = (F.col("usual") * F.col("n") + F.col("level") * LEVEL_WEIGHT) / (F.col("n") + LEVEL_WEIGHT)
    return (hours.join(slots, ["sensor", "slot"], "left").join(actual, ["sensor", "hour_start"], "left")
            .select("sensor", "hour_start", F.coalesce(drawn, F.col("level")).alias("forecast"), "actual"))


def sensor_temperature_forecast(spark: SparkSession, source_dir: str, cutoff: datetime.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Forecasts for the week from ``cutoff`` on over the reading topic dump."""
    return hourly_forecast(read_dump(spark, source_dir, READINGS), cutoff)
