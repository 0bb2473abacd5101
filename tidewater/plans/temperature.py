"""Temperature readings: validation, window maxima and threshold alerts.

Readings arrive on the ``iot-temperature`` topic keyed by sensor, with the
temperature as text. The alert job keeps the valid integer readings, puts
them all under the constant key ``temp``, takes the maximum per 5-second
tumbling window of record time and reports windows whose maximum is strictly
above 20. The threshold is applied after the maximum, never before.

Design notes for large inputs:

* Maxima and latest values ignore repeated records, so those jobs skip the
  de-duplication shuffle; counts, means and quantiles de-duplicate first,
  after filtering and projecting so the shuffle carries only what is needed.
* The constant key never becomes a shuffle key: the window start is the
  grouping key and partial aggregation runs before the shuffle.
* Per-sensor statistics are combined map-side; the hot sensor costs one
  partial row per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_to, utc_day, window_start_ms
from tidewater.functions.readings import reading_value, rejection_reason
from tidewater.operators.latest import latest_by_key
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.operators.scan import carry_scan
from tidewater.session import job_dir, materialize
from tidewater.sources.records import distinct_records, read_dump
from tidewater.sources.sinks import read_table, write_table
from tidewater.functions.binary import upper_hex, windowed_key_bytes

READINGS = "reading_records"
ALERT_WINDOW_MS = 5000
ALERT_THRESHOLD = 20
ALERT_KEY = "temp"
RETENTION_MS = 86_400_000
# Offset range per scan bucket for per-partition running values.
OFFSET_BUCKET = 1 << 20


def valid_readings(records: DataFrame) -> DataFrame:
    """Records with a valid reading, with ``reading INT`` added."""
    return (records.where(F.col("value").isNotNull())
            .withColumn("reading", reading_value(F.col("value")))
            .where(F.col("reading").isNotNull()))


def distinct_typed(records: DataFrame, keyed: bool = False, valid_only: bool = False) -> DataFrame:
    """Distinct records as ``topic, partition, offset, timestamp, [key,] reading``.

    The reading is derived before de-duplicating: copies agree on it, and the
    shuffle then carries an integer instead of the raw text (which can be a
    long diagnostic dump).
    """
    if keyed:
        records = records.where(F.col("key").isNotNull())
    typed = records.select("topic", "partition", "offset", "timestamp",
                           *(["key"] if keyed else []),
                           reading_value(F.col("value")).alias("reading"))
    if valid_only:
        typed = typed.where(F.col("reading").isNotNull())
    return distinct_records(typed)


# ---------------------------------------------------------------- alerts

def alerts(records: DataFrame, window_ms: int = ALERT_WINDOW_MS,
           threshold: int = ALERT_THRESHOLD, key: str = ALERT_KEY) -> DataFrame:
    """Windows whose maximum valid reading exceeds ``threshold``: key, window_start_ms, max_temp."""
    per_window = (valid_readings(records.select("timestamp", "value"))
                  .groupBy(window_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"))
                  .agg(F.max("reading").alias("max_temp")))
    return (per_window.where(F.col("max_temp") > threshold)
            .select(F.lit(key).alias("key"), "window_start_ms", "max_temp"))


def temperature_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alert job over the reading topic dump."""
    return alerts(read_dump(spark, source_dir, READINGS))


TEMPERATURE_ALERTS_SQL = """
SELECT 'temp' AS key,
       (epoch_us("timestamp") // 5000000) * 5000 AS window_start_ms,
       max(TRY_CAST(value AS INTEGER)) AS max_temp
FROM reading_records
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
GROUP BY 2
HAVING max(TRY_CAST(value AS INTEGER)) > 20
"""


def sensor_alerts_from(records: DataFrame, window_ms: int = ALERT_WINDOW_MS,
                       threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per-sensor alert windows: sensor, window_start_ms, max_temp."""
    per_window = (valid_readings(records.where(F.col("key").isNotNull())
                                 .select("key", "timestamp", "value"))
                  .groupBy(F.col("key").alias("sensor"),
                           window_start_ms(F.col("timestamp"), window_ms).alias("window_start_ms"))
                  .agg(F.max("reading").alias("max_temp")))
    return per_window.where(F.col("max_temp") > threshold)


def sensor_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_alerts_from(read_dump(spark, source_dir, READINGS))


SENSOR_ALERTS_SQL = """
SELECT key AS sensor, (epoch_us("timestamp") // 5000000) * 5000 AS window_start_ms,
       max(TRY_CAST(value AS INTEGER)) AS max_temp
FROM reading_records
WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+')
  AND TRY_CAST(value AS INTEGER) IS NOT NULL
GROUP BY 1, 2
HAVING max(TRY_CAST(value AS INTEGER)) > 20
"""


def alert_records(alert_rows: DataFrame, *carried: str) -> DataFrame:
    """Alert windows as records: windowed key bytes and the maximum as text, then columns ``carried`` along."""
    return alert_rows.select(
        windowed_key_bytes(F.col("key"), F.col("window_start_ms")).alias("key"),
        F.encode(F.col("max_temp").cast("string"), "UTF-8").alias("value"), *carried)


def publish_alerts(alert_rows: DataFrame, path: str) -> None:
    write_table(alert_records(alert_rows), path)


def temperature_alerts_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the alerts to a topic folder and read the published records back."""
    path = job_dir(spark, "temperature_alerts_publish") + "/topic"
    publish_alerts(alerts(read_dump(spark, source_dir, READINGS)), path)
    published = read_table(spark, path)
    return published.select(upper_hex(F.col("key")).alias("key_hex"),
                             F.decode(F.col("value"), "UTF-8").alias("value"))


TEMPERATURE_ALERTS_PUBLISH_SQL = """
SELECT upper(hex('temp')) || lpad(upper(hex((epoch_us("timestamp") // 5000000) * 5000)), 16, '0') AS key_hex,
       CAST(max(TRY_CAST(value AS INTEGER)) AS VARCHAR) AS value
FROM reading_records
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
GROUP BY (epoch_us("timestamp") // 5000000)
HAVING max(TRY_CAST(value AS INTEGER)) > 20
"""


def max_changelog(records: DataFrame, window_ms: int = ALERT_WINDOW_MS,
                  threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Uncached changelog of window maxima: one row per valid reading whose
    window's running maximum (by timestamp, partition, offset) exceeds the threshold.

    Late readings can crowd one window, even one timestamp. ``ordered_scan`` spreads
    such a crowd over several parts.
    """
    valid = (distinct_typed(records, valid_only=True)
             .withColumn("window_start_ms", window_start_ms(F.col("timestamp"), window_ms)))
    scanned = ordered_scan(valid, ["window_start_ms"], ["timestamp", "partition", "offset"],
                           {"max_temp": Running(F.col("reading"), "max")})
    return (scanned.where(F.col("max_temp") > threshold)
            .select("partition", "offset", "window_start_ms", "max_temp"))


def temperature_max_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_changelog(read_dump(spark, source_dir, READINGS))


TEMPERATURE_MAX_CHANGELOG_SQL = """
WITH v AS (
  SELECT DISTINCT "partition", "offset", "timestamp", TRY_CAST(value AS INTEGER) AS reading,
         (epoch_us("timestamp") // 5000000) * 5000 AS window_start_ms
  FROM reading_records
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), r AS (
  SELECT "partition", "offset", window_start_ms,
         max(reading) OVER (PARTITION BY window_start_ms ORDER BY "timestamp", "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temp
  FROM v
)
SELECT * FROM r WHERE max_temp > 20
"""


# ---------------------------------------------------------------- typed readings

def parse_readings(records: DataFrame) -> DataFrame:
    """Distinct records as typed readings: partition, offset, timestamp, sensor, reading, valid."""
    typed = distinct_records(records.select(
        "topic", "partition", "offset", "timestamp", F.col("key").alias("sensor"),
        reading_value(F.col("value")).alias("reading")))
    return typed.select("partition", "offset", "timestamp", "sensor", "reading",
                        F.col("reading").isNotNull().alias("valid"))


def parsed_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_readings(read_dump(spark, source_dir, READINGS))


PARSED_READINGS_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", key AS sensor,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS reading,
       coalesce(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL, false) AS valid
FROM reading_records
"""


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected readings with the reason: partition, offset, timestamp, sensor, value, reason."""
    rejected = (records.select("topic", "partition", "offset", "timestamp", "key", "value")
                .withColumn("reason", rejection_reason(F.col("value")))
                .where(F.col("reason").isNotNull()))
    return distinct_records(rejected).select(
        "partition", "offset", "timestamp", F.col("key").alias("sensor"), "value", "reason")


def invalid_reading_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rejected readings to their own table and return the stored table."""
    path = job_dir(spark, "invalid_reading_quarantine") + "/quarantine"
    write_table(quarantine(read_dump(spark, source_dir, READINGS)), path)
    return read_table(spark, path)


INVALID_READING_QUARANTINE_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", key AS sensor, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT regexp_full_match(value, '[+-]?[0-9]+') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM reading_records
WHERE value IS NULL OR NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL
"""


# ---------------------------------------------------------------- per-sensor statistics

def _keyed_readings(records: DataFrame) -> DataFrame:
    """Distinct records with a sensor key: topic, partition, offset, timestamp, key, reading."""
    return distinct_typed(records, keyed=True)


def _valid_keyed_readings(records: DataFrame) -> DataFrame:
    return distinct_typed(records, keyed=True, valid_only=True)


def reading_stats(records: DataFrame) -> DataFrame:
    typed = _keyed_readings(records)
    return (typed.groupBy(F.col("key").alias("sensor"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("reading").alias("valid"),
                 F.min("reading").alias("min_reading"),
                 F.max("reading").alias("max_reading"),
                 F.avg("reading").alias("avg_reading"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"))
            .select("sensor", "records", "valid", (F.col("records") - F.col("valid")).alias("invalid"),
                    "min_reading", "max_reading", "avg_reading", "first_ts", "last_ts"))


def sensor_reading_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_stats(read_dump(spark, source_dir, READINGS))


SENSOR_READING_STATS_SQL = """
WITH d AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM reading_records WHERE key IS NOT NULL
), t AS (
  SELECT key, "timestamp",
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS reading
  FROM d
)
SELECT key AS sensor, count(*) AS records, count(reading) AS valid, count(*) - count(reading) AS invalid,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS avg_reading,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM t GROUP BY key
"""


def reading_anomalies(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Valid readings more than ``sigmas`` population standard deviations from their sensor's mean.

    Mean and deviation come from a grouped aggregate joined back on the
    sensor. The per-sensor table is written first, so that adaptive execution can
    broadcast it if it is small and else split the hot sensor's rows.
    """
    valid = _valid_keyed_readings(records).select(
        "partition", "offset", F.col("key").alias("sensor"), "reading")
    stats = materialize(valid.groupBy("sensor")
                        .agg(F.avg("reading").alias("mean"), F.stddev_pop("reading").alias("stddev"))
                        .where(F.col("stddev") > 0), job_dir(records.sparkSession, "sensor_stats"))
    joined = valid.join(stats, "sensor")
    return (joined.where(F.abs(F.col("reading") - F.col("mean")) > sigmas * F.col("stddev"))
            .select("partition", "offset", "sensor", "reading", "mean", "stddev",
                    ((F.col("reading") - F.col("mean")) / F.col("stddev")).alias("z")))


def sensor_reading_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_anomalies(read_dump(spark, source_dir, READINGS))


SENSOR_READING_ANOMALIES_SQL = """
WITH v AS (
  SELECT DISTINCT "partition", "offset", key AS sensor, TRY_CAST(value AS INTEGER) AS reading
  FROM reading_records
  WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), s AS (
  SELECT sensor, avg(reading) AS mean, stddev_pop(reading) AS stddev FROM v GROUP BY sensor
)
SELECT v."partition", v."offset", v.sensor, v.reading, s.mean, s.stddev, (v.reading - s.mean) / s.stddev AS z
FROM v JOIN s USING (sensor)
WHERE s.stddev > 0 AND abs(v.reading - s.mean) > 3 * s.stddev
"""


def reading_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily p50 and p90 of valid readings per sensor, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side; rank error is at most count / ``accuracy``.
    """
    valid = _valid_keyed_readings(records)
    return (valid.groupBy(F.col("key").alias("sensor"), utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("reading", [0.5, 0.9], accuracy).alias("q"))
            .select("sensor", "day", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def sensor_reading_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_quantiles(read_dump(spark, source_dir, READINGS))


def window_max_by_sensor(records: DataFrame, window_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Per sensor and tumbling window: the maximum and number of valid readings."""
    valid = _valid_keyed_readings(records)
    return (valid.groupBy(F.col("key").alias("sensor"),
                          floor_to(F.col("timestamp"), window_us).alias("window_start"))
            .agg(F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("readings")))


def sensor_window_max(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_max_by_sensor(read_dump(spark, source_dir, READINGS))


SENSOR_WINDOW_MAX_SQL = """
WITH v AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, TRY_CAST(value AS INTEGER) AS reading
  FROM reading_records
  WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
)
SELECT key AS sensor, "timestamp" - to_microseconds(epoch_us("timestamp") % 3600000000) AS window_start,
       max(reading) AS max_reading, count(*) AS readings
FROM v GROUP BY 1, 2
"""


# ---------------------------------------------------------------- table view and lateness

def latest_values(records: DataFrame) -> DataFrame:
    """The topic read as a table: per key, the last record by (timestamp, partition, offset);
    a null value deletes the key."""
    flagged = records.withColumn("_deleted", F.col("value").isNull())
    return latest_by_key(flagged, keys=["key"], order=["timestamp", "partition", "offset"],
                         payload=["value", "partition", "offset", "timestamp"], deleted="_deleted")


def table_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_values(read_dump(spark, source_dir, READINGS))


TABLE_LATEST_SQL = """
SELECT key, l.v AS value, l.p AS "partition", l.o AS "offset", l.t AS "timestamp" FROM (
  SELECT key, arg_max({'v': value, 'p': "partition", 'o': "offset", 't': "timestamp"},
                      ("timestamp", "partition", "offset")) AS l
  FROM reading_records WHERE key IS NOT NULL GROUP BY key)
WHERE l.v IS NOT NULL
"""


def late(records: DataFrame, window_ms: int = ALERT_WINDOW_MS,
         retention_ms: int = RETENTION_MS) -> DataFrame:
    """Valid readings whose window closed ``retention_ms`` before the partition's stream time.

    Stream time is the greatest timestamp among the partition's earlier
    (smaller offset) valid readings: a running maximum computed with a
    ``carry_scan`` over offset ranges, so a large partition is spread over
    many tasks.
    """
    valid = distinct_typed(records, valid_only=True)
    scanned = carry_scan(valid, keys=["topic", "partition"], order=["offset"],
                         value=F.col("timestamp"), bucket=F.floor(F.col("offset") / OFFSET_BUCKET),
                         out="stream_time", how="max", exclusive=True)
    closes_us = (window_start_ms(F.col("timestamp"), window_ms) + window_ms + retention_ms) * 1000
    lag_us = F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("timestamp"))
    return (scanned.where(closes_us <= F.unix_micros(F.col("stream_time")))
            .select("partition", "offset", "timestamp", "reading",
                    (lag_us / 1000).cast("long").alias("lag_ms")))


def late_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return late(read_dump(spark, source_dir, READINGS))


LATE_READINGS_SQL = """
WITH v AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", TRY_CAST(value AS INTEGER) AS reading
  FROM reading_records
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM v
)
SELECT "partition", "offset", "timestamp", reading,
       CAST(trunc((epoch_us(stream_time) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lag_ms
FROM s
WHERE ((epoch_us("timestamp") // 5000000) * 5000 + 5000 + 86400000) * 1000 <= epoch_us(stream_time)
"""


# ---------------------------------------------------------------- silent sensors

GAP_MINUTES = 10


def reading_gaps(records: DataFrame, min_gap_minutes: int = GAP_MINUTES,
                 bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between a sensor's consecutive valid readings.

    The previous reading of each reading is found with ``carry_scan`` over
    one-minute buckets of the sensor's timeline, so the busiest sensor is
    scanned by many tasks. Columns: sensor, gap_start, gap_end, gap_seconds.
    """
    valid = _valid_keyed_readings(records).select(
        F.col("key").alias("sensor"), "timestamp", "partition", "offset")
    scanned = carry_scan(valid, keys=["sensor"], order=["timestamp", "partition", "offset"],
                         value=F.col("timestamp"),
                         bucket=F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)),
                         out="gap_start", how="last", exclusive=True)
    gap_us = F.unix_micros("timestamp") - F.unix_micros("gap_start")
    return (scanned.where(gap_us > min_gap_minutes * 60 * 1_000_000)
            .select("sensor", "gap_start", F.col("timestamp").alias("gap_end"),
                    (gap_us / 1_000_000).alias("gap_seconds")))


def sensor_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silent periods of every sensor in the reading topic dump."""
    return reading_gaps(read_dump(spark, source_dir, READINGS))


SENSOR_READING_GAPS_SQL = """
WITH v AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key
  FROM reading_records
  WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), p AS (
  SELECT key AS sensor, "timestamp" AS gap_end,
         lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS gap_start
  FROM v
)
SELECT sensor, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""


# ---------------------------------------------------------------- alert episodes

def alert_episodes(records: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Each sensor's runs of successive valid readings above ``threshold``, however far apart.

    Columns: the position of the first reading, sensor, start_time, end_time, peak, readings
    (how many) and cleared_at, the time of the next reading after the run.

    All readings of a run, and the one that ends it, have the same last reading at or below
    the threshold before them. So one ordered scan finds the runs and a grouped aggregate,
    combined map-side, describes them; a busy sensor is spread over many tasks.
    """
    position = F.struct("timestamp", "partition", "offset")
    high = F.col("reading") > threshold
    scanned = ordered_scan(_valid_keyed_readings(records), ["key"], ["timestamp", "partition", "offset"],
                           {"calm": Running(F.when(~high, position), exclusive=True)})
    runs = scanned.groupBy("key", "calm").agg(
        F.min(F.when(high, position)).alias("first"), F.max(F.when(high, F.col("timestamp"))).alias("end_time"),
        F.max(F.when(high, F.col("reading"))).alias("peak"), F.count(F.when(high, 1)).alias("readings"),
        F.min(F.when(~high, F.col("timestamp"))).alias("cleared_at"))
    return runs.where("readings > 0").select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("key").alias("sensor"), F.col("first.timestamp").alias("start_time"), "end_time", "peak", "readings", "cleared_at")


def sensor_alert_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert episodes of every sensor in the reading topic dump."""
    return alert_episodes(read_dump(spark, source_dir, READINGS))


SENSOR_ALERT_EPISODES_SQL = """
WITH v AS (
  SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS t, key, TRY_CAST(value AS INTEGER) AS reading
  FROM reading_records
  WHERE key IS NOT NULL AND regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE reading <= 20) OVER w AS run, lead(t) OVER w AS next_time
  FROM v WINDOW w AS (PARTITION BY key ORDER BY t, p, o)
)
SELECT arg_min(p, (t, p, o)) AS first_partition, arg_min(o, (t, p, o)) AS first_offset, key AS sensor,
       min(t) AS start_time, max(t) AS end_time, max(reading) AS peak, count(*) AS readings,
       arg_max({'t': next_time}, (t, p, o)).t AS cleared_at
FROM s WHERE reading > 20 GROUP BY key, run
"""
