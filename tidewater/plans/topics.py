"""Topic dumps as a whole: scanning, consumer positions, completeness and volume.

These jobs read every record topic (or a chosen subset) as one record frame
and the consumer-group commit log. Per-partition scans in offset order use
``carry_scan`` over offset ranges, so a large partition is never sorted in
a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import utc_hour
from tidewater.operators.latest import latest_by_key
from tidewater.operators.scan import carry_scan
from tidewater.sources.records import (RECORD_COLUMNS, RECORD_TABLES, TOPIC_TABLES, distinct_records,
                                       read_commits, read_dump, read_dumps)

OFFSET_BUCKET = 1 << 20
POSITION_KEY = ["group_id", "topic", "partition"]


def scan(records: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Distinct records of the subscribed ``topics`` (all when None)."""
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)))
    return distinct_records(records.select(*RECORD_COLUMNS))


def topic_scan(spark: SparkSession, source_dir: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Read the subscribed topics as one record frame.

    Dumps of unsubscribed topics are not read at all; the topic filter also
    reaches the Parquet scan.
    """
    tables = RECORD_TABLES if topics is None else [TOPIC_TABLES[t] for t in topics if t in TOPIC_TABLES]
    if not tables:
        return spark.createDataFrame([], read_dump(spark, source_dir, RECORD_TABLES[0]).schema)
    return scan(read_dumps(spark, source_dir, tables), topics)


TOPIC_SCAN_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM reading_records UNION ALL SELECT * FROM line_records UNION ALL
  SELECT * FROM registration_records UNION ALL SELECT * FROM activity_records UNION ALL
  SELECT * FROM change_records UNION ALL SELECT * FROM message_records)
"""


def current_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit last by (commit_time, committed_offset)."""
    return latest_by_key(commits, keys=POSITION_KEY, order=["commit_time", "committed_offset"],
                         payload=["committed_offset", "commit_time"])


def scan_from(records: DataFrame, commits: DataFrame, group: str, topic: str,
              reset: str = "earliest") -> DataFrame:
    """Records of ``topic`` from the group's committed positions.

    A partition without a commit starts at its first record (``earliest``)
    or after its last (``latest``). The positions are one row per
    partition; the filter is a left join on partition.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError(f"reset must be 'earliest' or 'latest', not {reset!r}")
    starts = (current_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
              .select("partition", F.col("committed_offset").alias("_start")))
    recs = scan(records, [topic]).join(starts, "partition", "left")
    keep = (F.col("offset") >= F.col("_start")) if reset == "latest" else \
        (F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
    return recs.where(F.coalesce(keep, F.lit(False))).select(*RECORD_COLUMNS)


def topic_scan_from(spark: SparkSession, source_dir: str, group: str = "temperature-app",
                    topic: str = "iot-temperature", reset: str = "earliest") -> DataFrame:
    table = TOPIC_TABLES.get(topic)
    records = read_dump(spark, source_dir, table) if table else read_dumps(spark, source_dir)
    return scan_from(records, read_commits(spark, source_dir), group, topic, reset)


TOPIC_SCAN_FROM_SQL = """
WITH c AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS start
  FROM consumer_commits WHERE group_id = 'temperature-app' AND topic = 'iot-temperature'
  GROUP BY "partition"
)
SELECT DISTINCT r.* FROM reading_records r LEFT JOIN c USING ("partition")
WHERE c.start IS NULL OR r."offset" >= c.start
"""


def lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): how far the position trails the partition's end."""
    ends = (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))
    current = current_commits(commits)
    return (current.join(ends, ["topic", "partition"], "left")
            .select(*POSITION_KEY, "committed_offset", "commit_time", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return lag(read_dumps(spark, source_dir).select("topic", "partition", "offset"),
               read_commits(spark, source_dir))


_ALL_RECORDS_SQL = """
WITH recs AS (
  SELECT * FROM reading_records UNION ALL SELECT * FROM line_records UNION ALL
  SELECT * FROM registration_records UNION ALL SELECT * FROM activity_records UNION ALL
  SELECT * FROM change_records UNION ALL SELECT * FROM message_records)
"""
CONSUMER_LAG_SQL = _ALL_RECORDS_SQL + """
, c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM consumer_commits GROUP BY ALL
), e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset, c.commit_time, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""


def resets(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below the previous commit's, per (group, topic, partition).

    A commit log has a handful of commits per partition and day, so a plain
    window per position key is bounded.
    """
    distinct = commits.distinct()
    w = Window.partitionBy(*POSITION_KEY).orderBy("commit_time", "committed_offset")
    prev = distinct.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return (prev.where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*POSITION_KEY, "commit_time", "committed_offset", "previous_offset"))


def offset_resets(spark: SparkSession, source_dir: str) -> DataFrame:
    return resets(read_commits(spark, source_dir))


OFFSET_RESETS_SQL = """
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM consumer_commits))
WHERE committed_offset < previous_offset
"""


def offset_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, gaps, repeated rows, backward timestamps."""
    raw = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_rows"))
    positions = distinct_records(records.select("topic", "partition", "offset", "timestamp"))
    prev = carry_scan(positions, keys=["topic", "partition"], order=["offset"],
                      value=F.col("timestamp"), bucket=F.floor(F.col("offset") / OFFSET_BUCKET),
                      out="_prev_ts", how="last", exclusive=True)
    stats = (prev.groupBy("topic", "partition")
             .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                  F.max("offset").alias("max_offset"),
                  F.count(F.when(F.col("timestamp") < F.col("_prev_ts"), True)).alias("backward_timestamps")))
    return (stats.join(raw, ["topic", "partition"])
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    (F.col("_rows") - F.col("records")).alias("repeated_rows"),
                    "backward_timestamps"))


def partition_offset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return offset_summary(read_dumps(spark, source_dir).select("topic", "partition", "offset", "timestamp"))


PARTITION_OFFSET_SUMMARY_SQL = _ALL_RECORDS_SQL + """
, raw AS (SELECT topic, "partition", count(*) AS n FROM recs GROUP BY ALL),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM recs),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d),
s AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
         count(*) FILTER (WHERE "timestamp" < prev) AS backward_timestamps
  FROM p GROUP BY ALL)
SELECT s.topic, s."partition", records, min_offset, max_offset, max_offset - min_offset + 1 - records AS missing_offsets,
       raw.n - records AS repeated_rows, backward_timestamps
FROM s JOIN raw USING (topic, "partition")
"""


def retries(records: DataFrame) -> DataFrame:
    """Groups of distinct records in one partition with equal timestamp, key and value (nulls equal)."""
    groups = (distinct_records(records.select(*RECORD_COLUMNS))
              .groupBy("topic", "partition", "timestamp", "key", "value")
              .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "copies")


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return retries(read_dumps(spark, source_dir))


DUPLICATE_DELIVERIES_SQL = _ALL_RECORDS_SQL + """
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies
FROM (SELECT DISTINCT * FROM recs)
GROUP BY topic, "partition", "timestamp", key, value HAVING count(*) >= 2
"""


def hourly_volume(records: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records, null keys, null values and value bytes."""
    # Copies agree on every derived field, so only the small per-record
    # facts are de-duplicated and shuffled, never the payloads.
    facts = distinct_records(records.select(
        "topic", "partition", "offset", utc_hour(F.col("timestamp")).alias("hour_start"),
        F.col("key").isNull().alias("key_null"), F.col("value").isNull().alias("value_null"),
        F.octet_length("value").alias("bytes")))
    return (facts.groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("key_null"), True)).alias("null_keys"),
                 F.count(F.when(F.col("value_null"), True)).alias("null_values"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("value_bytes")))


def hourly_topic_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_volume(read_dumps(spark, source_dir))


HOURLY_TOPIC_VOLUME_SQL = _ALL_RECORDS_SQL + """
SELECT topic, "timestamp" - to_microseconds(epoch_us("timestamp") % 3600000000) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM recs) GROUP BY 1, 2
"""


def audit(records: DataFrame) -> DataFrame:
    """Every distinct record with the number of copies the dump holds.

    Copies are identical rows, so grouping on the whole record is grouping
    on its position: one hash aggregate with map-side combining.
    """
    return records.select(*RECORD_COLUMNS).groupBy(*RECORD_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))


def record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit(read_dumps(spark, source_dir))


RECORD_AUDIT_SQL = _ALL_RECORDS_SQL + """
SELECT topic, "partition", "offset", "timestamp", key, value, count(*) AS copies FROM recs GROUP BY ALL
"""


def group_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and topic: committed partitions, total and largest lag."""
    per_partition = lag(records, commits)
    return (per_partition.groupBy("group_id", "topic")
            .agg(F.count(F.lit(1)).alias("partitions"),
                 F.sum("lag").alias("total_lag"), F.max("lag").alias("max_lag"),
                 F.max("commit_time").alias("last_commit_time")))


def consumer_group_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_lag(read_dumps(spark, source_dir).select("topic", "partition", "offset"),
                     read_commits(spark, source_dir))


CONSUMER_GROUP_LAG_SQL = CONSUMER_LAG_SQL.replace(
    "SELECT c.group_id, c.topic, c.\"partition\", c.committed_offset, c.commit_time, e.end_offset,\n"
    "       e.end_offset - c.committed_offset AS lag\nFROM c LEFT JOIN e USING (topic, \"partition\")",
    ", l AS (SELECT c.group_id, c.topic, c.commit_time, e.end_offset - c.committed_offset AS lag\n"
    "        FROM c LEFT JOIN e USING (topic, \"partition\"))\n"
    "SELECT group_id, topic, count(*) AS partitions, CAST(sum(lag) AS BIGINT) AS total_lag, max(lag) AS max_lag,\n"
    "       max(commit_time) AS last_commit_time\nFROM l GROUP BY group_id, topic")
