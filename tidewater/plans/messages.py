"""Application messages (``app-messages``): decoding, classification, publishing.

Messages are JSON objects ``{"id", "msg", "send_time"}`` keyed by id. The
strict listener decodes snake_case names and leaves a malformed payload
unacknowledged; the lenient consumer reads ``sendTime``, keeps malformed
payloads flagged as corrupt, and holds id ``3`` back for retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import format_12h_utc
from tidewater.functions.messages import decode_message, encode_message, render_message
from tidewater.session import job_dir
from tidewater.sources.records import distinct_records, read_dump, read_retries
from tidewater.sources.sinks import VersionedTable, read_table, write_table

MESSAGES = "message_records"
MESSAGE_COLUMNS = ["partition", "offset", "id", "msg", "send_time"]
HELD_ID = "3"


def _decoded(records: DataFrame, time_member: str) -> DataFrame:
    """Distinct records decoded: partition, offset, timestamp, id, msg, send_time, is_corrupt.

    Decoding comes first and the raw value is dropped, so the de-duplication
    shuffle carries the decoded fields, not the raw payload.
    """
    base = records.select("topic", "partition", "offset", "timestamp", "value")
    dec = decode_message(base, F.col("value"), time_member).drop("value")
    return distinct_records(dec)


# ---------------------------------------------------------------- strict decoding

def decode_strict(records: DataFrame) -> DataFrame:
    """Distinct non-null messages decoded with snake_case names.

    ``acknowledged`` is false for a malformed payload: an error of that record alone,
    reported with its position, whose fields are null.
    """
    return (_decoded(records.where(F.col("value").isNotNull()), "send_time")
            .select(*MESSAGE_COLUMNS, (~F.col("is_corrupt")).alias("acknowledged")))


def message_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode the message topic, acknowledging each message whose payload decodes."""
    return decode_strict(read_dump(spark, source_dir, MESSAGES))


# ---------------------------------------------------------------- lenient decoding

def decode_lenient(records: DataFrame) -> DataFrame:
    """Every distinct record with camelCase decoding: partition, offset, id, msg, send_time, is_corrupt."""
    return _decoded(records, "sendTime").select(
        "partition", "offset", "timestamp", "id", "msg", "send_time", "is_corrupt")


def message_decode_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_lenient(read_dump(spark, source_dir, MESSAGES)).select(
        *MESSAGE_COLUMNS, "is_corrupt")


_LENIENT_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM message_records),
ok AS (SELECT * FROM d WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
m AS (
  SELECT "partition", "offset", "timestamp", json_extract_string(value, '$.id') AS id,
         json_extract_string(value, '$.msg') AS msg, json_extract_string(value, '$.sendTime') AS send_time,
         false AS is_corrupt
  FROM ok
  UNION ALL
  SELECT "partition", "offset", "timestamp", NULL, NULL, NULL, true FROM d
  WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
)
"""
MESSAGE_DECODE_LENIENT_SQL = _LENIENT_SQL + """
SELECT "partition", "offset", id, msg, send_time, is_corrupt FROM m
"""


def classify(records: DataFrame, held_id: str = HELD_ID) -> DataFrame:
    """Lenient decode plus ``topic`` and ``status``: invalid (corrupt or no id), held (id ``held_id``) or accepted."""
    status = (F.when(F.col("is_corrupt") | F.col("id").isNull(), F.lit("invalid"))
              .when(F.col("id") == held_id, F.lit("held"))
              .otherwise(F.lit("accepted")))
    return _decoded(records, "sendTime").withColumn("status", status).select("topic", *MESSAGE_COLUMNS, "status")


def hold_back(records: DataFrame, held_id: str = HELD_ID) -> DataFrame:
    """Messages with their ``status``, see ``classify``."""
    return classify(records, held_id).drop("topic")


def message_hold_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write messages into one folder per status (held ones kept durably for retry) and read them back."""
    path = job_dir(spark, "message_hold_back") + "/messages"
    stored = write_table(hold_back(read_dump(spark, source_dir, MESSAGES)), path, partition_by=["status"])
    return stored.select(*MESSAGE_COLUMNS, "status")


MESSAGE_HOLD_BACK_SQL = _LENIENT_SQL + """
SELECT "partition", "offset", id, msg, send_time,
       CASE WHEN is_corrupt OR id IS NULL THEN 'invalid' WHEN id = '3' THEN 'held' ELSE 'accepted' END AS status
FROM m
"""


# ---------------------------------------------------------------- retries

def message_store(path: str) -> VersionedTable:
    """Stored messages with their status, in one folder per status, and the number of retries."""
    return VersionedTable(path, "topic STRING, partition INT, offset BIGINT, id STRING, msg STRING, send_time STRING, "
                                "attempts BIGINT, withheld BOOLEAN, status STRING", ["status"])


def merge_retries(store: VersionedTable, retries: DataFrame) -> DataFrame:
    """Merge the log of retries into the stored messages and return them.

    A held message becomes accepted once any attempt has succeeded. Attempts on messages
    that were never withheld are ignored. ``retries`` is the whole log so far, so merging
    it again changes nothing.
    """
    stored = store.read(retries.sparkSession)
    outcomes = retries.groupBy("topic", "partition", "offset").agg(
        F.coalesce(F.bool_or("succeeded"), F.lit(False)).alias("_done"), F.count_distinct("attempt_time").alias("_tried"))
    tried = stored.where("withheld").join(outcomes, ["topic", "partition", "offset"], "left").select(
        *[F.col(c) for c in stored.columns if c not in ("attempts", "status")], F.coalesce("_tried", F.lit(0)).alias("attempts"),
        F.when(F.col("_done"), "accepted").otherwise(F.col("status")).alias("status"))
    return store.replace(stored.where("not withheld").unionByName(tried))


def message_retry_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the messages, then take up the held ones by what became of their retries."""
    store = message_store(job_dir(spark, "message_retry_replay") + "/messages")
    store.replace(classify(read_dump(spark, source_dir, MESSAGES))
                  .withColumn("attempts", F.lit(0).cast("long")).withColumn("withheld", F.col("status") == "held"))
    return merge_retries(store, read_retries(spark, source_dir)).select(*MESSAGE_COLUMNS, "status", "attempts")


MESSAGE_RETRY_REPLAY_SQL = _LENIENT_SQL + """
, tries AS (
  SELECT "partition", "offset", coalesce(bool_or(succeeded), false) AS done, count(DISTINCT attempt_time) AS n
  FROM message_retries WHERE topic = 'app-messages' GROUP BY ALL
)
SELECT "partition", "offset", id, msg, send_time,
       CASE WHEN is_corrupt OR id IS NULL THEN 'invalid' WHEN id = '3' AND NOT coalesce(done, false) THEN 'held'
            ELSE 'accepted' END AS status,
       CASE WHEN id = '3' THEN coalesce(n, 0) ELSE 0 END AS attempts
FROM m LEFT JOIN tries USING ("partition", "offset")
"""


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per message id: its first delivery by (timestamp, partition, offset) and the delivery count.

    A grouped ``min_by`` and count, combined map-side; the recurring test id
    costs one partial row per task.
    """
    msgs = decode_lenient(records).where(~F.col("is_corrupt") & F.col("id").isNotNull())
    first = F.min_by(F.struct("partition", "offset", "msg", "send_time"),
                     F.struct("timestamp", "partition", "offset"))
    return (msgs.groupBy("id").agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("id", "f.partition", "f.offset", "f.msg", "f.send_time", "deliveries"))


def message_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_deliveries(read_dump(spark, source_dir, MESSAGES))


MESSAGE_DEDUP_SQL = _LENIENT_SQL + """
SELECT id, f.p AS "partition", f.o AS "offset", f.m AS msg, f.s AS send_time, deliveries FROM (
  SELECT id, arg_min({'p': "partition", 'o': "offset", 'm': msg, 's': send_time}, ("timestamp", "partition", "offset")) AS f,
         count(*) AS deliveries
  FROM m WHERE NOT is_corrupt AND id IS NOT NULL GROUP BY id)
"""


# ---------------------------------------------------------------- rendering and round trip

def render(records: DataFrame) -> DataFrame:
    """One log line per well-formed message: ``offset N, body Message{id='..', msg='..', sendTime='..'}``."""
    dec = _decoded(records, "send_time")
    return (dec.where(~F.col("is_corrupt"))
            .select("partition", "offset",
                    render_message(F.col("offset"), F.col("id"), F.col("msg"), F.col("send_time"))
                    .alias("line")))


def message_render(spark: SparkSession, source_dir: str) -> DataFrame:
    return render(read_dump(spark, source_dir, MESSAGES))


MESSAGE_RENDER_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", value FROM message_records),
ok AS (SELECT * FROM d WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT "partition", "offset",
       'offset ' || "offset" || ', body Message{id=''' || coalesce(json_extract_string(value, '$.id'), 'null')
       || ''', msg=''' || coalesce(json_extract_string(value, '$.msg'), 'null')
       || ''', sendTime=''' || coalesce(json_extract_string(value, '$.send_time'), 'null') || '''}' AS line
FROM d WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""


def stamp(records: DataFrame) -> DataFrame:
    """Source messages (well-formed, with an id) stamped with their record time as send_time."""
    dec = _decoded(records, "send_time")
    return (dec.where(~F.col("is_corrupt") & F.col("id").isNotNull())
            .select(F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"), "id", "msg",
                    format_12h_utc(F.col("timestamp")).alias("send_time")))


def publish(stamped: DataFrame) -> DataFrame:
    """Published records: key the id, value the JSON message with nulls written out."""
    return stamped.select("source_partition", "source_offset", F.col("id").alias("key"),
                          encode_message(F.col("id"), F.col("msg"), F.col("send_time")).alias("value"))


def consume(published: DataFrame) -> DataFrame:
    """Published records read back: null values skipped, values decoded."""
    present = published.where(F.col("value").isNotNull())
    return decode_message(present, F.col("value"), "send_time").select(
        "source_partition", "source_offset", "key", "id", "msg", "send_time")


def message_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish stamped messages to a topic folder, then consume it as a stream whose
    progress is committed only after the decoded rows are stored."""
    from tidewater.streaming.messages import consume_published
    work = job_dir(spark, "message_roundtrip")
    write_table(publish(stamp(read_dump(spark, source_dir, MESSAGES))), f"{work}/topic")
    consume_published(spark, f"{work}/topic", f"{work}/consumed", f"{work}/checkpoint")
    return read_table(spark, f"{work}/consumed")


MESSAGE_ROUNDTRIP_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM message_records),
ok AS (SELECT * FROM d WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT "partition" AS source_partition, "offset" AS source_offset, json_extract_string(value, '$.id') AS key,
       json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.msg') AS msg,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m%d %I:%M:%S') AS send_time
FROM ok WHERE json_extract_string(value, '$.id') IS NOT NULL
"""
