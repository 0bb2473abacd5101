"""Identity mapping: registrations as a table, activity enriched from it.

Registrations (``id-registrations``) form the identity table keyed by phone:
a registration replaces the phone's whole entry, and a null value keyed by a
phone removes it. Activity records (``id-activity``) are completed from the
entry current when they occurred: per field the registered value wins and
the activity's own value fills its gaps.

Ordering within a phone is (timestamp, registrations before activity,
partition, offset). Corrupt payloads and records without a phone are left
out; ``''`` is a phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import MICROS_PER_MINUTE, utc_day
from tidewater.functions.identity import decode_identity, encode_identity
from tidewater.operators.asof import SIDE, asof_join
from tidewater.operators.latest import latest_by_key
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.operators.scan import carry_scan
from tidewater.session import job_dir, materialize
from tidewater.sources.records import distinct_records, read_dump
from tidewater.sources.sinks import read_table, write_table

REGISTRATIONS = "registration_records"
ACTIVITY = "activity_records"
FIELDS = ["phone", "device_id", "id_card"]
# Time range of one scan bucket in the as-of join (bounded work per phone and bucket).
BUCKET_MICROS = MICROS_PER_MINUTE
REKEY_PARTITIONS = 16


def decode(records: DataFrame) -> DataFrame:
    """Records with ``phone, device_id, id_card, is_corrupt`` decoded from the value.

    The raw value is dropped, so de-duplicating afterwards (copies decode
    alike) shuffles the three short fields instead of the whole payload.
    """
    base = records.select("topic", "partition", "offset", "timestamp", "key", "value",
                          F.col("value").isNull().alias("value_is_null"))
    return decode_identity(base, F.col("value")).drop("value")


def decode_both(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct records of both topics decoded, tagged with ``source``."""
    regs = distinct_records(decode(registrations)).withColumn("source", F.lit("registration"))
    acts = distinct_records(decode(activity)).withColumn("source", F.lit("activity"))
    return regs.unionByName(acts)


def identity_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    both = decode_both(read_dump(spark, source_dir, REGISTRATIONS),
                       read_dump(spark, source_dir, ACTIVITY))
    return both.select("source", "partition", "offset", "timestamp", *FIELDS, "is_corrupt")


def registration_events(registrations: DataFrame) -> DataFrame:
    """Table events per phone: entries (decoded, with a phone) and removals.

    A removal is a record with a null value and a non-null key; it removes
    the phone equal to the key. Columns: phone, device_id, id_card,
    timestamp, topic, partition, offset, removed.
    """
    return table_events(decode(registrations))


def table_events(dec: DataFrame, *carried: str) -> DataFrame:
    """``registration_events`` of decoded records, with further columns ``carried`` along."""
    entries = (dec.where(~F.col("is_corrupt") & F.col("phone").isNotNull())
               .select(*FIELDS, "timestamp", "topic", "partition", "offset", F.lit(False).alias("removed"), *carried))
    removals = (dec.where(F.col("value_is_null") & F.col("key").isNotNull())
                .select(F.col("key").alias("phone"), F.lit(None).cast("string").alias("device_id"),
                        F.lit(None).cast("string").alias("id_card"),
                        "timestamp", "topic", "partition", "offset", F.lit(True).alias("removed"), *carried))
    return entries.unionByName(removals)


def activity_with_phone(activity: DataFrame) -> DataFrame:
    """Distinct, non-corrupt activity records with a phone."""
    return (distinct_records(decode(activity))
            .where(~F.col("is_corrupt") & F.col("phone").isNotNull())
            .select("partition", "offset", "timestamp", *FIELDS))


# ---------------------------------------------------------------- the identity table

def current_table(registrations: DataFrame) -> DataFrame:
    """Latest registration per phone: phone, device_id, id_card, updated_at.

    A grouped ``max_by`` with map-side combining; copies of a record cannot
    change the result, so no de-duplication pass is needed.
    """
    latest = latest_by_key(registration_events(registrations), keys=["phone"],
                           order=["timestamp", "partition", "offset"],
                           payload=["device_id", "id_card", "timestamp"], deleted="removed")
    return latest.select("phone", "device_id", "id_card", F.col("timestamp").alias("updated_at"))


def identity_table_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_table(read_dump(spark, source_dir, REGISTRATIONS))


_EVENTS_SQL = """
WITH reg AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM registration_records
), dec AS (
  SELECT *, value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' AS ok FROM reg
), ev AS (
  SELECT coalesce(json_extract_string(value, '$.Phone'), json_extract_string(value, '$.phone')) AS phone,
         coalesce(json_extract_string(value, '$.DeviceId'), json_extract_string(value, '$.deviceId')) AS device_id,
         coalesce(json_extract_string(value, '$.IdCard'), json_extract_string(value, '$.idCard')) AS id_card,
         "timestamp", "partition", "offset", false AS removed
  FROM dec WHERE ok
  UNION ALL
  SELECT key, NULL, NULL, "timestamp", "partition", "offset", true FROM dec WHERE value IS NULL AND key IS NOT NULL
), events AS (SELECT * FROM ev WHERE phone IS NOT NULL)
"""
_ACTIVITY_SQL = """
, acts AS (
  SELECT "partition", "offset", "timestamp",
         coalesce(json_extract_string(value, '$.Phone'), json_extract_string(value, '$.phone')) AS phone,
         coalesce(json_extract_string(value, '$.DeviceId'), json_extract_string(value, '$.deviceId')) AS device_id,
         coalesce(json_extract_string(value, '$.IdCard'), json_extract_string(value, '$.idCard')) AS id_card
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", value FROM activity_records)
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), act AS (SELECT * FROM acts WHERE phone IS NOT NULL)
"""

IDENTITY_TABLE_CURRENT_SQL = _EVENTS_SQL + """
SELECT phone, e.d AS device_id, e.c AS id_card, e.t AS updated_at FROM (
  SELECT phone, arg_max({'d': device_id, 'c': id_card, 't': "timestamp", 'r': removed},
                        ("timestamp", "partition", "offset")) AS e
  FROM events GROUP BY phone)
WHERE NOT e.r
"""


# ---------------------------------------------------------------- enrichment

def enrich(registrations: DataFrame, activity: DataFrame,
           bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Each activity with a phone completed from the entry current when it occurred.

    Columns: partition, offset, timestamp, phone, device_id, id_card, registered.
    """
    events = registration_events(registrations)
    entry = F.struct(F.col("removed"), F.col("device_id"), F.col("id_card"))
    acts = activity_with_phone(activity)
    bucket = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(bucket_micros))
    joined = asof_join(acts, events, key="phone", order=["timestamp", SIDE, "partition", "offset"],
                       table_value=entry, bucket=bucket, out="_entry")
    registered = F.coalesce(~F.col("_entry.removed"), F.lit(False))
    return joined.select(
        "partition", "offset", "timestamp", "phone",
        F.coalesce(F.when(registered, F.col("_entry.device_id")), F.col("device_id")).alias("device_id"),
        F.coalesce(F.when(registered, F.col("_entry.id_card")), F.col("id_card")).alias("id_card"),
        registered.alias("registered"))


def identity_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The identity-mapping join over both topic dumps."""
    return enrich(read_dump(spark, source_dir, REGISTRATIONS),
                  read_dump(spark, source_dir, ACTIVITY)).drop("timestamp")


_ENRICH_SQL = _EVENTS_SQL + _ACTIVITY_SQL + """
, u AS (
  SELECT phone, "timestamp", 0 AS side, "partition", "offset",
         {'r': removed, 'd': device_id, 'c': id_card} AS entry,
         NULL::VARCHAR AS a_device, NULL::VARCHAR AS a_card
  FROM events
  UNION ALL
  SELECT phone, "timestamp", 1, "partition", "offset", NULL, device_id, id_card FROM act
), s AS (
  SELECT *, last_value(entry IGNORE NULLS) OVER (
              PARTITION BY phone ORDER BY "timestamp", side, "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM u
), enriched AS (
  SELECT "partition", "offset", "timestamp", phone,
         coalesce(CASE WHEN cur IS NOT NULL AND NOT cur.r THEN cur.d END, a_device) AS device_id,
         coalesce(CASE WHEN cur IS NOT NULL AND NOT cur.r THEN cur.c END, a_card) AS id_card,
         coalesce(NOT cur.r, false) AS registered
  FROM s WHERE side = 1
)
"""
IDENTITY_ENRICHMENT_SQL = _ENRICH_SQL + """
SELECT "partition", "offset", phone, device_id, id_card, registered FROM enriched
"""


def unregistered(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    return (enrich(registrations, activity).where(~F.col("registered"))
            .select("partition", "offset", "phone", "timestamp"))


def unregistered_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return unregistered(read_dump(spark, source_dir, REGISTRATIONS),
                        read_dump(spark, source_dir, ACTIVITY))


UNREGISTERED_ACTIVITY_SQL = _ENRICH_SQL + """
SELECT "partition", "offset", phone, "timestamp" FROM enriched WHERE NOT registered
"""


def coverage_daily(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    enriched = enrich(registrations, activity)
    return (enriched.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count(F.when(F.col("registered"), True)).alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("activities")))


def identity_coverage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage_daily(read_dump(spark, source_dir, REGISTRATIONS),
                          read_dump(spark, source_dir, ACTIVITY))


IDENTITY_COVERAGE_DAILY_SQL = _ENRICH_SQL + """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS activities,
       count(*) FILTER (WHERE registered) AS matched,
       count(*) FILTER (WHERE registered) / count(*) AS match_rate
FROM enriched GROUP BY 1
"""


def enrich_on_arrival(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Each activity with a phone completed from the entry current when the activity arrived.

    A record arrives at the greatest timestamp that its partition has seen up to it, and
    takes effect then, whatever its own timestamp. ``overtaken`` marks late activity: its
    entry is of a later time than the activity itself. Columns: partition, offset, phone,
    device_id, id_card, registered, overtaken.
    """
    def arrived(records: DataFrame) -> DataFrame:
        return ordered_scan(distinct_records(decode(records)), ["topic", "partition"], ["offset"],
                            {"arrival": Running(F.col("timestamp"), "max")})

    entry = F.struct("removed", "device_id", "id_card", "timestamp")
    events = table_events(arrived(registrations), "arrival").withColumn("entry", entry).withColumn("side", F.lit(0))
    acts = arrived(activity).where(~F.col("is_corrupt") & F.col("phone").isNotNull()).withColumn("side", F.lit(1))
    both = acts.select(*FIELDS, "timestamp", "partition", "offset", "arrival", "side").unionByName(
        events.select("phone", "partition", "offset", "arrival", "side", "entry"), allowMissingColumns=True)
    found = ordered_scan(both, ["phone"], ["arrival", "side", "partition", "offset"], {"current": Running(F.col("entry"))})
    registered = F.coalesce(~F.col("current.removed"), F.lit(False))
    return found.where("side = 1").select(
        "partition", "offset", "phone", *[F.coalesce(F.when(registered, F.col(f"current.{c}")), F.col(c)).alias(c) for c in FIELDS[1:]],
        registered.alias("registered"), (registered & (F.col("current.timestamp") > F.col("timestamp"))).alias("overtaken"))


def identity_enrichment_late_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrichment in order of arrival over both topic dumps, with overtaken activity marked."""
    return enrich_on_arrival(read_dump(spark, source_dir, REGISTRATIONS), read_dump(spark, source_dir, ACTIVITY))


IDENTITY_ENRICHMENT_LATE_POLICY_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, 0 AS side FROM registration_records
  UNION ALL
  SELECT DISTINCT topic, "partition", "offset", "timestamp", NULL, value, 1 FROM activity_records
), a AS (
  SELECT * EXCLUDE (value), value IS NULL AS empty,
         CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS good,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS arrival
  FROM r
), e AS (
  SELECT side, "partition", "offset", "timestamp", arrival, false AS removed,
         coalesce(json_extract_string(good, '$.Phone'), json_extract_string(good, '$.phone')) AS phone,
         coalesce(json_extract_string(good, '$.DeviceId'), json_extract_string(good, '$.deviceId')) AS device_id,
         coalesce(json_extract_string(good, '$.IdCard'), json_extract_string(good, '$.idCard')) AS id_card
  FROM a WHERE good IS NOT NULL
  UNION ALL
  SELECT side, "partition", "offset", "timestamp", arrival, true, key, NULL, NULL FROM a WHERE side = 0 AND empty
), s AS (
  SELECT *, last_value(CASE WHEN side = 0 THEN {'r': removed, 'd': device_id, 'c': id_card, 't': "timestamp"} END IGNORE NULLS)
              OVER (PARTITION BY phone ORDER BY arrival, side, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM e WHERE phone IS NOT NULL
)
SELECT "partition", "offset", phone, coalesce(CASE WHEN NOT cur.r THEN cur.d END, device_id) AS device_id,
       coalesce(CASE WHEN NOT cur.r THEN cur.c END, id_card) AS id_card, coalesce(NOT cur.r, false) AS registered,
       coalesce(NOT cur.r AND cur.t > "timestamp", false) AS overtaken
FROM s WHERE side = 1
"""


def snapshot_enrich(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Each activity with a phone completed from the final identity table.

    An equi-join on phone. The table has one row per phone and is written first:
    adaptive execution broadcasts it if its size allows, and else can split the hot
    phones' activity, which it can't while an aggregate sits on the join's shuffle.
    """
    table = materialize(current_table(registrations).select(
        "phone", F.col("device_id").alias("_t_device"), F.col("id_card").alias("_t_card"),
        F.lit(True).alias("_t_present")), job_dir(registrations.sparkSession, "identity_snapshot"))
    joined = activity_with_phone(activity).join(table, "phone", "left")
    return joined.select(
        "partition", "offset", "phone",
        F.coalesce("_t_device", "device_id").alias("device_id"),
        F.coalesce("_t_card", "id_card").alias("id_card"),
        F.coalesce("_t_present", F.lit(False)).alias("registered"))


def identity_snapshot_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshot_enrich(read_dump(spark, source_dir, REGISTRATIONS),
                           read_dump(spark, source_dir, ACTIVITY))


IDENTITY_SNAPSHOT_ENRICHMENT_SQL = _EVENTS_SQL + _ACTIVITY_SQL + """
, tbl AS (
  SELECT phone, e.d AS device_id, e.c AS id_card FROM (
    SELECT phone, arg_max({'d': device_id, 'c': id_card, 'r': removed}, ("timestamp", "partition", "offset")) AS e
    FROM events GROUP BY phone) WHERE NOT e.r
)
SELECT a."partition", a."offset", a.phone, coalesce(t.device_id, a.device_id) AS device_id,
       coalesce(t.id_card, a.id_card) AS id_card, t.phone IS NOT NULL AS registered
FROM act a LEFT JOIN tbl t ON a.phone = t.phone
"""


def enriched_records(enriched: DataFrame) -> DataFrame:
    """Enriched identities as records keyed by phone with a JSON value, and their source position."""
    return enriched.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.col("phone").alias("key"),
        encode_identity(F.col("phone"), F.col("device_id"), F.col("id_card")).alias("value"))


def publish_enriched(enriched: DataFrame, path: str) -> None:
    write_table(enriched_records(enriched), path)


def identity_enrichment_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enriched identities to a topic folder and read them back."""
    path = job_dir(spark, "identity_enrichment_publish") + "/topic"
    publish_enriched(enrich(read_dump(spark, source_dir, REGISTRATIONS),
                            read_dump(spark, source_dir, ACTIVITY)), path)
    return read_table(spark, path).select("source_partition", "source_offset", "key", "value")


# ---------------------------------------------------------------- history and re-keying

def history(registrations: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Registration versions with validity intervals.

    valid_to is the timestamp of the phone's next event, found by scanning
    the phone's events backwards (``carry_scan`` in descending order), cut
    into time buckets so a busy phone is spread over tasks.
    """
    events = distinct_records_of_events(registrations)
    scanned = carry_scan(events, keys=["phone"], order=["timestamp", "partition", "offset"],
                         value=F.col("timestamp"),
                         bucket=F.floor(F.unix_micros(F.col("timestamp")) / F.lit(bucket_micros)),
                         out="valid_to", how="last", exclusive=True, descending=True)
    return (scanned.where(~F.col("removed"))
            .select(*FIELDS, F.col("timestamp").alias("valid_from"), "valid_to",
                    F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset")))


def distinct_records_of_events(registrations: DataFrame) -> DataFrame:
    return distinct_records(registration_events(registrations))


def registration_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history(read_dump(spark, source_dir, REGISTRATIONS))


REGISTRATION_HISTORY_SQL = _EVENTS_SQL + """
SELECT phone, device_id, id_card, valid_from, valid_to, source_partition, source_offset FROM (
  SELECT phone, device_id, id_card, removed, "timestamp" AS valid_from,
         lead("timestamp") OVER (PARTITION BY phone ORDER BY "timestamp", "partition", "offset") AS valid_to,
         "partition" AS source_partition, "offset" AS source_offset
  FROM events)
WHERE NOT removed
"""


def rekey(registrations: DataFrame) -> DataFrame:
    """Valid registrations keyed by phone: key, phone, device_id, id_card, timestamp, source position."""
    dec = distinct_records(decode(registrations))
    return (dec.where(~F.col("is_corrupt") & F.col("phone").isNotNull())
            .select(F.col("phone").alias("key"), *FIELDS, "timestamp",
                    F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset")))


def write_keyed(rekeyed: DataFrame, path: str, partitions: int = REKEY_PARTITIONS) -> DataFrame:
    """Persist records partitioned by key, like a keyed topic, and return them as stored.

    Each record goes to key partition ``pmod(xxhash64(key), partitions)``,
    a sub-folder of ``path``, so a reader of one key reads one folder. The
    number of folders is fixed however many keys there are. No shuffle is
    added: the writing tasks keep the input's balanced partitioning (a hot
    phone is not funnelled into one task), and a local sort clusters each
    file by key.
    """
    keyed = rekeyed.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    clustered = keyed.sortWithinPartitions("partition", "key")
    return write_table(clustered, path, partition_by=["partition"])


def rekey_through_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-key registrations by phone into an intermediate topic folder and read it back."""
    path = job_dir(spark, "rekey_through_topic") + "/topic"
    stored = write_keyed(rekey(read_dump(spark, source_dir, REGISTRATIONS)), path)
    return stored.select("key", *FIELDS, "timestamp", "source_partition", "source_offset")


REKEY_THROUGH_TOPIC_SQL = _EVENTS_SQL + """
SELECT phone AS key, phone, device_id, id_card, "timestamp", "partition" AS source_partition,
       "offset" AS source_offset
FROM events WHERE NOT removed
"""


# ---------------------------------------------------------------- devices

def _linked(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Decoded non-corrupt records of both topics (copies may repeat)."""
    both = decode(registrations).unionByName(decode(activity))
    return both.where(~F.col("is_corrupt"))


def shared_devices(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Devices linked to two or more distinct phones.

    Distinct (device, phone) pairs first, then a count per device; both
    are aggregates combined map-side, so repeated records and busy devices
    cost nothing extra.
    """
    pairs = (_linked(registrations, activity)
             .where((F.col("device_id") != "") & (F.col("phone") != ""))
             .select("device_id", "phone").distinct())
    return (pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("phones"))
            .where(F.col("phones") >= 2))


def device_sharing(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_devices(read_dump(spark, source_dir, REGISTRATIONS),
                          read_dump(spark, source_dir, ACTIVITY))


_BOTH_SQL = """
WITH recs AS (
  SELECT value FROM registration_records UNION ALL SELECT value FROM activity_records
), dec AS (
  SELECT coalesce(json_extract_string(value, '$.Phone'), json_extract_string(value, '$.phone')) AS phone,
         coalesce(json_extract_string(value, '$.DeviceId'), json_extract_string(value, '$.deviceId')) AS device_id,
         coalesce(json_extract_string(value, '$.IdCard'), json_extract_string(value, '$.idCard')) AS id_card
  FROM recs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
"""
DEVICE_SHARING_SQL = _BOTH_SQL + """
SELECT device_id, count(DISTINCT phone) AS phones FROM dec
WHERE device_id <> '' AND phone <> '' GROUP BY device_id HAVING count(DISTINCT phone) >= 2
"""


def devices_per_day(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day (HyperLogLog++, relative error ``rsd``)."""
    dec = decode(activity).where(~F.col("is_corrupt") & (F.col("device_id") != ""))
    return (dec.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices")))


def distinct_devices_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return devices_per_day(read_dump(spark, source_dir, ACTIVITY))
