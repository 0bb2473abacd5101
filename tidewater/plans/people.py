"""Jobs about people in the identity topics: erasing those who left, and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import utc_day
from tidewater.functions.json import parse_object, string_fields
from tidewater.operators.latest import latest_by_key
from tidewater.plans.identity import _ACTIVITY_SQL, _EVENTS_SQL, ACTIVITY, REGISTRATIONS, decode, registration_events
from tidewater.session import job_dir, materialize
from tidewater.sources.records import POSITION, RECORD_COLUMNS, read_dump, read_dumps, table_path
from tidewater.sources.sinks import write_table


# ---------------------------------------------------------------- erasure

def closed_phones(registrations: DataFrame) -> DataFrame:
    """Phones whose last registration event is a removal."""
    last = latest_by_key(registration_events(registrations), ["phone"], ["timestamp", "partition", "offset"], ["removed"])
    return last.where("removed").select("phone")


def without_phones(records: DataFrame, closed: DataFrame) -> DataFrame:
    """Distinct records that don't carry any of the ``closed`` phones.

    A record carries the phone in its key and in the ``Phone`` and ``phone`` members of its value.
    Values that aren't a JSON object can't be checked, so they go too; null values are fine.

    Phones are looked up by position, without payloads: the records of a busy phone are
    small rows then, and the payloads move once, evenly spread.
    """
    parsed = parse_object(records.select(*POSITION, "key", "value"), F.col("value"), string_fields("Phone", "phone"), ["upper", "lower"])
    unchecked = F.col("value").isNotNull() & F.col("is_corrupt")
    carried = parsed.select(*POSITION, unchecked.alias("unchecked"), F.array_compact(F.array_distinct(F.array("key", "upper", "lower"))).alias("phones"))
    with_phone = carried.where("NOT unchecked").select(*POSITION, F.explode("phones").alias("phone")).join(closed, "phone", "left_semi")
    erased = carried.where("unchecked").select(*POSITION).unionByName(with_phone.select(*POSITION))
    # One row per position, on the partitioning that the join needs too.
    return records.select(*RECORD_COLUMNS).dropDuplicates(POSITION).join(erased, POSITION, "left_anti").select(*RECORD_COLUMNS)


def erase_closed(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write both identity topics to a new dump folder, without people who closed their registration.

    Other jobs can run on ``target_dir`` as on any dump folder. Returns its records.
    """
    closed = materialize(closed_phones(read_dump(spark, source_dir, REGISTRATIONS)), job_dir(spark, "closed_phones"))
    for table in (REGISTRATIONS, ACTIVITY):
        write_table(without_phones(read_dump(spark, source_dir, table), closed), table_path(target_dir, table))
    return read_dumps(spark, target_dir, [REGISTRATIONS, ACTIVITY])


def identity_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both identity topics as rewritten without closed registrations."""
    return erase_closed(spark, source_dir, job_dir(spark, "identity_erasure"))


IDENTITY_ERASURE_SQL = _EVENTS_SQL + """
, closed AS (
  SELECT phone FROM events GROUP BY phone HAVING arg_max(removed, ("timestamp", "partition", "offset"))
), r AS (
  SELECT DISTINCT * FROM registration_records UNION ALL SELECT DISTINCT * FROM activity_records
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS good FROM r
)
SELECT topic, "partition", "offset", "timestamp", key, value FROM j
WHERE (value IS NULL OR good IS NOT NULL)
  AND NOT coalesce(key IN (SELECT phone FROM closed), false)
  AND NOT coalesce(json_extract_string(good, '$.Phone') IN (SELECT phone FROM closed), false)
  AND NOT coalesce(json_extract_string(good, '$.phone') IN (SELECT phone FROM closed), false)
"""


# ---------------------------------------------------------------- retention

def weekly_retention(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """How many phones registered in a week were active in each later week.

    Columns: cohort_week, weeks_later, registered, active, retention. A phone belongs to the
    week of its earliest registration; only activity from then on counts. Weeks start on
    Monday, UTC, and go on to the last week with any record.

    A phone's busy weeks come down to their last activity map-side, so the join sees one row
    per phone and week.
    """
    def weeks(records: DataFrame) -> DataFrame:
        return (decode(records).where(~F.col("is_corrupt") & (F.col("phone") != ""))
                .select("phone", "timestamp", F.trunc(utc_day(F.col("timestamp")), "week").alias("week")))

    folder = job_dir(registrations.sparkSession, "weekly_retention")
    first = materialize(weeks(registrations).groupBy("phone").agg(
        F.min("timestamp").alias("since"), F.min("week").alias("cohort_week"), F.max("week").alias("last_week")), f"{folder}/first")
    active = materialize(weeks(activity).groupBy("phone", "week").agg(F.max("timestamp").alias("last")), f"{folder}/active")
    counts = (active.join(first, "phone").where(F.col("last") >= F.col("since"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active")))
    end = first.agg(F.max("last_week").alias("week")).unionByName(active.agg(F.max("week").alias("week"))).agg(F.max("week")).first()[0]
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("registered"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort_week", F.lit(end).cast("date"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return grid.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "registered",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"), (F.coalesce("active", F.lit(0)) / F.col("registered")).alias("retention"))


def registration_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of registered phones over both topic dumps."""
    return weekly_retention(read_dump(spark, source_dir, REGISTRATIONS), read_dump(spark, source_dir, ACTIVITY))


REGISTRATION_RETENTION_SQL = _EVENTS_SQL + _ACTIVITY_SQL + """
, f AS (
  SELECT phone, min("timestamp") AS since, CAST(date_trunc('week', min("timestamp") AT TIME ZONE 'UTC') AS DATE) AS cohort_week
  FROM events WHERE NOT removed AND phone <> '' GROUP BY phone
), w AS (
  SELECT DISTINCT cohort_week, phone, CAST(date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS week
  FROM act JOIN f USING (phone) WHERE "timestamp" >= since
), latest AS (
  SELECT CAST(date_trunc('week', max("timestamp") AT TIME ZONE 'UTC') AS DATE) AS week FROM (
    SELECT "timestamp" FROM events WHERE NOT removed AND phone <> '' UNION ALL SELECT "timestamp" FROM act WHERE phone <> '')
), c AS (SELECT cohort_week, count(*) AS registered FROM f GROUP BY 1),
grid AS (
  SELECT cohort_week, registered, unnest(range(0, (latest.week - cohort_week) // 7 + 1)) AS n FROM c, latest
)
SELECT grid.cohort_week, CAST(n AS INTEGER) AS weeks_later, registered, count(phone) AS active, count(phone) / registered AS retention
FROM grid LEFT JOIN w ON w.cohort_week = grid.cohort_week AND w.week = grid.cohort_week + CAST(7 * n AS INTEGER)
GROUP BY grid.cohort_week, n, registered
"""
