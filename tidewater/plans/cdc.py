"""Database change events (binlog envelopes on ``db-binlog``).

Jobs: typed decoding, routing by event type, an audit log of schema
changes, explosion into per-row and per-column changes, a mirror of every
source table rebuilt by applying the changes, the latest column types per
table, hourly volumes and commit-to-emit latency quantiles.

An event is *applied* (INSERT, UPDATE, DELETE) only when it decodes, is not
a schema change (a missing ``isDdl`` counts as false) and its type matches
exactly. Each element of ``data`` is one row change keyed by its value for
the first primary-key name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import hour_from_epoch_ms
from tidewater.functions.cdc import (CHANGE_TYPES, COLUMN_NAMES, decode_envelope,
                                     is_schema_change, primary_key, route)
from tidewater.operators.latest import latest_by_key
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.session import job_dir
from tidewater.sources.records import distinct_records, read_dump
from tidewater.sources.sinks import VersionedTable, write_table

CHANGES = "change_records"
ENVELOPE_COLUMNS = list(COLUMN_NAMES.values())
MIRROR_KEY = ["database", "table_name", "pk"]
MIRROR_ORDER = ["es", "partition", "offset", "row_index"]


def decode(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records with the envelope decoded: partition, offset, timestamp, is_corrupt, envelope columns.

    With ``dedupe`` each position is kept once; consumers whose result does
    not depend on copies (the mirror merge) skip it.
    """
    base = records.select("topic", "partition", "offset", "timestamp", "value")
    if dedupe:
        base = distinct_records(base)
    return decode_envelope(base, F.col("value")).select(
        "partition", "offset", "timestamp", "is_corrupt", *ENVELOPE_COLUMNS)


def cdc_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode(read_dump(spark, source_dir, CHANGES)).select(
        "partition", "offset", "is_corrupt", *ENVELOPE_COLUMNS)


def valid_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    return decode(records, dedupe).where(~F.col("is_corrupt"))


# ---------------------------------------------------------------- routing

ROUTE_COLUMNS = ["partition", "offset", "batch_id", "database", "table_name", "type", "route"]


def routed(events: DataFrame) -> DataFrame:
    """Decoded non-corrupt events minus schema changes, with their ``route``."""
    return (events.where(~F.col("is_corrupt") & ~is_schema_change(F.col("is_ddl")))
            .withColumn("route", route(F.col("type")))
            .select(*ROUTE_COLUMNS))


def unroutable(records: DataFrame) -> DataFrame:
    """Distinct records whose value is null or not a valid envelope, set aside as they came."""
    dec = decode_envelope(distinct_records(records), F.col("value"))
    return (dec.where(F.col("is_corrupt"))
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def write_routes(records: DataFrame, path: str) -> DataFrame:
    """Write routed events under ``path/routes/route=<route>`` and unroutable records under ``path/unrouted``.

    Returns the stored routes.
    """
    routes = write_table(routed(decode(records)), f"{path}/routes", partition_by=["route"])
    write_table(unroutable(records), f"{path}/unrouted")
    return routes.select(*ROUTE_COLUMNS)


def cdc_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route change events into one folder per route and read the routes back."""
    return write_routes(read_dump(spark, source_dir, CHANGES), job_dir(spark, "cdc_routing"))


_DECODED_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM change_records),
e AS (
  SELECT "partition", "offset", "timestamp",
         json_transform(value, '{"database":"VARCHAR","table":"VARCHAR","id":"INTEGER","es":"BIGINT","ts":"BIGINT",
           "isDdl":"BOOLEAN","type":"VARCHAR","sql":"VARCHAR","pkNames":"VARCHAR[]",
           "mysqlType":"MAP(VARCHAR, VARCHAR)","data":"MAP(VARCHAR, VARCHAR)[]","old":"MAP(VARCHAR, VARCHAR)[]"}') AS j
  FROM d WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), ev AS (
  SELECT "partition", "offset", "timestamp", j.database AS database, j."table" AS table_name, j.id AS batch_id,
         j.es AS es, j.ts AS ts, j.isDdl AS is_ddl, j."type" AS "type", j."sql" AS "sql", j.pkNames AS pk_names,
         j.mysqlType AS mysql_type, j.data AS data, j.old AS old
  FROM e
)
"""
CDC_ROUTING_SQL = _DECODED_SQL + """
SELECT "partition", "offset", batch_id, database, table_name, "type",
       CASE "type" WHEN 'INSERT' THEN 'insert' WHEN 'UPDATE' THEN 'update' ELSE 'other' END AS route
FROM ev WHERE NOT coalesce(is_ddl, false)
"""


def ddl_log(records: DataFrame) -> DataFrame:
    return (valid_events(records).where(F.col("is_ddl"))
            .select("partition", "offset", "database", "table_name", "type", "sql", "es"))


def cdc_ddl_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return ddl_log(read_dump(spark, source_dir, CHANGES))


CDC_DDL_LOG_SQL = _DECODED_SQL + """
SELECT "partition", "offset", database, table_name, "type", "sql", es FROM ev WHERE is_ddl
"""


# ---------------------------------------------------------------- row and column changes

def applied_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Events that change rows: valid, not schema changes, type INSERT/UPDATE/DELETE, with data."""
    return (valid_events(records, dedupe)
            .where(~is_schema_change(F.col("is_ddl")) & F.col("type").isin(*CHANGE_TYPES)
                   & F.col("data").isNotNull()))


def row_changes(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per element of ``data``: its primary key and the row before and after."""
    exploded = applied_events(records, dedupe).select(
        "partition", "offset", "database", "table_name", "type", "es", "pk_names", "old",
        F.posexplode("data").alias("row_index", "element"))
    old_row = F.try_element_at(F.col("old"), F.col("row_index") + 1)
    element = F.col("element")
    # Old values replace the element's columns in place; columns only in the
    # old map are added after them.
    replaced = F.map_concat(
        F.transform_values(element, lambda k, v: F.when(F.map_contains_key(old_row, k),
                                                        F.try_element_at(old_row, k)).otherwise(v)),
        F.map_filter(old_row, lambda k, v: ~F.map_contains_key(element, k)))
    before_update = F.when(old_row.isNull() | element.isNull(), element).otherwise(replaced)
    t = F.col("type")
    return exploded.select(
        "partition", "offset", F.col("row_index").cast("int").alias("row_index"),
        "database", "table_name", "type", "es",
        primary_key(element, F.col("pk_names")).alias("pk"),
        F.when(t == "INSERT", F.lit(None)).when(t == "DELETE", element)
        .otherwise(before_update).alias("before"),
        F.when(t == "DELETE", F.lit(None)).otherwise(element).alias("after"))


def cdc_row_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_changes(read_dump(spark, source_dir, CHANGES))


def field_changes(records: DataFrame) -> DataFrame:
    """One row per column of each update's ``old`` map, with old and new value."""
    updates = (valid_events(records)
               .where(~is_schema_change(F.col("is_ddl")) & (F.col("type") == "UPDATE")
                      & F.col("data").isNotNull() & F.col("old").isNotNull()))
    pairs = updates.select(
        "partition", "offset", "database", "table_name", "pk_names",
        F.posexplode(F.arrays_zip(F.col("data").alias("new_row"), F.col("old").alias("old_row")))
        .alias("row_index", "pair"),
        F.least(F.size("data"), F.size("old")).alias("_n"))
    pairs = pairs.where(F.col("row_index") < F.col("_n"))
    cols = pairs.select(
        "partition", "offset", F.col("row_index").cast("int").alias("row_index"),
        "database", "table_name",
        primary_key(F.col("pair.new_row"), F.col("pk_names")).alias("pk"),
        F.col("pair.new_row").alias("new_row"),
        F.explode(F.col("pair.old_row")).alias("column_name", "old_value"))
    return cols.select("partition", "offset", "row_index", "database", "table_name", "pk",
                       "column_name", "old_value",
                       F.try_element_at(F.col("new_row"), F.col("column_name")).alias("new_value"))


def cdc_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return field_changes(read_dump(spark, source_dir, CHANGES))


def present_columns(row: Column) -> Column:
    """A row's non-null columns in order of name, comparable; empty for no row."""
    present = F.filter(F.map_entries(row), lambda e: e["value"].isNotNull())
    return F.coalesce(F.array_sort(present), F.array())


def lost_changes(records: DataFrame) -> DataFrame:
    """Row changes that don't fit the change before them in the same row.

    ``problem`` is ``exists`` for an insert of a row that is there, ``missing`` for an update
    or delete of a deleted row, and ``differs`` if the row before an update or delete isn't as
    the earlier change left it. A column that one side lacks counts as null. Changes without a
    key or commit time are skipped.

    The earlier change comes from an ordered scan, so a row that changes all the time is
    spread over many tasks.
    """
    changes = row_changes(records).where(F.col("pk").isNotNull() & F.col("es").isNotNull()).select(
        *MIRROR_KEY, *MIRROR_ORDER, "type", present_columns(F.col("before")).alias("before"),
        present_columns(F.col("after")).alias("after"))
    scanned = ordered_scan(changes, MIRROR_KEY, MIRROR_ORDER,
                           {"previous": Running(F.struct("partition", "offset", "type", "after"), exclusive=True)})
    deleted = F.col("previous.type") == "DELETE"
    problem = (F.when(F.col("type") == "INSERT", F.when(~deleted, "exists"))
               .when(deleted, "missing").when(F.col("before") != F.col("previous.after"), "differs"))
    return (scanned.where(F.col("previous").isNotNull()).withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("partition", "offset", "row_index", *MIRROR_KEY, F.col("previous.partition").alias("previous_partition"),
                    F.col("previous.offset").alias("previous_offset"), "problem"))


def cdc_lost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signs of lost, repeated or reordered changes in the change topic dump."""
    return lost_changes(read_dump(spark, source_dir, CHANGES))


# ---------------------------------------------------------------- mirror tables

def mirror_changes(records: DataFrame) -> DataFrame:
    """Row changes keyed for the mirror: database, table_name, pk, row, deleted and the order columns.

    Copies of an event produce identical changes, which the merge absorbs,
    so no de-duplication pass is made.
    """
    changes = row_changes(records, dedupe=False).where(F.col("pk").isNotNull())
    return changes.select(
        *MIRROR_KEY, F.coalesce(F.col("after"), F.col("before")).alias("row"),
        (F.col("type") == "DELETE").alias("deleted"), *MIRROR_ORDER)


def merge_mirror(mirror: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to a stored ``mirror`` (or to an empty one).

    Stored rows keep their order columns, so merging is a grouped ``max_by``
    over stored rows and new changes together: the last change per key by
    (es, partition, offset, row_index) wins. A deleted key stays as a row marked
    ``deleted``, so that an older change delivered again can't bring it back;
    ``current_rows`` hides it. Re-applying a change changes nothing.
    """
    incoming = changes.select(*MIRROR_KEY, "row", "deleted", *MIRROR_ORDER)
    if mirror is not None:
        incoming = mirror.select(*MIRROR_KEY, "row", "deleted",
                                 F.col("last_es").alias("es"), "partition", "offset",
                                 "row_index").unionByName(incoming)
    latest = latest_by_key(incoming, keys=MIRROR_KEY, order=MIRROR_ORDER,
                           payload=["row", "deleted", *MIRROR_ORDER], required=["pk"])
    return latest.select(*MIRROR_KEY, "row", F.col("es").alias("last_es"),
                         "partition", "offset", "row_index", "deleted")


def current_rows(mirror: DataFrame) -> DataFrame:
    """The rows that a mirrored table holds."""
    return mirror.where(~F.col("deleted")).select(*MIRROR_KEY, "row", "last_es")


def mirror_table(path: str) -> VersionedTable:
    """The stored mirror at ``path``, which needn't exist yet."""
    return VersionedTable(path, "database STRING, table_name STRING, pk STRING, row MAP<STRING,STRING>, last_es BIGINT, "
                                "partition INT, offset BIGINT, row_index INT, deleted BOOLEAN")


def apply_changes(records: DataFrame, mirror: VersionedTable) -> DataFrame:
    """Merge change records into a stored mirror, in one step, and return the rows that it then holds.

    Records may come in any order and again: the last change of each row counts.
    """
    return current_rows(mirror.replace(merge_mirror(mirror.read(records.sparkSession), mirror_changes(records))))


#: 2026-03-15 00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF = 1773532800000


def cdc_mirror_at_time(spark: SparkSession, source_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every table's rows as they stood at a commit time, for audits.

    Events count by their commit time, whenever they were emitted or received.
    """
    changes = mirror_changes(read_dump(spark, source_dir, CHANGES))
    return current_rows(merge_mirror(None, changes.where(F.col("es") <= as_of)))


def cdc_apply_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every change into a stored mirror table and return the rows that it then holds."""
    return apply_changes(read_dump(spark, source_dir, CHANGES), mirror_table(job_dir(spark, "cdc_apply_snapshot") + "/mirror"))


# ---------------------------------------------------------------- schemas, volumes, latency

def table_schemas(records: DataFrame) -> DataFrame:
    typed = valid_events(records).where(F.col("mysql_type").isNotNull())
    latest = (typed.groupBy("database", "table_name")
              .agg(F.max_by("mysql_type", F.struct("es", "partition", "offset")).alias("types")))
    return latest.select("database", "table_name",
                         F.explode("types").alias("column_name", "column_type"))


def cdc_table_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_schemas(read_dump(spark, source_dir, CHANGES))


CDC_TABLE_SCHEMAS_SQL = _DECODED_SQL + """
SELECT database, table_name, unnest(map_keys(t)) AS column_name, unnest(map_values(t)) AS column_type FROM (
  SELECT database, table_name, arg_max(mysql_type, (es, "partition", "offset")) AS t
  FROM ev WHERE mysql_type IS NOT NULL GROUP BY database, table_name)
"""


def change_counts(records: DataFrame) -> DataFrame:
    events = valid_events(records)
    rows = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    return (events.groupBy("database", "table_name", "type",
                           hour_from_epoch_ms(F.col("es")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(rows).cast("long").alias("data_rows")))


def cdc_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_counts(read_dump(spark, source_dir, CHANGES))


CDC_CHANGE_COUNTS_SQL = _DECODED_SQL + """
SELECT database, table_name, "type", to_timestamp(CAST((es - es % 3600000) // 1000 AS DOUBLE)) AS hour_start,
       count(*) AS events, CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS data_rows
FROM ev GROUP BY ALL
"""


def latency_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of ts - es per source table (rank error count / ``accuracy``)."""
    events = valid_events(records).where(F.col("es").isNotNull() & F.col("ts").isNotNull())
    return (events.groupBy("database", "table_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx(F.col("ts") - F.col("es"), [0.5, 0.95, 0.99], accuracy).alias("q"))
            .select("database", "table_name", "events",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def cdc_latency_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency_quantiles(read_dump(spark, source_dir, CHANGES))
