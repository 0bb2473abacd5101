"""Identity jobs on streams: the registration table and activity enrichment.

The table is a streaming ``max_by`` per phone in update mode: the state
store holds one entry per phone, each trigger emits the phones that
changed, and a re-delivered record cannot change the maximum. Enrichment
keeps its own table, stored by each trigger for the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.identity import decode_identity
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.plans.identity import ACTIVITY, FIELDS, REGISTRATIONS, decode, enriched_records, registration_events
from tidewater.session import job_dir, scratch
from tidewater.sources.records import read_stream_dump
from tidewater.streaming.positions import remember, unseen
from tidewater.streaming.runner import Publisher, UpdateTable, read_batches, run_available, topic_folder

TABLE_SCHEMA = "phone STRING, device_id STRING, id_card STRING, updated_at TIMESTAMP, removed BOOLEAN"


def table_updates(registrations: DataFrame) -> DataFrame:
    """Identity table of a batch or stream: per phone, its last event by (timestamp, partition, offset)."""
    events = registration_events(registrations)
    last = (events.groupBy("phone")
            .agg(F.max_by(F.struct("device_id", "id_card", "timestamp", "removed"),
                          F.struct("timestamp", "partition", "offset")).alias("e")))
    return last.select("phone", "e.device_id", "e.id_card",
                       F.col("e.timestamp").alias("updated_at"), "e.removed")


def run_table(regs: DataFrame, work_dir: str) -> DataFrame:
    """Upsert and delete phones from a streaming record frame of registrations; returns the stored table."""
    table = UpdateTable(f"{work_dir}/table", TABLE_SCHEMA, ["phone"])
    writer = table_updates(regs).writeStream.outputMode("update").foreachBatch(table.write)
    run_available(writer, f"{work_dir}/checkpoint")
    return table.read(regs.sparkSession).where(~F.col("removed")).drop("removed")


def run_table_stream(spark: SparkSession, source_dir: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """``run_table`` over the registration topic dump in ``source_dir``."""
    return run_table(read_stream_dump(spark, source_dir, REGISTRATIONS, max_files_per_trigger), work_dir)


def identity_table_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_table_stream(spark, source_dir, job_dir(spark, "identity_table_stream"))


# ---------------------------------------------------------------- enrichment

ENRICHED_SCHEMA = "partition INT, offset BIGINT, phone STRING, device_id STRING, id_card STRING, registered BOOLEAN"


def enrich_batch(table: DataFrame, registrations: DataFrame, activity: DataFrame, folder: str) -> DataFrame:
    """Complete a trigger's activity from the stored table and the trigger's own registrations.

    Stored entries count as events before all new ones, which come in order of (timestamp,
    registrations first, partition, offset). An ordered scan carries the entry current at
    each activity, so a phone with most of the records is spread over many tasks.
    """
    entry = F.struct("removed", "device_id", "id_card").alias("entry")
    events = registration_events(registrations).select("phone", "timestamp", "partition", "offset", F.lit(0).alias("side"), entry)
    acts = (decode(activity).where(~F.col("is_corrupt") & F.col("phone").isNotNull())
            .select(*FIELDS, "timestamp", "partition", "offset", F.lit(1).alias("side")))
    new = acts.unionByName(events, allowMissingColumns=True).withColumn("new", F.lit(True))
    stored = (table.join(acts.select("phone").distinct(), "phone", "left_semi")
              .select("phone", entry, F.lit(0).alias("side"), F.lit(False).alias("new")))
    found = ordered_scan(new.unionByName(stored, allowMissingColumns=True), ["phone"], ["new", "timestamp", "side", "partition", "offset"],
                         {"current": Running(F.col("entry"))}, folder)
    registered = F.coalesce(~F.col("current.removed"), F.lit(False))
    return found.where("side = 1").select(
        "partition", "offset", "phone", *[F.coalesce(F.when(registered, F.col(f"current.{c}")), F.col(c)).alias(c) for c in FIELDS[1:]],
        registered.alias("registered"))


def run_enrichment(regs: DataFrame, acts: DataFrame, work_dir: str, publish: Publisher | None = None) -> DataFrame:
    """Enrich a streaming activity frame from a streaming registration frame; returns the enriched rows.

    Each trigger completes and stores, and publishes, its activity and then updates the
    stored registration table. Later registrations never change rows already stored.
    """
    spark, log = regs.sparkSession, f"{work_dir}/positions"
    table = UpdateTable(f"{work_dir}/table", TABLE_SCHEMA, ["phone"])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, log).persist()
        registrations, activity = [fresh.where(F.col("side") == side).drop("side") for side in (0, 1)]
        path = f"{work_dir}/enriched/batch_id={batch_id}"
        with scratch(fresh.sparkSession, "enrichment_stream") as folder:
            stored = table.read(fresh.sparkSession, upto=batch_id - 1)
            enrich_batch(stored, registrations, activity, folder).write.mode("overwrite").parquet(path)
        if publish:
            publish(enriched_records(fresh.sparkSession.read.schema(ENRICHED_SCHEMA).parquet(path)), batch_id)
        table.write(table_updates(registrations), batch_id)
        remember(fresh, batch_id, log)
        fresh.unpersist()

    both = regs.withColumn("side", F.lit(0)).unionByName(acts.withColumn("side", F.lit(1)))
    run_available(both.writeStream.foreachBatch(take_in), f"{work_dir}/checkpoint")
    return read_batches(spark, f"{work_dir}/enriched", ENRICHED_SCHEMA).drop("batch_id")


def run_enrichment_stream(spark: SparkSession, source_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None, publish: Publisher | None = None) -> DataFrame:
    """``run_enrichment`` over both identity topic dumps in ``source_dir``."""
    regs = read_stream_dump(spark, source_dir, REGISTRATIONS, max_files_per_trigger)
    acts = read_stream_dump(spark, source_dir, ACTIVITY, max_files_per_trigger)
    return run_enrichment(regs, acts, work_dir, publish)


def identity_enrichment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_enrichment_stream(spark, source_dir, job_dir(spark, "identity_enrichment_stream"))


def run_publish_stream(spark: SparkSession, source_dir: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich both topic dumps, publish each completed activity to a topic folder and read it back."""
    run_enrichment_stream(spark, source_dir, work_dir, max_files_per_trigger, topic_folder(f"{work_dir}/topic"))
    published = read_batches(spark, f"{work_dir}/topic", "source_partition INT, source_offset BIGINT, key STRING, value STRING")
    return decode_identity(published, F.col("value")).select("source_partition", "source_offset", "key", *FIELDS)


def identity_enrichment_publish_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_publish_stream(spark, source_dir, job_dir(spark, "identity_enrichment_publish_stream"))
