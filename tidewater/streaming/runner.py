"""Running streaming jobs to the end of their input, and their output folders.

Jobs run with ``trigger(availableNow=True)``: each start processes
everything that has arrived (in as many micro-batches as the source's intake
caps allow), commits, and stops. Starting again with the same checkpoint
resumes where the last run stopped, so a scheduler can run them
periodically, and a failed run is simply started again.

Output is written per micro-batch into ``<path>/batch_id=N``; a retried batch
overwrites its own folder, so retries are idempotent. An ``UpdateTable`` keeps
the latest row per key this way, and sums its batches up now and then.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.sources.records import _is_dir

#: Takes the ``key``/``value`` records that a micro-batch publishes, and the batch's number.
Publisher = Callable[[DataFrame, int], None]


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input with ``writer``, then stop; raises if the query failed."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, folder columns included; empty if nothing was written yet."""
    if not _is_dir(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-batch output under ``path`` with column ``batch_id``; empty if none was written."""
    return read_folder(spark, path, f"{schema}, batch_id BIGINT")


def topic_folder(path: str) -> Publisher:
    """Publish to a topic folder, one sub-folder per micro-batch. (For Kafka, pass a
    function that calls ``write_kafka``; a retried batch is then sent twice.)"""
    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return publish


@dataclass
class UpdateTable:
    """A stored table that every micro-batch updates by key.

    Each batch stores its changed rows below ``changes``. Every ``every`` batches the
    table as it then stands is written below ``whole``; reading takes the last such state
    and the changes since, so its cost doesn't grow with the number of batches. A state
    that a crash left half-written is written again when its batch is retried.
    """

    path: str
    schema: str
    keys: Sequence[str]
    every: int = 20

    def write(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch's changed rows and return them as stored."""
        spark, folder = changed.sparkSession, f"{self.path}/changes/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(folder)
        if (batch_id + 1) % self.every == 0:
            (self.read(spark, upto=batch_id)
             .write.mode("overwrite").parquet(f"{self.path}/whole/batch_id={batch_id}"))
        return spark.read.schema(self.schema).parquet(folder)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest row of every key, after all batches or after batch ``upto``."""
        whole = read_batches(spark, f"{self.path}/whole", self.schema)
        changes = read_batches(spark, f"{self.path}/changes", self.schema)
        if upto is not None:
            whole, changes = whole.where(F.col("batch_id") < upto), changes.where(F.col("batch_id") <= upto)
        last = whole.agg(F.max("batch_id")).first()[0]
        rows = changes if last is None else (whole.where(F.col("batch_id") == last)
                                             .unionByName(changes.where(F.col("batch_id") > last)))
        payload = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in payload])
