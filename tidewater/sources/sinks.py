"""Writing tables and topics.

Every job that publishes records can write either to Kafka or to a Parquet
topic folder. A topic folder holds ``key``/``value`` bytes plus whatever
columns the job keeps for ordering (source positions, times); readers decode
the bytes back. Writes to a folder are all-or-nothing per job (Spark's commit
protocol), so a retried job never leaves half a topic behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path``, optionally partitioned into sub-folders.

    Returns the stored table. It is read with the schema that was written, so a
    table without rows, which may have no files, is readable too.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def committed(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` that were written in full, in order of name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(p) if fs.exists(p) else []
    return sorted(f"{path}/{st.getPath().getName()}" for st in found
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


@dataclass(frozen=True)
class VersionedTable:
    """A stored table that is replaced as a whole, in one step.

    Each version has a folder of its own. Readers take the last one that was written in
    full, so they see the old rows until all new ones are there, and a job that stops
    halfway changes nothing. Versions have numbers; a half-written one is written again.
    """

    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        versions = committed(spark, self.path)
        return spark.read.schema(self.schema).parquet(versions[-1]) if versions else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may be derived from the present version, as the next one."""
        spark = rows.sparkSession
        number = len(committed(spark, self.path))
        write_table(rows, f"{self.path}/{number:08d}", self.partition_by, mode="overwrite")
        return self.read(spark)


def write_topic_folder(records: DataFrame, path: str, partition_by: Sequence[str] = (),
                       mode: str = "errorifexists") -> None:
    """Publish records (``key``/``value`` as BINARY or STRING) to a Parquet topic folder."""
    write_table(records, path, partition_by, mode)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` records to a Kafka topic.

    Only ``key`` and ``value`` are sent: a ``topic`` or ``partition`` column
    would make the connector route by it.
    """
    writer = (records.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_stream_kafka(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                       output_mode: str = "append", options: dict[str, str] | None = None):
    """Start a streaming query publishing ``key``/``value`` records to Kafka.

    The Kafka sink is at-least-once: a micro-batch retried after a failure
    may be published twice. Returns the running query.
    """
    writer = (records.select("key", "value").writeStream.format("kafka")
              .outputMode(output_mode)
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
