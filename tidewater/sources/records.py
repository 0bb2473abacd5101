"""Topic dumps read as record frames.

A record frame holds one row per record read from a topic partition::

    topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP,
    key STRING, value STRING

A dump folder keeps one Parquet dataset per topic, named ``<table>.parquet``
(see ``TOPIC_TABLES``). Dumps may repeat a record (same topic, partition and
offset, identical content); ``distinct_records`` removes those copies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]

# Dataset name of each topic inside a dump folder.
TOPIC_TABLES = {
    "iot-temperature": "reading_records",
    "wordcount-input": "line_records",
    "id-registrations": "registration_records",
    "id-activity": "activity_records",
    "db-binlog": "change_records",
    "app-messages": "message_records",
}
RECORD_TABLES = list(TOPIC_TABLES.values())

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("commit_time", T.TimestampType(), False),
    T.StructField("metadata", T.StringType(), True),
])


RETRY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("attempt_time", T.TimestampType(), False),
    T.StructField("succeeded", T.BooleanType(), True),
    T.StructField("error", T.StringType(), True),
])


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_dump(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one topic dump with the record-frame schema.

    The explicit schema means no inference pass over the files, and column
    pruning and filters on ``topic``/``partition``/``offset`` reach the scan.
    """
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(source_dir, table))


def read_dumps(spark: SparkSession, source_dir: str,
               tables: Iterable[str] = RECORD_TABLES) -> DataFrame:
    """Read several topic dumps as one record frame (a plain union, no shuffle)."""
    frames = [read_dump(spark, source_dir, t) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consumer-group commit log."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(table_path(source_dir, "consumer_commits"))


def read_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of attempts to process withheld messages again."""
    return spark.read.schema(RETRY_SCHEMA).parquet(table_path(source_dir, "message_retries"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows that share a position are full copies, so a ``distinct`` over the
    projected columns is exact as long as the position columns are among
    them. Spark plans it as a keys-only hash aggregate: partial
    de-duplication inside each task, one shuffle, a final hash aggregate,
    and no sort. (``dropDuplicates`` on the position would aggregate
    ``first(value)`` over strings and fall back to a sort-based aggregate.)
    Project before calling this so the shuffle carries only needed columns.

    On a stream, each position is remembered in the state store (RocksDB
    when configured) so a copy arriving in any later micro-batch, or after a
    restart, is dropped. That state grows with the input; jobs that write in
    micro-batches keep a log instead (``streaming.positions``).
    """
    missing = [c for c in POSITION if c not in records.columns]
    if missing:
        raise ValueError(f"distinct_records needs the position columns; missing {missing}")
    if records.isStreaming:
        # Streaming de-duplication keeps only the position in its state store.
        return records.dropDuplicates(POSITION)
    return records.distinct()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream_dump(spark: SparkSession, source_dir: str, table: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic dump as a stream of record frames.

    A dump stored as a dataset folder (``<table>.parquet/part-*``) is watched
    for new files; a dump stored as a single file is picked out of
    ``source_dir``. Each file is read once, tracked in the query checkpoint.
    ``max_files_per_trigger`` caps the intake of one micro-batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, table)
    if _is_dir(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
               starting_offsets: str = "earliest", streaming: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read Kafka topics as a record frame.

    ``options`` are passed through (``kafka.sasl.*`` login settings,
    ``maxOffsetsPerTrigger`` intake caps, ``startingOffsets`` as JSON for
    per-partition positions). Requires the spark-sql-kafka connector on the
    classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))
