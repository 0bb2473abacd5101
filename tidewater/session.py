"""Session construction and the shared working folder.

Jobs that write intermediate or output data (sinks, streaming checkpoints,
lineage cuts) put it under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor
(HDFS, S3, a shared mount); it is read from the session, never invented.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution (runtime
# broadcast of small materialized sides, skew-join splitting, partition
# coalescing), UTC calendar, and the RocksDB state store for the
# long-lived streaming state (word counts, identity tables, dedup keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.checkpoint.dir``
    pointing at shared storage and ``spark.sql.shuffle.partitions`` sized to
    the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a directory set with ``SparkContext.setCheckpointDir``.
    When neither is set and the session runs in local mode (one machine), a
    fresh temporary folder is created and set as the checkpoint directory;
    on a cluster that would not be shared, so it raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at storage shared by "
            "all executors before running jobs that write")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Pass ``run_id`` to resume a previous run (streaming jobs keep their
    checkpoint and output there).
    """
    return f"{checkpoint_root(spark)}/tidewater/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Cuts the lineage with one computation of ``df``. (``Dataset.checkpoint``
    computes an uncached plan twice: once to count, once to save.) The schema is
    given when reading, since an empty result may leave no file that holds it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (e.g. a spent round)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for intermediate tables, removed at the end.

    For results that are stored by then: a lazy frame can't be read once its tables are gone.
    """
    folder = job_dir(spark, job)
    try:
        yield folder
    finally:
        remove_own_folder(spark, folder)
