"""Records already taken in by a stream, remembered in a stored log instead of state.

A topic may deliver a record again at any time. Dropping copies in the state store
means to keep every position there for good, or to forget old ones and with them late
records. Here each micro-batch writes the positions it took in as bit sets, one row for
64 neighbouring offsets, below a folder per range of offsets. The next micro-batches read
only the ranges they touch, so a stream that moves on never reads old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.records import POSITION, distinct_records
from tidewater.streaming.runner import read_batches

#: A folder of the log covers two to this power of offsets.
RANGE_BITS = 26
_GROUP = ["topic", "partition", "span", "word"]


def _placed(records: DataFrame) -> DataFrame:
    return (records.withColumn("span", F.shiftright("offset", RANGE_BITS))
            .withColumn("word", F.shiftright("offset", 6))
            .withColumn("bit", F.pmod("offset", F.lit(64)).cast("int")))


def unseen(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """The records of a micro-batch that no earlier one took in, each once.

    Only the logs of earlier micro-batches count, so a retried one gets the same records.
    The first one has none, and its records aren't joined with anything.
    """
    if batch_id == 0:
        return distinct_records(batch)
    placed = _placed(distinct_records(batch))
    spans = [r["span"] for r in placed.select("span").distinct().collect()]  # one per 67 million offsets
    earlier = read_batches(batch.sparkSession, log, "topic STRING, partition INT, word BIGINT, bits BIGINT, span BIGINT")
    seen = (earlier.where((F.col("batch_id") < batch_id) & F.col("span").isin(spans))
            .groupBy(*_GROUP).agg(F.bit_or("bits").alias("bits")))
    return (placed.join(seen, _GROUP, "left")
            .where(F.col("bits").isNull() | (F.getbit("bits", "bit") == 0)).select(*batch.columns))


def remember(records: DataFrame, batch_id: int, log: str) -> None:
    """Log the positions that a micro-batch took in, after its output is stored."""
    bits = F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    (_placed(records.select(*POSITION)).groupBy(*_GROUP).agg(bits)
     .write.mode("overwrite").partitionBy("span").parquet(f"{log}/batch_id={batch_id}"))
