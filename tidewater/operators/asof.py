"""As-of (point-in-time) lookup of a changing table from a stream.

Each stream row receives the table value that was current at its position:
the last table event with the same key at or before it in the ordering.
Only stream rows produce output, one each, and later table events never
revise earlier rows -- the semantics of a stream-table left join.

Both sides are tagged and unioned, and ``carry_scan`` carries the last
table value forward per key. The scan is cut into ``bucket`` ranges (for
instance hours of event time), so a hot key is spread over many tasks
instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import carry_scan

SIDE = "_asof_side"
TABLE_SIDE = 0
STREAM_SIDE = 1
_VALUE = "_asof_value"


def asof_join(stream: DataFrame, table: DataFrame, key: str, order: Sequence[str],
              table_value: Column, bucket: Column, out: str) -> DataFrame:
    """Add ``out`` to every ``stream`` row: the last ``table_value`` for its key at or before it.

    ``order`` lists ordering columns present on both sides and may include
    ``SIDE`` to decide ties between the sides (table events sort before
    stream rows where ``SIDE`` appears). Table rows whose value should act
    as a deletion must carry a non-null marker inside ``table_value``: a
    null ``table_value`` is skipped, not applied. ``bucket`` must be
    non-decreasing along ``order``.
    """
    order = list(order)
    if SIDE not in order:
        order.append(SIDE)
    tagged_table = (table.select(key, *[c for c in order if c != SIDE], table_value.alias(_VALUE))
                    .withColumn(SIDE, F.lit(TABLE_SIDE)))
    tagged_stream = stream.withColumn(SIDE, F.lit(STREAM_SIDE))
    both = tagged_stream.unionByName(tagged_table, allowMissingColumns=True)
    scanned = carry_scan(both, keys=[key], order=order, value=F.col(_VALUE),
                         bucket=bucket, out=out, how="last")
    return scanned.where(F.col(SIDE) == STREAM_SIDE).drop(SIDE, _VALUE)
