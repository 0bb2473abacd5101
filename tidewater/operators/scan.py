"""Skew-safe ordered scans: carry a value forward along an ordering.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task. When one key holds a large share of the rows (a hot phone, a busy
topic partition) that task holds the job back and must sort the whole key.
``carry_scan`` computes the same running value in two levels instead:

1. the key's rows are cut into buckets that are contiguous in the ordering
   (a time range, an offset range); a window per (key, bucket) computes the
   running value inside each bucket;
2. each bucket's final value is aggregated to one row per (key, bucket), and
   a window over those small rows carries the value across buckets;
3. a join on (key, bucket) combines the in-bucket value with the carry-in.

Step 2 sees one row per bucket, so a key spanning many buckets is spread
over many tasks in steps 1 and 3. The result is exact for any bucketing,
provided the bucket is non-decreasing along the ordering (non-increasing
when ``descending``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

_B = "_scan_bucket"
_V = "_scan_value"
_OUT = "_scan_inner"
_LAST = "_scan_bucket_last"
_CARRY = "_scan_carry"


def carry_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               value: Column, bucket: Column, out: str, how: str = "last",
               exclusive: bool = False, descending: bool = False, stage: bool = True) -> DataFrame:
    """Add column ``out``: the running value of ``value`` per ``keys`` along ``order``.

    ``how="last"`` gives the last non-null value, ``how="max"`` the maximum.
    With ``exclusive`` the current row is left out (the value strictly
    before it). ``descending`` scans from the end of the ordering backwards,
    so ``how="last", exclusive=True, descending=True`` is the next non-null
    value after each row. Order columns must make the ordering total within
    a key for the result to be deterministic, and keys must not be null.

    The per-bucket summary is a grouped aggregate over the input (combined
    map-side), the carry table has one row per occupied (key, bucket), and
    it is joined on the window's own partitioning, so only the small carry
    table is shuffled for the join. Because the summary reads the input a
    second time, ``stage`` (the default) first writes the input once to the
    session's checkpoint folder; pass ``stage=False`` for inputs that are
    cheaper to recompute than to write.
    """
    if how not in ("last", "max"):
        raise ValueError(f"unknown scan {how!r}")
    keys = list(keys)
    ord_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    bucket_ord = F.col(_B).desc() if descending else F.col(_B).asc()

    def running(col: str, w):
        return F.last(col, ignorenulls=True).over(w) if how == "last" else F.max(col).over(w)

    base = df.withColumn(_B, bucket).withColumn(_V, value)
    if stage:
        base = materialize(base, job_dir(df.sparkSession, "carry_scan"))
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*ord_cols)
    frame = in_bucket.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    scanned = base.withColumn(_OUT, running(_V, frame))

    # Value at the end of each bucket: the last non-null value (or the
    # maximum) of the bucket, combined map-side.
    present = base.where(F.col(_V).isNotNull())
    if how == "max":
        summary = present.groupBy(*keys, _B).agg(F.max(_V).alias(_LAST))
    else:
        pick = F.min_by if descending else F.max_by
        summary = present.groupBy(*keys, _B).agg(
            pick(F.col(_V), F.struct(*[F.col(c) for c in order])).alias(_LAST))
    across = Window.partitionBy(*keys).orderBy(bucket_ord).rowsBetween(
        Window.unboundedPreceding, -1)
    # The carry is needed for every bucket holding rows, including buckets
    # without values, so it is computed over all occupied buckets.
    occupied = base.select(*keys, _B).distinct()
    carry = (occupied.join(summary, [*keys, _B], "left")
             .select(*keys, _B, running(_LAST, across).alias(_CARRY)))

    joined = scanned.join(carry, on=[*keys, _B], how="left")
    combined = (F.coalesce(F.col(_OUT), F.col(_CARRY)) if how == "last"
                else F.greatest(F.col(_OUT), F.col(_CARRY)))
    return joined.withColumn(out, combined).drop(_B, _V, _OUT, _CARRY)
