"""Running values along an ordering, in parts of about equal size.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, which
a hot key overwhelms. ``ordered_scan`` takes its parts from the data instead: rows are
range-partitioned by key and order and stored with the number of their part, so a hot
key, or a crowded timestamp, spans many parts and a part holds many small keys. Windows
run within a part. Only a key that begins before a part needs a value carried into it,
and that is at most one key a part, so the carried values are a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

_PART = "_part"


@dataclass(frozen=True)
class Running:
    """A running value of ``value``: its ``last`` non-null value, its ``max`` or its ``sum``.

    ``exclusive`` leaves out the current row. ``backwards`` runs from the end of the
    ordering, so that an exclusive ``last`` is the next value after each row.
    """

    value: Column
    how: str = "last"
    exclusive: bool = False
    backwards: bool = False

    def over(self, value: str, window) -> Column:
        return {"last": lambda: F.last(value, ignorenulls=True), "max": lambda: F.max(value),
                "sum": lambda: F.sum(value)}[self.how]().over(window)

    def of_part(self, value: str, order: Column) -> Column:
        """The value that a whole part leaves behind."""
        if self.how != "last":
            return F.max(value) if self.how == "max" else F.sum(value)
        pick = F.min_by if self.backwards else F.max_by
        return pick(F.col(value), F.when(F.col(value).isNotNull(), order))

    def joined(self, inner: Column, carried: Column) -> Column:
        if self.how == "last":
            return F.coalesce(inner, carried)
        return F.greatest(inner, carried) if self.how == "max" else F.coalesce(inner, F.lit(0)) + F.coalesce(carried, F.lit(0))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], outputs: dict[str, Running],
                 folder: str | None = None) -> DataFrame:
    """Add a column for each of ``outputs``: its running value per ``keys`` along ``order``.

    Without keys, all rows are one sequence. A null is a key like any other. ``order`` must decide
    between any two rows of a key, or the values of tied rows depend on the run. A ``sum``
    of no rows is 0, other values without a source are null.

    The parts are stored below the session's checkpoint folder, or in ``folder``, which
    must be new, for callers that remove them once the result is stored.
    """
    keys, order = list(keys), list(order)
    values = {name: f"_value_{name}" for name in outputs}
    parts = materialize(
        df.withColumns({values[name]: o.value for name, o in outputs.items()})
        .repartitionByRange(*keys, *order).withColumn(_PART, F.spark_partition_id()),
        f"{folder or job_dir(df.sparkSession, 'ordered_scan')}/parts")

    held = parts
    if keys:
        # A key in several parts is the first key of all of them but one.
        first = parts.groupBy(_PART).agg(F.min(F.struct(*keys)).alias("_first")).select("_first").distinct()
        # Keys are compared as structs, in which nulls are equal.
        held = parts.join(F.broadcast(first), F.struct(*keys) == F.col("_first"))
    position = F.struct(*order)
    left = held.groupBy(*keys, _PART).agg(*[o.of_part(values[name], position).alias(values[name]) for name, o in outputs.items()])

    def frame(o: Running, within: Sequence[str], by: Sequence[str], exclusive: bool):
        ordered = Window.partitionBy(*within).orderBy(*[F.desc(c) if o.backwards else F.asc(c) for c in by])
        return ordered.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)

    carried = left.select(F.struct(*keys, _PART).alias("_at"), *[
        o.over(values[name], frame(o, keys, [_PART], True)).alias(f"_carried_{name}") for name, o in outputs.items()])
    scanned = parts.withColumns({
        name: o.over(values[name], frame(o, [*keys, _PART], order, o.exclusive)) for name, o in outputs.items()})
    # At most two rows for each part, whatever the number of keys.
    joined = scanned.join(F.broadcast(carried), F.struct(*keys, _PART) == F.col("_at"), "left")
    return joined.select(*df.columns, *[
        o.joined(F.col(name), F.col(f"_carried_{name}")).alias(name) for name, o in outputs.items()])
