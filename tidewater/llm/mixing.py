"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is expected to occur
``target / source size`` times: the whole part of that number is given to it as
certain copies, and the rest is a probability by which it competes for one more.
The competition is Pareto order sampling (Rosén 1997): each document draws a
uniform number u and is ranked by its odds ``u / (1 - u)`` divided by the odds of
its own inclusion probability; the source takes documents in that order until its
target is full. Unlike independent coin flips, this meets the target at once.

The order is never sorted. A histogram over ranks finds the stretch in which a
source fills up, a second histogram refines it, and only the few documents left in
that stretch are put in order, so a source that holds most documents costs no task
more than its share. A document's draw is a hash of the row: reruns agree, and
equal rows share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
#: Ranks are cut into so many stretches, twice.
_STRETCHES = 1024
#: A document too long for the room that is left is passed over; so many times the rest is filled again.
_FILLS = 3


def text_size(text: Column) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, max_copies: int) -> DataFrame:
    """Targets in words for a table with ``source`` and ``source_size``, one row per source.

    The sources share ``share`` of all words by weight. No target exceeds
    ``max_copies`` times its source; what a source can't take is shared by the
    others. That is a common level ``c`` with ``target = min(limit, c * weight)``:
    in the order of limit by weight, the first sources are at their limit, and the
    level follows from what is left for the others.
    """
    numbered = (sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
                .withColumn("weight", weight.cast("double"))
                .withColumn("limit", F.col("source_size") * F.lit(float(max_copies))))
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everyone = Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) * F.lit(share)
              - F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    open_level = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))
    return (numbered.withColumn("level", level)
            .withColumn("level", F.first(open_level, ignorenulls=True).over(
                fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_no", "source_size", "weighed_size", "target"))


def _ranked(rows: DataFrame, max_copies: int) -> DataFrame:
    """Certain copies (``whole``) and rank (``at``, from 0 up to 1) of rows with their source's figures."""
    expected = F.when(F.col("weighed_size") > 0, F.least(
        F.lit(float(max_copies)), F.col("target") * F.col("preference") / F.col("weighed_size"))).otherwise(0.0)
    part = F.col("expected") - F.col("whole")
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - part) / part
    return (rows.withColumn("expected", expected)
            .withColumn("whole", F.floor(F.col("expected") + 1e-9))
            .withColumn("at", F.when(part > 1e-9, odds / (1 + odds)).otherwise(1.0)))


def _cut(rows: DataFrame, room: DataFrame) -> DataFrame:
    """The rank below which each source takes rows to fill its ``room``: ``source_no, cut``."""
    stretch = room.select("source_no", "room", F.lit(0).cast("long").alias("low"))
    for width in (_STRETCHES, _STRETCHES ** 2):
        part = F.floor(F.col("at") * width)
        sums = (rows.join(stretch, "source_no").where(F.floor(part / _STRETCHES) == F.col("low"))
                .groupBy("source_no", "room", part.alias("part")).agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("source_no").orderBy("part"))
        stretch = (sums.withColumn("upto", upto)
                   .where((F.col("upto") - F.col("size") <= F.col("room")) & (F.col("room") < F.col("upto")))
                   .select("source_no", (F.col("room") - F.col("upto") + F.col("size")).alias("room"),
                           F.col("part").alias("low")))
    last = rows.join(stretch, "source_no").where(F.floor(F.col("at") * _STRETCHES ** 2) == F.col("low"))
    upto = F.sum("size").over(Window.partitionBy("source_no").orderBy("at"))
    return (last.withColumn("upto", upto).where(F.col("upto") > F.col("room"))
            .groupBy("source_no").agg(F.min("at").alias("cut")))


def _taken(fills: int) -> Column:
    """Whether one of the first so many fills took the row."""
    taken = F.lit(False)
    for i in range(fills):
        taken = taken | ((F.col("size") <= F.col(f"room{i}")) & (F.col("at") < F.col(f"cut{i}")))
    return taken


def mix(documents: DataFrame, weight: Column | None = None, share: float = 1.0,
        max_copies: int = MAX_COPIES, preference: Column | None = None) -> DataFrame:
    """Add to each document how often the mix takes it.

    ``weight`` is computed over the table of sources, which has ``source`` and its
    number ``source_no`` in code-point order, null last; by default all weigh the
    same. ``share`` is the mix's size by that of all documents. ``preference``, a
    positive number per document (null: 1), makes inclusion unequal within a source:
    twice the number, twice the expected copies, up to ``max_copies``.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source, in words),
    ``copies`` and ``taken`` (words that the mix takes of it); columns of these names
    are replaced. Null and empty texts have size 0 and are never sampled. A null
    source is a source. Equal rows get equal copies. An empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    documents = documents.drop(*added)
    if preference is None:
        preference = F.lit(1.0)
    facts = documents.withColumn("_mix", F.struct(
        text_size(F.col("text")).alias("size"),
        F.greatest(F.coalesce(preference.cast("double"), F.lit(1.0)), F.lit(1e-9)).alias("preference"),
        ((F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 12) + 0.5) / F.lit(2.0 ** 52)).alias("draw")))
    folder = job_dir(documents.sparkSession, "mixing")
    rows = materialize(facts.select("source", "_mix.*"), f"{folder}/rows")
    sizes = materialize(rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("weighed_size")), f"{folder}/sizes")
    plan = materialize(source_targets(sizes, F.lit(1) if weight is None else weight, share, max_copies),
                       f"{folder}/targets")
    ranked = materialize(_ranked(_with_source(rows, plan), max_copies)
                         .select("source_no", "size", "at", "whole", "target"), f"{folder}/ranked")
    for i in range(_FILLS):
        now = ranked.join(plan.drop("target"), "source_no").withColumn("taken", _taken(i))
        room = materialize(now.groupBy("source_no").agg(
            (F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("taken").cast("long")))).alias("room")),
            f"{folder}/room{i}")
        fitting = (now.where(~F.col("taken") & (F.col("at") < 1) & (F.col("size") > 0))
                   .join(room.withColumnRenamed("room", "free"), "source_no").where("size <= free")
                   .select("source_no", "size", "at"))
        cut = _cut(fitting, room)
        plan = materialize(plan.join(room.withColumnRenamed("room", f"room{i}"), "source_no")
                           .join(cut, "source_no", "left")
                           .withColumn(f"cut{i}", F.coalesce("cut", F.lit(1.0))).drop("cut"), f"{folder}/plan{i}")
    own = plan.select("source", F.struct(*[c for c in plan.columns if c != "source"]).alias("_plan"))
    copies = _ranked(_with_source(facts, own).select(
        F.struct(*[F.col(c) for c in documents.columns]).alias("_row"), "_mix.*", "_plan.*"), max_copies)
    count = F.col("whole") + (_taken(_FILLS) & (F.col("size") > 0)).cast("long")
    return copies.select("_row.*", "size", "source_size", "target", count.cast("int").alias("copies"),
                         (F.col("size") * count).alias("taken"))


def _with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows joined to the table with one row per source, null included."""
    table = table.withColumnRenamed("source", "_source")
    return rows.join(table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all documents, their sources weighing 1, 2, 3, 1, 2, 3 ... in order of name."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    mixed = mix(documents, weight=F.col("source_no") % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
