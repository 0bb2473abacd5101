"""Identity graph: phones, devices and id cards linked into identities.

Every non-empty phone, device and id-card value of a non-corrupt record is a
node named ``type:value`` (types ``phone``, ``device``, ``idcard``); values
seen together in one record are linked. An identity is a connected
component, labelled by its smallest node name in code-point order.

Linking each record's nodes to the record's smallest node gives the same
components as linking every pair, with at most two edges per record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import MICROS_PER_MINUTE, utc_day
from tidewater.operators.components import connected_components
from tidewater.plans.identity import ACTIVITY, REGISTRATIONS, decode
from tidewater.session import job_dir, materialize
from tidewater.sources.records import distinct_records, read_dump
from tidewater.sources.sinks import committed, write_table

POSITION = ["topic", "partition", "offset"]
NODE_TYPES = {"phone": "phone", "device_id": "device", "id_card": "idcard"}


def node_names() -> Column:
    """Names of a decoded record's nodes."""
    names = [F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(f"{t}:"), F.col(c)))
             for c, t in NODE_TYPES.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def record_nodes(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    """Per non-corrupt record: its position, ``day`` and ``nodes``, its node names (possibly empty).

    Copies of a record stay, since they link the same nodes.
    """
    dec = decode(registrations).unionByName(decode(activity)).where(~F.col("is_corrupt"))
    return dec.select(*POSITION, utc_day(F.col("timestamp")).alias("day"), node_names().alias("nodes"))


def graph(record_node_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and star edges (each node to its record's smallest node).

    Both come from one stored table, so the records are read and decoded once.
    """
    links = materialize(record_node_lists.select(F.array_min("nodes").alias("src"), F.explode("nodes").alias("dst")).distinct(),
                        f"{job_dir(record_node_lists.sparkSession, 'identity_graph')}/links")
    return links.select(F.col("dst").alias("node")).distinct(), links.where("src != dst")


def split_node(labelled: DataFrame) -> DataFrame:
    """``node, component`` to ``node_type, node_value, component``."""
    return labelled.select(F.substring_index("node", ":", 1).alias("node_type"),
                           F.expr("substr(node, instr(node, ':') + 1)").alias("node_value"),
                           "component")


def components(registrations: DataFrame, activity: DataFrame) -> DataFrame:
    nodes, edges = graph(record_nodes(registrations, activity))
    return split_node(connected_components(nodes, edges))


def identity_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return components(read_dump(spark, source_dir, REGISTRATIONS), read_dump(spark, source_dir, ACTIVITY))


# ---------------------------------------------------------------- sessions

SESSION_GAP_MINUTES = 30


def activity_sessions(registrations: DataFrame, activity: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity of each identity, over all its phones and devices, split where it pauses.

    A session ends when nothing follows for more than ``gap_minutes``. Columns: component,
    session_start, session_end, activities, and the numbers of distinct phones and devices.

    Records less than the gap apart share a session, so all of one time slot as wide as the
    gap do. Activity is first summed up by slot, which combines map-side; sessions are then
    joined from slots, of which even the busiest identity has few.
    """
    folder, gap = job_dir(activity.sparkSession, "activity_sessions"), gap_minutes * MICROS_PER_MINUTE
    labels = connected_components(*graph(record_nodes(registrations, activity)))
    acts = (distinct_records(decode(activity)).where(~F.col("is_corrupt"))
            .withColumn("node", F.array_min(node_names())).where(F.col("node").isNotNull())
            .withColumn("slot", F.floor(F.unix_micros("timestamp") / F.lit(gap))))
    what = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("phone", "device_id")]
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    by_node = acts.groupBy("node", "slot", *what).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    facts = materialize(by_node.join(labels, "node").groupBy("component", "slot", "phone", "device_id").agg(*span, F.sum("n").alias("n")),
                        f"{folder}/facts")
    in_order = Window.partitionBy("component").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = (facts.groupBy("component", "slot").agg(*span)
             .withColumn("starts", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
             .select("component", "slot", F.last("starts", ignorenulls=True).over(in_order).alias("session_start")))
    return facts.join(slots, ["component", "slot"]).groupBy("component", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("activities"),
        F.count_distinct("phone").alias("phones"), F.count_distinct("device_id").alias("devices"))


def identity_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of every identity in both topic dumps."""
    return activity_sessions(read_dump(spark, source_dir, REGISTRATIONS), read_dump(spark, source_dir, ACTIVITY))


# ---------------------------------------------------------------- daily increments

_STATE = "node STRING, component STRING"
_MERGED = "was STRING, becomes STRING"
_PROGRESS = "topic STRING, partition INT, next LONG"


def stored_components(spark: SparkSession, work_dir: str) -> DataFrame:
    """The component table after the last stored day: ``node, component``."""
    return _current(*_stored(spark, work_dir))


def _stored(spark: SparkSession, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """All stored nodes with the component each had when it was new, and what became of merged components."""
    days = committed(spark, f"{work_dir}/state")
    if not days:
        return spark.createDataFrame([], _STATE), spark.createDataFrame([], _MERGED)
    return (spark.read.schema(_STATE).parquet(*days),
            spark.read.schema(_MERGED).parquet(f"{work_dir}/merged/{days[-1].rsplit('/', 1)[-1]}"))


def _current(state: DataFrame, merged: DataFrame) -> DataFrame:
    return (state.join(merged, state["component"] == merged["was"], "left")
            .select("node", F.coalesce("becomes", "component").alias("component")))


def merge_day(spark: SparkSession, day_nodes: DataFrame, work_dir: str, name: str) -> None:
    """Merge one increment's records into the stored component table.

    Only components touched by the increment are recomputed. Each record's
    nodes are replaced by their current labels (a new node is its own
    label) and the labels are linked; the components of that small label
    graph give the merged labels. The day stores its new nodes in ``state`` and, in
    ``merged``, the present label of every label that was ever replaced. Nodes of
    earlier days aren't written again.
    """
    state, merged = _stored(spark, work_dir)
    nodes, edges = graph(day_nodes)
    folder = job_dir(spark, "identity_graph")
    seen = _current(state.join(nodes, "node", "left_semi"), merged)
    known = materialize(nodes.join(seen, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label"), F.col("component").isNull().alias("fresh")), f"{folder}/known")
    ends = known.select("node", "label")
    label_edges = edges.join(ends.toDF("src", "a"), "src").join(ends.toDF("dst", "b"), "dst").where("a != b")
    # Old label or new node -> new label.
    relabel = materialize(connected_components(known.select(F.col("label").alias("node")), label_edges.selectExpr("a AS src", "b AS dst")),
                          f"{folder}/relabel").toDF("label", "new")
    replaced = known.where("NOT fresh").select("label").distinct().join(relabel, "label").where("label != new").toDF("was", "becomes")
    earlier = merged.join(relabel, merged["becomes"] == relabel["label"], "left").select("was", F.coalesce("new", "becomes").alias("becomes"))
    write_table(earlier.unionByName(replaced), f"{work_dir}/merged/{name}", mode="overwrite")
    # Last, since a day counts as stored once its nodes are.
    write_table(known.where("fresh").join(relabel, "label").select("node", F.col("new").alias("component")),
                f"{work_dir}/state/{name}", mode="overwrite")


def run_incremental(spark: SparkSession, registrations: DataFrame, activity: DataFrame,
                    work_dir: str) -> DataFrame:
    """Merge new records one UTC day at a time, storing the component table after each day.

    A day adds its new nodes and merged components to the stored table (``merge_day``), so its
    cost follows that day's records, but for one look-up of its nodes among the stored ones.

    ``work_dir/progress`` holds the position after the last merged record of each
    partition. Offsets rise with arrival, so records from there on are the new ones,
    whatever their day: a late record is merged by the next run, and earlier records
    aren't read again. Progress is stored after the last day; a run that stopped before
    is repeated from the stored table, where merging a record twice changes nothing.
    """
    progress = committed(spark, f"{work_dir}/progress")

    def new(records: DataFrame) -> DataFrame:
        if not progress:
            return records
        done = spark.read.schema(_PROGRESS).parquet(progress[-1])
        return (records.join(done, ["topic", "partition"], "left")
                .where(F.col("offset") >= F.coalesce("next", F.lit(0))).drop("next"))

    staged = write_table(record_nodes(new(registrations), new(activity)).withColumn("day", F.col("day").cast("string")),
                         f"{work_dir}/staged-{uuid.uuid4().hex}", partition_by=["day"])
    # One row per day: a bounded list however large the input.
    days = [r["day"] for r in staged.select("day").distinct().orderBy("day").collect()]
    for step, day in enumerate(days, len(committed(spark, f"{work_dir}/state"))):
        merge_day(spark, staged.where(F.col("day") == day), work_dir, f"{step:08d}-{day}")
    if days:
        reached = staged.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
        if progress:
            reached = (reached.unionByName(spark.read.schema(_PROGRESS).parquet(progress[-1]))
                       .groupBy("topic", "partition").agg(F.max("next").alias("next")))
        write_table(reached, f"{work_dir}/progress/{len(progress):08d}")
    return split_node(stored_components(spark, work_dir))


def identity_graph_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_incremental(spark, read_dump(spark, source_dir, REGISTRATIONS),
                           read_dump(spark, source_dir, ACTIVITY),
                           job_dir(spark, "identity_graph_incremental"))
