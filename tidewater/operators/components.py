"""Connected components of large graphs with DataFrames.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
rounds grows with the logarithm of the graph size, not with path lengths. When it
converges every node is linked directly to one node of its component.

Rounds run on 64-bit numbers, whatever the node ids are, and hold each edge once,
from its larger to its smaller end. What a task writes it contracts first: the
edges that it holds become stars around their smallest node. A small graph, which
fits in one task, is so finished in the first round, and a large one shrinks.

Each step's edge list is written to a folder under the session's checkpoint
root and read back, which cuts the lineage (a lost executor costs at most
one step) and computes each step once; the previous folder is then removed.
Rounds stop as soon as the graph is a forest of stars.

Writing every step matters beyond fault tolerance: a step refers to the
previous edges several times, so without a cut the logical plan
grows geometrically with the number of rounds (persisting does not cut it).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize, remove_own_folder

#: Edges that a task contracts at once.
_CONTRACTED = 1 << 21


def _stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Edges from every node to the smallest one that the given edges lead to."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = ends[:len(src)], ends[len(src):]
    low = np.arange(len(nodes))
    while len(a):
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]
        a, b = low[a], low[b]
        a, b = a[a != b], b[a != b]
    leaf = low != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[leaf]), pa.array(nodes[low[leaf]])], names=["src", "dst"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _CONTRACTED:
            held = [_stars(*(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)))]
            if held[0].num_rows >= _CONTRACTED // 2:
                yield held.pop()
    if held:
        yield _stars(*(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low")).withColumnRenamed("src", "dst")
    return edges.join(low, "dst", "left").select("src", F.coalesce("low", "dst").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return (edges.join(low, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(low.withColumnRenamed("low", "dst")))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node with a smaller neighbour has exactly one, and that neighbour has none."""
    ends = edges.select("src", "dst", F.lit(False).alias("centre")).unionByName(
        edges.select(F.col("dst").alias("src"), F.lit(None).cast("long").alias("dst"), F.lit(True).alias("centre")))
    return (ends.groupBy("src").agg(F.min("dst").alias("low"), F.max("dst").alias("high"), F.max("centre").alias("centre"))
            .where("low != high OR (low IS NOT NULL AND centre)").isEmpty())


def _numbered(nodes: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Distinct nodes with a number each, a hash of their id, and its seed: the first one that gives no two the same."""
    nodes = materialize(nodes.select("node").distinct(), f"{folder}/nodes")
    for seed in count():
        numbered = nodes.withColumn("number", F.xxhash64(F.lit(seed), "node"))
        if numbered.groupBy("number").count().where("count > 1").isEmpty():
            return numbered, seed


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (taken
    as undirected), which are among the nodes. Returns ``node, component``. Nodes
    without edges are their own component. Node ids can be any orderable type
    (strings order by code point).
    """
    spark = edges.sparkSession
    work = job_dir(spark, "connected_components")
    numbered, seed = _numbered(nodes, work)
    a, b = (F.xxhash64(F.lit(seed), end) for end in ("src", "dst"))

    def step(found: DataFrame, name: str) -> DataFrame:
        return materialize(found.mapInArrow(_contract, "src long, dst long"), f"{work}/{name}")

    current, last = step(edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where("src != dst"), "round-0"), "round-0"
    for i in count(1):
        if _is_star_forest(current):
            break
        for name, star in ((f"large-{i}", _large_star), (f"round-{i}", _small_star)):
            current = step(star(current), name)
            remove_own_folder(spark, f"{work}/{last}")
            last = name
    centres = current.select(F.col("src").alias("number"), F.col("dst").alias("centre")).distinct()
    placed = materialize(numbered.join(centres, "number", "left").select("node", F.coalesce("centre", "number").alias("centre")),
                         f"{work}/placed")
    return placed.join(placed.groupBy("centre").agg(F.min("node").alias("component")), "centre").select("node", "component")
