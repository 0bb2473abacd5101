"""Operators against brute-force versions on small generated inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import components
from tidewater.operators.components import connected_components
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.operators.scan import carry_scan


def _brute_scan(rows, how, exclusive, descending):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r[1], reverse=descending)
        acc = None
        for r in rs:
            before = acc
            if r[2] is not None:
                acc = r[2] if how == "last" or acc is None else max(acc, r[2])
            out[r[1]] = before if exclusive else acc
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40),
       st.sampled_from(["last", "max"]), st.booleans(), st.booleans(), st.integers(1, 9), st.booleans())
def test_carry_scan_matches_brute_force(spark, cells, how, exclusive, descending, width, stage):
    rows = [(k, i, v) for i, (k, v) in enumerate(cells)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = carry_scan(df, keys=["k"], order=["o"], value=F.col("v"), bucket=F.floor(F.col("o") / width),
                     out="r", how=how, exclusive=exclusive, descending=descending, stage=stage)
    assert {r.o: r.r for r in got.collect()} == _brute_scan(rows, how, exclusive, descending)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 0, 0, 1, None]), st.one_of(st.none(), st.integers(-50, 50))), max_size=60),
       st.booleans(), st.booleans(), st.booleans())
def test_ordered_scan_matches_brute_force(spark, cells, exclusive, backwards, keyed):
    """Several running values at once; most keys span parts, since a part holds few rows."""
    rows = [(k if keyed else 0, i, v) for i, (k, v) in enumerate(cells)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    hows = ("last", "max", "sum")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = ordered_scan(df, ["k"] if keyed else [], ["o"],
                       {how: Running(F.col("v"), how, exclusive, backwards) for how in hows}).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows)
    for how in ("last", "max"):
        assert {r.o: r[how] for r in got} == _brute_scan(rows, how, exclusive, backwards)
    for r in got:
        earlier = [v for k, o, v in rows if k == r.k and v is not None and
                   ((o > r.o if backwards else o < r.o) or (o == r.o and not exclusive))]
        assert r["sum"] == sum(earlier)


def _union_find_labels(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in members.values() for n in ms}


def test_connected_components_random_graphs(spark):
    rng = random.Random(7)
    for trial in range(3):
        nodes = [f"n{i:03d}" for i in range(rng.randint(20, 120))]
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(5, 90))]
        # A long chain as well, so path length is exercised.
        edges += [(nodes[i], nodes[i + 1]) for i in range(0, min(40, len(nodes) - 1))]
        ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
        edf = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
        assert got == _union_find_labels(nodes, edges)


def test_small_graph_is_finished_by_its_first_task(spark, monkeypatch):
    monkeypatch.setattr(components, "_large_star", None)
    chain = spark.range(500).selectExpr("id AS src", "id + 1 AS dst").coalesce(1)
    nodes = spark.range(502).withColumnRenamed("id", "node")
    assert {tuple(r) for r in connected_components(nodes, chain).collect()} == {*((i, 0) for i in range(501)), (501, 501)}


def test_components_span_tasks(spark):
    chain = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst").where("src % 500 != 0").repartition(7)
    nodes = spark.range(2001).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in connected_components(nodes, chain).collect()}
    assert got == {0: 0, **{i: (i - 1) // 500 * 500 + 1 for i in range(1, 2001)}}
