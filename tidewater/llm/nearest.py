"""Exact search for the largest inner products with KD-trees, one per shard.

Vectors are dealt into shards. In each, median splits along the widest dimension give a
tree whose leaves keep tight bounding boxes. No vector in a box can score more with a
query than the best corner does, so a query visits boxes in the order of that bound and
stops when the bound falls below its k-th best score. That score starts from a small
sample of all vectors, so every shard prunes from the first box on.

Queries are sent to the shards in blocks of bounded size; each block is one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

LEAF = 128
QUERY_BLOCK = 20_000
_SAMPLE = 2_000
_HIT = "query_id long, vec_id long, score long"


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: components times ``scale``, rounded down. Incomplete vectors are left out."""
    part = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(part, lambda x: F.floor(x * scale)).alias("v")))


class Shard:
    """A KD-tree: rows in leaf order and the leaves' boxes."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            own = open_.pop()
            if len(own) <= LEAF:
                leaves.append(own)
                continue
            wide = np.ptp(rows[own], axis=0).argmax()
            halves = own[np.argpartition(rows[own, wide], len(own) // 2)]
            open_ += [halves[:len(own) // 2], halves[len(own) // 2:]]
        self.leaves = [(ids[own], rows[own]) for own in leaves]
        self.low = np.array([rows[own].min(0) for own in leaves])
        self.high = np.array([rows[own].max(0) for own in leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's rows that can be among its ``k`` best: those that reach ``floor`` and are the shard's best."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        for q, own in enumerate(order):
            ids, scores, least = np.zeros(0, np.int64), np.zeros(0), floor[q]
            for leaf in own:
                if bounds[q, leaf] < least:
                    break
                leaf_ids, rows = self.leaves[leaf]
                score = rows @ queries[q]
                good = (score >= least) & (leaf_ids != query_ids[q])
                if good.any():
                    ids, scores = np.append(ids, leaf_ids[good]), np.append(scores, score[good])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        least = max(least, scores[-1])
            yield query_ids[q], ids, scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, both as ``vec_id, v`` (whole numbers).

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller vec_id and a query
    is no candidate of its own. Vectors of another length than most are left out. Repeated
    rows count once. Exact as long as products stay below 2 ** 53.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "top_products")
    lengths = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths["n"] if lengths else 0
    vectors = materialize(vectors.where(F.size("v") == size).dropDuplicates(["vec_id"]), f"{folder}/vectors")
    queries = materialize(queries.where(F.size("v") == size).dropDuplicates(["vec_id"]), f"{folder}/queries")
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(_SAMPLE).toArrow(), size)
    blocks = queries.count() // QUERY_BLOCK + 1
    hits = None
    for block in range(blocks):
        ids, rows = _matrix(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), size)
        floor = np.full(len(ids), -np.inf)
        for at in range(0, len(ids), 1000):
            score = np.where(sample[0] == ids[at:at + 1000, None], -np.inf, rows[at:at + 1000] @ sample[1].T)
            if score.shape[1] > k:
                floor[at:at + 1000] = np.partition(score, -k, axis=1)[:, -k]
        shared = spark.sparkContext.broadcast((ids, rows, floor))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows and len(shared.value[0]):
                    own = Shard(*_matrix(pa.Table.from_batches([batch]), size))
                    found = [x for x in own.search(*shared.value, k) if len(x[1])]
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]), pa.int64()),
                             pa.array(np.concatenate([x[1] for x in found]), pa.int64()),
                             pa.array(np.concatenate([x[2] for x in found]).astype(np.int64))], names=["query_id", "vec_id", "score"])

        found = materialize(vectors.mapInArrow(search, _HIT), f"{folder}/hits-{block}")
        hits = found if hits is None else hits.unionByName(found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table; whole numbers as floats, whose products are exact and fast."""
    table = table.combine_chunks()
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column("v").chunks]
    rows = np.concatenate(values) if values else np.zeros(0)
    return table.column("vec_id").to_numpy().astype(np.int64), rows.astype(np.float64).reshape(table.num_rows, size)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = whole_numbers(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
