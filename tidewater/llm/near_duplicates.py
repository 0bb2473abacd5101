"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles. Each of the forest's trees keeps the
documents sorted by its own signature, a run of MinHash values, so that similar
documents have long common prefixes and lie side by side. Candidates are

* neighbours in a sorted order, as far down as their common prefix goes, and
* in each region of a tree (documents with a common short prefix), every document
  with the region's centre: the document whose deeper prefixes are the most shared.
  In a large group of copies, whose edits differ, each resembles the original more
  than its neighbours, and the original is the centre.

So the prefix length adapts to how crowded a region is, candidates grow in
proportion to the documents, and no group is ever paired in full.

Documents that share boilerplate crowd the regions and hide the pairs among them that
share more. So each is compared with its main centre, and those that resemble it are
searched again, without loss, by the shingles that the centre lacks. From rare to common,
two similar documents have one of their first shingles in common:

* if that shingle is rare, its few documents are all compared;
* else the shingle is common in the crowd, or the centre has it too. Documents with such
  first shingles are compared in blocks, all but those that are linked to the centre
  anyway. This work grows with the square of their number, but only links leave a block.

Candidates are then confirmed on the full shingle sets, and the links' connected components are the
groups. Documents with equal sets are one node from the start. Outside of crowds, a link is
missed only if no tree has the pair as neighbours or through a centre; with a similarity of
0.8, that a lone pair shares no region in any tree has a chance of 0.36 ** 16.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import mix, shingles, slices, split_words
from tidewater.operators.components import connected_components
from tidewater.session import job_dir, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

TREES = 16
#: MinHash values of 4 bytes in a tree's signature; the first two name the region.
DEPTH = 8
#: Documents as similar as this to their centre are searched again.
CROWD_SIMILARITY = 0.5
#: A shingle of so many documents of a crowd is rare: they are paired directly, not in blocks.
FEW = 16
#: Shingles in a block of crowd members.
BLOCK = 500_000
_WIDTH = 4 * DEPTH
_SEEDS = np.random.default_rng(11).integers(1, 1 << 62, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin (and the last ends)."""
    hashes, text = shingles(split_words(texts), size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """TREES * DEPTH MinHash values for each text that has shingles."""
    begins = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), len(_SEEDS)), ">u4")
    for i, seed in enumerate(_SEEDS):
        out[:, i] = np.minimum.reduceat((sets * seed) >> np.uint64(32), begins)
    return out


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, first = shingle_sets(part.column("text"), size)
                count = np.diff(first)
                has = count > 0
                ids = np.zeros((2, len(count)), np.uint64)
                signature = np.full(len(count), None, object)
                if has.any():
                    ids[0, has] = np.add.reduceat(mix(sets), first[:-1][has])
                    ids[1, has] = np.add.reduceat(mix(sets + np.uint64(1)), first[:-1][has])
                    signature[has] = [row.tobytes() for row in _signatures(sets, first)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(count, pa.int64()),
                     pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)),
                     pa.array(signature, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return sketch


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of successive rows of one region, in sorted order."""
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if last is None else [last, batch])
        region = rows.column("region").to_numpy()
        same = region[1:] == region[:-1]
        ids, sizes = rows.column("id").to_numpy(), rows.column("n_shingles").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[same]) for x in (ids[1:], sizes[1:], ids[:-1], sizes[:-1])], names=["a", "n_a", "b", "n_b"])
        if batch.num_rows:
            last = batch.slice(batch.num_rows - 1)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` with the sizes of their sets, from ``a, n_a, b, n_b``."""
    return (pairs.where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    F.least("n_a", "n_b").alias("fewer"), F.greatest("n_a", "n_b").alias("more")).distinct())


def candidate_pairs(nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Possible links between nodes (``id, n_shingles, signature``), and each node's main centre.

    Links are pairs ``a < b`` with their set sizes. Centres are ``id, centre``.
    """
    def prefix(values: int):
        return F.xxhash64("tree", F.substring("label", 1, 4 * values))

    trees = (nodes.select("id", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
             .select("id", "n_shingles", "tree", F.expr(f"substring(signature, tree * {_WIDTH} + 1, {_WIDTH})").alias("label"))
             .withColumn("region", prefix(2)))
    # Most documents are alone in all their regions and go no further.
    shared = materialize(trees.groupBy("region").count().where("count > 1").select("region"), f"{folder}/regions")
    trees = materialize(trees.join(shared, "region").withColumn("branch", prefix(4)), f"{folder}/trees")
    # Neighbours across the border of two partitions are left to the other trees.
    beside = (trees.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
              .select("region", "id", "n_shingles").mapInArrow(_neighbours, "a long, n_a long, b long, n_b long"))
    crowd = materialize(trees.groupBy("branch").agg(F.count(F.lit(1)).alias("crowd")), f"{folder}/branches")
    central = materialize(trees.join(crowd, "branch").groupBy("id").agg(F.sum("crowd").alias("central")), f"{folder}/central")
    centres = materialize(
        trees.join(central, "id").groupBy("region").agg(
            F.max(F.struct("central", -F.col("id"), "n_shingles")).alias("centre"))
        .select("region", (-F.col("centre.col2")).alias("b"), F.col("centre.n_shingles").alias("n_b"), "centre.central"), f"{folder}/centres")
    spokes = trees.select("region", F.col("id").alias("a"), F.col("n_shingles").alias("n_a")).join(centres, "region")
    main = (spokes.groupBy("a", "n_a").agg(F.max(F.struct("central", "b", "n_b")).alias("main"))
            .where(F.least("n_a", "main.n_b") >= F.lit(CROWD_SIMILARITY) * F.greatest("n_a", "main.n_b"))
            .select(F.col("a").alias("id"), F.col("main.b").alias("centre")))
    return _ordered(beside.unionByName(spokes.select("a", "n_a", "b", "n_b"))), main


def _lacking(size: int, min_similarity: float):
    """For documents that resemble their centre, the shingles that it lacks, as keys of the crowd.

    Of each set, any share of more than ``1 - min_similarity`` meets every similar set, if
    taken in the same order. So ``n_first`` are enough.
    """
    def lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                a, at_a = shingle_sets(part.column("text_a"), size)
                b, at_b = shingle_sets(part.column("text_b"), size)
                centre = part.column("dst").to_numpy().view(np.uint64)
                near, count, keys = np.zeros(part.num_rows, bool), [], []
                for i in range(part.num_rows):
                    x, y = a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]
                    own = np.setdiff1d(x, y, assume_unique=True)
                    near[i] = len(x) - len(own) >= CROWD_SIMILARITY * (len(y) + len(own))
                    if near[i]:
                        count.append(len(x))
                        keys.append(mix(own + mix(centre[i:i + 1])).view(np.int64))
                ends = np.cumsum([0, *map(len, keys)])
                first = [n - -(-round(100 * min_similarity) * n // 100) + 1 for n in count]
                yield pa.RecordBatch.from_arrays(
                    [*part.select(["src", "dst"]).filter(pa.array(near)).columns, pa.array(count, pa.int64()), pa.array(first, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                    names=["id", "centre", "n_shingles", "n_first", "keys"])
    return lacking


def crowd_pairs(crowds: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Search crowds (``id, centre, n_shingles, n_first, keys``) by their members' first shingles.

    Returns possible links, as from ``candidate_pairs``, and the members with common first
    shingles, as ``id, centre, n_shingles``.
    """
    entries = crowds.select("id", F.explode("keys").alias("key"))
    # Shingles of one document come first, but meet nothing.
    shared = materialize(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/shared")
    met = entries.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("met"))
    own, found = F.size("keys"), F.coalesce(F.size("met"), F.lit(0))
    first = materialize(
        crowds.join(met, "id", "left")
        .withColumn("first", F.when(found > 0, F.slice("met", F.lit(1), F.greatest(F.lit(0), F.col("n_first") - own + found).cast("int"))))
        .select("id", "centre", "n_shingles", "first",
                ((own < F.col("n_first")) | F.coalesce(F.exists("first", lambda k: k["n"] > FEW), F.lit(False))).alias("common")),
        f"{folder}/first")
    few = first.select("id", "n_shingles", F.explode("first").alias("k")).where(F.col("k.n") <= FEW).select("k.key", "id", "n_shingles")
    pairs = few.toDF("key", "a", "n_a").join(few.toDF("key", "b", "n_b"), "key").where("a < b").select("a", "n_a", "b", "n_b")
    return _ordered(pairs), first.where("common").select("id", "centre", "n_shingles")


def blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Deal the members of crowds to groups in which any two meet, unless both are linked to their centre.

    Returns ``centre, i, j, id``: two blocks make a group. Every block holds about
    ``BLOCK`` shingles.
    """
    tied = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    tied = tied.select(F.col("src").alias("id"), F.col("dst").alias("centre"), F.lit(True).alias("tied"))
    members = members.join(tied, ["id", "centre"], "left").withColumn("open", F.col("tied").isNull() & (F.col("id") != F.col("centre")))
    sizes = members.groupBy("centre").agg(*[
        F.ceil(F.coalesce(F.sum(F.when(F.col("open") == is_open, F.col("n_shingles"))), F.lit(0)) / BLOCK).alias(name)
        for name, is_open in (("n_open", True), ("n_tied", False))]).where("n_open > 0")
    spread = F.xxhash64("id")
    block = F.when(F.col("open"), F.pmod(spread, "n_open")).otherwise(F.col("n_open") + F.pmod(spread, F.greatest("n_tied", F.lit(1))))
    every = F.col("n_open") + F.col("n_tied")
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("open"), every).otherwise(F.col("n_open")) - 1)
    return (members.join(sizes, "centre").withColumn("block", block)
            .select("centre", "id", "block", every.alias("every"), F.explode(others).alias("other"))
            .where("block != other or every = 1")
            .select("centre", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id"))


def _link_all(size: int, min_similarity: float):
    """Links that connect what is similar in a group of documents (``id, text``), each with each compared.

    Shingles that the same documents hold are one column of a matrix, whose product with
    itself has the sizes of all common parts.
    """
    def link(group: pa.Table) -> pa.Table:
        parts = [shingle_sets(part.column("text"), size) for batch in group.combine_chunks().to_batches() for part in slices(batch, "text")]
        counts = np.concatenate([np.diff(first) for _, first in parts])
        n = len(counts)
        order = np.argsort(sets := np.concatenate([s for s, _ in parts]), kind="stable")
        sets, doc = sets[order], np.repeat(np.arange(n), counts)[order]
        begins = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]]))
        held = np.diff(np.append(begins, len(sets)))
        holders = np.add.reduceat(mix(np.arange(1, n + 1, dtype=np.uint64))[doc], begins)
        _, column, weight = np.unique(holders[held > 1], return_index=True, return_counts=True)
        begins, held = begins[held > 1][column], held[held > 1][column]
        common = np.diag(counts).astype(float)
        for at in range(0, len(begins), 4096):
            own = held[at:at + 4096]
            upto = np.cumsum(own)
            rows = doc[np.arange(upto[-1]) + np.repeat(begins[at:at + 4096] - upto + own, own)]
            matrix = np.zeros((n, len(own)))
            matrix[rows, np.repeat(np.arange(len(own)), own)] = 1
            common += (matrix * weight[at:at + 4096]) @ matrix.T
        np.fill_diagonal(common, counts)
        similar = 100 * common >= round(100 * min_similarity) * (counts[:, None] + counts - common)
        hub, rest = np.full(n, -1), np.ones(n, bool)
        for i in range(n):
            reached = rest & (np.arange(n) == i)
            while reached.any():
                hub[reached], rest[reached] = i, False
                reached = similar[reached].any(0) & rest
        ids = group.column("id").to_numpy()
        return pa.table({"src": ids[hub], "dst": ids}).filter(pa.array(hub != np.arange(n)))
    return link


def _confirm(size: int, min_similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                a, at_a = shingle_sets(part.column("text_a"), size)
                b, at_b = shingle_sets(part.column("text_b"), size)
                linked = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    x, y = a[at_a[i]:at_a[i + 1]], b[at_b[i]:at_b[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = 100 * both >= round(100 * min_similarity) * (len(x) + len(y) - both)
                yield part.select(["src", "dst"]).filter(pa.array(linked))
    return confirm


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_similarity`` or more.

    Returns one row per document: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest doc_id that can be reached over links, itself
    included, and ``kept`` marks that document. A text of fewer words than a shingle is
    one shingle; a null or empty text has none, is linked with nothing and kept. A row
    without doc_id has no component and is kept. Repeated rows get the same answer.
    """
    folder = job_dir(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(texts.mapInArrow(_sketches(shingle_words), _SKETCH), f"{folder}/sketches")
    full = sketches.where("doc_id is not null and n_shingles > 0")
    same = materialize(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), f"{folder}/same")
    nodes = full.join(same, ["set_a", "set_b"]).where("doc_id = id").select("id", "n_shingles", "signature").distinct()
    similar_size = F.col("fewer") >= F.lit(min_similarity) * F.col("more")
    pairs, main = candidate_pairs(nodes, folder)
    pairs, main = materialize(pairs.where(similar_size), f"{folder}/pairs"), materialize(main, f"{folder}/main")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
                         .unionByName(main.select(F.explode(F.array("id", "centre")).alias("doc_id"))).distinct(), f"{folder}/wanted")
    sides = materialize(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]), f"{folder}/texts")

    def with_texts(pairs: DataFrame) -> DataFrame:
        return (pairs.toDF("src", "dst").join(sides.toDF("src", "text_a"), "src").join(sides.toDF("dst", "text_b"), "dst")
                .select("src", "dst", "text_a", "text_b"))

    crowds = materialize(with_texts(main).mapInArrow(
        _lacking(shingle_words, min_similarity), "id long, centre long, n_shingles long, n_first long, keys array<long>"), f"{folder}/crowds")
    rare, common = crowd_pairs(crowds, folder)
    pairs = pairs.select("a", "b").unionByName(rare.where(similar_size).select("a", "b")).distinct()
    links = with_texts(pairs).mapInArrow(_confirm(shingle_words, min_similarity), "src long, dst long")
    links = materialize(links, f"{folder}/links")
    dealt = materialize(blocks(common, links), f"{folder}/blocks")
    within = (dealt.join(sides.toDF("id", "text"), "id").groupBy("centre", "i", "j")
              .applyInArrow(_link_all(shingle_words, min_similarity), "src long, dst long"))
    links = links.unionByName(materialize(within, f"{folder}/within"))
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = materialize(connected_components(nodes, links), f"{folder}/groups")
    groups = materialize(same.join(groups, same["id"] == groups["node"], "left")
                         .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")), f"{folder}/components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.drop("signature").join(groups, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=4)
