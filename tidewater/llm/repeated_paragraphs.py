"""Passages that repeat across documents, by MinHash banding of paragraphs.

Lines can't serve as paragraphs, since a passage may stand anywhere within one. Starts are
chosen by content instead (winnowing): in every run of five words, the one with the
smallest hash starts a paragraph of sixteen words. Paragraphs overlap, and a passage has
the same ones wherever it stands. A text of five to sixteen words is one paragraph.

A paragraph is the set of its five-word shingles. Its band is its MinHash value, the smallest
shingle, and where in the paragraph that stands, so that a paragraph doesn't meet itself moved
by a word. Equal paragraphs always share the band and are one node. Those with a Jaccard
similarity of 0.8 share it with a chance of 0.8 or more, and each word of a long text is in
several paragraphs. Short texts have no others, so they get as many bands, by their next smallest
shingles, as it takes for similar ones to share one.

Similar paragraphs of such length differ at their ends. So in a band they lie side by side if sorted
by their shingles, from the first on or from the last on. Neighbours are linked if their Jaccard
similarity confirms it, and no band is ever paired in full. The links' connected components
are the groups of similar paragraphs, and each one's first occurrence is the original.

So any 20 words in a row that occur twice hold a paragraph that is found twice, with certainty.

Paragraphs are dealt out by their band, packed in arrays. Where a task finds very many of one
paragraph, only the first goes to that meeting, and the others are joined with the result, so
that no group holds all copies of a notice that stands in every document. Overlapping
paragraphs with the same original are then merged to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import Words, mix, slices, split_words
from tidewater.operators.components import connected_components
from tidewater.session import job_dir, materialize

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked paragraphs, in percent.
MIN_SIMILARITY = 80
PARAGRAPH_WORDS = 16
#: Shingles of a whole paragraph.
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
#: Each run of so many words has a paragraph's start.
START_WORDS = 5
#: Paragraphs that a task packs at once.
_PACKED = 1 << 20
#: A paragraph found so often at once is a crowd. Twice its words, so that some can't overlap the first.
CROWD = 2 * PARAGRAPH_WORDS
#: Roles of records: a paragraph of a longer text, a whole text, and a whole text in a further band.
_PART, _WHOLE, _FURTHER = range(3)
#: The place in bands of short texts, which meet wherever the shingle stands.
_ANYWHERE = 255
#: Paragraphs that share a band are compared by a byte of each shingle's hash. So no link is lost, but about
#: one in a hundred pairs that differ in a shingle too many is linked.
_RECORD = np.dtype([("node", "<u8"), ("document", "<i8"), ("doc_id", "<i8"), ("word", "<i4"), ("start", "<i4"),
                    ("length", "<i4"), ("n_words", "u1"), ("no_id", "u1"), ("crowd", "u1"), ("role", "u1"), ("place", "u1"),
                    ("band", "<u4"), ("shingles", "u1", (SHINGLES,))])
_BYTES = np.dtype((np.void, _RECORD.itemsize))
_ARROW = pa.schema([("document", pa.int64()), ("doc_id", pa.int64()), ("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                    ("n_words", pa.int32()), ("first_document", pa.int64()), ("first_word", pa.int32()), ("crowd", pa.int64()),
                    ("node", pa.int64()), ("other", pa.int64())])
_OCCURRENCE = ("document long, doc_id long, word int, start int, end int, n_words int, "
               "first_document long, first_word int, crowd long, node long, other long")


def _paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each paragraph. None spans two texts."""
    first, n = words.first[:-1], np.diff(words.first)
    whole = (n >= SHINGLE_WORDS) & (n <= PARAGRAPH_WORDS)
    long = n > PARAGRAPH_WORDS
    starts = np.zeros(0, np.int64)
    if len(words.hash) > START_WORDS:
        pair = mix(words.hash[:-1] + words.hash[1:] * np.uint64(3))
        runs = np.lib.stride_tricks.sliding_window_view(pair, START_WORDS)
        starts = np.unique(runs.argmin(1) + np.arange(len(runs)))
        starts = starts[starts + PARAGRAPH_WORDS <= words.first[1:][words.text[starts]]]
    # A text's own first and last words are in a paragraph too.
    starts = np.unique(np.concatenate([starts, first[long], first[long] + n[long] - PARAGRAPH_WORDS]))
    starts = starts[long[words.text[starts]]]
    return np.concatenate([starts, first[whole]]), np.concatenate([np.full(len(starts), PARAGRAPH_WORDS), n[whole]])


def _low(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _sign(out: np.ndarray, words: Words, at: np.ndarray) -> np.ndarray:
    """Fill in each paragraph's node, shingles and band, and add the further bands of whole texts."""
    runs = np.zeros(len(words.hash) + SHINGLES, np.uint64)
    n = max(0, len(words.hash) - SHINGLE_WORDS + 1)
    for k in range(SHINGLE_WORDS):
        runs[:n] = mix(runs[:n] + words.hash[k:k + n] + np.uint64(k + 1))
    count = out["n_words"].astype(np.int64) - SHINGLE_WORDS + 1
    least, node = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
    for k in range(SHINGLES):
        shingle = np.where(count > k, runs[at + k], ~np.uint64(0))
        node = np.where(count > k, (node + shingle) * np.uint64(0x9E3779B97F4A7C15), node)
        out["shingles"][:, k] = np.where(count > k, np.maximum((shingle >> np.uint64(32)) & np.uint64(255), np.uint64(1)), 0)
        out["place"][shingle < least] = k
        least = np.minimum(least, shingle)
    out["node"], out["band"] = mix(node), _low(least)
    whole = np.flatnonzero(out["role"] == _WHOLE)
    short = whole[count[whole] < SHINGLES]
    out["place"][short] = _ANYWHERE
    ranked = np.where(np.arange(SHINGLES) < count[whole, None], runs[at[whole, None] + np.arange(SHINGLES)], ~np.uint64(0))
    ranked.sort(1)
    # Any so many shingles of a text, taken in the same order, meet every similar text.
    needed = count[whole] - -(-MIN_SIMILARITY * count[whole] // 100) + 1
    more = [out]
    for k in range(SHINGLES):
        has = (k < needed) & ((k > 0) | (count[whole] == SHINGLES))
        if has.any():
            further = _take(out, whole[has])
            further["role"], further["place"], further["band"] = _FURTHER, _ANYWHERE, _low(ranked[has, k])
            more.append(further)
    return _joined(more)


def _records(part: pa.RecordBatch) -> np.ndarray:
    words = split_words(part.column("text"))
    start, end = words.characters()
    at, size = _paragraphs(words)
    text = words.text[at]
    out = np.zeros(len(at), _RECORD)
    out["document"] = part.column("document").to_numpy()[text]
    out["doc_id"] = part.column("doc_id").fill_null(0).to_numpy()[text]
    out["no_id"] = part.column("doc_id").is_null().to_numpy(zero_copy_only=False)[text]
    out["word"], out["n_words"] = at - words.first[text], size
    out["start"], out["length"] = start[at], end[at + size - 1] - start[at]
    out["role"] = np.where(np.diff(words.first)[text] <= PARAGRAPH_WORDS, _WHOLE, _PART)
    return _sign(out, words, at)


def _take(rows: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Chosen records, copied as plain bytes, since numpy copies structures field by field."""
    return rows.view(_BYTES)[which].view(_RECORD)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([x.view(_BYTES) for x in parts]).view(_RECORD)


def _by_place(rows: np.ndarray) -> np.ndarray:
    """Records of the same paragraph together, the one to keep first."""
    return _take(rows, np.lexsort([rows[k] for k in ("word", "document", "doc_id", "no_id", "node")]))


def _starts(nodes: np.ndarray) -> np.ndarray:
    """Where each paragraph's records begin."""
    return np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else np.zeros(0, np.int64)


def _bands(rows: np.ndarray) -> np.ndarray:
    return mix((rows["band"].astype(np.uint64) << np.uint64(8)) + rows["place"] + np.uint64(1))


def _packed(records: list[np.ndarray], buckets: int, crowd: int) -> pa.RecordBatch:
    """One row for each bucket of bands: its records, byte by byte and compressed.

    Crowds have a bucket of their own, below zero, and leave their first record in the usual one.
    """
    rows = _joined(records)
    # In further bands, one record of each node is enough.
    further = _by_place(_take(rows, rows["role"] == _FURTHER))
    further = _take(further, np.unique(mix(further["node"] + further["band"]), return_index=True)[1])
    rows = _take(rows, rows["role"] != _FURTHER)
    order = np.argsort(rows["node"])
    sizes = np.diff(_starts(rows["node"][order]), append=len(rows))
    crowded = np.zeros(len(rows), bool)
    crowded[order] = np.repeat(sizes >= crowd, sizes)
    crowds = _by_place(_take(rows, crowded))
    first = _take(crowds, _starts(crowds["node"]))
    first["crowd"] = 1
    rows = _joined([_take(rows, ~crowded), first, further])
    bucket = ((_bands(rows) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = _take(rows, order), bucket[order]
    which, begins = np.unique(bucket, return_index=True)
    parts = np.split(rows, begins[1:]) if len(which) else []
    if len(crowds):
        # Any number will do that differs from task to task.
        own = -1 - int(mix(crowds["document"][:1].astype(np.uint64))[0] >> np.uint64(34))
        which, parts = np.append(which, own), [*parts, crowds]
    data = [pa.compress(x.view(np.uint8).reshape(len(x), -1).T.tobytes(), "zstd", asbytes=True) for x in parts]
    return pa.RecordBatch.from_arrays([pa.array(which.astype(np.int32)), pa.array([len(x) for x in parts], pa.int32()),
                                       pa.array(data, pa.binary())], names=["bucket", "n", "records"])


def _cut(buckets: int, crowd: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text"):
                records.append(_records(part))
                if sum(map(len, records)) >= _PACKED:
                    yield _packed(records, buckets, crowd)
                    records = []
        if records:
            yield _packed(records, buckets, crowd)
    return cut


def _similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the Jaccard similarity of paragraphs is high enough, pair by pair. Repeated shingles count as often as they occur."""
    sets, sizes = [], []
    for rows, none in ((a, -1), (b, -2)):
        shingles, n = rows["shingles"].astype(np.int16), rows["n_words"].astype(np.int64) - SHINGLE_WORDS + 1
        before = np.tril(shingles[:, :, None] == shingles[:, None, :], -1).sum(2)
        sets.append(np.where(np.arange(SHINGLES) < n[:, None], shingles + 256 * before, none))
        sizes.append(n)
    common = (sets[0][:, :, None] == sets[1][:, None, :]).any(2).sum(1)
    return 100 * common >= MIN_SIMILARITY * (sizes[0] + sizes[1] - common)


def _beside(band: np.ndarray, shingles: np.ndarray, size: np.ndarray, less: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each paragraph with the last ones before it, in order of shingles, that have as many, one less, and two less.

    Those without their first shingle (``less``) and the others count apart.
    """
    order = np.lexsort([*shingles.T[::-1], band])
    band, size, less, at = band[order], size[order], less[order], np.arange(len(order))
    pairs = [(at[:0], at[:0])]
    for n, short in np.unique(np.stack([size, less]), axis=1).T:
        before = np.append(-1, np.maximum.accumulate(np.where((size == n) & (less == short), at, -1)))[:-1]
        i = np.flatnonzero((size >= n) & (size <= n + 2) & (before >= 0) & (band == band[before]))
        pairs.append((order[i], order[before[i]]))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    return a, b


def _links(rows: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similar paragraphs among the neighbours in each band: both ways, as records and nodes. ``rows`` are sorted by band and node."""
    heads = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (rows["node"][1:] != rows["node"][:-1]))[:len(rows)])
    same = band[heads][1:] == band[heads][:-1]
    heads = heads[(np.append(same, False) | np.append(False, same))[:len(heads)]]
    rows, band = _take(rows, heads), band[heads]
    size, shingles = rows["n_words"].astype(np.int64) - SHINGLE_WORDS + 1, rows["shingles"]
    back = size[:, None] - 1 - np.arange(SHINGLES)
    backwards = np.where(back >= 0, np.take_along_axis(shingles, np.maximum(back, 0), 1), 0)
    # Whole texts can differ at both ends, so they are sorted without their first shingle too.
    every = np.concatenate([np.arange(len(rows)), np.flatnonzero(rows["role"] != _PART)])
    less = np.arange(len(every)) >= len(rows)
    forwards = np.where(less[:, None], np.pad(shingles[every, 1:], ((0, 0), (0, 1))), shingles[every])
    found = [(rows[:0], rows[:0])]
    for x, y in (_beside(band, backwards, size, size < 0), [every[i] for i in _beside(band[every], forwards, size[every] - less, less)]):
        for i in range(0, len(x), 1 << 15):
            a, b = _take(rows, x[i:i + (1 << 15)]), _take(rows, y[i:i + (1 << 15)])
            # Text that repeats itself at once resembles itself.
            apart = (a["document"] != b["document"]) | (np.abs(a["word"] - b["word"]) >= np.minimum(a["n_words"], b["n_words"]))
            similar = apart & _similar(a, b)
            found.append((_take(a, similar), _take(b, similar)))
    a, b = (_joined(list(x)) for x in zip(*found, strict=True))
    return _joined([a, b]), np.concatenate([b["node"], a["node"]])


def _table(n: int, **columns: pa.Array) -> pa.Table:
    return pa.Table.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in _ARROW], schema=_ARROW)


def _ids(rows: np.ndarray) -> pa.Array:
    return pa.array(rows["doc_id"], mask=rows["no_id"] > 0)


def _occurrences(rows: np.ndarray, **columns: pa.Array) -> pa.Table:
    return _table(len(rows), document=pa.array(rows["document"]), doc_id=_ids(rows), word=pa.array(rows["word"]), start=pa.array(rows["start"]),
                  end=pa.array(rows["start"] + rows["length"]), n_words=pa.array(rows["n_words"]), **columns)


def _nodes(rows: np.ndarray, without: np.ndarray | None = None) -> pa.Array:
    return pa.array(rows["node"].astype(np.int64), mask=without)


def _met(bucket: pa.Table) -> pa.Table:
    """Occurrences of the bucket's paragraphs that occur more than once or may be linked, each with its node's first one.

    Rows without document are links, with the node's first occurrence, and the first ones of
    crowds, whose other records come from their own bucket. A paragraph that occurs once has no first one.
    """
    rows = _joined([
        np.frombuffer(pa.decompress(data, n * _RECORD.itemsize, "zstd", asbytes=True), np.uint8)
        .reshape(_RECORD.itemsize, n).T.copy().view(_RECORD)[:, 0]
        for n, data in zip(bucket.column("n").to_pylist(), bucket.column("records").to_pylist(), strict=True)])
    if bucket.column("bucket")[0].as_py() < 0:
        return _occurrences(rows, crowd=_nodes(rows))
    band = _bands(rows)
    order = np.argsort(band)
    same = band[order][1:] == band[order][:-1]
    order = order[np.append(same, False) | np.append(False, same) | (rows["crowd"][order] > 0) | (rows["role"][order] == _WHOLE)]
    rows, band = _take(rows, order), band[order]
    order = np.lexsort([*(rows[k] for k in ("word", "document", "doc_id", "no_id", "node")), band])
    rows, band = _take(rows, order), band[order]
    linked, other = _links(rows, band)
    rows = _take(rows, rows["role"] != _FURTHER)
    starts = _starts(rows["node"])
    first = np.repeat(starts, np.diff(starts, append=len(rows)))
    at, crowd = np.arange(len(rows)), rows["crowd"] > 0
    # In text that repeats itself at once, a paragraph can overlap its own first occurrence.
    apart = (rows["document"] != rows["document"][first]) | (rows["word"] >= rows["word"][first] + rows["n_words"])
    others = np.bincount(first[apart | crowd], minlength=len(rows))[first] > 0
    # Whole texts may be linked in another bucket.
    pending = np.isin(rows["node"], linked["node"]) | (np.bincount(first[rows["role"] == _WHOLE], minlength=len(rows))[first] > 0)
    keep = (apart | ((at == first) & (others | pending))) & ~crowd
    kept, origin, alone = _take(rows, keep), _take(rows, first[keep]), ~others[keep]
    crowds = rows[np.unique(first[crowd])]
    return pa.concat_tables([
        _occurrences(kept, first_document=pa.array(origin["document"], mask=alone), first_word=pa.array(origin["word"], mask=alone),
                     node=_nodes(kept, ~pending[keep])),
        _table(len(crowds), first_document=pa.array(crowds["document"]), first_word=pa.array(crowds["word"]), crowd=_nodes(crowds), node=_nodes(crowds)),
        _table(len(linked), doc_id=_ids(linked), first_document=pa.array(linked["document"]), first_word=pa.array(linked["word"]),
               node=_nodes(linked), other=pa.array(other.astype(np.int64)))])


def _originals(links: DataFrame, folder: str) -> DataFrame:
    """The first occurrence of each linked node's component, as ``node, original_document, original_word``."""
    groups = connected_components(links.select("node"), links.where("node < other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("first_document").alias("document"), F.col("first_word").alias("word"))
    placed = materialize(links.groupBy("node").agg(F.min(place).alias("first")).join(groups, "node"), f"{folder}/nodes")
    first = placed.groupBy("component").agg(F.min("first").alias("first"))
    return materialize(placed.drop("first").join(first, "component").select(
        "node", F.col("first.document").alias("original_document"), F.col("first.word").alias("original_word")), f"{folder}/components")


def _with_originals(found: DataFrame, originals: DataFrame) -> DataFrame:
    """All occurrences with their component's first one, those of crowds included.

    ``found`` is stored, so the joins can split the rows of the most frequent paragraphs.
    """
    def moved(rows: DataFrame) -> DataFrame:
        return (rows.join(originals, "node", "left").withColumn("first_document", F.coalesce("original_document", "first_document"))
                .withColumn("first_word", F.coalesce("original_word", "first_word")).drop("node", "original_document", "original_word"))

    found, rest = found.where("other IS NULL").drop("other"), ["crowd", "node"]
    places = moved(found.where("document IS NULL").select("crowd", "node", "first_document", "first_word"))
    occurrences = found.where("document IS NOT NULL")
    crowds = occurrences.where("crowd IS NOT NULL").drop("node", "first_document", "first_word").join(places, "crowd").drop("crowd")
    met = occurrences.where("crowd IS NULL")
    apart = (F.col("document") != F.col("first_document")) | (F.col("word") >= F.col("first_word") + F.col("n_words"))
    joined = moved(met.where("node IS NOT NULL")).drop("crowd").unionByName(crowds).where(apart | (F.col("word") == F.col("first_word")))
    return met.where("node IS NULL").drop(*rest).unionByName(joined)


def repeated_paragraphs(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Find passages that occur more than once, in one document or several.

    Returns one row per occurrence: ``doc_id, start, end`` (characters), ``n_words``,
    ``group_id`` and ``kept``. Each group has one kept passage, in the smallest doc_id
    that has it and there the first; the others repeat it or a part of it and can be
    removed. Texts of fewer than five words are left out. Rows without doc_id count as documents and come last.
    Paragraphs that a task finds ``crowd`` times at once (``CROWD`` at least) are joined instead of grouped; the result is the same.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "repeated_paragraphs")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.monotonically_increasing_id().alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    found = materialize(texts.mapInArrow(_cut(buckets, crowd), "bucket int, n int, records binary")
                        .groupBy("bucket").applyInArrow(_met, _OCCURRENCE), f"{folder}/paragraphs")
    found = _with_originals(found, _originals(found.where("other IS NOT NULL"), folder))
    # Paragraphs that overlap, as their first occurrences do at the same distance, are one passage.
    shift = F.col("word") - F.col("first_word")
    beside = Window.partitionBy("document", "first_document", "shift").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag(F.col("word") + F.col("n_words")).over(beside), F.lit(True))
    placed = materialize(found.withColumn("shift", shift).withColumn("begins", begins)
                         .withColumn("passage", F.last(F.when(F.col("begins"), F.col("word")), ignorenulls=True).over(beside))
                         .drop("begins"), f"{folder}/placed")
    kept = (F.col("document") == F.col("first_document")) & (F.col("shift") == 0)
    passages = placed.groupBy("document", "first_document", "shift", "passage").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("word") + F.col("n_words")) - F.col("passage")).alias("n_words"))
    originals = placed.where(kept).select("first_document", F.col("word").alias("first_word"), F.col("passage").alias("original"))
    # Written first, so that the join can split a frequent passage's rows.
    originals = materialize(originals.dropDuplicates(["first_document", "first_word"]), f"{folder}/originals")
    return (passages.withColumn("first_word", F.col("passage") - F.col("shift")).join(originals, ["first_document", "first_word"])
            .select("doc_id", "start", "end", "n_words", F.xxhash64("first_document", "original").alias("group_id"), kept.alias("kept")))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All passages of the documents that repeat."""
    return repeated_paragraphs(spark.read.parquet(f"{source_dir}/documents.parquet"))
