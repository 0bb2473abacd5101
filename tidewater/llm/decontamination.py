"""Find benchmark phrases in training documents with an FM-index per shard.

Every run of ten words of a benchmark item is a phrase. Documents are read in shards
of a few megabytes; each shard's words are indexed and all phrases are searched in it
at once, so the work follows the documents and hardly depends on the number of
phrases. Only stretches that a phrase could lie in are indexed: runs of benchmark
words that are long enough for the shortest phrase.

Benchmarks are sent to the executors in blocks of bounded size. There is one pass
over the documents for each block, in practice one; a pass adds its finds to those
of the passes before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.fm_index import FmIndex
from tidewater.llm.words import ALPHANUMERIC, Words, slices, split_words
from tidewater.session import job_dir, materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
_SHARD_BYTES = 2 << 20
#: What a pass adds to; ``spans`` are the stretches to remove, in characters.
_FOUND = {"n_words": "long", "n_hit": "long", "spans": "array<struct<start: int, end: int>>", "items": "array<string>"}


class Phrases:
    """Windows of benchmark items as rows of word numbers, from 2 up."""

    def __init__(self, items: list[str | None], texts: list[str | None], size: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary, number = np.unique(words.hash, return_inverse=True)
        rows, length, owner = [], [], []
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            n = min(size, b - a)
            if n:
                windows = np.lib.stride_tricks.sliding_window_view(number[a:b] + 2, n)
                rows.append(np.pad(windows, ((0, 0), (0, size - n)), constant_values=1))
                length += [n] * len(windows)
                owner += [i] * len(windows)
        rows = np.concatenate(rows) if rows else np.ones((0, size), np.int64)
        self.items = np.array(items, object)
        self.rows, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.length = np.zeros(len(self.rows), np.int64)
        self.length[phrase.ravel()] = length
        pairs = np.unique(np.stack([phrase.ravel(), np.array(owner, np.int64)], 1), axis=0)
        self.owner = pairs[:, 1]
        self.first_owner = np.searchsorted(pairs[:, 0], np.arange(len(self.rows) + 1))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in a shard: phrase numbers and the number of each one's first word."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows) or not len(words.hash):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        # Stretches of known words within one text, as first word and end.
        text = words.text
        joined = known[1:] & known[:-1] & (text[1:] == text[:-1])
        begin = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        end = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
        long = end - begin >= self.length.min()
        begin, size = begin[long], (end - begin)[long]
        if not len(begin):
            return nothing
        # A separator, 1, follows each stretch.
        place = np.cumsum(size + 1) - size - 1
        word = np.repeat(begin - place, size + 1) + np.arange((size + 1).sum())
        symbols = at[np.minimum(word, len(at) - 1)] + 2
        symbols[place + size] = 1
        phrase, position = FmIndex(symbols).find(self.rows, self.length)
        return phrase, word[position]


def _searched(part: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    words = split_words(part.column("text"), ALPHANUMERIC)
    start, end = words.characters()
    phrase, first = phrases.find(words)
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.length[phrase], -1)
    hit = np.cumsum(cover)[:-1] > 0
    text = words.text
    items = [set(x or ()) for x in part.column("items").to_pylist()]
    spans = part.column("spans").to_pylist()
    for t in np.flatnonzero([bool(x) for x in spans]):
        own = slice(words.first[t], words.first[t + 1])
        for span in spans[t]:
            hit[own] |= (start[own] >= span["start"]) & (start[own] < span["end"])
    found = np.unique(np.stack([text[first], phrase], 1), axis=0) if len(first) else np.zeros((0, 2), np.int64)
    for t, p in found.tolist():
        items[t].update(phrases.items[phrases.owner[phrases.first_owner[p]:phrases.first_owner[p + 1]]])
    joined = hit[1:] & hit[:-1] & (text[1:] == text[:-1])
    opens = np.flatnonzero(hit & ~np.concatenate([[False], joined])[:len(hit)])
    closes = np.flatnonzero(hit & ~np.concatenate([joined, [False]])[:len(hit)])
    merged = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[opens], np.arange(part.num_rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start[opens], pa.int32()), pa.array(end[closes], pa.int32())], ["start", "end"]))
    n_hit = np.bincount(text[hit], minlength=part.num_rows)
    new = {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "spans": merged,
           "items": pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))}
    return pa.RecordBatch.from_arrays([new.get(c, part.column(i)) for i, c in enumerate(part.schema.names)],
                                      names=part.schema.names)


def decontaminate(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark what documents share with benchmark items (``item_id, text``).

    An item's phrases are its runs of ``window_words`` words; an item of fewer words is
    one phrase. Adds to every document ``n_words``, ``n_hit`` (words inside a phrase that
    occurs), ``spans`` (stretches of such words as start and end character) and ``items``
    (sorted ids of the items with an occurring phrase); columns of these names are
    replaced. Null and empty texts have no words and no finds. Items without text are
    ignored; those without an id count for words but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = documents.drop(*_FOUND).withColumns({c: F.lit(None).cast(kind) for c, kind in _FOUND.items()})
    folder = job_dir(documents.sparkSession, "decontamination")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = documents.sparkSession.sparkContext.broadcast(
            Phrases([r["item_id"] for r in rows], [r["text"] for r in rows], window_words))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", _SHARD_BYTES):
                    yield _searched(part, phrases.value)

        found = found.mapInArrow(search, found.schema)
        if block < blocks - 1:
            found = materialize(found, f"{folder}/block-{block}")
    return found


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is text of a benchmark item, and of which items."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = decontaminate(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
