"""Token counts and encoding with a given tokenizer, one distinct word at a time.

The tokenizers used here drop white space and never join text across it, so a text's
tokens are those of its words in turn (added special tokens included, which hold no
white space). Encoding a word is far dearer than looking it up, and words repeat.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.words import Words, slices, split_words
from tidewater.session import job_dir, materialize

TOKEN_LIMIT = 2048
#: Words that are sent to all tasks with their counts, at most; the others are joined.
FREQUENT_WORDS = 1_000_000
_CACHED_WORDS = 2_500_000


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _strings(words: Words, which: np.ndarray) -> list[str]:
    data = words.data.tobytes()
    return [data[a:b].decode() for a, b in zip(words.start[which].tolist(), words.end[which].tolist())]


class WordEncoder:
    """Ids of words; remembers up to _CACHED_WORDS distinct words (about 50 bytes each)."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(content)
        # Lower-cased, a word of ASCII letters is ready for the model as it stands.
        self.model = Tokenizer(self.tokenizer.model)
        self._forget()

    def _ids(self, words: list[str]) -> list[list[int]]:
        plain = [w.isascii() and w.isalpha() for w in words]
        found = [iter(t.encode_batch_fast(part, add_special_tokens=False)) for t, part in (
            (self.tokenizer, [w for w, p in zip(words, plain) if not p]),
            (self.model, [w.lower() for w, p in zip(words, plain) if p]))]
        return [next(found[p]).ids for p in plain]

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, which: np.ndarray) -> None:
        found = self._ids(_strings(words, which))
        count = np.fromiter(map(len, found), np.int64, len(found))
        place = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, count.sum())])
        at = np.searchsorted(self.known, hashes)
        self.known, self.place, self.count = (np.insert(a, at, b) for a, b in (
            (self.known, hashes), (self.place, place), (self.count, count)))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and each word's number of ids. Words must keep their case."""
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + new.sum() > _CACHED_WORDS:
            self._forget()
            new[:] = True
        self._learn(words, distinct[new], first[new])
        at = np.searchsorted(self.known, distinct)
        count = self.count[at][which]
        index = np.repeat(self.place[at][which] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.ids[index], count


@lru_cache(maxsize=1)
def word_encoder(content: str) -> WordEncoder:
    """This process's encoder; tasks that run in it one after another share what it remembers."""
    return WordEncoder(content)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            words = split_words(part.column("text"), lower=False)
            _, first, count = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_strings(words, first), pa.string()), pa.array(count)], names=["word", "n"])


def count_word_pieces(texts: DataFrame, content: str) -> DataFrame:
    """Each distinct word's hash, occurrences ``n`` and number of ``pieces``."""
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(split_words(batch.column("word"), lower=False).hash.view(np.int64)), batch.column("n"),
                 pa.array([len(e) for e in found], pa.int64())], names=["word", "n", "pieces"])

    return (texts.mapInArrow(_distinct_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .mapInArrow(pieces, "word long, n long, pieces long"))


def count_tokens(documents: DataFrame, content: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of each document without keeping any ids.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per row of ``documents``.
    Every distinct word is encoded once. The most frequent words' counts go to all tasks
    and are summed there; a document's rarer words are joined to theirs. Null and empty
    texts have no bytes and no tokens.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "token_counts")
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    level = F.floor(F.log2("n") * 4)
    pieces = materialize(count_word_pieces(documents.select("text"), content).withColumn("level", level), f"{folder}/pieces")
    least, total = 1 << 10, 0
    for row in sorted(pieces.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["level"]
    frequent = pieces.where(F.col("level") >= least).select("word", "pieces").toArrow()
    hashes = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((hashes[order], frequent.column("pieces").to_numpy()[order].astype(np.int32)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), lower=False)
                distinct, which = np.unique(words.hash, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
                found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
                each = np.where(found, value[at], 0)[which] if len(known) else np.zeros(len(which), np.int64)
                rare = np.flatnonzero(~found[which])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.begin)),
                     pa.array(np.bincount(words.text, weights=each, minlength=part.num_rows).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.first), pa.int32()),
                                              pa.array(words.hash[rare].view(np.int64)))],
                    names=["doc_id", "n_bytes", "n_frequent", "rare"])

    schema = documents.select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("n_bytes", "long"), ("n_frequent", "long"), ("rare", "array<long>"))]).schema
    rows = materialize(documents.mapInArrow(count, schema).withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(pieces.where(F.col("level") < least), "word")
            .groupBy("row").agg(F.sum("pieces").alias("n_rare")))
    total = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    return (rows.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048 tokens."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file())
