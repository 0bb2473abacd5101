"""Choose documents that resemble a target distribution, by hashed n-gram importance.

Every n-gram of words falls into a bucket by its CRC-32. A bucket gains by how much more
frequent it is in the target texts than in the corpus, a document weighs the sum of its
n-grams' gains, and documents are drawn without replacement by the Gumbel top-k trick:
the highest sums of weight and Gumbel noise (Xie et al. 2023).

No n-gram is ever built. A scan keeps the running checksum of the words joined by single
spaces, and an n-gram's checksum follows from those at its two ends: the earlier one,
shifted past the n-gram's bytes by a linear map over GF(2), cancels out of the later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import slices
from tidewater.operators.ordered import Running, ordered_scan
from tidewater.session import job_dir, materialize

BUCKETS = 10_000
MAX_WORDS = 2
MIN_WORDS = 20

#: Everything but ASCII letters, digits and non-ASCII characters separates words; A-Z becomes a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_REVERSED_POLYNOMIAL = 0xEDB88320


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Checksums after the number of zero bytes that ``table`` stands for."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """For 1, 2, 4 ... zero bytes, their effect on each byte of a checksum."""
    table = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(_REVERSED_POLYNOMIAL)
    tables = [table]
    while len(tables) < 31:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


_SHIFT = _shift_tables()


def ngram_checksums(texts: list[bytes], max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of 1 to ``max_words`` words, their text's number, and words per text."""
    words = [text.translate(_NORMAL).split() for text in texts]
    count = np.array([len(w) for w in words], np.int64)
    flat = list(chain.from_iterable(words))
    text = np.repeat(np.arange(len(texts)), count)
    length = np.fromiter(map(len, flat), np.int64, len(flat))
    # Checksum of all words so far, up to each word's start and end.
    ends = np.fromiter(accumulate(flat, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(flat) + 1)
    starts = _shifted(_SHIFT[0], ends[:-1]) ^ np.uint32(crc32(b" "))
    found, owner, size = [], [], length
    for n in range(1, max_words + 1):
        last = np.arange(n - 1, len(flat))
        if n > 1:
            size = size[:-1] + length[n - 1:] + 1
        own = text[last - (n - 1)] == text[last]
        before, rest = starts[:max(0, len(flat) - n + 1)][own], size[own]
        for bit in range(int(rest.max(initial=0)).bit_length()):
            long = (rest >> bit & 1).astype(bool)
            before[long] = _shifted(_SHIFT[bit], before[long])
        found.append(ends[1:][last[own]] ^ before)
        owner.append(text[last[own]])
    return np.concatenate(found), np.concatenate(owner), count


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """How many n-grams of all texts fall into each bucket: ``bucket, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in _parts(batches):
            total += np.bincount(ngram_checksums(part, max_words)[0] % buckets, minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], names=["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequency in the target to that in the corpus.

    Both are ``bucket, n``; each bucket counts one more than it holds. The result has
    ``buckets`` numbers, however large the corpus.
    """
    both = corpus.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))).unionByName(
        corpus.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t")))
    counts = both.groupBy("bucket").agg(*[F.sum(c).cast("double").alias(c) for c in ("s", "t")])
    totals = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1) * (F.col("all_s") + buckets) / ((F.col("s") + 1) * (F.col("all_t") + buckets))
    found = counts.join(F.broadcast(totals)).select("bucket", F.floor(1000 * F.log(ratio))).collect()
    return np.array([gain for _, gain in sorted(found)], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, max_words: int = MAX_WORDS,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents, those like the ``target`` texts more often.

    Takes ``doc_id, text`` and ``text``; other columns are ignored. Returns each document's
    ``doc_id, n_features, weight, score, rank``: its number of n-grams, the sum of their
    gains, that sum with its noise, and its place among the drawn, null for the others.
    Only documents of ``min_words`` words take part, and ties go to the smaller doc_id.

    The noise is a hash of ``seed`` and doc_id, so reruns agree. A null or empty text has no
    words. Repeated rows are drawn one by one; rows without doc_id share one noise.
    Without any target text, frequent n-grams count against a document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts, max_words, buckets), bucket_counts(target, max_words, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _parts(batches):
            crc, text, words = ngram_checksums(own, max_words)
            features = np.bincount(text, minlength=len(own))
            # Sums of whole numbers are exact as doubles.
            weight = np.bincount(text, gains[crc % buckets], minlength=len(own)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (words, features, weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    weighed = texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), f"{job_dir(documents.sparkSession, 'importance')}/scored")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    places = ordered_scan(scored.where(able).withColumn("below", -F.col("score")), [], ["below", "doc_id", "n_features", "weight"],
                          {"place": Running(F.lit(1).cast("long"), "sum")})
    ranked = places.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    return (ranked.unionByName(scored.where(~able), allowMissingColumns=True)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the benchmark's."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"),
                    max_words=1, seed=2024)
