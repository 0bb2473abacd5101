"""Word counts over the line topic.

Every job here starts from the same token stream: distinct records (a
re-ingested copy of a position counts once, a producer retry at a new
offset counts again), null lines dropped, each line tokenized by
``tidewater.functions.text.tokens``.

Counting is a hash aggregate on the word with map-side combining, so the
heavy head of the word distribution costs one partial row per task.
Running (changelog) counts are computed on per-(word, hour) totals, whose
number per word is bounded by the hours spanned, not by the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.binary import long_be_bytes, upper_hex
from tidewater.functions.calendar import MICROS_PER_HOUR, floor_to, utc_day
from tidewater.functions.text import tokens
from tidewater.session import job_dir, materialize
from tidewater.sources.records import distinct_records, read_dump
from tidewater.sources.sinks import read_table, write_table

LINES = "line_records"
TOP_K = 100


def line_tokens(records: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per token of every distinct non-null line.

    Keeps ``partition``, ``offset`` and ``timestamp``; adds ``pos`` (0-based)
    when ``with_position``.
    """
    lines = distinct_records(records.where(F.col("value").isNotNull())
                             .select("topic", "partition", "offset", "timestamp", "value"))
    toks = tokens(F.col("value"))
    if with_position:
        return lines.select("partition", "offset", "timestamp",
                            F.posexplode(toks).alias("pos", "token"))
    return lines.select("partition", "offset", "timestamp", F.explode(toks).alias("token"))


def count_words(records: DataFrame) -> DataFrame:
    """word, cnt over all lines."""
    return (line_tokens(records).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The word-count job over the line topic dump."""
    return count_words(read_dump(spark, source_dir, LINES))


def tokenize(records: DataFrame) -> DataFrame:
    return line_tokens(records, with_position=True).select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "token")


def tokenize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return tokenize(read_dump(spark, source_dir, LINES))


def top_words(records: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked from 1.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a
    merge of k rows per task; only the k winners are ranked.
    """
    top = count_words(records).orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def word_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_words(read_dump(spark, source_dir, LINES))


def hourly_counts(records: DataFrame) -> DataFrame:
    """word, window_start (the UTC hour), cnt."""
    return (line_tokens(records)
            .groupBy(F.col("token").alias("word"),
                     floor_to(F.col("timestamp"), MICROS_PER_HOUR).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def word_count_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_counts(read_dump(spark, source_dir, LINES))


def count_changelog(records: DataFrame) -> DataFrame:
    """Per (word, hour) in which the word occurs: its cumulative count up to the hour's end."""
    hourly = hourly_counts(records)
    running = Window.partitionBy("word").orderBy("window_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hourly.select("word", F.col("window_start").alias("hour_start"),
                         F.sum("cnt").over(running).alias("cnt"))


def word_count_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_changelog(read_dump(spark, source_dir, LINES))


def distinct_words_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct tokens (HyperLogLog++) and exact token count."""
    return (line_tokens(records).groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("token", rsd).alias("words"),
                 F.count(F.lit(1)).alias("tokens")))


def distinct_words_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_words_per_day(read_dump(spark, source_dir, LINES))


def heavy_hitters(records: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    The counts are exact (a distributed hash aggregate), which meets any
    approximate-count guarantee. They are written once under the shared
    checkpoint folder, so the total and the filter read them without
    recounting.
    """
    spark = records.sparkSession
    counts = materialize(count_words(records), job_dir(spark, "heavy_hitters") + "/counts")
    total = counts.agg(F.sum("cnt")).first()[0] or 0
    return (counts.where(F.col("cnt") >= F.lit(share * total))
            .select("word", F.col("cnt").alias("est_cnt")))


def heavy_hitter_words_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(read_dump(spark, source_dir, LINES))


def count_records(counts: DataFrame) -> DataFrame:
    """Word counts as records: key the word's UTF-8 bytes, value 8 bytes big-endian."""
    return counts.select(F.encode(F.col("word"), "UTF-8").alias("key"), long_be_bytes(F.col("cnt")).alias("value"))


def publish_counts(counts: DataFrame, path: str) -> None:
    write_table(count_records(counts), path)


def word_count_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish word counts to a topic folder and read the published records back."""
    path = job_dir(spark, "word_count_publish") + "/topic"
    publish_counts(count_words(read_dump(spark, source_dir, LINES)), path)
    return read_table(spark, path).select(F.decode(F.col("key"), "UTF-8").alias("key"),
                                          upper_hex(F.col("value")).alias("value_hex"))
