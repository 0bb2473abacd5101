"""Token ids of a corpus in compact files, and back.

Documents are encoded in order of their ids and stored as rows of a Parquet table, which
works on any storage that Spark writes. A row, or segment, holds the ids of successive
documents in blocks of 256 by patched frame of reference (Zukowski et al. 2006): a block
subtracts its minimum and packs the rest at a width that fits nine values in ten; the
others are exceptions, kept apart with their positions. Byte positions of all blocks are
stored, so a single block can be read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import tokenizer_file, word_encoder
from tidewater.llm.words import slices, split_words
from tidewater.session import job_dir

END_ID = 2
BLOCK = 256
_FITTING = 0.9
_SEGMENT = ("shard int, segment int, doc_ids array<long>, n_tokens array<long>, minima binary, widths binary, "
            "starts binary, packed binary, exceptions binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of ids (below 2 ** 32). The last block is filled up with its last id."""
    blocks = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    minima = blocks.min(1)
    rest = blocks - minima[:, None]
    bits = np.ceil(np.log2(rest.astype(np.float64) + 1)).astype(np.uint8)
    widths = np.partition(bits, int(BLOCK * _FITTING), axis=1)[:, int(BLOCK * _FITTING)] if len(bits) else np.zeros(0, np.uint8)
    row, column = np.nonzero(bits > widths[:, None])
    exceptions = np.stack([row * BLOCK + column, rest[row, column]]).astype("<u4")
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        digits = np.unpackbits(rest[own].astype(">u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2)[:, :, 32 - width:]
        packed[starts[own][:, None] + np.arange(int(width) * BLOCK // 8)] = np.packbits(digits.reshape(len(own), -1), axis=1)
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(), "starts": starts.astype("<u4").tobytes(),
            "packed": packed.tobytes(), "exceptions": exceptions.tobytes()}


def unpack(segment: dict[str, bytes], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a segment's blocks from ``first`` up to ``last``, filling included."""
    minima = np.frombuffer(segment["minima"], "<u4")[first:last]
    widths = np.frombuffer(segment["widths"], np.uint8)[first:last]
    starts = np.frombuffer(segment["starts"], "<u4").astype(np.int64)[first:]
    packed = np.frombuffer(segment["packed"], np.uint8)
    rest = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        digits = np.zeros((len(own), BLOCK, 32), np.uint8)
        data = packed[starts[own][:, None] + np.arange(int(width) * BLOCK // 8)]
        digits[:, :, 32 - width:] = np.unpackbits(data, axis=1).reshape(len(own), BLOCK, width)
        rest[own] = np.packbits(digits, axis=2).view(">u4")[:, :, 0]
    at, value = np.frombuffer(segment["exceptions"], "<u4").reshape(2, -1)
    at = at.astype(np.int64) - first * BLOCK
    inside = (at >= 0) & (at < rest.size)
    rest.reshape(-1)[at[inside]] = value[inside]
    return (rest + minima[:, None]).reshape(-1)


def write_token_files(documents: DataFrame, path: str, content: str, end_id: int = END_ID) -> None:
    """Encode texts, end each document with ``end_id`` and write segments to a new folder.

    Documents come in ascending order of doc_id, null first; rows that share an id are in
    the order of their text's hash. A null or empty text is only the end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = word_encoder(shared.value), 0
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                words = split_words(part.column("text"), lower=False)
                ids, count = encoder.encode(words)
                upto = np.concatenate([[0], np.cumsum(count)])[words.first]
                ids = np.insert(ids, upto[1:], end_id)
                rows = {"shard": part.column("shard")[:1], "segment": [segment], "doc_ids": [part.column("doc_id")],
                        "n_tokens": [np.diff(upto) + 1], **{k: [v] for k, v in pack(ids).items()}}
                yield pa.RecordBatch.from_arrays([pa.array(v, t) if isinstance(v, list) else v for v, t in zip(
                    rows.values(), [None, pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 5])], names=list(rows))
                segment += 1

    order = [F.asc_nulls_first("doc_id"), F.asc("tie")]
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("doc_id", "text", F.spark_partition_id().alias("shard"))
     .mapInArrow(encode, _SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids before the document in the whole corpus and
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = segments.select("shard", "segment", size.alias("size"))
    # One row per shard, then one per segment of a shard.
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("total"))
    shards = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("segment")) - F.col("size")
    starts = sizes.withColumn("within", within).join(shards, "shard").select(
        "shard", "segment", (F.col("before") + F.col("within")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {c: batch.column(c)[row].as_py() for c in ("minima", "widths", "starts", "packed", "exceptions")}
                data = memoryview(unpack(segment).astype("<u4").tobytes())
                count = batch.column("n_tokens")[row].values.to_numpy()
                end = np.cumsum(count)
                checks = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((end - count).tolist(), end.tolist())]
                n = len(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("shard")[row].as_py()] * n, pa.int32()),
                     pa.array([batch.column("segment")[row].as_py()] * n, pa.int32()),
                     batch.column("doc_ids")[row].values, pa.array(end - count), pa.array(count), pa.array(checks, pa.int64())],
                    names=["shard", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    rows = segments.mapInArrow(decode, "shard int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (rows.join(starts, ["shard", "segment"])
            .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_round_trip(documents: DataFrame, content: str) -> DataFrame:
    """Write all documents' token ids to a new folder of the shared storage and read them back."""
    path = f"{job_dir(documents.sparkSession, 'token_files')}/tokens"
    write_token_files(documents, path, content)
    return read_token_files(documents.sparkSession, path)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents as found in token files of the whole corpus."""
    return token_file_round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file())
