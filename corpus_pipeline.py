"""Prepare a training corpus from raw documents, stage by stage.

``run`` takes the documents of a folder through all stages: toxic documents go, one
document of each group of near-duplicates stays, documents that hold benchmark text go,
sources are mixed to target weights, and what is left is written as token files. Each
stage is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import decontaminate
from tidewater.llm.mixing import mix
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.token_files import token_file_round_trip
from tidewater.llm.tokens import tokenizer_file
from tidewater.llm.toxicity import score_toxicity, train
from tidewater.session import job_dir, materialize


#: The columns that stages work with.
_USED = ["doc_id", "source", "text"]


def _set_apart(docs: DataFrame) -> DataFrame:
    """Documents with all columns that no stage uses in one, so that operators can't replace them."""
    rest = [F.col(c) for c in docs.columns if c not in _USED]
    return docs.select(*[c for c in docs.columns if c in _USED], F.struct(F.lit(True).alias("_set_apart"), *rest).alias("_rest"))


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in _USED else F.col("_rest")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that aren't predicted toxic, by a model of the folder's labels.

    Null and empty texts aren't toxic. All columns stay as they are, whatever their names.
    """
    model = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return _put_back(score_toxicity(_set_apart(docs), model).where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first row of each group, whatever its doc_id.

    Null and empty texts are like no other and stay, repeated or not. All columns stay as
    they are, whatever their names.
    """
    # Stored, so that each row has the same key whenever it is read.
    rows = materialize(_set_apart(docs).withColumn("_row", F.monotonically_increasing_id()), f"{job_dir(spark, 'corpus_rows')}/rows")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = rows.join(found.where(~F.col("kept")).select(F.col("doc_id").alias("_row")), "_row", "left_anti")
    return _put_back(kept, docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that hold no phrase of the folder's benchmark.

    Null and empty texts hold none. All columns stay as they are, whatever their names.
    """
    found = decontaminate(_set_apart(docs), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return _put_back(found.where("n_hit = 0"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring sources to weights of 1, 2 and 3 in turn; a document taken n times is n rows.

    Null and empty texts have no words and are taken as often as their source's certain
    copies. A null source is a source. All columns stay as they are, whatever their names.
    """
    mixed = mix(_set_apart(docs), weight=F.col("source_no") % 3 + 1).where("copies > 0")
    return _put_back(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files and return their documents: ``doc_id, start, n_tokens, ids_crc32``.

    A null or empty text is only an end mark. Other columns aren't stored.
    """
    return token_file_round_trip(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"{folder}/{name}")
    return docs
