"""Toxicity by compression distance.

A window of a few words is compressed twice with zstandard: with a dictionary of
ordinary text, and with one that adds what toxic text has and ordinary text lacks.
Ordinary windows gain nothing from the second; insults do, inflected or within longer
words too. How often and how much a text's windows gain is turned into a probability by
a logistic calibration, fitted on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import shingles, split_words

WINDOW_WORDS = 24
#: Labelled texts of each class used for training, at most.
TOXIC_TEXTS, ORDINARY_TEXTS = 1500, 3000
#: Words in the dictionary of ordinary text.
_ORDINARY_WORDS = 8000
#: Toxic text is told by pieces of 8 bytes in so many toxic texts and this share of them, so many times likelier there.
_LEAST_TEXTS, _LEAST_SHARE, _LEAST_RATIO = 4, 0.02, 20
_STEPS = np.arange(1, 7)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of 8 bytes, each as one integer, and the number of texts that hold them."""
    own = []
    for text in texts:
        data = np.frombuffer(b" " + b" ".join(_words(text)) + b" " * 8, np.uint8)
        own.append(np.unique(np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8")))
    return np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0, "<u8"), np.zeros(0, int))


def _different(texts: list[str]) -> list[str]:
    """Texts without copies and near copies, whose chance wording would pass for a mark of their class."""
    out, seen = [], set()
    for at in range(0, len(texts), 500):
        part = texts[at:at + 500]
        hashes, text = shingles(split_words(pa.array(part, pa.string())), 5)
        least = np.full((3, len(part)), np.iinfo(np.uint64).max, np.uint64)
        for i, seed in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
            np.minimum.at(least[i], text, hashes * np.uint64(seed))
        for one, marks in zip(part, least.T.tolist()):
            if seen.isdisjoint(marks):
                out.append(one)
            seen.update(marks)
    return out


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionaries of ordinary text, and of the same with what only toxic text has."""
    piece, count = _pieces(toxic)
    other, other_count = _pieces(ordinary)
    elsewhere = np.zeros(len(piece))
    _, at, there = np.intersect1d(piece, other, assume_unique=True, return_indices=True)
    elsewhere[at] = other_count[there]
    telling = ((count >= max(_LEAST_TEXTS, _LEAST_SHARE * len(toxic)))
               & (count * max(1, len(ordinary)) >= _LEAST_RATIO * len(toxic) * (elsewhere + 0.5)))
    # The end of a dictionary is the cheapest to refer to, so what is frequent comes last.
    order = np.argsort(count[telling], kind="stable")
    frequent = Counter(w for text in ordinary for w in set(_words(text))).most_common(_ORDINARY_WORDS)
    common = b" " + b" ".join(w for w, _ in reversed(frequent)) + b" " * 8
    return common, piece[telling][order].tobytes() + common


class ToxicityModel:
    def __init__(self, toxic: list[str], ordinary: list[str], toxic_rate: float):
        """Learn from texts of both classes; ``toxic_rate`` is the share of toxic texts where the model is used.

        Each half of the texts calibrates the dictionaries of the other half; those that
        are kept are of all texts.
        """
        toxic, ordinary = _different(toxic), _different(ordinary)
        found, label = [], []
        for own, other in ((0, 1), (1, 0)):
            self.dictionaries = _dictionaries(toxic[own::2], ordinary[own::2])
            found.append(self.features(toxic[other::2] + ordinary[other::2]))
            label += [1.0] * len(toxic[other::2]) + [0.0] * len(ordinary[other::2])
        self.weights = _logistic(np.concatenate(found), np.array(label), toxic_rate)
        self.dictionaries = _dictionaries(toxic, ordinary)

    def features(self, texts: list[str | None]) -> np.ndarray:
        # Larger tables than the level's own: what a dictionary holds must be found.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=64, dict_size=len(self.dictionaries[1]), min_match=4, hash_log=17, chain_log=17, search_log=8,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
        compress = []
        for data in self.dictionaries:
            own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=parameters)
            compress.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=own).compress)
        ordinary, toxic = compress
        out = np.zeros((len(texts), 2 * len(_STEPS) + 1))
        for i, text in enumerate(texts):
            words = _words(text)
            windows = [b" " + b" ".join(words[k:k + WINDOW_WORDS]) + b" " for k in range(0, len(words), WINDOW_WORDS)]
            gain = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows] or [0])
            reach = (gain[:, None] >= _STEPS).sum(0)
            out[i] = [*np.log1p(reach), *np.sqrt(reach / len(gain)), 1]
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray, rate: float) -> np.ndarray:
    """Ridge logistic regression by Newton steps, with the classes weighted to ``rate``."""
    share = y.mean() if len(y) else 0.0
    if share in (0.0, 1.0):
        return np.append(np.zeros(x.shape[1] - 1), 10.0 if share else -10.0)
    weight = np.where(y == 1, rate / share, (1 - rate) / (1 - share))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - 0.1 * w)
    return w


def train(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Train on the labelled documents for which ``learn_from``, over ``doc_id``, holds.

    At most TOXIC_TEXTS and ORDINARY_TEXTS different texts are used, picked by a hash of
    the text, whatever the tables' sizes. Labels other than 0 and 1 and null texts are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    if learn_from is not None:
        known = known.where(learn_from)
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = documents.select("doc_id", "text").where("text is not null").join(known, "doc_id")
    picked = {}
    for label, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS)):
        # A share a little above what is needed, so that few texts travel to be ordered.
        share = min(1.0, 1.5 * most / max(1, count.get(label, 0)))
        mark = F.xxhash64("text")
        rows = (texts.where((F.col("toxic") == label) & (F.pmod(mark, F.lit(1 << 20)) < int(share * (1 << 20))))
                .select("text", mark.alias("mark")).distinct().orderBy("mark", "text").limit(most).collect())
        picked[label] = [r["text"] for r in rows]
    return ToxicityModel(picked[1], picked[0], count.get(1, 0) / max(1, sum(count.values())))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted`` (1 from 0.5 on).

    Columns of these names are replaced. A null or empty text gets the score of a text
    in which nothing is toxic.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(shared.value.score(part.tolist()))

    return (documents.withColumn("score", score(F.col("text").cast("string")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out() -> Column:
    """A fifth of all documents, by a checksum of their ids; no label of theirs is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out())
    return (score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
