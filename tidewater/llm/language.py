"""Language identification of texts that may mix languages.

Each word is scored for every language by its letter sequences. A word's script first
narrows the candidates: languages that aren't written in it are out. The Viterbi
algorithm then labels all words of a text at once, with a penalty for each change of
language, so that a word that several languages share takes the language around it.
Runs of equal labels are the text's spans; its own language is the one of most words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import Words, slices, split_words

UNKNOWN = "und"
SWITCH_PENALTY = 12.0
#: Texts per language to learn from, at most.
TEXTS_PER_LANGUAGE = 2000
_SLICE_BYTES = 2 << 20
_BUCKETS = 1 << 16
#: A language is written in a script if at least this share of its words is.
_SCRIPT_SHARE = 0.001
_OUT = -1e4

#: First code point of each script's range; ranges end where the next begins.
_SCRIPTS = {"latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590,
            "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "other": 0x0E80, "latin extended": 0x1E00,
            "greek extended": 0x1F00, "signs": 0x2000, "kana": 0x3040, "bopomofo": 0x3100, "han": 0x3400,
            "hangul": 0xAC00, "rest": 0xD7B0}
_STARTS = np.array(list(_SCRIPTS.values()))
#: Some ranges are one script.
_SCRIPT_OF = np.array([list(_SCRIPTS).index(s.removesuffix(" extended")) for s in _SCRIPTS])

_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _scripts(words: Words) -> np.ndarray:
    """Script of each word's first non-ASCII letter; Latin if it has none."""
    lead = np.flatnonzero(words.data >= 0xC2)
    lead = lead[lead + 2 < len(words.data)]
    a, b, c = (words.data[lead + k].astype(np.int64) for k in range(3))
    code = np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, 0x10FFFF))
    out = np.zeros(len(words.start), np.int64)
    word = np.searchsorted(words.start, lead, side="right") - 1
    out[word[::-1]] = _SCRIPT_OF[np.searchsorted(_STARTS, code, side="right") - 1][::-1]
    return out


def _grams(words: Words) -> np.ndarray:
    """Bucket of the four letters from each byte on; everything but letters is a space."""
    letters = np.concatenate([_LETTER[words.data], np.full(4, 32, np.uint32)])
    n = len(words.data)
    four = letters[:n] | letters[1:n + 1] << 8 | letters[2:n + 2] << 16 | letters[3:n + 3] << 24
    return four * np.uint32(2654435761) >> np.uint32(16)


class LanguageModel:
    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        counts = np.zeros((_BUCKETS, len(self.languages)))
        self.written = np.zeros((len(_SCRIPTS), len(self.languages)), bool)
        for i, language in enumerate(self.languages):
            batch = pa.record_batch({"text": pa.array(samples[language], pa.string())})
            scripts = np.zeros(len(_SCRIPTS))
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                counts[:, i] += np.bincount(_grams(words), minlength=_BUCKETS)
                scripts += np.bincount(_scripts(words), minlength=len(_SCRIPTS))
            self.written[:, i] = scripts >= max(1, _SCRIPT_SHARE * scripts.sum())
        chance = (counts + 0.5) / (counts.sum(0) + 0.5 * _BUCKETS)
        self.gains = np.log(chance) - np.log(chance).mean(1, keepdims=True)

    def word_scores(self, words: Words) -> np.ndarray:
        grams, out = _grams(words), np.empty((len(words.start), len(self.languages)))
        begin = np.maximum(words.start - 1, 0)  # the space before counts
        for i in range(len(self.languages)):
            total = np.concatenate([[0.0], np.cumsum(self.gains[grams, i])])
            out[:, i] = total[words.end] - total[begin]
        written = self.written[_scripts(words)]
        return out + np.where(written | ~written.any(1, keepdims=True), 0.0, _OUT)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best label of each word, by Viterbi over all texts side by side."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    total = np.zeros((len(order), scores.shape[1]))
    #: The label of the word before, if this word's label is the given one.
    before = np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(active):
        now = total[:n]
        best = now.argmax(1)
        other = now[np.arange(n), best][:, None] - penalty
        before[begin[:n] + step] = np.where(now >= other, same, best[:, None])
        total[:n] = np.maximum(now, other) + scores[begin[:n] + step]
    label = total.argmax(1)
    out = np.empty(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        word = begin[:n] + step
        out[word] = label[:n]
        label[:n] = before[word, label[:n]]
    return out


def _identified(part: pa.RecordBatch, model: LanguageModel) -> list[pa.Array]:
    if not model.languages:
        return [pa.nulls(part.num_rows, pa.string()), pa.nulls(part.num_rows, pa.float64()),
                pa.nulls(part.num_rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))]
    words = split_words(part.column("text"))
    label, text = label_words(model.word_scores(words), words.first), words.text
    votes = np.zeros((part.num_rows, len(model.languages)))
    np.add.at(votes, (text, label), 1)
    names = np.array([*model.languages, None], object)
    best = votes.argmax(1)
    best[votes.sum(1) == 0] = -1
    start, end = words.characters()
    new = np.ones(len(label), bool)
    new[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(label))[:len(opens)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(start[opens], pa.int32()), pa.array(end[closes], pa.int32()), pa.array(names[label[opens]], pa.string())],
        ["start", "end", "lang"])
    edges = np.searchsorted(text[opens], np.arange(part.num_rows + 1))
    return [pa.array(names[best], pa.string()), pa.array(votes.max(1) / np.maximum(1, votes.sum(1))),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans)]


_FOUND = {"lang_pred": "string", "lang_score": "double",
          "lang_spans": "array<struct<start: int, end: int, lang: string>>"}


def train(documents: DataFrame) -> LanguageModel:
    """Learn from the documents' ``text`` and ``lang``; rows that lack either are ignored.

    At most TEXTS_PER_LANGUAGE texts of each language are used, picked by a hash.
    """
    known = documents.select("text", "lang").where("text is not null and lang is not null")
    samples = {}
    for row in known.groupBy("lang").count().collect():
        share = min(1.0, 1.5 * TEXTS_PER_LANGUAGE / row["count"])
        mark = F.xxhash64("text")
        picked = (known.where((F.col("lang") == row["lang"]) & (F.pmod(mark, F.lit(1 << 20)) < int(share * (1 << 20))))
                  .select("text", mark.alias("mark")).distinct().orderBy("mark", "text").limit(TEXTS_PER_LANGUAGE).collect())
        samples[row["lang"]] = [r["text"] for r in picked]
    return LanguageModel(samples)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (its share of the words) and ``lang_spans``.

    Spans have start and end character and language. Columns of these names are
    replaced. Texts that are null or have no letter are ``und`` with score 0 and no
    spans, as are all texts if nothing was learnt.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = documents.drop(*_FOUND).withColumn("text", F.col("text").cast("string"))
    schema = rest.withColumns({c: F.lit(None).cast(kind) for c, kind in _FOUND.items()}).schema

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, *_identified(part, shared.value)],
                                                 names=[*part.schema.names, *_FOUND])

    letters = F.col("text").rlike(r"\p{L}") & F.col("lang_pred").isNotNull()
    named = rest.mapInArrow(identify, schema)
    return (named.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(letters, F.col("lang_score")).otherwise(0.0))
            .withColumn("lang_spans", F.when(letters, F.col("lang_spans")).otherwise(F.slice("lang_spans", 1, 0))))


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their ids; nothing is learnt from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(documents.where(~held_out()))
    return (identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
