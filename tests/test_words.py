"""Tokenizing and word counts against a plain-Python model."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import tokens
from tidewater.plans import words


def model_tokens(value):
    lowered = value.lower()
    trimmed = lowered.rstrip(" ")
    if value != "" and trimmed == "":
        return []
    return trimmed.split(" ")


def spark_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.t for r in df.select(tokens(F.col("v")).alias("t")).collect()]


EDGE_LINES = ["A b a", "a  b", " a", "a  ", "", "  ", "a\nb", "a, b.", "a\tb",
              "İstanbul ΟΔΟΣ", "x　y", "Straße ﬁne", "é é"]


def test_token_edge_cases(spark):
    got = spark_tokens(spark, EDGE_LINES + [None])
    assert got[:-1] == [model_tokens(v) for v in EDGE_LINES]
    assert got[-1] is None
    assert got[0] == ["a", "b", "a"]
    assert got[1] == ["a", "", "b"]
    assert got[3] == ["a"]
    assert got[4] == [""]
    assert got[5] == []
    assert got[9] == ["i̇stanbul", "οδος"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aB Σς İı\t\n.,ß")), max_size=12), min_size=1, max_size=8))
def test_tokens_property(spark, values):
    assert spark_tokens(spark, values) == [model_tokens(v) for v in values]


def _model_counts(source):
    table = pq.read_table(os.path.join(source, "line_records.parquet")).to_pandas()
    table = table.drop_duplicates(["topic", "partition", "offset"])
    counts = collections.Counter()
    for v in table["value"].dropna():
        counts.update(model_tokens(v))
    return table, counts


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_word_family(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    table, counts = _model_counts(source)
    got = {r.word: r.cnt for r in words.word_count(spark, source).collect()}
    assert got == dict(counts)
    assert sum(got.values()) == sum(len(model_tokens(v)) for v in table["value"].dropna())

    top = words.word_top_k(spark, source).orderBy("rank").collect()
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:100]
    assert [(r.word, r.cnt) for r in top] == expected
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))

    published = {r.key: r.value_hex for r in words.word_count_publish(spark, source).collect()}
    assert published == {w: f"{c:016X}" for w, c in counts.items()}

    total = sum(counts.values())
    hh = {r.word: r.est_cnt for r in words.heavy_hitter_words_approx(spark, source).collect()}
    assert all(w in hh for w, c in counts.items() if c >= 0.001 * total)
    assert all(counts[w] >= 0.0005 * total and abs(counts[w] - c) <= 0.0005 * total for w, c in hh.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_positions_hours_and_changelog(spark, data_dir, dataset):
    source = os.path.join(data_dir, dataset)
    table = pq.read_table(os.path.join(source, "line_records.parquet")).to_pandas()
    table = table.drop_duplicates(["topic", "partition", "offset"]).dropna(subset=["value"])
    want_tokens = sorted((int(r.partition), int(r.offset), i, t)
                         for r in table.itertuples() for i, t in enumerate(model_tokens(r.value)))
    got_tokens = sorted(tuple(r) for r in words.tokenize_lines(spark, source).collect())
    assert got_tokens == want_tokens

    hourly = collections.Counter()
    for r in table.itertuples():
        hour = r.timestamp.floor("h").tz_convert("UTC").tz_localize(None)
        for t in model_tokens(r.value):
            hourly[(t, hour)] += 1
    got_hourly = {(r.word, r.window_start): r.cnt for r in words.word_count_hourly(spark, source).toPandas().itertuples()}
    assert got_hourly == dict(hourly)

    running = collections.Counter()
    want_changelog = {}
    for (w, h), c in sorted(hourly.items(), key=lambda kv: kv[0][1]):
        running[w] += c
        want_changelog[(w, h)] = running[w]
    got_changelog = {(r.word, r.hour_start): r.cnt for r in words.word_count_changelog(spark, source).toPandas().itertuples()}
    assert got_changelog == want_changelog


def test_distinct_words_within_error(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(source, "line_records.parquet")).to_pandas()
    table = table.drop_duplicates(["topic", "partition", "offset"]).dropna(subset=["value"])
    per_day = collections.defaultdict(set)
    tokens_per_day = collections.Counter()
    for r in table.itertuples():
        day = r.timestamp.tz_convert("UTC").date()
        toks = model_tokens(r.value)
        per_day[day].update(toks)
        tokens_per_day[day] += len(toks)
    got = {r.day: (r.words, r.tokens) for r in words.distinct_words_approx(spark, source).collect()}
    assert set(got) == {d for d in per_day if tokens_per_day[d] > 0}
    for day, (approx, n) in got.items():
        assert n == tokens_per_day[day]
        assert abs(approx - len(per_day[day])) <= 0.05 * len(per_day[day])
