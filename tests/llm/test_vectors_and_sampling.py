"""Whitening, fingerprints and importance resampling against brute force, on rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import fingerprints, importance, whitening

VECTORS = "vec_id long, embedding array<float>, n string"


# ---------------------------------------------------------------- whitening

def whitened(spark, rows, components=8):
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components).collect()
    return sorted(found, key=lambda r: (r.vec_id, r.component))


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0], [math.nan, 1.0, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0, 1.0], [1.0], []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(100 + i, v, None) for i, v in enumerate(odd)]
    found = whitened(spark, rows, 3)
    grid = np.floor(1024 * vectors.astype(float))
    covariance = np.cov(grid.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    expected = (grid - grid.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([r.whitened for r in found]).reshape(60, 3)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in found[:3]], values[::-1][:3] / values.sum())
    assert found[0].identity_error < 1e-9 and found[0].n == 60
    whole = [[int(x) + whitening.OFFSET for x in v] for v in grid]
    sums = [sum(column) for column in zip(*whole)]
    assert [int(r.deviation) for r in found[::3]] == [sum((60 * x - s) ** 2 for x, s in zip(v, sums)) for v in whole]


def test_whitening_of_equal_eigenvalues_and_flat_dimensions(spark):
    corners = [(i, [x, y, 0.5], None) for i, (x, y) in enumerate([(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0)])]
    found = whitened(spark, corners + corners)
    assert {r.component for r in found} == {1, 2} and len(found) == 16
    assert found[0].identity_error < 1e-12 and found[0].explained == pytest.approx(0.5)


def test_whitening_without_variance(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, [1.0, 2.0], None)] * 3) == [] and whitened(spark, [(1, None, None)]) == []


def test_exact_squares_of_large_numbers():
    rows = np.array([[1 << 50, -3], [-(1 << 50), 7], [12345678901, -1]])
    expected = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(2)] for i in range(2)]
    assert whitening.exact_square(rows).tolist() == expected


def test_polynomial_and_roots(spark):
    # Eigenvalues 0, 3 and 3, with a zero where the reduction wants to divide.
    matrix = np.array([[2, 0, -1, 1], [0, 3, 0, 0], [-1, 0, 2, 1], [1, 0, 1, 2]], object)
    polynomial = whitening.exact_polynomial(spark, matrix)
    assert polynomial == [0, -27, 27, -9, 1]
    assert [Fraction(r, 1 << 160) for r in whitening.largest_roots(polynomial, 8)] == [3, 3, 3]
    vectors = whitening.null_vectors(matrix, 3 << 160, 3)
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(vectors @ matrix.astype(float), 3 * vectors)


# ---------------------------------------------------------------- importance resampling

def checksums(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(run.encode()) for run in runs]


def test_checksums_of_word_runs():
    texts = ["The cat, sat on THE mat", "", "é ß 猫", "a" * 70_000 + " b", "...", "x"]
    crc, text, count = importance.ngram_checksums([t.encode() for t in texts], 3)
    assert Counter(zip(text.tolist(), crc.tolist())) == Counter((i, c) for i, t in enumerate(texts) for c in checksums(t, 3)[1])
    assert count.tolist() == [6, 0, 3, 2, 0, 1]


def test_resampling_matches_brute_force(spark):
    texts = [(i, " ".join(f"w{(i * 7 + j * j) % (30 + i % 5)}" for j in range(i % 37))) for i in range(150)]
    texts += [(200, None), (201, ""), (202, texts[30][1]), (30, texts[30][1]), (None, texts[31][1])]
    target = ["w1 w2 w3 w4", "w1 w1 W5", None]
    documents = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, score int")
    found = importance.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"),
                                percent=20, max_words=2, buckets=50, min_words=10, seed=3).collect()
    corpus = Counter(c % 50 for _, t in texts for c in checksums(t, 2)[1])
    wanted = Counter(c % 50 for t in target for c in checksums(t, 2)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    rows = []
    for doc_id, text in texts:
        words, own = checksums(text, 2)
        h = int(hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % 50] for c in own)
        rows.append((len(words) >= 10, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    drawn = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], r[1] is not None, r[1]))
    drawn = drawn[:len(drawn) * 20 // 100]
    assert sorted(map(str, [tuple(r)[:4] for r in found])) == sorted(str(r[1:]) for r in rows)
    assert [tuple(r)[:4] for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [r[1:] for r in drawn]
    empty = documents.where("false")
    assert importance.resample(empty, empty.select("text")).count() == 0


# ---------------------------------------------------------------- fingerprints

def test_fingerprints_add_and_subtract(spark):
    texts = {"a": "One. Two!\nThree", "b": "Four\r\nfive? One.", "both": "five? One. Three\nOne.\nFour\nTwo!", "none": None, "empty": " \n"}
    df = spark.createDataFrame([*texts.items()], "name string, text string")
    prints = {r.name: r.fingerprint for r in fingerprints.fingerprints(df, ["name"]).collect()}
    row = spark.createDataFrame([(prints["a"], prints["b"], prints["both"])], "a array<smallint>, b array<smallint>, c array<smallint>").select(
        fingerprints.inserted(F.col("a"), F.col("b")), fingerprints.deleted(F.col("c"), F.col("b"))).first()
    assert row[0] == prints["both"] and row[1] == prints["a"]
    assert prints["none"] == prints["empty"] == [0] * fingerprints.WIDTH
    assert len({tuple(p) for p in prints.values()}) == 4


def test_likeness_follows_shared_passages(spark):
    def text(start, end):
        return ". ".join(f"passage number {i}" for i in range(start, end)) + "."
    rows = [(1, text(0, 600), text(0, 600), 2), (2, text(1000, 1600), text(1000, 1450) + " " + text(0, 150), 1),
            (3, text(0, 40), text(20, 60), 9), (4, None, "", 5), (5, "", "x", 4)]
    found = {r.doc_id: r for r in fingerprints.compare_revisions(
        spark.createDataFrame(rows, "doc_id long, text string, revised_text string, other_id long")).collect()}
    assert found[1].near_revised == 1 and found[1].fingerprint == found[1].revised_fingerprint and found[1].near_other < 0.35
    assert found[2].near_revised == pytest.approx(0.75, abs=0.25) and found[3].near_revised == pytest.approx(0.5, abs=0.3)
    assert found[3].near_other is None and found[4].near_revised == found[4].near_other == 1 and found[5].near_revised == 0
    assert len(rows) == len(found)


def test_counts_beyond_the_modulus_wrap(spark):
    repeated = spark.createDataFrame([("x\n" * 70_000,), ("x\n" * (70_000 % (1 << 16)),)], "text string").withColumn("n", F.length("text"))
    found = [r.fingerprint for r in fingerprints.fingerprints(repeated, ["n"]).collect()]
    assert found[0] == found[1]
