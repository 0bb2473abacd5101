"""Fingerprints of documents that can be compared, added and taken apart.

A fingerprint is a homomorphic hash of a document's passages: each passage is hashed to a
wide vector of ones and minus ones, and the vectors are summed modulo 2 ** 16. So the order
of passages doesn't matter, and a passage is inserted or deleted by adding or subtracting
its vector, without the rest of the text. Two different collections of passages have equal
sums only by a chance of about 2 ** -128.

The same sums also tell how alike two texts are. Vectors of different passages are as good
as orthogonal, so the product of two sums estimates how many passages both texts hold.

The sums are a plain grouped aggregate, so tasks add up what they read and only finished
vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

#: Entries of a fingerprint, one for each bit of two 64-bit hashes.
WIDTH = 128
_MODULUS = 1 << 16
#: Passages end at line breaks and after sentences.
PASSAGE_END = r"(?<=[.!?;:…。！？])\s+|\s*[\r\n]+\s*"
_LOW = (1 << 32) - 1


def _wrapped(x: Column) -> Column:
    """A sum modulo 2 ** 16, as a signed number."""
    return (F.pmod(x + _MODULUS // 2, F.lit(_MODULUS)) - _MODULUS // 2).cast("smallint")


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row for each value of ``keys``, with its ``fingerprint``: an array of small integers.

    Texts that share a key are one document, whose passages are taken together. Null keys
    are a value too. Null and empty texts have no passages; a document of such has only zeros.
    """
    passages = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), PASSAGE_END)).alias("_passage"))
    present = F.col("_passage") != ""
    # Never null, which keeps the generated code of the sums short enough to be compiled.
    hashed = passages.select(*keys, F.when(present, 1).otherwise(0).alias("_one"),
                             F.when(present, F.xxhash64("_passage")).otherwise(0).alias("_a"),
                             F.when(present, F.xxhash64("_passage", F.lit(1))).otherwise(0).alias("_b"))
    # A number holds two counts: how often the bits i and i + 32 are set.
    counts = [F.sum(F.shiftright(c, i).bitwiseAND((1 << 32) + 1)) for c in ("_a", "_b") for i in range(32)]
    summed = hashed.groupBy(*keys).agg(F.sum("_one").alias("_n"), F.array(*counts).alias("_ones"))
    return summed.select(*keys, F.concat(
        F.transform("_ones", lambda t: _wrapped(2 * t.bitwiseAND(_LOW) - F.col("_n"))),
        F.transform("_ones", lambda t: _wrapped(2 * F.shiftright(t, 32) - F.col("_n")))).alias("fingerprint"))


def inserted(a: Column, b: Column) -> Column:
    """Fingerprint of the passages of two fingerprints together."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") + y))


def deleted(a: Column, b: Column) -> Column:
    """Fingerprint ``a`` without the passages of fingerprint ``b``."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") - y))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of passages that two documents have in common, from 0 to 1.

    Exactly 1 for equal fingerprints. The standard error is a tenth at most.
    """
    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("long") * q), F.lit(0).cast("long"), lambda s, p: s + p)

    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), 2 * product(a, b) / (product(a, a) + product(b, b))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in Base64."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(_MODULUS))), 4, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def compare_revisions(documents: DataFrame) -> DataFrame:
    """Compare each document with its revision and with another document.

    Takes ``doc_id, text, revised_text, other_id``; other columns are ignored. Returns one
    row for each ``doc_id`` and ``other_id``: the fingerprints of both texts in Base64 and the
    likenesses ``near_revised`` and ``near_other``. Null texts count as empty, and two empty
    texts are alike. Rows that share both ids are one document, as in ``fingerprints``.
    ``near_other`` is null if no document has that id.
    """
    ids = [F.col(c).cast("long").alias(c) for c in ("doc_id", "other_id")]
    both = documents.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(i).alias("revised"), F.col(c).alias("text")) for i, c in enumerate(("text", "revised_text"))])).alias("_v"))
    prints = fingerprints(both.select("doc_id", "other_id", "_v.*"), ["doc_id", "other_id", "revised"])
    prints = materialize(prints.groupBy("doc_id", "other_id").agg(*[
        F.max(F.when(F.col("revised") == i, F.col("fingerprint"))).alias(c) for i, c in enumerate(("own", "new"))]),
        f"{job_dir(documents.sparkSession, 'fingerprints')}/prints")
    others = prints.groupBy(F.col("doc_id").alias("other_id")).agg(F.max("own").alias("other"))
    return prints.join(others, "other_id", "left").select(
        "doc_id", "other_id", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("new")).alias("revised_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_revised"), likeness(F.col("own"), F.col("other")).alias("near_other"))
