"""Personal data in texts: fixed patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that follow fixed patterns are
always reported. Beyond them there are candidates without a safe pattern: key-like strings
and loosely written numbers. Several labelers vote on each candidate, by its form, by a
gazetteer of words near it and by the characters around it. Nobody has labelled any:
expectation-maximisation finds how reliable each labeler is from how they agree, and the
labels it implies train a naive Bayes classifier over votes and form that decides.

All work on texts is done with SQL functions. Only a table of vote counts, whose number of
rows is bounded by the number of possible votes and forms, is read by the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import job_dir, materialize

# Java patterns. A search may only start where a run of the first characters does, or where
# the last match ended, and possessive repeats never go back: long runs stay linear.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
    "number": r"(?<![0-9A-Za-z.,+-])\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,6}(?![0-9A-Za-z])",
}
#: Words near a candidate that speak for it.
GAZETTEER = ("account", "api", "auth", "bearer", "call", "contact", "fax", "iban", "key", "mobile", "passport",
             "password", "phone", "secret", "ssn", "tel", "token")
_NEAR = 24
_LEAST_PROBABILITY = 0.9
_SPAN = "array<struct<kind: string, start: long, end: long>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match of a fixed pattern must fulfil besides."""
    def valid(x: Column) -> Column:
        digits = _digits(x["value"])
        if kind == "ip":
            return F.forall(F.split(x["value"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "")
                            .rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
        if kind == "card":
            return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
        return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)
    return valid


def _located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Replace ``text`` by a column per kind: matches with place, value and surroundings.

    SQL functions give matches without places, which follow from the lengths of the
    pieces between them.
    """
    kept = [c for c in texts.columns if c != "text"]
    texts = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_values") for k, p in patterns.items()])
    texts = texts.select(*kept, *[f"{k}_values" for k in patterns], *[
        F.when(F.size(f"{k}_values") > 0, F.split("text", p, -1)).alias(f"{k}_pieces") for k, p in patterns.items()])
    ends = {k: F.aggregate(F.arrays_zip(F.col(f"{k}_pieces").alias("p"), F.col(f"{k}_values").alias("v")), F.array(F.lit(0)),
                           lambda done, x: F.array_append(done, F.element_at(done, -1) + F.length(x["p"]) + F.coalesce(F.length(x["v"]), F.lit(0))))
            for k in patterns}
    texts = texts.withColumns({f"{k}_ends": e for k, e in ends.items()})

    def spans(k: str) -> Column:
        return F.transform(f"{k}_values", lambda value, i: F.struct(
            F.lit(k).alias("kind"), (F.get(f"{k}_ends", i + 1) - F.length(value)).cast("long").alias("start"),
            F.get(f"{k}_ends", i + 1).cast("long").alias("end"), value.alias("value"),
            F.lower(F.right(F.get(f"{k}_pieces", i), F.lit(_NEAR))).alias("before"),
            F.left(F.get(f"{k}_pieces", i + 1), F.lit(1)).alias("after")))
    return texts.select(*kept, *[spans(k).alias(k) for k in patterns])


def _votes(x: Column) -> list[Column]:
    """The labelers: form, gazetteer, and two on the context."""
    digits = F.length(_digits(x["value"]))
    form = F.when(x["kind"] == "secret", x["value"].rlike("^([0-9a-f]{32,}|[0-9A-F]{32,}|[A-Za-z]{2,6}[_-][A-Za-z0-9_-]{16,})$")).otherwise(digits.between(9, 12))
    return [form, x["before"].rlike(r"(^|[^a-z])(" + "|".join(GAZETTEER) + r")([^a-z]|$)"),
            x["before"].rlike(r"[=:]\s*[\"']?$"), x["before"].rlike(r"[\"'(<]$") & x["after"].rlike(r"^[\"')>]")]


def _form(x: Column) -> list[Column]:
    """Coarse traits of a candidate for the classifier."""
    n = F.length(x["value"])
    return [F.least(F.floor(n / 8), F.lit(6)), F.floor(F.length(_digits(x["value"])) * 4 / n)]


def _learn(rows: list) -> dict[str, tuple[float, list[dict[str, float]]]]:
    """For each kind the log odds of a hit, and those that each value of each trait adds.

    Expectation-maximisation for labelers that err independently, starting from the
    majority; the classes' trait frequencies then follow from the implied labels.
    """
    model = {}
    for kind in sorted({r["kind"] for r in rows}):
        own = [(r["traits"], r["votes"], r["n"]) for r in rows if r["kind"] == kind]
        size = len(own[0][1])
        hit = [(0.5 + sum(v)) / (1 + size) for _, v, _ in own]
        for _ in range(50):
            weight = [sum(n * h for (_, _, n), h in zip(own, hit)), sum(n * (1 - h) for (_, _, n), h in zip(own, hit))]
            rate = [[(1 + sum(n * (h if c == 0 else 1 - h) * v[j] for (_, v, n), h in zip(own, hit))) / (2 + weight[c])
                     for j in range(size)] for c in (0, 1)]
            # A labeler is never taken to speak against what it votes for.
            rate[0] = [max(a, b) for a, b in zip(*rate)]
            hit = []
            for _, v, _ in own:
                odds = math.log((1 + weight[0]) / (1 + weight[1])) + sum(
                    math.log(a / b) if x else math.log((1 - a) / (1 - b)) for a, b, x in zip(*rate, v))
                hit.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
        counts: list[dict] = [defaultdict(lambda: [0.5, 0.5]) for _ in own[0][0]]
        for (traits, _, n), h in zip(own, hit):
            for table, value in zip(counts, traits):
                table[value][0] += n * h
                table[value][1] += n * (1 - h)
        prior = math.log((1 + weight[0]) / (1 + weight[1]))
        model[kind] = prior, [{value: math.log(a / b) - prior for value, (a, b) in table.items()} for table in counts]
    return model


def personal_data(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans``, arrays of ``kind, start, end`` in characters, end exclusive.

    ``base`` has the fixed kinds email, ip, card and phone; ``spans`` has these and the
    accepted candidates (secret, number), which never overlap them. Both are sorted by
    start, then kind in this order. Null and empty texts have none. ``text`` itself is
    left out of the result; columns named ``base`` and ``spans`` are replaced.
    """
    folder = job_dir(documents.sparkSession, "personal_data")
    rest = documents.drop("base", "spans", "text")
    texts = documents.select(F.struct(*rest.columns).alias("_row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = _located(texts, {**_PATTERNS, **_CANDIDATES})
    number = F.create_map(*[F.lit(x) for i, k in enumerate([*_PATTERNS, *_CANDIDATES]) for x in (k, i)])

    def sorted_spans(spans: Column) -> Column:
        keyed = F.transform(spans, lambda x: F.struct(x["start"], F.get(F.map_values(number), number[x["kind"]]), x["kind"], x["end"]))
        return F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).cast(_SPAN)

    base = F.concat(*[F.filter(k, _valid(k)) for k in _PATTERNS])
    found = found.withColumn("base", sorted_spans(base))
    free = F.filter(F.concat(*_CANDIDATES), lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    voted = F.transform(free, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        F.array(*[v.cast("int") for v in _votes(x)]).alias("votes"),
        F.array(*[v.cast("int") for v in (*_votes(x), *_form(x))]).alias("traits")))
    found = materialize(found.select("_row", "base", voted.alias("candidates")), f"{folder}/found")
    model = _learn(found.select(F.explode("candidates").alias("x")).groupBy("x.kind", "x.votes", "x.traits")
                   .agg(F.count(F.lit(1)).alias("n")).collect())

    def likely(x: Column) -> Column:
        odds = F.lit(-100.0)
        for kind, (prior, tables) in model.items():
            gains = [F.coalesce(F.create_map(*[F.lit(y) for pair in table.items() for y in pair])[x["traits"][i]], F.lit(0.0))
                     for i, table in enumerate(tables)]
            odds = F.when(x["kind"] == kind, reduce(lambda a, b: a + b, gains, F.lit(prior))).otherwise(odds)
        return odds >= math.log(_LEAST_PROBABILITY / (1 - _LEAST_PROBABILITY))

    added = F.transform(F.filter("candidates", likely), lambda x: F.struct(x["kind"], x["start"], x["end"])).cast(_SPAN)
    return found.select("_row.*", "base", sorted_spans(F.concat("base", added)).alias("spans"))


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the fixed kinds and all spans."""
    found = personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("base", _is(k))).cast("long").alias(f"n_{k}") for k in _PATTERNS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
