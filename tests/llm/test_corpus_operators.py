"""Operators for training corpora against brute force, on rows made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import (decontamination, language, mixing, near_duplicates, nearest, personal_data,
                           repeated_paragraphs, token_files, tokens, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, size int, spans string"


def words(n, seed, syllables=("ba", "ko", "mi", "re", "tu", "sa", "lo", "ne")):
    r = random.Random(seed)
    return ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, repeated and empty rows, nulls, and columns named like results."""
    base = words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), None, "", "  \n", "one", "One two", "😀 ß İ é",
             *[" ".join(words(40 + i, 100 + i)) for i in range(12)], " ".join(words(30_000, 5))]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 3}", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(documents, empty):
    rows = mixing.mix(documents, weight=F.col("source_no") + 1).collect()
    assert len(rows) == documents.count()
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows)
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(documents, weight=F.col("source_no") + 1).collect()))
    assert mixing.mix(empty).count() == 0


def test_mix_of_many_documents(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"))
    found = mixing.mix(docs, preference=1 + F.col("doc_id") % 2).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    total = sum(r["size"] for r in found)
    assert sum(r["target"] for r in found) == pytest.approx(total)
    assert all(abs(r["taken"] - r["target"]) <= 50 for r in found)


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 10.0), ("b", 90, 90.0), (None, 0, 0.0)], "source string, source_size long, weighed_size double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, F.lit(1), 1.0, 3).collect()}
    assert found == {"a": 30.0, "b": 70.0, None: 0.0}


def test_near_duplicates_match_all_pairs(documents, empty):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    sets = {r["doc_id"]: shingles(r["text"]) for r in documents.collect() if r["doc_id"] is not None}
    smallest = {i: min([i, *[j for j, t in sets.items() if s and t and len(s & t) >= 0.8 * len(s | t)]]) for i, s in sets.items()}
    rows = near_duplicates.near_duplicates(documents, shingle_words=4).collect()
    assert len(rows) == documents.count()
    for r in rows:
        if r["doc_id"] is not None:
            i = r["doc_id"]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), smallest[i], smallest[i] == i)
        else:
            assert r["component_id"] is None and r["kept"]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_pipeline_keeps_one_row_of_equal_texts(spark):
    same, other = " ".join(words(60, 1)), " ".join(words(60, 2))
    docs = spark.createDataFrame([(1, same), (1, same), (None, same), (None, same), (1, other), (2, None), (2, None)], "doc_id long, text string")
    kept = [r["text"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [same, other, None, None]))


def test_pipeline_stages_leave_columns_alone(spark, tmp_path):
    """Columns named like those that operators add, through each stage; then the whole pipeline."""
    # Invented texts; "scoundrel" stands for an insult.
    texts = [" ".join([*words(80, 200 + i), *(["scoundrel"] * 4 if i % 5 == 0 else [])]) for i in range(60)] + [None, "", " ".join(words(80, 201))]
    columns = ["doc_id", "text", "source", "size", "score", "spans", "_row", "_rest", "n_hit", "copies"]
    rows = [(i, t, f"s{i % 3}", -7, -1.5, "spans", "row", "rest", -i, "copies") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size int, score double, spans string, _row string, "
                          "_rest string, n_hit int, copies string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", " ".join(words(80, 207)[20:50]))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == columns
        kept[name] = {r["doc_id"] for r in found.collect()}
        assert {tuple(r) for r in found.collect()} <= set(rows)
    assert {60, 61} <= kept["toxicity"] and len(kept["toxicity"] & set(range(0, 60, 5))) <= 3
    assert len({1, 62} & kept["near_duplicates"]) == 1 and kept["decontamination"] == {r[0] for r in rows} - {7}
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_similar_pairs_in_a_boilerplate_crowd(spark):
    """Documents of similarity 0.77 to each other, and 0.82 in pairs."""
    boilerplate, rows = words(177, 1), []
    for i in range(1500):
        both = words(6, 40_000 + i)
        rows += [(2 * i + k, " ".join([*boilerplate, *both, *words(20, 50_000 + 2 * i + k)])) for k in (0, 1)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    similar = {i for i in range(0, 3000, 2) if len(sets[i] & sets[i + 1]) >= 0.8 * len(sets[i] | sets[i + 1])}
    assert len(similar) > 1400 and len(sets[0] & sets[2]) < 0.8 * len(sets[0] | sets[2])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == found[i + 1] for i in similar)


def test_every_link_in_a_crowd_of_shared_clauses(spark, monkeypatch):
    """Contracts put together from one stock of clauses: most are nearly similar to all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 200_000)
    stock, r = [words(12, 70_000 + i) for i in range(300)], random.Random(4)
    texts = [[w for i in sorted(r.sample(range(300), 273)) for w in stock[i]] for _ in range(700)]
    sets = [{hash(tuple(t[i:i + 5])) for i in range(len(t) - 4)} for t in texts]
    place = {h: i for i, h in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(place)), np.float32)
    for i, own in enumerate(sets):
        held[i, [place[h] for h in own]] = 1
    common, size = held @ held.T, held.sum(1)
    component, links = list(range(700)), np.argwhere(100 * common >= 80 * (size[:, None] + size - common))
    for _ in range(20):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert 100 < len(set(component)) < 650
    found = near_duplicates.near_duplicates(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(component))


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_phrases(spark, documents, empty, block_bytes):
    base = words(120, 1)
    items = spark.createDataFrame([("a", " ".join(base[5:30])), ("b", "One, two!"), ("c", None), (None, " ".join(base[50:59])), ("d", "missing")],
                                  "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontamination.decontaminate(documents, items, block_bytes=block_bytes).collect()}
    assert (rows[0]["n_hit"], rows[0]["items"]) == (34, ["a"])
    assert rows[0]["text"][rows[0]["spans"][0]["start"]:rows[0]["spans"][0]["end"]] == " ".join(base[5:30])
    assert (rows[7]["n_hit"], rows[7]["items"], rows[6]["n_hit"], rows[3]["n_words"]) == (2, ["b"], 0, 0)
    assert decontamination.decontaminate(empty, items).count() == 0
    assert decontamination.decontaminate(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passage_is_found_anywhere(spark, empty):
    passage = words(80, 9)
    docs = spark.createDataFrame([(i, " ".join([*words(30 + i, i), *passage, *words(20, 50 + i)])) for i in range(4)] + [(9, None), (10, "short")],
                                 "doc_id long, text string")
    rows = repeated_paragraphs.repeated_paragraphs(docs).collect()
    assert {r["doc_id"] for r in rows} == {0, 1, 2, 3}
    assert {r["doc_id"] for r in rows if r["kept"]} == {0}
    assert repeated_paragraphs.repeated_paragraphs(empty).count() == 0


def test_repeated_passages_are_found_whole(spark):
    """Passages of 51 words amid other text, every second one with its middle word changed."""
    rows, places = [], {}
    for i in range(300):
        passage = words(51, 5000 + i)
        changed = [*passage[:25], "changed", *passage[26:]] if i % 2 else passage
        for k, own in enumerate((passage, changed)):
            before = " ".join(words(40 + i % 17, 10_000 + 2 * i + k)) + " "
            rows.append((2 * i + k, before + " ".join([*own, *words(30, 20_000 + 2 * i + k)])))
            places[2 * i + k] = len(before), len(before) + len(" ".join(own))
    covered = {i: set() for i in places}
    found = repeated_paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in found:
        assert r["kept"] == (r["doc_id"] % 2 == 0)
        covered[r["doc_id"]].update(range(max(r["start"], places[r["doc_id"]][0]), min(r["end"], places[r["doc_id"]][1])))
    assert all(covered.values())
    assert np.mean([len(covered[i]) / (b - a) for i, (a, b) in places.items() if i % 4 < 2]) > 0.9
    assert len({r["group_id"] for r in found}) == sum(r["kept"] for r in found)


@pytest.mark.parametrize("own_words", [4, 7])
def test_similar_texts_meet_among_many_with_a_common_phrase(spark, own_words):
    phrase, rows = words(11, 1), []
    for i in range(3000):
        own = words(own_words, 30_000 + i)
        rows += [(2 * i, " ".join([*phrase, *own])), (2 * i + 1, " ".join([*phrase, *own[:-1], "changed"]))]
    found = repeated_paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("not kept").collect()} >= set(range(1, 6000, 2))


def test_groups_of_similar_paragraphs_are_components(spark):
    """Made-up short texts with changed ends, against the components of all pairs with a Jaccard similarity of 0.8."""
    texts = []
    for i in range(150):
        own = words(9 + i % 7, 60_000 + i, syllables=("ba", "ko", "mi", "re", "tu", "sa", "lo", "ne", "vi", "du", "pa", "he"))
        texts += [own, [*own[:-1], "last"], ["first", *own[1:-1], "last"], [*own[1:], "next"], [*own[:4], "inner", *own[5:]]]
        texts += [[*own, "more"], ["before", *own]] if len(own) < 15 else [own]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    label = list(range(len(texts)))
    for _ in range(4):
        for i in range(len(texts)):
            for j in range(max(0, i - 7), i):
                if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = repeated_paragraphs.repeated_paragraphs(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    groups = {r["group_id"]: r["doc_id"] for r in found if r["kept"]}
    expected, grouped = {(i, x) for i, x in enumerate(label) if label.count(x) > 1}, {(r["doc_id"], groups[r["group_id"]]) for r in found}
    # Shingles are compared by a byte each, so very few pairs just below the threshold are linked too.
    assert expected <= grouped and len(grouped - expected) < len(texts) / 200
    assert all((r["start"], r["end"]) == (0, len(" ".join(texts[r["doc_id"]]))) for r in found) and len(found) == len({r["doc_id"] for r in found})


def test_personal_data(spark, empty):
    text = "é mail a.b@c.de, ip 10.0.0.255 not 1.2.3.999; card 4111 1111 1111 1111 phone +1 (555) 010-9999 x@y.z@q.r"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a" * 200_000 + "@")], "doc_id long, text string")
    rows = {r["doc_id"]: r["base"] for r in personal_data.personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[1]] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("email", "x@y.z")]
    assert rows[2] == rows[3] == rows[4] == []
    assert personal_data.personal_data(empty).count() == 0


def test_tokens_equal_the_library(documents, empty):
    content = tokens.tokenizer_file()
    library = Tokenizer.from_str(content)
    ids = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids for r in documents.collect()}
    counts = tokens.count_tokens(documents, content).collect()
    assert len(counts) == documents.count() and all(r["n_tokens"] == len(ids[r["doc_id"]]) for r in counts)
    rows = sorted(token_files.token_file_round_trip(documents, content).collect(), key=lambda r: r["start"])
    start = 0
    for r in rows:
        own = np.array([*ids[r["doc_id"]], 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert tokens.count_tokens(empty, content).count() == token_files.token_file_round_trip(empty, content).count() == 0


def test_packed_blocks_round_trip():
    r = np.random.default_rng(1)
    for ids in (np.zeros(1), np.arange(256), r.integers(0, 1 << 32, 1000), np.where(r.random(5000) < 0.05, 4_000_000_000, r.integers(0, 99, 5000))):
        segment = token_files.pack(ids.astype(np.uint32))
        assert (token_files.unpack(segment)[:len(ids)] == ids).all()
    assert (token_files.unpack(segment, 3, 5) == ids[768:1280]).all()


def test_toxicity_on_held_out_texts(spark, empty):
    # Invented texts; "scoundrel" and "villain" stand for insults.
    texts = [" ".join([*words(60, i), *(["scoundrel", "you", "villain"] if i % 4 == 0 else []), *words(30, 900 + i)]) for i in range(400)]
    model = toxicity.ToxicityModel([t for i, t in enumerate(texts[:300]) if i % 4 == 0], [t for i, t in enumerate(texts[:300]) if i % 4], 0.25)
    docs = spark.createDataFrame([*enumerate(texts[300:], 300), (1001, None), (1002, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([rows[i]["predicted"] == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert rows[1001]["predicted"] == rows[1002]["predicted"] == 0 and 0 <= rows[1001]["score"] <= 1
    assert toxicity.score_toxicity(empty, toxicity.ToxicityModel([], [], 0.0)).count() == 0


def test_languages_and_their_spans(spark, empty):
    a = {i: words(50, i) for i in range(40)}
    b = {i: words(50, i, ("schu", "eit", "ung", "auf", "zwö")) for i in range(40)}
    model = language.LanguageModel({"aa": [" ".join(a[i]) for i in range(30)], "bb": [" ".join(b[i]) for i in range(30)]})
    mixed = " ".join([*a[35], *b[35], *b[36]])
    docs = spark.createDataFrame([(1, " ".join(a[31])), (2, " ".join(b[31])), (3, mixed), (4, "123 !?"), (5, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(1, 6)] == ["aa", "bb", "bb", "und", "und"]
    assert [s["lang"] for s in rows[3]["lang_spans"]] == ["aa", "bb"]
    assert language.identify_languages(docs, language.LanguageModel({})).where("lang_pred != 'und'").count() == 0
    assert language.identify_languages(empty, model).count() == 0


def test_nearest_equal_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(700, 6))
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), rows[3]]
    whole = nearest.whole_numbers(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"))
    v = np.floor(vectors * 256)
    expected = {(q, k + 1, i, int(v[i] @ v[q])) for q in range(0, 700, 50)
                for k, i in enumerate([i for i in np.lexsort((np.arange(700), -(v @ v[q]))).tolist() if i != q][:5])}
    assert {tuple(x) for x in nearest.top_products(whole, whole.where("vec_id % 50 = 0")).collect()} == expected
    assert nearest.top_products(whole.limit(0), whole.limit(0)).count() == 0


def test_items_digest_matches_its_definition(spark, data_dir):
    rows = decontamination.benchmark_overlap(spark, f"{data_dir}/sf0.001").where("not contaminated").limit(1).collect()
    assert rows[0]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_a_notice_in_every_document_is_in_no_single_group(spark):
    """Made-up documents that share a notice, some twice and some as an unbroken repetition."""
    notice, chant = " ".join(words(40, 7)), " ".join(["la"] * 90)
    rows = [(i, " ".join([*words(30, 50 + i), notice, *words(9, 900 + i), notice if i % 5 == 0 else "", chant if i % 7 == 0 else ""]))
            for i in range(300)] + [(None, notice), (3, notice)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3, "text").persist()
    rows = ["doc_id", "start", "end", "n_words", "kept"]
    grouped, joined = [repeated_paragraphs.repeated_paragraphs(docs, crowd).select(*rows) for crowd in (1 << 40, repeated_paragraphs.CROWD)]
    assert joined.count() > 300 and joined.exceptAll(grouped).isEmpty() and grouped.exceptAll(joined).isEmpty()
    packed = docs.selectExpr("monotonically_increasing_id() AS document", "doc_id", "text").mapInArrow(
        repeated_paragraphs._cut(8, repeated_paragraphs.CROWD), "bucket int, n int, records binary").persist()
    total = packed.agg(F.sum("n")).first()[0]
    largest = packed.where("bucket >= 0").groupBy("bucket").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
    assert packed.where("bucket < 0").count() == 3 and largest < total / 8
    docs.unpersist()
    packed.unpersist()


def test_learned_personal_data(spark):
    """Keys and loosely written numbers among look-alikes. All of them are random and made up for the test."""
    r, rows, planted, decoys = random.Random(3), [], set(), set()
    for i in range(600):
        start = " ".join(words(12, 5000 + i)) + " "
        key, number = "".join(r.choices("0123456789abcdef", k=31)) + "a1", " ".join(str(r.randint(10 ** (n - 1), 10 ** n - 1)) for n in (3, 3, 4))
        lead, value, kind = [("api key: ", key, "secret"), ("tel: ", number, "number"), ("call ", number, "number"), ("password=", key, "secret"),
                             ("the ", f"{words(1, i)[0]}-version-{r.randint(1, 99)}-final", "secret"),
                             ("about ", f"{r.randint(10, 99)}/{r.randint(100, 999)}/{r.randint(100, 999)}", "number")][i % 6]
        rows.append((i, f"{start}{lead}{value} {' '.join(words(5, i))}"))
        (planted if i % 6 < 4 else decoys).add((i, kind, len(start + lead), len(start + lead + value)))
    found = {(d.doc_id, x.kind, x.start, x.end) for d in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect() for x in d.spans}
    right = found & planted
    assert len(right) >= 0.9 * len(planted), len(right) / len(planted)
    assert len(right) >= 0.9 * len(found), len(right) / len(found)


def test_reliable_labelers_are_found_without_labels():
    """Two labelers that mostly agree with a hidden truth, and two that vote at random."""
    r, counts = random.Random(4), {}
    for _ in range(20_000):
        truth = r.random() < 0.3
        votes = tuple(int(truth if r.random() < right else not truth) for right in (0.95, 0.9)) + (int(r.random() < 0.5), int(r.random() < 0.5))
        counts[votes] = counts.get(votes, 0) + 1
    prior, gains = personal_data._learn([{"kind": "k", "votes": v, "traits": v, "n": n} for v, n in counts.items()])["k"]
    added = [table[1] - table[0] for table in gains]
    assert min(added[:2]) > 5 * max(map(abs, added[2:])) and prior < 0
