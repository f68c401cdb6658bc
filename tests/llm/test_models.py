"""Near-duplicates, search, language and document scores against brute force and held-out rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import document_scores, language_id, near_duplicates, vector_search
from panelcraft.llm.components import connected_components
from panelcraft.llm.lattice import Lattice

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(1, 1), (160, 7), (None, 3)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == smallest_reachable({i for link in real for i in link}, real)


@pytest.mark.parametrize("tile", [near_duplicates.TILE_SHINGLES, 3_000])
def test_groups_equal_brute_force(docs, rows, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(set(expected.values())) < len(sets)
    found = near_duplicates.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_no_documents_have_no_groups(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    data = rng.integers(-9, 9, (700, 6))
    data[100:300] = data[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(9_000, None), (None, [1] * 6), (9_020, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 10 = 0")
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_inner_products(queries, vectors, 7).collect())
    expected = []
    for q in range(0, 700, 10):
        best = sorted((-int(data[q] @ data[i]), i) for i in range(700) if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected
    assert vector_search.top_inner_products(queries.where("false"), vectors).count() == 0


@pytest.mark.parametrize("low, high", [(1, 9), (10**8, 2 * 10**8)])
def test_search_ranks_every_row_of_a_repeated_id(spark, monkeypatch, low, high):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 30)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 4)
    data = np.random.default_rng(3).integers(low, high, (100, 5))
    rows = [(i, data[i].tolist()) for i in [*range(100), *range(0, 100, 3)]]  # the larger scores need more than a double holds
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(tuple(r) for r in vector_search.top_inner_products(vectors.where("vec_id % 10 = 0"), vectors, 7).collect())
    expected = []
    for q in range(0, 100, 10):
        best = sorted((-int(data[q] @ data[i]), i) for i, _ in rows if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == expected


def test_languages_of_held_out_documents(docs, rows):
    found = {r.doc_id: r for r in language_id.identify(docs, training=F.col("doc_id") % 2 == 0).collect()}
    for doc_id, text, lang, *_ in rows:
        r = found[doc_id]
        assert 0 <= r.score <= 1
        if not re.search(r"[^\W\d_]", text or ""):
            assert (r.lang_pred, r.rejected) == ("und", True)
        elif len(text) > 50 and doc_id < rows[-10][0]:  # the last ten rows are in no language
            assert (r.lang_pred, r.rejected) == (lang, False)


def test_long_documents_leave_room_in_the_sample(spark):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.repeat(F.lit("word "), F.when(F.col("id") % 3 == 0, 250_000).otherwise(100).cast("int")).alias("text"))
    sizes = [r.n for r in language_id.labelled_sample(docs, F.lit(True), "doc_id", "text", "lang").select(
        F.length("text").alias("n")).collect()]
    assert sizes.count(500) == 200 and len(sizes) == 201


def test_languages_without_labels(docs, no_docs):
    assert language_id.identify(no_docs).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, training=F.lit(False)).select("lang_pred").collect()} == {"und"}


def test_noise_is_rejected():
    rng = random.Random(9)
    texts = ["the cat and the dog went over the hill to see the " + rng.choice(["sea", "sun", "sky"]) for _ in range(50)]
    models = language_id.train(texts, ["en"] * 50)
    noise = "".join(rng.choices("кщъжзqxjvw", k=400))
    assert models.predict([texts[0], noise])[2].tolist() == [False, True]


def test_shuffled_letters_and_other_languages_are_rejected():
    # All sentences are made up for the test.
    rng = random.Random(4)
    parts = {"en": (["the old farmer", "my younger sister", "the captain", "a friend of ours"],
                    ["walked slowly to", "was waiting behind", "had never seen", "often talked about"],
                    ["the stone bridge", "the village school", "the morning market", "that empty house"]),
             "de": (["der alte Bauer", "meine jüngere Schwester", "der Kapitän", "ein Freund von uns"],
                    ["ging langsam an", "wartete lange hinter", "sprach oft von", "stand gestern vor"],
                    ["der steinernen Brücke", "der kleinen Schule", "dem leeren Haus", "dem Markt im Dorf"])}
    made = lambda lang: ". ".join(" ".join(map(rng.choice, parts[lang])) for _ in range(8))
    labels = ["en", "de"] * 60
    models = language_id.train([made(lang) for lang in labels], labels)
    held_out = [made(lang) for lang in labels]
    shuffled = ["".join(rng.sample(text, len(text))) for text in held_out]
    finnish = ("Seuraavana aamuna vanha kalastaja käveli satamaan verkko olkapäällään, kun kirkonkellot soivat "
               "ja lapset juoksivat pitkin yöllisen sateen kastelemaa katua.")
    assert not models.predict(held_out)[2].any()
    assert models.predict([*shuffled, finnish])[2].all()


def all_cuts(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        yield from ([word[:n], *rest] for rest in all_cuts(word[n:]))


def test_lattice_sums_all_segmentations():
    pieces = [b" a", b"ab", b"b", b"a", b" ", b"ba", b" ab"]
    p = dict(zip(pieces, np.array([5, 4, 3, 2, 1, 2, 3]) / 20))
    lattice = Lattice(pieces, np.log(list(p.values())))
    for word in [b"a", b"ab", b"abba", b"babab"]:
        ways = [cut for cut in all_cuts(b" " + word) if all(c in p for c in cut)]
        chance = [math.prod(p[c] for c in cut) for cut in ways]
        assert lattice.word_logs([word])[0] == pytest.approx(math.log(sum(chance)))
        uses = lattice.expected_counts([word], np.array([2.0]))
        for i, piece in enumerate(pieces):
            assert uses[i] == pytest.approx(2 * sum(c * cut.count(piece) for c, cut in zip(chance, ways)) / sum(chance))


@pytest.mark.parametrize("frequent", [document_scores.FREQUENT_WORDS, 20])
def test_scores_equal_plain_counts(docs, rows, monkeypatch, frequent):
    monkeypatch.setattr(document_scores, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(document_scores.frequent_limit, "__defaults__", (frequent,))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in document_scores.score_documents(docs, path, F.col("doc_id") % 7 != 2).collect()}
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id % 7 != 2:
            counts.update([*words_of(text), None])
    n, v = counts.total(), len(counts)
    for doc_id, text, *_ in rows:
        tokens, r = [*words_of(text), None], found[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0
