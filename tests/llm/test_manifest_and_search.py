"""Merkle manifest, byte shards and ranked search against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import jobs, merkle, ranked_search, sharding
from panelcraft.sources.tables import cut_lineage


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and for each the siblings on its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0] if nodes else None, paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected_manifest(rows):
    """rows: (id, group, text now and then)."""
    leaves = defaultdict(list)
    for i, group, text, now in rows:
        leaves[group].append((i, digest(field(i) + field(text)), digest(field(i) + field(now))))
    order = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf, _ in sorted(leaves[g])]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    out = {}
    for g, outer in zip(order, above):
        for (i, leaf, now), path in zip(sorted(leaves[g]), trees[g][1]):
            path, folded = path + outer, now
            for left, right in path:
                folded = digest(left + folded + right)
            out[i] = (leaf, trees[g][0], root, digest("".join(a + b for a, b in path)), folded, folded == root)
    return out


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_a_tree_in_memory(spark, height):
    sizes = {None: 1, "a": 16, "b": 17, "é": 300, "Z": 4}
    rows, i = [], 2**60
    for group, n in sizes.items():
        for _ in range(n):
            i += 3
            text = None if i % 7 == 0 else f"Text {i} ä"
            rows.append((i, group, text, text.lower() if text and i % 5 == 0 else text))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, now string").repartition(4)
    leaf = lambda c: merkle.row_digest(F.col("doc_id"), F.col(c))
    found = merkle.merkle_manifest(table, "doc_id", "source", leaf("text"), leaf("now"), height).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_manifest(rows) and len(found) == len(rows)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_odd_tables(spark, docs, no_docs):
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    assert merkle.merkle_manifest(no_docs, "doc_id", "source", leaf).count() == 0
    one = docs.where("doc_id = 0")
    r, = merkle.merkle_manifest(one, "doc_id", "source", leaf).collect()
    assert r.leaf == r.subroot == r.root == r.folded_root and r.proof_sha256 == digest("") and r.verified
    twice = merkle.merkle_manifest(one.union(one), "doc_id", "source", leaf).collect()
    assert len(twice) == 2 and twice[0].subroot == digest(r.leaf * 2)


@pytest.mark.parametrize("part_rows", [7, 65_536])
def test_shards_are_balanced_and_contiguous(spark, docs, rows, monkeypatch, part_rows):
    monkeypatch.setattr(sharding, "PART_ROWS", part_rows)
    small = cut_lineage(docs.where("length(text) < 5000 OR text IS NULL"), "documents")
    place = {r[0]: r[1:] for r in small.select("doc_id", "_metadata.file_path", "_metadata.row_index").collect()}
    found = sorted(sharding.balanced_shards(small, 5).collect(), key=lambda r: place[r.doc_id])
    texts = {r[0]: r[1] for r in rows}
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 for r in found) and len(found) == small.count()
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    total, largest = sum(r.size for r in found), max(r.size for r in found)
    for shard in range(5):
        held = [r for r in found if r.shard == shard]
        assert [r.slot for r in held] == list(range(len(held)))
        assert abs(sum(r.size for r in held) - total / 5) <= largest


def test_shards_of_odd_tables(spark, docs, no_docs):
    assert sharding.balanced_shards(cut_lineage(no_docs, "documents")).count() == 0
    # One row holds nearly everything: it stays whole, and the shards around it may be empty.
    large = cut_lineage(docs, "documents")
    assert sharding.balanced_shards(large).count() == large.count()
    with pytest.raises(ValueError):
        sharding.balanced_shards(large.where("doc_id > 50"))


def test_written_shards_hold_the_table(spark, docs, tmp_path):
    table = cut_lineage(docs, "documents")
    sharding.write_shards(table, str(tmp_path / "out"), 3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("doc_id", "text").exceptAll(table.select("doc_id", "text")).count() == 0
    assert back.count() == table.count()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected_ranks(items, documents, k=20):
    held = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_lists_are_read_until_scores_are_exact(monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    rng = np.random.default_rng(5)
    for n, k, top in [(200, 7, 5), (200, 7, 10**6), (3, 7, 5), (50, 1, 2)]:
        ids, lists, scores = rng.permutation(n * 3)[:n], [], np.zeros(n, dtype=np.int64)
        for _ in range(6):
            rows = rng.permutation(n)[:rng.integers(1, n)]
            gains = -np.sort(-rng.integers(0, top, len(rows)))
            scores[rows] += gains
            lists.append((rows, gains))
        expected = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if s)[:k]
        assert sorted((-s, i) for s, i in ranked_search.read_lists(lists, ids, k, 0)) == expected
        least = -expected[len(expected) // 2][0]
        assert sorted((-s, i) for s, i in ranked_search.read_lists(lists, ids, k, least)) == [e for e in expected if -e[0] >= least]


def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 100)
    items = [(i, (t or "")[:400]) for i, t, *_ in rows[::6]] + [(900, None), (901, "THE the ü Ü again"), (902, "nowhere1"), (903, "Ü-ü_0")]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("clash"))
    found = ranked_search.ranked_search(asked, docs, k=7)
    assert {tuple(r) for r in found.collect()} == expected_ranks(items, [(r[0], r[1]) for r in rows], 7)
    assert found.count() == len(set(found.collect()))


def test_search_in_an_empty_table(spark, docs, no_docs):
    asked = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.ranked_search(asked, no_docs).count() == 0
    assert ranked_search.ranked_search(asked.where("false"), docs).count() == 0


def test_jobs_on_the_odd_documents(spark, roots):
    documents = spark.read.parquet(f"{roots['odd']}/documents.parquet").collect()
    placed = jobs.shard_documents(spark, roots["odd"]).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in placed} == {
        (d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in documents}
    items = [tuple(r) for r in spark.read.parquet(f"{roots['odd']}/benchmark.parquet").select("item_id", "text").distinct().collect()]
    found = {tuple(r) for r in jobs.search_documents(spark, roots["odd"]).collect()}
    assert found == expected_ranks(items, [(d.doc_id, d.text) for d in documents])
    proven = jobs.prove_documents(spark, roots["odd"]).collect()
    lower = lambda d: re.sub("[A-Z]", lambda m: m[0].lower(), d.text) if d.text and zlib.crc32(str(d.doc_id).encode()) % 5 == 0 else d.text
    assert len(proven) == len(documents)
    for r, d in zip(sorted(proven), sorted(documents, key=lambda d: d.doc_id)):
        assert r.leaf == digest("".join(map(field, (d.doc_id, d.source, d.lang, d.n_chars, d.text))))
        assert r.verified == (lower(d) == d.text)
