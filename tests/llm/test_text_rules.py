"""Line statistics, token counts, URL rules, packing and mixing against plain Python."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import line_frequency, mixing, packing, token_counts, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_statistics_equal_plain_python(docs, rows):
    found = {r.doc_id: r for r in line_frequency.judge(docs).drop("text").collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r, expected = found[doc_id], statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, doc_id
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.kept and r.base_failed)


def test_documents_made_of_shared_lines_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = "\n".join(f"menu{k} entry{k} of{k} this{k} site{k}" for k in range(20))
    texts = [own(i) for i in range(100)] + [f"{menu}\n{own(i)[:40]}" for i in range(100, 140)] + [own(0)] * 50
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_frequency.judge(docs).where("kept").collect()}
    # The first document keeps the menu; exact copies alone make no line common.
    assert kept == set(range(101)) | set(range(140, 190))


@pytest.mark.parametrize("others", [200, 12_000])
def test_a_template_is_found_in_small_and_large_sources(spark, others):
    own = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat_ws("x", F.lit("w"), "doc_id", k)))
    template = "\n".join(f"menu{k} entry{k} of{k} this{k} site{k}" for k in range(20))
    page = F.concat_ws("\n", F.lit(template), F.concat(F.lit("page "), F.col("doc_id")))
    docs = spark.range(90 + others).withColumnRenamed("id", "doc_id").select(
        "doc_id", F.lit("host").alias("source"), F.when(F.col("doc_id") < 90, page).otherwise(own).alias("text"))
    kept = {r.doc_id for r in line_frequency.judge(docs).where("kept").select("doc_id").collect()}
    assert kept == {0, *range(90, 90 + others)}


def test_a_document_that_passes_keeps_the_shared_lines(spark):
    passage = "\n".join(f"shared{k} words{k} of{k} a{k} passage{k}" for k in range(8))
    texts = [passage] + [f"{passage}\n" + " ".join(f"w{i}x{k}" for k in range(20)) for i in range(1, 31)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    # Document 0 holds the passage alone and is too short, so the next holder keeps it.
    assert [r.doc_id for r in line_frequency.judge(docs).where("kept").collect()] == [1]


def test_rules_on_an_empty_table(no_docs):
    assert line_frequency.judge(no_docs).count() == 0
    assert packing.pack(no_docs).count() == 0
    assert mixing.mix(no_docs).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_whole_encoding(docs, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = token_counts.load_tokenizer(path)
    found = {r.doc_id: r for r in token_counts.add_token_counts(docs, path).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc_id].n_bytes, found[doc_id].n_tokens) == (len((text or "").encode()), n)
        assert found[doc_id].over_limit == (n > 1024)


def test_text_pieces_join_to_the_text():
    text = "ab  cd\n" * 50 + "x" * 500 + " end"
    cut = list(token_counts.pieces(text, 20))
    assert "".join(cut) == text and len(cut) > 5 and all(p[0].isspace() and not q[-1].isspace() for q, p in zip(cut, cut[1:]))


def test_texts_are_not_cut_at_control_characters():
    # Python counts these four as white space, the tokenizer's splitting rule does not.
    text = "".join(f"a{c}" for c in "\x1c\x1d\x1e\x1f" * 50) + "a"
    assert list(token_counts.pieces(text + " b", 20)) == [text, " b"]


URLS = ["http://www.EXAMPLE.org/en/123?q", "https://example.org/es/", "http://example.org/es", "x://org", "http://org/a#b",
        "http://notexample.com/de/x", "ftp://a.com/fr/de/", "no scheme/", None, "", "a://b://c/d", "http://x.net/", "://com/de/?a",
        "http://org?x=/en/1", "http://sub.example.org/en/1", "http://evil-example.org/es/1\n2"]


@pytest.mark.parametrize("trie_rules", [None, 100, 0])
def test_url_rules_equal_a_linear_scan(spark, trie_rules):
    rules = [url_filter.Rule(*r) for r in [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                                           ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("allow", "com", "/de/x")]]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    if trie_rules is None:
        found = url_filter.judge_urls(pages, rules).collect()
    else:  # a rule table: by the trie, then by joins
        table = spark.createDataFrame(rules, "verdict string, host string, path string")
        found = url_filter.judge_urls(pages, table, trie_rules=trie_rules).collect()
    assert len(found) == len(URLS)
    for r in found:
        rest = (URLS[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [x for x in rules if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: (x.host.count("."), len(x.path)), default=None)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow")), URLS[r.page_id]


def padded(longest, count, bounds):
    return sum(c * min(b for b in bounds if b >= x) for x, c in zip(longest, count))


def test_bucket_bounds_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(3)
    for _ in range(20):
        longest = np.sort(rng.choice(100, 9, replace=False)) + 1
        count = rng.integers(1, 50, 9)
        best = min(padded(longest, count, [*c, longest[-1]]) for c in combinations(longest[:-1].tolist(), 3))
        assert padded(longest, count, packing.best_bounds(longest, count, 4)) == best


def test_bucket_bounds_are_optimal_for_long_documents():
    """Lengths far above the usual ones count exactly, against the plain recursion."""
    rng = np.random.default_rng(4)
    longest = np.sort(rng.choice(50_000, 60, replace=False)) + 1
    count = rng.integers(1, 50, 60)
    least = [0] + [int(longest[j]) * int(count[:j + 1].sum()) for j in range(60)]
    for _ in range(5):
        least = [0] + [min(least[i] + int(longest[j]) * int(count[i:j + 1].sum()) for i in range(j + 1)) for j in range(60)]
    assert padded(longest, count, packing.best_bounds(longest, count, 6)) == least[60]


def test_batches_hold_every_document_once_within_the_budget(docs, rows):
    packed = packing.pack(docs, budget=2_000, buckets=4).collect()
    assert sorted(r.doc_id for r in packed) == sorted(r[0] for r in rows)
    assert {r.doc_id: r.length for r in packed} == {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    batches = defaultdict(list)
    for r in packed:
        assert r.length <= r.bucket_length
        batches[r.bucket_length, r.batch].append(r.slot)
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= 2_000 or len(slots) == 1
    for length in {b for b, _ in batches}:  # all but the last batch are full
        assert all(len(s) == max(1, 2_000 // max(length, 1)) for (b, k), s in batches.items()
                   if b == length and k < max(j for i, j in batches if i == length))


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        gained = {s: min(2 * sizes[s] - target[s], left * weights[s] / total) for s in open_}
        for s, g in gained.items():
            target[s] += g
        left -= sum(gained.values())
        open_ = {s for s in open_ if target[s] < 2 * sizes[s] - 1e-9}
    taken, largest = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert len(r.positions) == r.copies <= 2 and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    for s in order:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1
    assert {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(2)).collect()} == {(r.doc_id, r.copies) for r in mixed}


def test_time_inverts_the_integrated_schedule(spark):
    points = ((0.0, 0.2), (0.3, 2.0), (0.6, 0.0), (1.0, 1.0))
    at = lambda t: np.interp(t, *zip(*points))
    grid = np.linspace(0, 1, 20_001)
    area = np.concatenate([[0], np.cumsum((at(grid[1:]) + at(grid[:-1])) / 2 * np.diff(grid))])
    shares = [0.0, 0.1, 0.35, 0.6, 0.8, 1.0]
    df = spark.createDataFrame([(s,) for s in shares], "s double").select(
        mixing.time_of(F.col("s"), mixing.integrate(mixing._schedule(points))).alias("t"))
    for share, row in zip(shares, df.collect()):
        assert np.interp(row.t, grid, area) / area[-1] == pytest.approx(share, abs=1e-3)
