"""Ranked search by words, with no random access: lists are read in order of impact.

An index row holds a document's distinct terms and their counts. Every batch of the index is a
shard with one list of documents per query term, the largest impact first. Reading the lists of
a query side by side, a document's score lies between the sum of what was read for it and
that sum plus the next entry of every list that has not named it yet. Reading goes on until all
documents that could still reach the k-th score are known exactly, so members, ties and scores
are final. Shards of one task pass their k-th score on; at the end each task returns k
documents per query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage, work_dir

# A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
# Terms counted at once in a long text, and texts turned into one batch of the index, in bytes.
PIECE = 1_000_000
BATCH = 2_000_000
# Query terms that one pass over the index looks up; they are sent to every task.
PASS_TERMS = 200_000
FIRST_READ = 256

# Constants of the score: saturation of repeated terms and the share of length normalisation.
SATURATION = 12
LENGTH_SHARE = 25


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a text of any length."""
    found: Counter = Counter()
    text, start = (text or b"").lower().translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def build_index(docs: DataFrame, row_id: str, text: str) -> DataFrame:
    """(id, n, terms, counts) of every row: all terms with repeats, and its distinct ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, found = 0, 0, []
            for i, value in enumerate(batch.column(1)):
                found.append(term_counts(value.as_py()))
                size += len(value.as_buffer()) if value.is_valid else 0
                if size > BATCH or i + 1 == batch.num_rows:
                    offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                    terms = pa.array([t for counts in found for t in counts], pa.binary())
                    counts = pa.array([c for counts in found for c in counts.values()], pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, len(found)), pa.array([c.total() for c in found], pa.int64()),
                        pa.ListArray.from_arrays(offsets, terms), pa.ListArray.from_arrays(offsets, counts)],
                        ["id", "n", "terms", "counts"])
                    start, size, found = i + 1, 0, []

    return docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        run, "id long, n long, terms array<binary>, counts array<long>")


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
    """(score, id) of the k best documents scoring ``least`` or more, in no order.

    Every list has rows and what each adds to its score, the largest first.
    """
    lower = np.zeros(len(ids), dtype=np.int64)
    unread = np.ones((len(lists), len(ids)), dtype=bool)
    open_, depth, step = np.arange(len(ids)), 0, FIRST_READ
    while True:
        upper = np.zeros(len(open_), dtype=np.int64)
        for (rows, gains), missing in zip(lists, unread):
            part = rows[depth:depth + step]
            lower[part] += gains[depth:depth + step]
            missing[part] = False
            if depth + step < len(gains):
                upper += missing[open_] * gains[depth + step]
        depth, step = depth + step, step * 4
        known = lower[open_]
        upper += known
        kth = np.partition(known, -k)[-k] if len(known) >= k else 0
        still = upper >= max(kth, least, 1)
        open_, exact = open_[still], (upper == known)[still]
        if exact.all():
            best = np.lexsort((ids[open_], -lower[open_]))[:k]
            return list(zip(lower[open_[best]].tolist(), ids[open_[best]].tolist()))


def _shard_lists(batch: pa.RecordBatch, vocabulary: pa.Array, n_docs: int, n_terms: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By term number: the rows that hold the term and the weightless impact of each, largest first."""
    terms = pc.index_in(batch.column(2).flatten(), vocabulary)
    wanted = pc.is_valid(terms).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))[wanted]
    terms = terms.drop_null().to_numpy()
    often = batch.column(3).flatten().to_numpy()[wanted]
    length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column(1).to_numpy()[rows] * n_docs // n_terms
    impact = 1_000_000_000 * often // (1_000 * often + SATURATION * length)
    order = np.lexsort((-impact, terms))
    terms, rows, impact = terms[order], rows[order], impact[order]
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    return {int(terms[a]): (rows[a:b], impact[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])}


def _passes(queries: DataFrame) -> Iterator[list]:
    """Queries in groups of about PASS_TERMS terms, one group at a time on the driver."""
    group, size = [], 0
    for row in queries.toLocalIterator():
        group.append(row)
        size += len(row["terms"])
        if size >= PASS_TERMS:
            yield group
            group, size = [], 0
    yield group


def _search(index: DataFrame, asked: list, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): the k best documents of every task for the given queries."""
    numbers = {term: i for i, term in enumerate({bytes(t["term"]) for q in asked for t in q["terms"]})}
    wanted = [(q["query"], [(numbers[bytes(t["term"])], t["weight"]) for t in q["terms"]]) for q in asked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, best = pa.array(list(numbers), pa.binary()), [[] for _ in wanted]
        for batch in batches:
            lists, ids = _shard_lists(batch, vocabulary, n_docs, n_terms), batch.column(0).to_numpy()
            for i, (_, terms) in enumerate(wanted):
                held = [(lists[t][0], lists[t][1] * weight) for t, weight in terms if t in lists]
                least = best[i][-1][0] if len(best[i]) == k else 0
                found = read_lists(held, ids, k, least)
                best[i] = sorted(best[i] + found, key=lambda x: (-x[0], x[1]))[:k]
        rows = [(query, doc, score) for (query, _), kept in zip(wanted, best) for score, doc in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def ranked_search(queries: DataFrame, docs: DataFrame, k: int = 20, query_id: str = "item_id", row_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(query id, rank, doc_id, score): the k documents with the highest scores above 0, for every query.

    Both sides have whole-number ids and a text. With N documents that hold a term, a query
    term found in df of them weighs floor(1000 ln((2N + 2) / (2df + 1))), and more the more often
    a document has it and the shorter the document is; a term that a query repeats counts each
    time. Equal scores are ranked by id. Null and blank texts hold no terms, so they are found by
    nothing and find nothing. Rows with a null id are left out of the ranks, but count in N and
    df. Repeated documents are ranked one by one; texts of a repeated query id are one query.
    """
    index = cut_lineage(build_index(docs, row_id, text), "term-index")
    size = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    asked = build_index(queries.where(F.col(query_id).isNotNull()), query_id, text).select(
        F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    asked = cut_lineage(asked.groupBy("query", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("often")), "query-terms")
    holders = index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term", "left_semi").groupBy(
        "term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * size["docs"] + 2) / (2 * F.col("df") + 1)))
    weighed = cut_lineage(asked.join(holders, "term").groupBy("query").agg(
        F.collect_list(F.struct("term", (weight * F.col("often")).alias("weight"))).alias("terms")), "queries")

    found = work_dir(docs.sparkSession, "found")
    for group in _passes(weighed):
        _search(index.where("id IS NOT NULL"), group, size["docs"], max(1, size["terms"] or 0), k).write.mode("append").parquet(found)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return docs.sparkSession.read.parquet(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("query").alias(query_id), "rank", "doc_id", "score")
