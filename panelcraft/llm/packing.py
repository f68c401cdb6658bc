"""Length buckets of least padding, and batches of a token budget inside them.

A histogram of all lengths is counted on the cluster; dynamic programming over it picks
the bucket lengths for which padding every document to its bucket wastes least. Each
bucket then fills batches of ``budget // bucket length`` documents, in a given order or
in a fixed random one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.running_totals import add_ordered_total, add_running_total, block_starts
from panelcraft.llm.text import let, word_count
from panelcraft.sources.tables import cut_lineage

BUDGET = 65_536
BUCKETS = 16
SEED = 40_009


def best_bounds(lengths: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths that minimise padded tokens, given all distinct lengths in ascending order.

    cost[j] is the least padded size of the documents of the first j lengths; a bucket that
    ends with length j pads all its documents to it. Padding and padded size differ by the
    constant number of real tokens.
    """
    n = len(lengths)
    if not n:
        return []
    ends = np.concatenate([[0], lengths]).astype(float)
    before = np.concatenate([[0], np.cumsum(count)]).astype(float)
    cost, cuts = ends * before, []
    for _ in range(min(buckets, n) - 1):
        cost, cut = _add_bucket(cost, ends, before)
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j > 0:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    if j > 0:
        bounds.append(int(lengths[j - 1]))
    return sorted(set(bounds))


def _add_bucket(cost: np.ndarray, ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost with one bucket more, and where that last bucket begins, for every number of lengths.

    The best beginning never moves back as lengths are added. So the ends are worked through
    from coarse to fine steps, each between the beginnings found for its neighbours: about
    two looks per length and step size instead of one per pair of lengths.
    """
    n = len(cost) - 1
    new, cut = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int32)
    step = 1 << (n.bit_length() - 1)
    while step:
        at = np.arange(step, n + 1, 2 * step)
        after = at + step
        low = cut[at - step]
        high = np.minimum(np.where(after <= n, cut[np.minimum(after, n)], n), at - 1)
        sizes = high - low + 1
        first = np.cumsum(sizes) - sizes
        begin = np.arange(sizes.sum()) - np.repeat(first - low, sizes)
        end = np.repeat(at, sizes)
        options = cost[begin] + ends[end] * (before[end] - before[begin])
        new[at] = np.minimum.reduceat(options, first)
        best = np.flatnonzero(options == np.repeat(new[at], sizes))
        cut[at] = begin[best[np.searchsorted(best, first)]]
        step //= 2
    return new, cut


def pack(docs: DataFrame, row_id: str = "doc_id", text: str = "text", length: Column | None = None,
         budget: int = BUDGET, buckets: int = BUCKETS, seed: int = SEED,
         order: tuple[Column, Column] | None = None) -> DataFrame:
    """Every document with its place in a batch.

    Adds ``length`` (words unless another length is given), ``bucket_length`` (what the
    document is padded to), ``batch`` (numbered within the bucket) and ``slot`` (from 0).
    All batches of a bucket but its last are full. A document longer than the budget is a
    batch of its own, whole. Null and blank texts have length 0 and are packed like any
    other. Repeated rows take a slot each. Columns of the same names are replaced.

    ``order`` gives the order in which documents fill the batches of their bucket: a range
    of at most some thousand rows, and the place inside it (see ``stored_order``). Without
    it they come in the order of a seeded hash of their id.
    """
    columns = docs.drop("length", "bucket_length", "batch", "slot").columns
    sized = docs.select(
        *columns, *([] if order is None else [order[0].alias("_range"), order[1].alias("_at")]),
        F.coalesce((word_count(F.col(text)) if length is None else length).cast("long"), F.lit(0)).alias("length"))
    narrow = cut_lineage(sized.drop(*[c for c in columns if c != row_id]), "pack-lengths")
    # k distinct lengths take k * k / 2 words at least, so even 100 TB of text has only a few million.
    histogram = narrow.groupBy("length").agg(F.count("*").alias("n")).toPandas().sort_values("length")
    bounds = best_bounds(histogram["length"].to_numpy(), histogram["n"].to_numpy(), buckets) or [0]
    array = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucket = let(F.col("length"), lambda n: F.get(F.filter(array, lambda b: b >= n), F.lit(0)))
    keyed = narrow.withColumn("bucket_length", bucket).withColumn("_one", F.lit(1))
    rows = sized.withColumn("bucket_length", bucket).withColumn("_one", F.lit(1))
    if order is None:
        groups = keyed.groupBy("bucket_length").agg(F.count("*").alias("_n_rows"))
        starts = block_starts(keyed, groups, "bucket_length", row_id, "_one", seed)
        placed = add_running_total(
            rows.join(groups, "bucket_length"), starts, "bucket_length", row_id, "_one", seed, "_place")
    else:
        placed = add_ordered_total(rows, keyed, "bucket_length", "_range", "_at", "_one", "_place")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.col("bucket_length"), F.lit(1)))).cast("long")
    return placed.select(
        *columns, "length", "bucket_length",
        F.floor(F.col("_place") / room).alias("batch"), (F.col("_place") % room).alias("slot"))
