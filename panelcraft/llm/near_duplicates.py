"""Near-duplicate documents by MinHash, confirmed on their full sets of word shingles.

Documents with equal sets collapse first, so exact copies cost one row. The minima of many
universal hashes are cut into bands; sharing a band puts documents into one coarse cluster.
Inside a cluster, pairs whose signatures agree well enough are compared on their full sets,
and connected components of the confirmed links are the groups of near-duplicates. Clusters
of any size are cut into tiles of bounded size, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelcraft.llm.components import connected_components
from panelcraft.llm.text import lowered_words
from panelcraft.sources.tables import cut_lineage

# With 28 bands of 6, a pair at a similarity of 0.85 is missed twice in a million.
BANDS = 28
ROWS = 6
# Shingles of the documents that one tile compares with those of another.
TILE_SHINGLES = 1_500_000
_RANDOM = np.random.default_rng(1_000_003)
_FACTORS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of the whole text if it has fewer."""
    hashed = np.array([xxh3_64_intdigest(w) for w in lowered_words(text)], dtype=np.uint64)
    if not len(hashed):
        return hashed
    width = min(width, len(hashed))
    runs = np.full(len(hashed) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs += hashed[i: len(hashed) - width + 1 + i] * _PLACES[i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * _PLACES[-1])


def signature(runs: np.ndarray) -> np.ndarray:
    """The least value of each universal hash (factor * x + offset) over a set."""
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    keys = (runs >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(keys), 1024):
        np.minimum(least, (keys[i:i + 1024, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _PLACES[0]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def sketches(docs: DataFrame, row_id: str, text: str, width: int) -> DataFrame:
    """(id, n_shingles, set, bands) of every document: a 128-bit key of its set, and its band keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch[text]]
            yield pd.DataFrame({
                "id": batch[row_id], "n_shingles": [len(s) for s in sets],
                "set": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(signature(s)) if len(s) else None for s in sets]})

    id_type = docs.schema[row_id].dataType.simpleString()
    return docs.select(row_id, text).mapInPandas(run, f"id {id_type}, n_shingles long, set binary, bands array<long>")


def confirmed_links(texts: list[str], sides: np.ndarray, width: int, percent: int) -> list[tuple[int, int]]:
    """Links between similar documents, enough of them to connect all that are linked.

    ``sides`` holds 0 or 1 per document; when both occur, only pairs across are compared.
    A pair is worth a comparison while its documents are not connected yet, their sizes
    allow the similarity, and their signatures agree within five deviations of it.
    """
    sets = [shingles(t, width) for t in texts]
    signs = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    share = percent / 100
    agree = len(_FACTORS) * share - 5 * np.sqrt(len(_FACTORS) * share * (1 - share))
    group, links = np.arange(len(sets)), []
    across = sides.min() != sides.max()
    marked = np.zeros(len(names), dtype=bool)
    for i in range(len(sets)):
        others = np.flatnonzero((sides != sides[i]) & (sides[i] == 0) if across else np.arange(len(sets)) > i)
        others = others[(group[others] != group[i]) & (100 * np.minimum(sizes[others], sizes[i])
                                                     >= percent * np.maximum(sizes[others], sizes[i]))]
        others = others[(signs[others] == signs[i]).sum(axis=1) >= agree]
        if not len(others):
            continue
        own = flat[ends[i] - sizes[i]: ends[i]]
        marked[own] = True
        both = np.array([np.count_nonzero(marked[flat[ends[j] - sizes[j]: ends[j]]]) for j in others])
        marked[own] = False
        for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _links(docs: DataFrame, clusters: DataFrame, row_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) inside coarse clusters (id, cluster, n_shingles)."""
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("_all"))
    parts = F.ceil(F.col("_all") / TILE_SHINGLES).cast("int")
    sizes = cut_lineage(sizes.select("cluster", parts.alias("_parts"), "_all"), "cluster-sizes")
    small = sizes.where("_parts = 1").agg(F.sum("_all")).first()[0] or 0
    bins = int(small // TILE_SHINGLES) + 1
    part = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    other = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda k: F.struct(
        F.least(F.col("_part"), k).alias("lo"), F.greatest(F.col("_part"), k).alias("hi")))
    placed = clusters.join(sizes, "cluster").withColumn("_part", part).withColumn("_tile", F.explode(other)).select(
        "id", "cluster", F.when(F.col("_parts") > 1, F.xxhash64("cluster")).otherwise(
            F.pmod(F.xxhash64("cluster"), F.lit(bins))).alias("_bin"),
        F.col("_tile.lo").alias("_lo"), F.col("_tile.hi").alias("_hi"), (F.col("_part") != F.col("_tile.lo")).alias("_side"))
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).join(placed, "id")
    id_type = docs.schema[row_id].dataType.simpleString()

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, own in tile.groupby("cluster", sort=False):
            if len(own) > 1:
                ids = own["id"].to_numpy()
                links += [(ids[i], ids[j]) for i, j in confirmed_links(
                    own["text"].tolist(), own["_side"].to_numpy(int), width, percent)]
        return pd.DataFrame(links, columns=["a", "b"])

    return rows.groupBy("_bin", "_lo", "_hi").applyInPandas(compare, f"a {id_type}, b {id_type}")


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles share at least
    ``percent`` per cent of their union; ``component_id`` is the smallest id reachable over
    links. One document of each group is kept, the one with that id. Null and blank texts
    have no shingles and are linked with nothing. Rows that repeat an id share its component;
    rows without an id are kept.
    """
    rows = cut_lineage(sketches(docs, row_id, text, width), "sketches")
    sets = cut_lineage(rows.where("set IS NOT NULL AND id IS NOT NULL").groupBy("set").agg(
        F.min(F.struct("id", "n_shingles", "bands")).alias("_r")).select("set", "_r.*"), "distinct-sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("_n")).where("_n > 1")
    shared = banded.join(first.drop("_n"), "band").where("id != first").select("id", "first")
    coarse = connected_components(shared)
    clusters = cut_lineage(sets.select("id", "n_shingles").join(
        coarse.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id"), "clusters")
    groups = connected_components(cut_lineage(_links(docs, clusters, row_id, text, width, percent), "links"))
    named = sets.select("set", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set", F.coalesce("component", "id").alias("_component"))
    return rows.drop("bands").join(named, "set", "left").select(
        F.col("id").alias(row_id), "n_shingles", F.coalesce("_component", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(row_id) == F.col("component_id"), F.lit(True)))
