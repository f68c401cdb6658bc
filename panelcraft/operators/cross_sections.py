"""Ranks and rank correlations of many columns at once, one cross-section per group.

The wide rows of a cross-section meet in one Python group, where every column is ranked by
counting. That moves each row once instead of once per column and horizon. Cross-sections
above ``GROUP_ROWS`` rows do not fit this form; callers rank them in value ranges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators.ranking import attach
from panelcraft.session import ship_package

# The most rows of a group: some 100 MB with a hundred columns of doubles.
GROUP_ROWS = 150_000
# Cells that are ranked at a time within a group.
BLOCK_CELLS = 2_000_000


def codes(values: np.ndarray) -> np.ndarray:
    """Per column, the number of distinct smaller values; missing values have some number too."""
    out = np.empty(values.shape, dtype=np.int64)
    for j in range(values.shape[1]):
        out[:, j] = np.unique(values[:, j], return_inverse=True)[1]
    return out


def twice_average_ranks(code: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Twice the average rank (from 1) of every held cell among the held cells of its column, else 0."""
    n, p = code.shape
    flat = code + np.arange(p) * n
    counts = np.bincount(flat[held], minlength=n * p).reshape(p, n)
    ranks = 2 * np.cumsum(counts, axis=1) - counts + 1
    return np.where(held, ranks.ravel()[flat], 0)


def correlations(x: np.ndarray, y: np.ndarray, x_codes: np.ndarray, y_codes: np.ndarray,
                 min_obs: int) -> list[tuple[int, float, int]]:
    """(column, Spearman correlation, pairs) of x and y, column by column, on complete pairs.

    Defined with at least ``min_obs`` pairs and two distinct values per side. The sums are whole
    numbers, so a correlation that is zero is exactly zero.
    """
    held = ~np.isnan(x) & ~np.isnan(y)
    n = held.sum(axis=0)
    a, b = twice_average_ranks(x_codes, held), twice_average_ranks(y_codes, held)
    sums = [s.tolist() for s in (n, a.sum(axis=0), b.sum(axis=0), (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0))]
    found = []
    for j, (m, sa, sb, saa, sbb, sab) in enumerate(zip(*sums)):
        va, vb = m * saa - sa * sa, m * sbb - sb * sb
        if m >= min_obs and va > 0 and vb > 0:
            found.append((j, float(m * sab - sa * sb) / float(np.sqrt(float(va) * float(vb))), m))
    return found


def split_by_size(rows: DataFrame, group_cols: list[str], min_obs: int, group_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of the groups that fit one task, and those of larger groups, if any. Groups below
    ``min_obs`` rows have no correlation and are left out."""
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    largest = sizes.agg(F.max("_size")).collect()[0][0] or 0
    if largest <= group_rows and min_obs <= 1:
        return rows, None
    sized = attach(rows, sizes, group_cols)
    small = sized.where(F.col("_size").between(min_obs, group_rows)).drop("_size")
    return small, sized.where(F.col("_size") > group_rows).drop("_size") if largest > group_rows else None


def group_rank_correlations(rows: DataFrame, group_cols: list[str], features: list[str], xs: list[str],
                            targets: list[list[str]], min_obs: int = 10, name: str = "rank_ic") -> DataFrame:
    """(group..., feature, horizon, name, n_obs): the columns ``xs`` against each list of targets.

    A list holds one column, which serves all of ``xs``, or one for each. ``features`` names
    the pairs; horizon is the list's number, from 1. Missing values are null or NaN.
    """
    ship_package(rows.sparkSession)
    every = list(dict.fromkeys(c for t in targets for c in t))
    place = {c: i for i, c in enumerate(every)}

    def correlate(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        x, y = group[xs].to_numpy(dtype=float), group[every].to_numpy(dtype=float)
        y_codes, found = codes(y), []
        step = max(1, BLOCK_CELLS // len(group))
        for start in range(0, len(xs), step):
            part = x[:, start:start + step]
            x_codes = codes(part)
            for h, names in enumerate(targets, 1):
                own = [place[c] for c in (names * len(xs) if len(names) == 1 else names)[start:start + step]]
                found += [(*key, features[start + j], h, r, n)
                          for j, r, n in correlations(part, y[:, own], x_codes, y_codes[:, own], min_obs)]
        return pd.DataFrame(found, columns=[*group_cols, "feature", "horizon", name, "n_obs"])

    types = dict(rows.dtypes)
    schema = ", ".join([*[f"`{c}` {types[c]}" for c in group_cols], f"feature string, horizon int, `{name}` double, n_obs int"])
    return rows.select(*group_cols, *dict.fromkeys([*xs, *every])).groupBy(*group_cols).applyInPandas(correlate, schema)


def average_ranks(values: np.ndarray) -> np.ndarray:
    """The average rank (from 1) of every value; NaN stays NaN."""
    held = ~np.isnan(values)
    out = np.full(len(values), np.nan)
    _, code, counts = np.unique(values[held], return_inverse=True, return_counts=True)
    out[held] = (np.cumsum(counts) - (counts - 1) / 2)[code]
    return out


def scaled_dense_ranks(values: np.ndarray) -> np.ndarray:
    """NaN filled with the median, then every value's dense rank r (from 0) as 2r/max(r) - 1; 0 where max(r) is 0."""
    ordered = np.sort(values[~np.isnan(values)])
    if not len(ordered):
        return np.zeros(len(values))
    a, b = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
    distinct, code = np.unique(np.where(np.isnan(values), a if a == b else a * 0.5 + b * 0.5, values), return_inverse=True)
    return 2.0 * code / (len(distinct) - 1) - 1.0 if len(distinct) > 1 else np.zeros(len(values))


def bucket_numbers(values: np.ndarray, buckets: int) -> np.ndarray:
    """floor(average rank * buckets / (n + 1)) of every value, n counting missing ones too, which have -1."""
    held = ~np.isnan(values)
    out = np.full(len(values), -1)
    _, code, counts = np.unique(values[held], return_inverse=True, return_counts=True)
    out[held] = ((2 * np.cumsum(counts) - counts + 1) * buckets // (2 * (len(values) + 1)))[code]
    return out


def map_columns(rows: DataFrame, group_cols: list[str], cols: list[str], keep: list[str],
                change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(keep..., cols...) with every column of a group changed as a whole; missing values are NaN on
    the way in and null on the way out."""
    ship_package(rows.sparkSession)

    def changed(group: pa.Table) -> pa.Table:
        new = [pa.array(change(group[f"_c{j}"].to_numpy()), pa.float64(), from_pandas=True) for j in range(len(cols))]
        return pa.table([*[group[f"_k{j}"] for j in range(len(keep))], *new], names=[*keep, *cols])

    types = dict(rows.dtypes)
    schema = ", ".join([*[f"`{c}` {types[c]}" for c in keep], *[f"`{c}` double" for c in cols]])
    # Numbered names: a column can be both kept and changed.
    sent = rows.select(*[F.col(c).alias(f"_g{j}") for j, c in enumerate(group_cols)], *[F.col(c).alias(f"_k{j}") for j, c in enumerate(keep)],
                       *[finite(c).cast("double").alias(f"_c{j}") for j, c in enumerate(cols)])
    return sent.groupBy(*[f"_g{j}" for j in range(len(group_cols))]).applyInArrow(changed, schema)
