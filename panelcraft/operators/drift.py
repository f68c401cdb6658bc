"""How far the values of a period lie from those of the periods before it.

The wide rows are read where they lie. One pass finds values that cut every feature into cells of
about equal size, the next counts the rows of each cell by year. These counts give the exact
distance at the ends of all cells, and how large it can be at most inside them. Only the values
of cells that may hold a larger distance are moved and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.session import ship_package

# Rows of a cell, roughly, and the most cells of a feature.
CELL_ROWS, MAX_CELLS = 20_000, 160


def _values(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per feature: its number, its values and their years (from 0)."""
    year = batch.column(0).to_numpy()
    for j in range(batch.num_columns - 1):
        x = batch.column(j + 1).to_numpy(zero_copy_only=False).astype(float)
        held = ~np.isnan(x)
        yield j, x[held], year[held]


def _cells(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The cell of every value: odd for the cuts themselves, even between them."""
    return np.searchsorted(cuts, x) + np.searchsorted(cuts, x, "right")


def _even_steps(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for j, x, _ in _values(batch):
            if len(x):
                steps = np.sort(x)[np.linspace(0, len(x) - 1, min(cells + 1, len(x))).astype(int)]
                yield pa.RecordBatch.from_pydict({"feature": np.full(len(steps), j, np.int32), "value": steps})


def _count(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], years: int) -> Iterator[pa.RecordBatch]:
    found = [np.zeros((2 * len(c) + 1) * years, dtype=np.int64) for c in cuts]
    for batch in batches:
        for j, x, year in _values(batch):
            found[j] += np.bincount(_cells(x, cuts[j]) * years + year, minlength=len(found[j]))
    for j, n in enumerate(found):
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"feature": np.full(len(at), j, np.int32), "at": at.astype(np.int32), "n": n[at]})


def _inside(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], wanted: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for j, x, year in _values(batch):
            cell = _cells(x, cuts[j])
            mine = wanted[j][cell]
            yield pa.RecordBatch.from_pydict({"feature": np.full(mine.sum(), j, np.int32), "cell": cell[mine].astype(np.int32),
                                              "year": year[mine].astype(np.int32), "value": x[mine]})


def yearly_drift(rows: DataFrame, features: list[str], test_years: list[int], start: int, gap: int = 2,
                 range_rows: int = CELL_ROWS) -> DataFrame:
    """(test_year, feature, n_train, n_test, ks): the Kolmogorov-Smirnov distance between the values of
    a test year Y and those of the years [start, Y - gap), for features with values on both sides.

    Cells hold about ``range_rows`` rows; their number changes the work, never the result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    years = max(test_years) + 1 - start
    rows = rows.where(F.col("year").between(start, max(test_years))).select(
        (F.col("year") - start).cast("int").alias("year"), *[finite(c).cast("double").alias(f"_{j}") for j, c in enumerate(features)])
    cells = min(max(math.ceil(rows.count() / range_rows), 1), MAX_CELLS)
    # What is collected is bounded by the numbers of features, cells and years.
    steps = rows.mapInArrow(partial(_even_steps, cells=cells), "feature int, value double").groupBy("feature").agg(
        F.percentile_approx("value", F.lit(np.arange(1, cells + 1) / cells), 10 * cells).alias("cuts")).collect()
    known = {r.feature: np.unique(r.cuts) for r in steps}
    cuts = [known.get(j, np.zeros(0)) for j in range(len(features))]
    counted = rows.mapInArrow(partial(_count, cuts=cuts, years=years), "feature int, at int, n long").groupBy("feature", "at").agg(
        F.sum("n").alias("n")).toArrow()
    feature, at, n = (counted[c].to_numpy() for c in ("feature", "at", "n"))

    def sides(upto: np.ndarray, year: int) -> tuple[np.ndarray, np.ndarray]:
        """Training and test rows among counts by year."""
        return upto[:, :max(year - gap - start, 0)].sum(axis=1), upto[:, year - start]

    below, wanted, found = [], [], []
    for j, name in enumerate(features):
        upto = np.zeros((2 * len(cuts[j]) + 2, years), dtype=np.int64)
        upto[1:].reshape(-1)[at[feature == j]] = n[feature == j]
        upto = upto.cumsum(axis=0)
        open_cells = np.zeros(len(upto) - 1, dtype=bool)
        for year in test_years:
            train, test = sides(upto, year)
            if train[-1] and test[-1]:
                a, b = train / train[-1], test / test[-1]
                ks = np.abs(a - b).max()
                open_cells |= np.maximum(a[1:] - b[:-1], b[1:] - a[:-1]) > ks
                found.append((year, name, int(train[-1]), int(test[-1]), float(ks)))
        open_cells[1::2] = False
        below.append(upto)
        wanted.append(open_cells)

    def largest(key: tuple, group: pa.Table) -> pa.Table:
        """The largest distance at the values of one cell, for every test year."""
        j, cell = (k.as_py() for k in key)
        order = np.argsort(group["value"].to_numpy())
        x, year = group["value"].to_numpy()[order], group["year"].to_numpy()[order]
        last = np.append(x[1:] != x[:-1], True)
        out = []
        for y in test_years:
            train, test = sides(below[j], y)
            if train[-1] and test[-1]:
                a = (train[cell] + np.cumsum(year < y - gap - start)[last]) / train[-1]
                b = (test[cell] + np.cumsum(year == y - start)[last]) / test[-1]
                out.append((y, features[j], np.abs(a - b).max()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.string(), pa.float64()))], names=["test_year", "feature", "ks"])

    ends = spark.createDataFrame(found, "test_year int, feature string, n_train long, n_test long, ks double")
    moved = rows.mapInArrow(partial(_inside, cuts=cuts, wanted=wanted), "feature int, cell int, year int, value double")
    within = moved.groupBy("feature", "cell").applyInArrow(largest, "test_year int, feature string, ks double")
    within = within.groupBy("test_year", "feature").agg(F.max("ks").alias("_ks"))
    return ends.join(within, ["test_year", "feature"], "left").select(
        "test_year", "feature", "n_train", "n_test", F.greatest("ks", "_ks").alias("ks"))
