"""Return premia of characteristics from monthly cross-sectional regressions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import month_index
from panelcraft.operators.linear import year_moments
from panelcraft.session import ship_package

# A characteristic counts as a combination of the controls when they leave less than this share of it.
DEPENDENT = 1e-10


def slopes_beside_controls(moments: np.ndarray, controls: list[int]) -> np.ndarray:
    """Slope of every regressor in a regression of the last variable on it and the controls.

    ``moments`` is the cross-product matrix of (1, regressors..., target); ``controls`` are places in
    it. The controls are projected out of everything once. NaN where coefficients are not unique.
    """
    base = [0, *controls]
    scale = np.sqrt(np.diag(moments))
    scale[scale == 0] = 1
    m = moments / np.outer(scale, scale)
    out = np.full(len(m), np.nan)
    if np.linalg.eigvalsh(m[np.ix_(base, base)])[0] <= DEPENDENT:
        return out
    left = m - m[:, base] @ np.linalg.solve(m[np.ix_(base, base)], m[base])
    own = np.diag(left)
    free = own > DEPENDENT
    free[[*base, len(m) - 1]] = False
    out[free] = left[free, -1] / own[free] * scale[-1] / scale[free]
    return out


def monthly_slopes(rows: DataFrame, features: list[str], controls: list[str], target: str, min_rows: int = 10) -> DataFrame:
    """(month, feature, slope) of every feature but the controls, for months with enough rows.

    Rows hold complete features. Each month's regressions follow from its one cross-product matrix.
    """
    size, at = len(features) + 2, [1 + features.index(c) for c in controls]

    def solve(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((size, size))
        m[entries["i"], entries["j"]] = m[entries["j"], entries["i"]] = entries["v"]
        slopes = slopes_beside_controls(m, at)[1:-1] if m[0, 0] >= min_rows else np.full(size - 2, np.nan)
        return pd.DataFrame({"month": key[0], "feature": features, "slope": slopes}).dropna()

    ship_package(rows.sparkSession)
    moments = year_moments(rows.withColumn("year", month_index()), features, target)
    return moments.groupBy("year").applyInPandas(solve, "month int, feature string, slope double")


def mean_with_newey_west(series: DataFrame, by: str, order: str, value: str, lags: int = 3) -> DataFrame:
    """(by, n, mean, se, t): the mean of a series and its Newey-West error; t is null without error.

    Lags count the rows of the series. A series has one row per month, so one task holds it.
    """
    whole, ordered = Window.partitionBy(by), Window.partitionBy(by).orderBy(order)
    u = series.withColumn("_u", F.col(value) - F.avg(value).over(whole))
    u = u.withColumns({f"_u{lag}": F.lag("_u", lag).over(ordered) for lag in range(1, lags + 1)})
    spread = F.sum(F.col("_u") ** 2)
    for lag in range(1, lags + 1):
        spread += 2 * (1 - lag / (lags + 1)) * F.coalesce(F.sum(F.col("_u") * F.col(f"_u{lag}")), F.lit(0.0))
    found = u.groupBy(by).agg(F.count(F.lit(1)).cast("int").alias("n"), F.avg(value).alias("mean"), spread.alias("_s"))
    found = found.withColumn("se", F.sqrt(F.greatest(F.col("_s"), F.lit(0.0))) / F.col("n"))
    return found.select(by, "n", "mean", "se", F.when(F.col("se") > 0, F.col("mean") / F.col("se")).alias("t"))
