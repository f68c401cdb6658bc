"""Approximate monthly statistics from mergeable sketches, for very large months.

``percentile_approx`` (a Greenwald-Khanna summary) and ``approx_count_distinct``
(HyperLogLog++) combine map-side, so cost no longer depends on how many rows one
month holds; results are approximate within the stated accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.longform import to_long
from panelcraft.operators.transforms import MONTH, _join_month_stats, clamp, widen_month_stats
from panelcraft.functions.columns import finite

# Rank error of percentile_approx is about 1/ACCURACY of the group's size.
ACCURACY = 10_000


def approx_quantiles(panel: DataFrame, cols: list[str], qs: list[float], accuracy: int = ACCURACY) -> DataFrame:
    """(year, month, feature, q, value) for every month and column with at least one value."""
    long = to_long(panel, cols, keep=MONTH)
    agg = long.groupBy(*MONTH, "feature").agg(F.percentile_approx("value", list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(*MONTH, "feature", F.inline(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value"))))


def approx_distinct(panel: DataFrame, group_cols: list[str], key: str = "id", rsd: float = 0.01) -> DataFrame:
    return panel.groupBy(*group_cols).agg(F.approx_count_distinct(key, rsd).alias("approx_ids"))


def winsorize_approx(panel: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
                     accuracy: int = ACCURACY) -> DataFrame:
    """Clamp each column to approximate monthly lo/hi quantiles (values of the month)."""
    long = to_long(panel, cols, keep=MONTH)
    b = long.groupBy(*MONTH, "feature").agg(F.percentile_approx("value", [lo, hi], accuracy).alias("_b")).select(
        *MONTH, "feature", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi"))
    joined = _join_month_stats(panel, widen_month_stats(b, cols, ["lo", "hi"]))
    return joined.withColumns({
        c: clamp(finite(c), F.col(f"lo__{c}"), F.col(f"hi__{c}")) for c in cols
    }).drop(*[f"{s}__{c}" for c in cols for s in ("lo", "hi")])
