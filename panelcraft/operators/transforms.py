"""Cross-sectional transforms of characteristics, month by month.

Quantiles of all columns come from two passes over the wide panel (``order_statistics``); they
are widened to one row per month and joined back. That table's size is fixed by the calendar
rather than by the data, so it is broadcast. Ranks, which every value needs for itself, are
taken where the wide rows of a month meet; only months too large for that are ranked on the long
layout, in value ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators.cross_sections import GROUP_ROWS, average_ranks, map_columns, scaled_dense_ranks, split_by_size
from panelcraft.operators.longform import ROW_ID, to_long, to_wide, with_row_id
from panelcraft.operators.order_statistics import STEPS, column_cuts, column_quantiles, sketch
from panelcraft.operators.ranking import RANGE_ROWS, attach, with_average_rank, with_dense_rank
from panelcraft.sources.tables import cut_lineage

MONTH = ["year", "month"]


def widen_month_stats(stats: DataFrame, cols: list[str], names: list[str], group: list[str] = MONTH) -> DataFrame:
    """(month, feature, stat...) to one row per month with columns ``<stat>__<feature>``."""
    aggs = [F.first(n).alias(n) for n in names]
    wide = stats.groupBy(*group).pivot("feature", cols).agg(*aggs)
    if len(names) == 1:
        return wide.select(*group, *[F.col(c).alias(f"{names[0]}__{c}") for c in cols])
    return wide.select(*group, *[F.col(f"{c}_{n}").alias(f"{n}__{c}") for c in cols for n in names])


def _join_month_stats(panel: DataFrame, stats_wide: DataFrame, group: list[str] = MONTH) -> DataFrame:
    return panel.join(F.broadcast(stats_wide), group, "left")


def clamp(x, lo, hi):
    """x between lo and hi: null stays null and null bounds leave x unchanged.

    It names x only twice: clamps of clamped columns grow with every mention.
    """
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def month_quantiles(panel: DataFrame, cols: list[str], qs: dict[str, float], steps: int = STEPS) -> DataFrame:
    """One stored row per month with the exact quantile ``<name>__<column>`` of every column's finite values."""
    return cut_lineage(widen_month_stats(column_quantiles(panel, MONTH, cols, qs, steps=steps), cols, list(qs)), "quantiles")


def winsorize(panel: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
              steps: int = STEPS) -> DataFrame:
    """Clamp each column to its monthly lo and hi quantiles (exact, linear interpolation).

    Non-finite values become null; a month with no values leaves the column null.
    """
    bounds = month_quantiles(panel, cols, {"lo": lo, "hi": hi}, steps)
    joined = _join_month_stats(panel, bounds)
    return joined.withColumns({
        c: clamp(finite(c), F.col(f"lo__{c}"), F.col(f"hi__{c}")) for c in cols
    }).drop(*[f"{s}__{c}" for c in cols for s in ("lo", "hi")])


def zscore(panel: DataFrame, cols: list[str], lo: float = 0.01, hi: float = 0.99,
           steps: int = STEPS) -> DataFrame:
    """Winsorize, then standardize by the month's clipped mean and population sd.

    A month whose clipped sd is zero or undefined gives null for the column.
    """
    clipped = winsorize(panel, cols, lo, hi, steps)
    moments = clipped.groupBy(*MONTH).agg(
        *[F.avg(c).alias(f"mu__{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"sd__{c}") for c in cols],
    )
    joined = _join_month_stats(clipped, moments)
    return joined.withColumns({
        c: F.when(F.col(f"sd__{c}") > 0, (F.col(c) - F.col(f"mu__{c}")) / F.col(f"sd__{c}")) for c in cols
    }).drop(*[f"{s}__{c}" for c in cols for s in ("mu", "sd")])


def impute_median(panel: DataFrame, cols: list[str], steps: int = STEPS) -> DataFrame:
    """Fill missing values with the month's median of the finite values."""
    joined = _join_month_stats(panel, month_quantiles(panel, cols, {"median": 0.5}, steps))
    return joined.withColumns({
        c: F.coalesce(finite(c), F.col(f"median__{c}")) for c in cols
    }).drop(*[f"median__{c}" for c in cols])


def average_rank_wide(panel: DataFrame, cols: list[str], keep: list[str],
                      range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each column replaced by its monthly average rank (ties share the mean rank, nulls stay null).

    Months above ``range_rows`` rows, or too large for one task, are ranked in value ranges.
    """
    return _rank_months(panel, cols, keep, range_rows, average_ranks, _average_rank_ranges)


def _rank_months(panel: DataFrame, cols: list[str], keep: list[str], range_rows: int, change: Callable, in_ranges: Callable) -> DataFrame:
    needed = panel.select(*dict.fromkeys([*MONTH, *keep, *cols]))
    small, large = split_by_size(needed, MONTH, 1, min(GROUP_ROWS, range_rows))
    ranked = map_columns(small, MONTH, cols, keep, change)
    return ranked if large is None else ranked.unionByName(in_ranges(large, cols, keep, range_rows))


def _average_rank_ranges(panel: DataFrame, cols: list[str], keep: list[str], range_rows: int) -> DataFrame:
    rows = with_row_id(panel.select(*keep, *cols))
    row_cols = [ROW_ID] + keep
    long = to_long(rows, cols, keep=row_cols)
    cuts = column_cuts(sketch(panel, MONTH, cols), MONTH, range_rows)
    ranked = with_average_rank(long, MONTH + ["feature"], "value", "_r", cuts=cuts)
    return to_wide(ranked.drop("value"), row_cols, cols, base=rows, value="_r").drop(ROW_ID)


def rank_scale_wide(panel: DataFrame, cols: list[str], keep: list[str],
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """Median-fill each column within its month, then map its dense rank r (from 0) to 2r/max(r) - 1.

    The fill value joins the month's distinct values, so it can shift dense ranks.
    A month where max(r) is 0, or with no values, gives 0. Months above ``range_rows`` rows, or too
    large for one task, are ranked in value ranges.
    """
    return _rank_months(panel, cols, keep, range_rows, scaled_dense_ranks, _rank_scale_ranges)


def _rank_scale_ranges(panel: DataFrame, cols: list[str], keep: list[str], range_rows: int) -> DataFrame:
    rows = with_row_id(panel.select(*keep, *cols))
    row_cols = [ROW_ID] + keep
    g = MONTH + ["feature"]
    long = to_long(rows, cols, keep=row_cols, drop_nulls=False)
    sketched = sketch(panel, MONTH, cols)
    # Filled rows all hold the median, so it gets a value range of its own.
    middle = F.when(F.col("_med").isNotNull(), F.array("_med")).otherwise(F.array().cast("array<double>"))
    medians = column_quantiles(panel, MONTH, cols, {"_med": 0.5}, sketched)
    cuts = cut_lineage(attach(column_cuts(sketched, MONTH, range_rows), medians, g).withColumns({
        "_cuts": F.array_union("_cuts", middle), "_hot": F.array_union("_hot", middle)}), "median-cuts")
    filled = attach(long, cuts.select(*g, "_med"), g).withColumn("value", F.coalesce("value", "_med")).drop("_med")
    ranked = with_dense_rank(filled, g, "value", "_r", "_top", cuts)
    scaled = F.when(F.col("_top") > 0, 2.0 * F.col("_r") / F.col("_top") - 1.0).otherwise(F.lit(0.0))
    return to_wide(ranked.withColumn("value", scaled), row_cols, cols).select(*keep, *cols)


def standardize_on_train(rows: DataFrame, cols: list[str], train: DataFrame) -> DataFrame:
    """Scale columns by the training rows' mean and population sd (sd 0 or undefined scales by 1)."""
    stats = train.agg(
        *[F.avg(finite(c)).alias(f"mu__{c}") for c in cols],
        *[F.stddev_pop(finite(c)).alias(f"sd__{c}") for c in cols],
    ).withColumn("_k", F.lit(1))
    joined = rows.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    scaled = {}
    for c in cols:
        sd = F.col(f"sd__{c}")
        scaled[c] = (finite(c) - F.col(f"mu__{c}")) / F.when(sd > 0, sd).otherwise(F.lit(1.0))
    return joined.withColumns(scaled).drop("_k", *[f"{s}__{c}" for c in cols for s in ("mu", "sd")])


def clip_returns(df: DataFrame, cols: list[str], lo: float = -1.0, hi: float = 3.0) -> DataFrame:
    """Fixed clamp of return-like columns to [lo, hi]; null stays null."""
    return df.withColumns({c: clamp(F.col(c), F.lit(lo), F.lit(hi)) for c in cols})


def union_panels(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
