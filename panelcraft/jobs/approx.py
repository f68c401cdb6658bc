"""Sketch-based monthly statistics for fast screening of very large panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.operators import approx as AP
from panelcraft.sources.tables import read_panel
from panelcraft.spec import DEFAULT_SPEC


def approx_monthly_quantiles(spark: SparkSession, root: str, qs: tuple[float, ...] = (0.01, 0.5, 0.99)) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of every characteristic and the return, per month."""
    panel = read_panel(spark, root)
    cols = DEFAULT_SPEC.characteristics(panel) + ["stock_ret"]
    return AP.approx_quantiles(panel, cols, list(qs))


def approx_distinct_securities(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct securities per exchange country and month."""
    return AP.approx_distinct(read_panel(spark, root), ["excntry", "year", "month"]).select(
        "excntry", "year", "month", "approx_ids")


def winsorize_monthly_approx(spark: SparkSession, root: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Heavy-tailed columns clamped to approximate monthly 1st and 99th percentiles."""
    panel = read_panel(spark, root)
    cols = DEFAULT_SPEC.heavy_tailed(panel)
    return AP.winsorize_approx(panel, cols, lo, hi).select("id", "year", "month", *cols)
