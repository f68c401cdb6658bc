"""Walk-forward model fitting over yearly expanding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators import linear as L
from panelcraft.operators.splits import expanding_windows
from panelcraft.operators.transforms import rank_scale_wide
from panelcraft.sources.tables import cut_lineage

LINEAR_MODELS = ("ols", "lasso", "ridge", "en")


def linear_inputs(panel: DataFrame, features: list[str], target: str = "stock_ret",
                  keep: tuple[str, ...] = ("id", "year", "month", "ret_eom")) -> DataFrame:
    """Labelled rows (target first filtered), features median-filled and rank-scaled per month."""
    rows = panel.where(finite(target).isNotNull())
    return rank_scale_wide(rows, features, keep=[*keep, target])


def linear_fits(spark: SparkSession, scaled: DataFrame, features: list[str], test_years: list[int],
                start: int = 2005, models: tuple[str, ...] = LINEAR_MODELS, target: str = "stock_ret") -> DataFrame:
    """All (test_year, model, alpha) fits with validation MSE and the chosen penalty marked."""
    windows = expanding_windows(spark, test_years, start)
    wm = L.window_moments(L.year_moments(scaled, features, target), windows)
    return L.choose_penalty(L.fit_windows(wm, len(features), models))


def walk_forward_linear(spark: SparkSession, panel: DataFrame, features: list[str], test_years: list[int],
                        start: int = 2005, models: tuple[str, ...] = LINEAR_MODELS,
                        target: str = "stock_ret") -> tuple[DataFrame, DataFrame]:
    """Test-year predictions per security-month for every model, and the fit table.

    The scaled panel is stored once (it feeds both the moment pass and scoring).
    """
    scaled = cut_lineage(linear_inputs(panel, features, target))
    fits = cut_lineage(linear_fits(spark, scaled, features, test_years, start, models, target))
    test = scaled.where(F.col("year").isin(*test_years))
    preds = L.predict(test, fits, features, models)
    return preds, fits
