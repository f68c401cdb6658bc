"""Penalised linear models on rank-scaled characteristics, one yearly window or all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_index
from panelcraft.operators import linear as L
from panelcraft.operators.deciles import assign_buckets
from panelcraft.operators.transforms import rank_scale_wide
from panelcraft.plans import walk_forward as WF
from panelcraft.sources.tables import cut_lineage, read_name_list, read_panel

TEST_YEARS = tuple(range(2015, 2026))
FIRST_YEAR = 2005


def _features(spark: SparkSession, root: str, panel: DataFrame) -> list[str]:
    # The predictor list is a short, fixed list of names: collecting it sets the projection.
    names = [r.variable for r in read_name_list(spark, root, "factor_char_list").orderBy("position").collect()]
    return [n for n in dict.fromkeys(names) if n in panel.columns]


def _window(spark: SparkSession, root: str, test_year: int, models: tuple[str, ...]):
    # A window fits and validates on the years before its test year; ranks are taken month by month.
    panel = read_panel(spark, root, years=(FIRST_YEAR, test_year - 1))
    feats = _features(spark, root, panel)
    scaled = WF.linear_inputs(panel, feats)
    return WF.linear_fits(spark, scaled, feats, [test_year], models=models), feats


def fit_ols_window(spark: SparkSession, root: str, test_year: int = 2015) -> DataFrame:
    """Least-norm OLS coefficients (standardized scale) of one window, one row per feature."""
    fits, feats = _window(spark, root, test_year, ("ols",))
    names = F.array(*[F.lit(f) for f in feats])
    return fits.select(F.posexplode("coef").alias("k", "coef"), "n_train").select(
        F.element_at(names, F.col("k") + 1).alias("feature"), "coef", "n_train")


def _search(spark: SparkSession, root: str, test_year: int, model: str) -> DataFrame:
    fits, _ = _window(spark, root, test_year, (model,))
    return fits.select("alpha", "val_mse", "chosen")


def ridge_penalty_search(spark: SparkSession, root: str, test_year: int = 2015) -> DataFrame:
    """Validation MSE of ridge fits over the 91-value grid; the best penalty is marked."""
    return _search(spark, root, test_year, "ridge")


def lasso_penalty_search(spark: SparkSession, root: str, test_year: int = 2015) -> DataFrame:
    """Validation MSE of lasso fits over the 81-value grid; the best penalty is marked."""
    return _search(spark, root, test_year, "lasso")


def elastic_net_penalty_search(spark: SparkSession, root: str, test_year: int = 2015) -> DataFrame:
    """Validation MSE of elastic-net fits (half L1, half L2) over the 81-value grid."""
    return _search(spark, root, test_year, "en")


def walk_forward_linear(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS) -> DataFrame:
    """Test-year predictions of OLS, lasso, ridge and elastic net per security-month."""
    panel = read_panel(spark, root)
    feats = _features(spark, root, panel)
    preds, _ = WF.walk_forward_linear(spark, panel, feats, list(test_years))
    return preds.select("year", "month", "ret_eom", "id", "stock_ret", *WF.LINEAR_MODELS)


def next_month_portfolio(spark: SparkSession, root: str, validation_months: int = 24) -> DataFrame:
    """Predicted return and decile of every security in the latest month, from a ridge model of the months before.

    The last ``validation_months`` before it choose the penalty; all earlier ones are fitted. Returns
    of the latest month itself play no part.
    """
    panel = read_panel(spark, root)
    feats = _features(spark, root, panel)
    latest = panel.agg(F.max(month_index())).first()[0]
    if latest is None:
        return panel.select("id", "year", "month", F.lit(None).cast("double").alias("prediction"), F.lit(None).cast("int").alias("bucket"))
    rows = panel.withColumn("stock_ret", finite("stock_ret")).where((month_index() == latest) | F.col("stock_ret").isNotNull())
    scaled = cut_lineage(rank_scale_wide(rows, feats, keep=["id", "year", "month", "stock_ret"]), "scaled")
    past = scaled.where(month_index() < latest).withColumn("year", (month_index() >= latest - validation_months).cast("int"))
    roles = L.year_moments(past, feats).select(
        F.lit(latest // 12).alias("test_year"), F.when(F.col("year") == 0, "train").otherwise("validate").alias("role"), "i", "j", "v")
    fits = cut_lineage(L.choose_penalty(L.fit_windows(roles, len(feats), ("ridge",))), "ridge-fits")
    scored = L.predict(scaled.where(month_index() == latest), fits, feats, ("ridge",))
    each = cut_lineage(scored.groupBy("id", "year", "month").agg(F.avg("ridge").alias("prediction")), "predictions")
    return assign_buckets(each, ["year", "month"], "prediction")


def linear_oos_r2(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS) -> DataFrame:
    """Pooled out-of-sample R^2 (zero benchmark) of each walk-forward linear model."""
    return L.oos_r2(walk_forward_linear(spark, root, test_years), "stock_ret", WF.LINEAR_MODELS)


def prediction_backtest(spark: SparkSession, root: str, model: str = "ridge",
                        test_years: tuple[int, ...] = TEST_YEARS) -> DataFrame:
    """One-row decile backtest of the walk-forward predictions of one linear model (ridge by
    default): the predictions feed the decile sort directly, closing the loop from panel to report."""
    from panelcraft.plans.backtest import backtest_report
    from panelcraft.sources.tables import read_market

    panel = read_panel(spark, root)
    feats = _features(spark, root, panel)
    preds, _ = WF.walk_forward_linear(spark, panel, feats, list(test_years))
    scored = preds.select("id", "year", "month", "stock_ret", model)
    return backtest_report(scored, read_market(spark, root), model)
