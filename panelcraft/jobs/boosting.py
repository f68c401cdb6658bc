"""Boosted-tree jobs on the raw panel.

Validation early stopping decides how many rounds a fit takes, with the patience of the presets
in ``panelcraft.operators.boosting``; only the many fits of stability selection wait for
STABILITY.patience rounds, which settles their top features sooner. Tables a job writes beside
its result go to ``out_dir`` or, by default, to a new work folder named in the log.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.jobs.screens import SELECTION_END, SELECTION_START
from panelcraft.operators import align as A
from panelcraft.operators import boosting as B
from panelcraft.operators import transforms as X
from panelcraft.operators.features import drop_null_keys, kept_features, resolve_feature_list
from panelcraft.operators.metrics import dedupe_predictions, prediction_dispersion, prediction_error
from panelcraft.operators.screens import in_month_window
from panelcraft.plans import boosted as PB
from panelcraft.plans import research as RR
from panelcraft.plans.backtest import backtest_report
from panelcraft.plans.selection import screen_factors
from panelcraft.sources.store import write_month_partitions
from panelcraft.sources.tables import cut_lineage, read_market, read_name_list, read_panel, read_table, work_dir, write_tables_csv
from panelcraft.spec import DEFAULT_SPEC

log = logging.getLogger(__name__)

YEARLY = replace(B.FALLBACK, rounds=B.YEARLY_MAX_ROUNDS, patience=B.YEARLY_PATIENCE)
STABILITY = replace(B.GAIN_SELECTION, patience=10)
TEST_YEARS = tuple(range(2015, 2025))
SECURITY = ("gvkey", "iid", "excntry")


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    path = out_dir or work_dir(spark, name)
    log.info("%s: %s", name, path)
    return path


def _yearly_data(spark: SparkSession, root: str, keep: tuple[str, ...] = ("id", "year", "month"),
                 required: tuple[str, ...] = ()) -> DataFrame:
    panel = drop_null_keys(read_panel(spark, root), [*required]) if required else read_panel(spark, root)
    feats = kept_features(resolve_feature_list(read_name_list(spark, root, "column_names"), panel.columns))
    return cut_lineage(B.prepare(panel, feats, keep=keep))


def _selection_data(spark: SparkSession, root: str, features: list[str] | None = None, horizon: int = 1,
                    standardize_labelled: bool = False) -> tuple[DataFrame, list[str]]:
    """Selection window, z-scored features, next-month return as the label.

    ``standardize_labelled`` takes the z-scores once more, on the rows that have a label.
    """
    panel = read_panel(spark, root)
    feats = features or DEFAULT_SPEC.characteristics(panel)
    window = in_month_window(panel, SELECTION_START, SELECTION_END).select("id", "year", "month", "stock_ret", *feats)
    z = X.zscore(window, feats)
    target = "stock_ret"
    if horizon:
        z, _ = A.forward_return(z, horizon)
        target = f"stock_ret_t{horizon}"
    if standardize_labelled:
        z = X.zscore(cut_lineage(z.where(finite(target).isNotNull())), feats)
    return cut_lineage(B.labelled(B.prepare(z, feats, target=target, fill_median=False))), feats


def fit_gbt_year(spark: SparkSession, root: str, test_year: int = 2015, params: B.BoostParams = YEARLY) -> DataFrame:
    """One test year's fit: best round, validation RMSE and prediction spread."""
    return PB.fit_summary(spark, test_year, PB.fit_year(_yearly_data(spark, root), test_year, params))


def score_gbt_year(spark: SparkSession, root: str, test_year: int = 2015, params: B.BoostParams = YEARLY,
                   out_dir: str | None = None) -> DataFrame:
    """Predictions for a test year at the best round, repeated keys averaged, written by month."""
    data = _yearly_data(spark, root)
    res = PB.fit_year(data, test_year, params)
    _, _, test = PB.year_split(data, test_year)
    path = _folder(spark, out_dir, "gbt_predictions")
    write_month_partitions(B.score(res.model, test), path)
    return spark.read.parquet(path).select("id", "year", "month", "stock_ret", "pred_ret_t1")


def tune_gbt(spark: SparkSession, root: str, tune_year: int = 2015, seed: int = 0, out_dir: str | None = None,
             trials: int = 20, warm_rounds: int = 200, max_rounds: int = B.SEARCH_BASE.rounds) -> DataFrame:
    """Random search over the 32 settings with warm-fit pruning; the trial table is saved as JSON."""
    table = PB.tune_year(spark, _yearly_data(spark, root), tune_year, trials, seed, warm_rounds, max_rounds, B.SEARCH_BASE)
    path = _folder(spark, out_dir, "gbt_trials")
    table.write.mode("overwrite").json(path)
    return spark.read.schema(B.TRIAL_SCHEMA).json(path)


def walk_forward_gbt(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS,
                     trials: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Yearly fits on tuned settings (a trial table, else a fresh search on the first test year).

    Predictions per security-month, repeated keys averaged, are written by month. The result
    has them beside their year's figures: best round, validation RMSE, test RMSE and the
    standard deviation of its predictions.
    """
    data = _yearly_data(spark, root)
    if trials is None:
        trials = PB.tune_year(spark, data, test_years[0], 20, 0, 200, B.SEARCH_BASE.rounds, B.SEARCH_BASE)
    params = replace(B.winning_params(trials), rounds=YEARLY.rounds, patience=YEARLY.patience)
    rows, fits = PB.walk_forward_gbt(spark, data, list(test_years), params)
    path = _folder(spark, out_dir, "gbt_walk_forward")
    write_month_partitions(dedupe_predictions(rows, ["id", "year", "month"], ["stock_ret", "pred_ret_t1"]), path)
    preds = spark.read.parquet(path)
    # One row per test year.
    figures = (
        fits.select(F.col("test_year").alias("year"), "best_round", "val_rmse")
        .join(prediction_error(preds, "stock_ret", "pred_ret_t1", ["year"]).select("year", F.col("rmse").alias("test_rmse")), "year")
        .join(prediction_dispersion(preds, "pred_ret_t1", ["year"]).select("year", "sd_pred"), "year")
    )
    return preds.join(F.broadcast(figures), "year").select(
        "id", "year", "month", "stock_ret", "pred_ret_t1", "best_round", "val_rmse", "test_rmse", "sd_pred")


def _security_predictions(spark: SparkSession, root: str, test_years: tuple[int, ...], params: B.BoostParams,
                          out_dir: str | None) -> DataFrame:
    """Every scored row of the test years, written by month; rows of one security and month
    share the mean of their predictions."""
    data = _yearly_data(spark, root, ("id", *SECURITY, "year", "month"), SECURITY)
    rows, _ = PB.walk_forward_gbt(spark, B.labelled(data), list(test_years), params)
    same = Window.partitionBy(*SECURITY, "year", "month")
    path = _folder(spark, out_dir, "gbt_security_predictions")
    write_month_partitions(rows.select(
        "id", *SECURITY, "year", "month", "stock_ret", F.avg("pred_ret_t1").over(same).alias("pred_ret_t1")), path)
    return spark.read.parquet(path)


def gbt_oos_r2(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS,
               params: B.BoostParams = YEARLY, out_dir: str | None = None) -> DataFrame:
    """Pooled out-of-sample R^2 (benchmark zero) of the yearly tree predictions, and the mean
    over months of their standard deviation across securities."""
    preds = _security_predictions(spark, root, test_years, params, out_dir)
    per_security = dedupe_predictions(preds, [*SECURITY, "year", "month"], ["pred_ret_t1"])
    spread = prediction_dispersion(per_security, "pred_ret_t1", ["year", "month"]).where("n >= 2").agg(
        F.avg("sd_pred").alias("pred_spread"))
    market = preds.agg(
        F.count_distinct("year", "month").cast("int").alias("n_months"),
        F.avg(F.col("stock_ret") * F.col("stock_ret")).alias("mean_sq_ret"))
    error = prediction_error(preds, "stock_ret", "pred_ret_t1").select(F.col("n").alias("n_rows"), "mse")
    one = [t.withColumn("_k", F.lit(1)) for t in (market, error, spread)]  # one row each
    return one[0].join(one[1], "_k").join(one[2], "_k").select(
        "n_months", "n_rows", "mean_sq_ret", "mse",
        F.when(F.col("mean_sq_ret") > 0, 1 - F.col("mse") / F.col("mean_sq_ret")).alias("oos_r2"), "pred_spread")


def gbt_backtest(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS,
                 params: B.BoostParams = YEARLY, out_dir: str | None = None) -> DataFrame:
    """One-row decile backtest of the yearly tree predictions; writes predictions and monthly bucket returns."""
    base = _folder(spark, out_dir, "gbt_backtest")
    preds = _security_predictions(spark, root, test_years, params, f"{base}/predictions")
    report = backtest_report(preds, read_market(spark, root), "pred_ret_t1", returns_path=f"{base}/bucket_returns")
    return report.select(
        "n_months", "sharpe", F.col("n_months_capm").alias("n_joined"), "alpha", "t_alpha", "info_ratio",
        "worst_month", "max_drawdown", F.col("turnover_long").alias("long_turnover"),
        F.col("turnover_short").alias("short_turnover"))


def gbt_cross_validate(spark: SparkSession, root: str, params: B.BoostParams = B.GAIN_SELECTION) -> DataFrame:
    """Out-of-fold predictions over expanding month folds, beside their fold's best round and RMSE
    and the pooled RMSE of all folds."""
    data, feats = _selection_data(spark, root)
    oof, summary, _, _ = PB.cross_validate(spark, data, feats, params)
    oof = cut_lineage(oof.withColumnRenamed("label", "stock_ret_t1"), "out-of-fold")
    pooled = prediction_error(oof, "stock_ret_t1", "prediction").select(F.col("rmse").alias("pooled_rmse"))
    folds = summary.select("fold", "best_round", "fold_rmse").withColumn("_k", F.lit(1)).join(
        pooled.withColumn("_k", F.lit(1)), "_k").drop("_k")
    return oof.join(F.broadcast(folds), "fold").select(
        "id", "year", "month", "stock_ret_t1", "prediction", "fold", "best_round", "fold_rmse", "pooled_rmse")


def gain_importance(spark: SparkSession, root: str, params: B.BoostParams = B.GAIN_SELECTION,
                    top_k: int = 40) -> DataFrame:
    """Split-gain importance per feature, normalised per fold and averaged over folds, with a top-40 flag."""
    data, feats = _selection_data(spark, root)
    _, _, gains, _ = PB.cross_validate(spark, data, feats, params)
    return PB.rank_importance(gains, "importance", "gain_importance", top_k)


def permutation_importance(spark: SparkSession, root: str, params: B.BoostParams = B.PERMUTATION,
                           rounds: int = 3) -> DataFrame:
    """RMSE increase when a feature is shuffled across a validation fold, over 3 rounds and the folds."""
    data, feats = _selection_data(spark, root)
    _, _, _, perms = PB.cross_validate(spark, data, feats, params, permutation_rounds=rounds)
    return PB.rank_importance(perms, "perm_importance", "perm_importance")


def stability_selection(spark: SparkSession, root: str, replicates: int = 20, top_k: int = 40,
                        min_freq: float = 0.5, params: B.BoostParams = STABILITY,
                        ranking: B.BoostParams = B.GAIN_SELECTION) -> DataFrame:
    """Bootstrap frequency of each feature in the top 40 by gain; stable ones intersected with the top list."""
    data, feats = _selection_data(spark, root)
    freq = PB.stability(spark, data, feats, params, replicates, top_k=top_k, min_freq=min_freq)
    _, _, gains, _ = PB.cross_validate(spark, data, feats, ranking)
    top = PB.rank_importance(gains, "importance", "gain_importance", top_k).select("feature", "rank", "in_top")
    out = freq.join(top, "feature")
    return out.withColumn("selected", F.col("stable") & F.col("in_top")).select(
        "feature", "freq", "stable", "rank", "in_top", "selected")


def select_factors(spark: SparkSession, root: str, out_dir: str | None = None, replicates: int = 20,
                   top_k: int = 40, importance: str = "gain") -> DataFrame:
    """Screens, then gain or permutation importance over expanding folds on the screened features,
    bootstrap stability and their intersection.

    Writes six CSV artifacts and returns the final features, none if none passes the screens.
    """
    if importance not in ("gain", "permutation"):
        raise ValueError(f"importance must be 'gain' or 'permutation', not {importance!r}")
    panel = read_panel(spark, root)
    res = screen_factors(panel, DEFAULT_SPEC.characteristics(panel), SELECTION_START, SELECTION_END)
    chosen = res["after_rank_ic"]
    if chosen:
        data, _ = _selection_data(spark, root, chosen, standardize_labelled=True)
        by_gain = importance == "gain"
        _, _, gains, perms = PB.cross_validate(
            spark, data, chosen, B.GAIN_SELECTION if by_gain else B.PERMUTATION, permutation_rounds=0 if by_gain else 3)
        ranked = cut_lineage(PB.rank_importance(gains, "importance", "importance", top_k) if by_gain
                             else PB.rank_importance(perms, "perm_importance", "importance", top_k))
        freq = cut_lineage(PB.stability(spark, data, chosen, STABILITY, replicates, top_k=top_k))
    else:
        ranked = spark.createDataFrame([], "feature string, importance double, rank int, in_top boolean")
        freq = spark.createDataFrame([], "feature string, freq double, stable boolean")
    final = ranked.where("in_top").join(freq.where("stable"), "feature").select("feature", "importance", "freq")
    # The final list is bounded by top_k, so one ordered window numbers it.
    final = final.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))

    def names(kept: list[str]) -> DataFrame:
        return spark.createDataFrame([(i + 1, f) for i, f in enumerate(kept)], "position int, feature string")

    write_tables_csv({
        "rank_ic_table": res["rank_ic_table"],
        "kept_after_corr": names(res["after_correlation"]),
        "kept_after_ic": names(chosen),
        f"importance_{importance}": ranked.select("feature", "importance"),
        "stability_freq": freq.select("feature", "freq"),
        "final_features": final.select("position", "feature"),
    }, _folder(spark, out_dir, "select_factors"))
    return final.select("position", "feature", "importance", "freq")


def research_run(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS,
                 params: B.BoostParams = YEARLY, out_dir: str | None = None) -> DataFrame:
    """Clean the raw panel, select features, fit yearly linear and tree models, and backtest them all."""
    return RR.research_run(spark, read_table(spark, root, "ret_sample"), _folder(spark, out_dir, "research_run"), list(test_years), params)
