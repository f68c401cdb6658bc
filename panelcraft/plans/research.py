"""One run from the raw panel to a comparison of models.

Every stage is stored before the next one reads it: the cleaned panel by month, the list of
selected features, one table with the predictions of all models, and their bucket returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import boosting as B
from panelcraft.operators import deciles as D
from panelcraft.operators import portfolio as P
from panelcraft.plans.boosted import walk_forward_gbt
from panelcraft.plans.clean import clean_panel
from panelcraft.plans.selection import screen_factors
from panelcraft.plans.walk_forward import LINEAR_MODELS, walk_forward_linear
from panelcraft.sources.store import write_month_partitions
from panelcraft.sources.tables import cut_lineage
from panelcraft.spec import DEFAULT_SPEC

KEYS = ("id", "year", "month", "ret_eom")


def selected_features(panel: DataFrame, start: int, end: int) -> list[str]:
    """Features that pass all screens on a window of months; where none does, those that vary and
    are not redundant."""
    found = screen_factors(panel, DEFAULT_SPEC.characteristics(panel), start, end)
    return found["after_rank_ic"] or found["after_correlation"]


def model_predictions(spark: SparkSession, panel: DataFrame, features: list[str], test_years: list[int],
                      params: B.BoostParams) -> DataFrame:
    """(model, id, year, month, ret_eom, stock_ret, prediction) of every row in the test years, for
    four linear models and boosted trees. A year's models see earlier years only."""
    linear, _ = walk_forward_linear(spark, panel, features, test_years)
    linear = linear.select(*KEYS, "stock_ret", *LINEAR_MODELS).unpivot([*KEYS, "stock_ret"], list(LINEAR_MODELS), "model", "prediction")
    data = cut_lineage(B.prepare(panel, features, keep=KEYS), "tree-inputs")
    trees, _ = walk_forward_gbt(spark, data, test_years, params)
    return linear.unionByName(trees.select(*KEYS, "stock_ret", F.lit("gbt").alias("model"), F.col("pred_ret_t1").alias("prediction")))


def compare_models(predictions: DataFrame, bucket_returns: DataFrame) -> DataFrame:
    """One row per model: rows, out-of-sample R^2 against zero, and the decile spread of its predictions."""
    y, p = F.col("stock_ret"), F.col("prediction")
    fit = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"), (1 - F.try_divide(F.sum((y - p) ** 2), F.sum(y ** 2))).alias("oos_r2"))
    spreads = P.sharpe(D.pivot_buckets(bucket_returns, ["model", "year", "month"]), "port_11", by=["model"])
    return fit.join(spreads, "model", "left").select(
        "model", "n_rows", F.coalesce("n_months", F.lit(0)).alias("n_months"), "oos_r2", F.col("mean_ret").alias("mean_spread"), "sharpe")


def research_run(spark: SparkSession, panel: DataFrame, out: str, test_years: list[int], params: B.BoostParams,
                 start: int = 200502, end: int = 201412) -> DataFrame:
    """Clean, select features on the months from ``start`` to ``end``, predict every test year, compare.

    Writes ``clean_panel``, ``features``, ``predictions`` and ``bucket_returns`` below ``out``.
    """
    write_month_partitions(clean_panel(panel, number="double"), f"{out}/clean_panel")
    cleaned = spark.read.parquet(f"{out}/clean_panel")
    features = selected_features(cleaned, start, end)
    spark.createDataFrame(list(enumerate(features, 1)), "position int, feature string").write.parquet(f"{out}/features")
    held = {r.year for r in cleaned.select("year").distinct().collect()}  # one row per calendar year
    years = [y for y in test_years if y in held]
    write_month_partitions(model_predictions(spark, cleaned, features, years, params), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    D.bucket_returns(predictions, ["model", "year", "month"], "prediction").write.parquet(f"{out}/bucket_returns")
    found = compare_models(predictions, spark.read.parquet(f"{out}/bucket_returns"))
    return found.select("model", F.lit(len(features)).alias("n_features"), *found.columns[1:])
