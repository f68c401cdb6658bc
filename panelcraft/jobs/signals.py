"""What single characteristics add, and whether their values stay what models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators import premia as M
from panelcraft.operators.drift import yearly_drift
from panelcraft.operators.transforms import rank_scale_wide
from panelcraft.sources.tables import cut_lineage, read_panel
from panelcraft.spec import DEFAULT_SPEC, VENDOR_CHARACTERISTICS

CONTROLS = ("market_equity", "be_me", "ret_12_1")
TEST_YEARS = tuple(range(2015, 2025))


def characteristic_premia(spark: SparkSession, root: str, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Mean monthly return premium of every characteristic beside the controls, with its Newey-West error."""
    panel = read_panel(spark, root)
    features = DEFAULT_SPEC.characteristics(panel)
    rows = panel.where(finite("stock_ret").isNotNull())
    scaled = cut_lineage(rank_scale_wide(rows, features, keep=["year", "month", "stock_ret"]), "scaled")
    slopes = cut_lineage(M.monthly_slopes(scaled, features, list(controls), "stock_ret"), "slopes")
    found = M.mean_with_newey_west(slopes, "feature", "month", "slope")
    return found.select("feature", F.col("n").alias("n_months"), F.col("mean").alias("premium"), "se", F.col("t").alias("t_stat"))


def feature_drift(spark: SparkSession, root: str, test_years: tuple[int, ...] = TEST_YEARS, start: int = 2005) -> DataFrame:
    """Distance of every characteristic's values in a test year from those of the model's training years."""
    panel = read_panel(spark, root).where(finite("stock_ret").isNotNull())
    return yearly_drift(panel, DEFAULT_SPEC.characteristics(panel), list(test_years), start)


FEATURE_DRIFT_SQL = f"""
WITH p AS (SELECT coalesce(year, ret_eom // 10000) AS year, {", ".join(VENDOR_CHARACTERISTICS)} FROM ret_sample WHERE isfinite(stock_ret)),
v AS (SELECT * FROM (UNPIVOT p ON COLUMNS(* EXCLUDE (year)) INTO NAME feature VALUE v) WHERE isfinite(v)),
s AS (SELECT y AS test_year, feature, v, year = y AS test FROM v JOIN (SELECT unnest(range(2015, 2025)) AS y) ON year = y OR (year >= 2005 AND year < y - 2)),
c AS (
  SELECT test_year, feature, count(*) FILTER (NOT test) OVER w AS a, count(*) FILTER (test) OVER w AS b,
         count(*) FILTER (NOT test) OVER (PARTITION BY test_year, feature) AS n_train, count(*) FILTER (test) OVER (PARTITION BY test_year, feature) AS n_test
  FROM s WINDOW w AS (PARTITION BY test_year, feature ORDER BY v RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(test_year AS INTEGER) AS test_year, feature, any_value(n_train) AS n_train, any_value(n_test) AS n_test, max(abs(a / n_train - b / n_test)) AS ks
FROM c WHERE n_train > 0 AND n_test > 0 GROUP BY test_year, feature
"""
