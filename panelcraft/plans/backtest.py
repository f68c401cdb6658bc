"""One-row backtest report of a score: deciles, spread Sharpe, CAPM alpha with Newey-West t,
information ratio, worst month, maximum drawdown and leg turnover."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators import deciles as D
from panelcraft.operators import portfolio as P
from panelcraft.sources.tables import cut_lineage, work_dir

log = logging.getLogger(__name__)


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def backtest_report(panel: DataFrame, market: DataFrame, score: str, key: str = "id",
                    target: str = "stock_ret", factor: str = "mkt_rf", returns_path: str | None = None) -> DataFrame:
    """Sharpe uses every month with all ten deciles; the CAPM, worst month and drawdown use
    the months that also join the market series; turnover uses every month's legs. The monthly
    bucket returns are written to ``returns_path`` (default: a new work folder, named in the log)."""
    months = ["year", "month"]
    assigned = cut_lineage(D.assign_buckets(D.scored_rows(panel, score, target, keep=[key, *months]), months), "buckets")
    path = returns_path or work_dir(panel.sparkSession, "bucket_returns")
    D.pivot_buckets(D.bucket_means(assigned, months, target), months).write.mode("overwrite").parquet(path)
    log.info("monthly bucket returns of %s: %s", score, path)
    ports = panel.sparkSession.read.parquet(path)
    spread = ports.select("year", "month", "port_11")
    sharpe = P.sharpe(spread, "port_11").select(
        F.col("n_months").alias("n_months"), F.col("mean_ret").alias("mean_ls"), "sharpe")
    joined = P.join_market(spread, market, factor)
    capm = P.capm_newey_west(joined, "port_11", factor).select(
        F.col("n_months").alias("n_months_capm"), "alpha", "beta", "t_alpha", "info_ratio")
    dd = P.drawdown_stats(joined, "port_11").select("worst_month", "max_drawdown")
    legs = P.leg_turnover(P.holdings_retention(P.leg_holdings(assigned, key=key)))
    turnover = legs.groupBy().pivot("leg", ["long", "short"]).agg(F.first("turnover")).select(
        F.col("long").alias("turnover_long"), F.col("short").alias("turnover_short"))
    out = _one(sharpe).join(_one(capm), "_k").join(_one(dd), "_k").join(_one(turnover), "_k").drop("_k")
    return out.select(F.lit(score).alias("score"), "*")
