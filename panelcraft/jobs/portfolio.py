"""Decile backtests of a score over the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators import deciles as D
from panelcraft.operators import portfolio as P
from panelcraft.sources.tables import read_market, read_panel
from panelcraft.spec import DEFAULT_SPEC


def decile_portfolios(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Monthly equal-weight returns of the ten score deciles and the top-minus-bottom spread."""
    return D.decile_portfolios(read_panel(spark, root), score)


def _assigned(spark: SparkSession, root: str, score: str) -> DataFrame:
    rows = D.scored_rows(read_panel(spark, root), score, keep=["id", "year", "month"])
    return D.assign_buckets(rows, ["year", "month"], "score")


def decile_assign(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Each labelled security-month with its score and decile 0-9 (null for a null score)."""
    return _assigned(spark, root, score).select("id", "year", "month", "score", "bucket")


def decile_holdings(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """The monthly holdings list ordered by year, month, bucket, id."""
    return (
        _assigned(spark, root, score).where(F.col("bucket").isNotNull())
        .select("year", "month", "bucket", "id", "score", "stock_ret")
        .orderBy("year", "month", "bucket", "id")
    )


def portfolio_sharpe(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Annualized Sharpe ratio of each decile portfolio (1-10) and the spread (11)."""
    ports = D.decile_portfolios(read_panel(spark, root), score)
    long = ports.unpivot(["year", "month"], [f"port_{i}" for i in range(1, 12)], "portfolio", "ret")
    long = long.withColumn("portfolio", F.regexp_extract("portfolio", r"(\d+)$", 1).cast("int"))
    return P.sharpe(long, "ret", by=["portfolio"])


def _spread_with_market(spark: SparkSession, root: str, score: str) -> DataFrame:
    ports = D.decile_portfolios(read_panel(spark, root), score)
    return P.join_market(ports.select("year", "month", "port_11"), read_market(spark, root))


def capm_newey_west(spark: SparkSession, root: str, score: str = "be_me", lags: int = 3) -> DataFrame:
    """CAPM alpha and beta of the long-short spread with Newey-West t and information ratio."""
    return P.capm_newey_west(_spread_with_market(spark, root, score), "port_11", "mkt_rf", lags)


def rolling_market_beta(spark: SparkSession, root: str, months: int = 60) -> DataFrame:
    """Trailing market beta and residual volatility of every security, month by month. A month whose
    rows disagree about a security's return counts as missing."""
    ret = finite("stock_ret")
    returns = read_panel(spark, root).groupBy("id", "year", "month").agg(
        F.when(F.min(ret) == F.max(ret), F.max(ret)).alias("ret"))
    return P.rolling_beta(returns, read_market(spark, root), months)


def drawdown_series(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Cumulative log return, running peak and drawdown of the spread over market-joined months."""
    return P.drawdown_series(_spread_with_market(spark, root, score), "port_11")


def drawdown_stats(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Worst month and maximum drawdown of the spread over market-joined months."""
    return P.drawdown_stats(_spread_with_market(spark, root, score), "port_11")


def holdings_retention(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Names held per leg and month, and how many stay in the leg the next calendar month."""
    return P.holdings_retention(P.leg_holdings(_assigned(spark, root, score)))


def leg_turnover(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Average monthly name turnover of the long and short legs."""
    return P.leg_turnover(P.holdings_retention(P.leg_holdings(_assigned(spark, root, score))))


def factor_zoo_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Decile spread of every characteristic used as its own score: mean and Sharpe per feature."""
    panel = read_panel(spark, root)
    feats = DEFAULT_SPEC.characteristics(panel)
    rows = panel.where(finite("stock_ret").isNotNull())
    months = ["year", "month"]
    sorted_rows = D.assign_each(rows, months, feats, keep=["stock_ret"])
    ports = D.pivot_buckets(D.bucket_means(sorted_rows, ["feature", *months]), ["feature", *months])
    out = P.sharpe(ports, "port_11", by=["feature"])
    return out.select("feature", "n_months", F.col("mean_ret").alias("mean_ls"), "sharpe")


def country_decile_spread(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Decile spread sorted within each exchange country: mean and Sharpe per country."""
    ports = D.decile_portfolios(read_panel(spark, root), score, by=["excntry"])
    out = P.sharpe(ports, "port_11", by=["excntry"])
    return out.select("excntry", "n_months", F.col("mean_ret").alias("mean_ls"), "sharpe")


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named after the delivered tables. Used by the tests as independent checks.

DECILE_BUCKETS_SQL = """
WITH p AS (
  SELECT id, excntry, coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month,
         stock_ret, CASE WHEN isfinite(be_me) THEN be_me END AS score
  FROM ret_sample WHERE stock_ret IS NOT NULL
)
SELECT id, excntry, year, month, stock_ret, score,
       CASE WHEN score IS NOT NULL THEN CAST(floor(
         (rank() OVER (PARTITION BY year, month ORDER BY score NULLS LAST)
          + (count(*) OVER (PARTITION BY year, month, score) - 1) / 2.0) * 10
         / (count(*) OVER (PARTITION BY year, month) + 1)) AS INTEGER) END AS bucket
FROM p
"""

DECILE_PORTFOLIOS_SQL = f"""
WITH b AS ({DECILE_BUCKETS_SQL}),
r AS (SELECT year, month, bucket, avg(stock_ret) AS ret FROM b WHERE bucket IS NOT NULL GROUP BY ALL)
SELECT year, month,
  {", ".join(f"max(ret) FILTER (WHERE bucket = {b}) AS port_{b + 1}" for b in range(10))},
  max(ret) FILTER (WHERE bucket = 9) - max(ret) FILTER (WHERE bucket = 0) AS port_11
FROM r GROUP BY year, month HAVING count(DISTINCT bucket) = 10
"""

DECILE_ASSIGN_SQL = f"SELECT id, year, month, score, bucket FROM ({DECILE_BUCKETS_SQL})"

DECILE_HOLDINGS_SQL = f"""
SELECT year, month, bucket, id, score, stock_ret FROM ({DECILE_BUCKETS_SQL})
WHERE bucket IS NOT NULL ORDER BY year, month, bucket, id
"""

PORTFOLIO_SHARPE_SQL = f"""
WITH p AS ({DECILE_PORTFOLIOS_SQL}),
l AS (UNPIVOT p ON {", ".join(f"port_{i}" for i in range(1, 12))} INTO NAME portfolio VALUE ret)
SELECT CAST(substr(portfolio, 6) AS INTEGER) AS portfolio, CAST(count(*) AS INTEGER) AS n_months,
       avg(ret) AS mean_ret, stddev_samp(ret) AS sd_ret,
       CASE WHEN stddev_samp(ret) > 0 THEN avg(ret) / stddev_samp(ret) * sqrt(12) END AS sharpe
FROM l GROUP BY portfolio
"""

SPREAD_WITH_MARKET_SQL = f"""
SELECT p.year, p.month, p.port_11, m.mkt_rf
FROM ({DECILE_PORTFOLIOS_SQL}) p
JOIN (SELECT DISTINCT year, month, mkt_rf FROM mkt_ind WHERE mkt_rf IS NOT NULL) m USING (year, month)
"""

CAPM_NEWEY_WEST_SQL = f"""
WITH s AS ({SPREAD_WITH_MARKET_SQL}),
f AS (SELECT *, regr_intercept(port_11, mkt_rf) OVER () AS alpha, regr_slope(port_11, mkt_rf) OVER () AS beta FROM s),
u AS (SELECT *, port_11 - alpha - beta * mkt_rf AS u FROM f),
l AS (SELECT *, {", ".join(f"lag(u, {k}) OVER (ORDER BY year, month) AS u{k}, lag(mkt_rf, {k}) OVER (ORDER BY year, month) AS m{k}" for k in (1, 2, 3))} FROM u),
a AS (
  SELECT count(*) AS n, any_value(alpha) AS alpha, any_value(beta) AS beta, regr_r2(port_11, mkt_rf) AS r2,
         sum(mkt_rf) AS sx, sum(mkt_rf * mkt_rf) AS sxx, sum(u * u) AS ssr,
         sum(u * u) {" ".join(f"+ {1 - k / 4} * coalesce(sum(2 * u * u{k}), 0)" for k in (1, 2, 3))} AS s00,
         sum(u * u * mkt_rf) {" ".join(f"+ {1 - k / 4} * coalesce(sum(u * u{k} * (mkt_rf + m{k})), 0)" for k in (1, 2, 3))} AS s01,
         sum(u * u * mkt_rf * mkt_rf) {" ".join(f"+ {1 - k / 4} * coalesce(sum(2 * u * u{k} * mkt_rf * m{k}), 0)" for k in (1, 2, 3))} AS s11
  FROM l
),
v AS (SELECT *, n * sxx - sx * sx AS det FROM a),
w AS (SELECT *, (sxx / det) * (sxx / det) * s00 + 2 * (sxx / det) * (-sx / det) * s01 + (sx / det) * (sx / det) * s11 AS v00 FROM v)
SELECT CAST(n AS INTEGER) AS n_months, alpha, beta, r2, sqrt(v00) AS se_alpha, alpha / sqrt(v00) AS t_alpha,
       alpha / sqrt(ssr / (n - 2)) * sqrt(12) AS info_ratio
FROM w
"""

DRAWDOWN_SERIES_SQL = f"""
WITH s AS ({SPREAD_WITH_MARKET_SQL}),
c AS (
  SELECT year, month, port_11,
         max(CASE WHEN port_11 <= -1 THEN 1 ELSE 0 END) OVER (ORDER BY year, month) AS bad,
         sum(CASE WHEN port_11 > -1 THEN ln(1 + port_11) END) OVER (ORDER BY year, month) AS cum
  FROM s
),
k AS (SELECT *, max(cum) OVER (ORDER BY year, month) AS pk FROM c)
SELECT year, month, port_11,
       CASE WHEN bad = 0 THEN cum END AS cum_log, CASE WHEN bad = 0 THEN pk END AS peak,
       CASE WHEN bad = 0 THEN pk - cum END AS drawdown
FROM k
"""

DRAWDOWN_STATS_SQL = f"""
SELECT CAST(count(*) AS INTEGER) AS n_months, min(port_11) AS worst_month,
       CASE WHEN max(CASE WHEN port_11 <= -1 THEN 1 ELSE 0 END) = 0 THEN max(drawdown) END AS max_drawdown
FROM ({DRAWDOWN_SERIES_SQL})
"""

HOLDINGS_RETENTION_SQL = f"""
WITH h AS (
  SELECT DISTINCT CASE bucket WHEN 9 THEN 'long' ELSE 'short' END AS leg, id, year, month, year * 12 + month - 1 AS m
  FROM ({DECILE_BUCKETS_SQL}) WHERE bucket IN (0, 9)
),
lm AS (SELECT DISTINCT leg, m FROM h)
SELECT h.leg, h.year, h.month, count(*) AS held,
       CASE WHEN bool_or(lm.m IS NOT NULL) THEN count(n.id) END AS retained
FROM h
LEFT JOIN h n ON n.leg = h.leg AND n.id = h.id AND n.m = h.m + 1
LEFT JOIN lm ON lm.leg = h.leg AND lm.m = h.m + 1
GROUP BY h.leg, h.year, h.month
"""

LEG_TURNOVER_SQL = f"""
SELECT leg, avg((held - retained) / held) AS turnover, CAST(count(*) AS INTEGER) AS n_months
FROM ({HOLDINGS_RETENTION_SQL}) WHERE retained IS NOT NULL GROUP BY leg
"""

COUNTRY_DECILE_SPREAD_SQL = f"""
WITH p AS (
  SELECT excntry, coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month,
         stock_ret, CASE WHEN isfinite(be_me) THEN be_me END AS score
  FROM ret_sample WHERE stock_ret IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN score IS NOT NULL THEN CAST(floor(
         (rank() OVER (PARTITION BY excntry, year, month ORDER BY score NULLS LAST)
          + (count(*) OVER (PARTITION BY excntry, year, month, score) - 1) / 2.0) * 10
         / (count(*) OVER (PARTITION BY excntry, year, month) + 1)) AS INTEGER) END AS bucket
  FROM p
),
r AS (SELECT excntry, year, month, bucket, avg(stock_ret) AS ret FROM b WHERE bucket IS NOT NULL GROUP BY ALL),
q AS (
  SELECT excntry, year, month, max(ret) FILTER (WHERE bucket = 9) - max(ret) FILTER (WHERE bucket = 0) AS ls
  FROM r GROUP BY ALL HAVING count(DISTINCT bucket) = 10
)
SELECT excntry, CAST(count(*) AS INTEGER) AS n_months, avg(ls) AS mean_ls,
       CASE WHEN stddev_samp(ls) > 0 THEN avg(ls) / stddev_samp(ls) * sqrt(12) END AS sharpe
FROM q GROUP BY excntry
"""


def backtest_report(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """One-row report: spread Sharpe, CAPM alpha and Newey-West t, information ratio,
    worst month, maximum drawdown and long/short leg turnover."""
    from panelcraft.plans.backtest import backtest_report as report

    return report(read_panel(spark, root), read_market(spark, root), score)

_CHARS = "* EXCLUDE (id, date, ret_eom, gvkey, iid, excntry, stock_ret, year, month, char_date, char_eom)"

FACTOR_ZOO_BACKTEST_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (year, month), coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month
  FROM ret_sample WHERE stock_ret IS NOT NULL
),
n AS (SELECT year, month, count(*) AS n FROM p GROUP BY ALL),
pc AS (SELECT year, month, stock_ret AS y, {_CHARS} FROM p),
l AS (SELECT year, month, y, feature, v FROM pc UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (year, month, y)))) WHERE isfinite(v)),
b AS (
  SELECT l.*, CAST(floor((rank() OVER (PARTITION BY feature, year, month ORDER BY v)
                          + (count(*) OVER (PARTITION BY feature, year, month, v) - 1) / 2.0) * 10 / (n.n + 1)) AS INTEGER) AS bucket
  FROM l JOIN n USING (year, month)
),
r AS (SELECT feature, year, month, bucket, avg(y) AS ret FROM b GROUP BY ALL),
q AS (
  SELECT feature, year, month, max(ret) FILTER (WHERE bucket = 9) - max(ret) FILTER (WHERE bucket = 0) AS ls
  FROM r GROUP BY ALL HAVING count(DISTINCT bucket) = 10
)
SELECT feature, CAST(count(*) AS INTEGER) AS n_months, avg(ls) AS mean_ls,
       CASE WHEN stddev_samp(ls) > 0 THEN avg(ls) / stddev_samp(ls) * sqrt(12) END AS sharpe
FROM q GROUP BY feature
"""

ROLLING_MARKET_BETA_SQL = """
WITH p AS (
  SELECT id, coalesce(year, ret_eom // 10000) AS year, coalesce(month, ret_eom // 100 % 100) AS month,
         CASE WHEN isfinite(stock_ret) THEN stock_ret END AS r
  FROM ret_sample
),
s AS (SELECT id, year, month, CASE WHEN count(DISTINCT r) = 1 THEN max(r) END AS r FROM p GROUP BY ALL),
o AS (
  SELECT s.id, s.year, s.month, s.year * 12 + s.month AS m, s.r - k.rf AS y, k.mkt_rf AS x
  FROM s JOIN mkt_ind k ON k.year = s.year AND k.month = s.month
  WHERE s.r IS NOT NULL AND isfinite(k.mkt_rf)
),
w AS (
  SELECT s.id, s.year, s.month, count(*) AS n, regr_slope(o.y, o.x) AS beta, regr_intercept(o.y, o.x) AS a,
         sum(o.y) AS sy, sum(o.y * o.y) AS syy, sum(o.x * o.y) AS sxy, count(DISTINCT o.x) AS nx
  FROM s JOIN o ON o.id = s.id AND o.m BETWEEN s.year * 12 + s.month - 59 AND s.year * 12 + s.month
  GROUP BY ALL
)
SELECT id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(n AS INTEGER) AS n_obs, beta,
       sqrt(greatest(syy - a * sy - beta * sxy, 0) / (n - 2)) AS resid_vol
FROM w WHERE n >= 36 AND nx >= 2
"""
