"""Long-short strategies of all characteristics: what trading, luck and delistings leave of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_index
from panelcraft.operators import deciles as D
from panelcraft.operators import portfolio as P
from panelcraft.operators import strategies as S
from panelcraft.operators.feed import dedupe_feed
from panelcraft.sources.tables import cut_lineage, read_feed, read_market, read_panel
from panelcraft.spec import DEFAULT_SPEC, VENDOR_CHARACTERISTICS

MONTH = ["year", "month"]


def _labelled(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    panel = read_panel(spark, root)
    return panel.where(finite("stock_ret").isNotNull()), DEFAULT_SPEC.characteristics(panel)


def breakeven_cost(spark: SparkSession, root: str) -> DataFrame:
    """Trading cost at which each characteristic's long-short strategy earns nothing, price drift included."""
    rows, features = _labelled(spark, root)
    return S.trading_costs(rows.withColumn("_m", month_index()), features)


def signal_significance(spark: SparkSession, root: str, min_months: int = 12) -> DataFrame:
    """Market alpha of each characteristic's strategy, with its false discovery rate among all of them."""
    rows, features = _labelled(spark, root)
    placed = D.assign_each(rows, MONTH, features, keep=["stock_ret"])
    ports = D.pivot_buckets(D.bucket_means(placed, ["feature", *MONTH]), ["feature", *MONTH])
    spreads = P.join_market(ports, read_market(spark, root).withColumn("mkt_rf", finite("mkt_rf")))
    fits = P.capm_newey_west(cut_lineage(spreads.select("feature", *MONTH, "port_11", "mkt_rf"), "spreads"), by=["feature"])
    tests = fits.where(F.col("n_months") >= min_months).withColumn("p_value", S.two_sided_p(F.col("t_alpha"), F.col("n_months") - 2))
    return S.false_discovery_rate(cut_lineage(tests, "alphas")).select(
        "feature", "n_months", "alpha", "t_alpha", "p_value", "q_value")


def delisting_bias(spark: SparkSession, root: str, loss: float = -0.3) -> DataFrame:
    """Spread of each characteristic with delisted stocks left out, and with their last month charged a loss."""
    panel = read_panel(spark, root)
    gone = dedupe_feed(read_feed(spark, root)).where("change_type = 'delist'").select(
        "id", F.col("eom").alias("ret_eom"), F.lit(True).alias("_gone")).distinct()
    rows = panel.withColumn("stock_ret", finite("stock_ret")).join(gone, ["id", "ret_eom"], "left").withColumn(
        "delisted", F.col("stock_ret").isNull() & F.col("_gone").isNotNull())
    return S.delisting_effect(rows.where("stock_ret IS NOT NULL OR delisted"), DEFAULT_SPEC.characteristics(panel), loss)


def composite_signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spread of one score that weights every characteristic by its past rank correlation with returns."""
    rows, features = _labelled(spark, root)
    scored = cut_lineage(S.composite_scores(rows, features, [*MONTH, "stock_ret"]), "composite-scores")
    means = cut_lineage(D.bucket_returns(scored, MONTH), "composite-buckets")
    sizes = means.groupBy(*MONTH).agg(F.sum("n_names").alias("n_rows"))
    return D.pivot_buckets(means, MONTH).join(sizes, MONTH).select(
        *MONTH, "n_rows", F.col("port_10").alias("long_ret"), F.col("port_1").alias("short_ret"), F.col("port_11").alias("spread"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_PANEL = f"""(SELECT id, ret_eom, coalesce(year, ret_eom // 10000) * 12 + coalesce(month, ret_eom // 100 % 100) - 1 AS m,
  CASE WHEN isfinite(stock_ret) THEN stock_ret END AS y, {", ".join(VENDOR_CHARACTERISTICS)} FROM ret_sample)"""


def _buckets_sql(rows: str) -> str:
    """Every finite value of ``rows`` (s, m, id, y, gone, characteristics) with its bucket within sample and month."""
    return f"""(
SELECT *, floor((rank() OVER (PARTITION BY feature, s, m ORDER BY v) + (count(*) OVER (PARTITION BY feature, s, m, v) - 1) / 2.0)
                * 10 / (n + 1)) AS b
FROM (UNPIVOT (SELECT *, count(*) OVER (PARTITION BY s, m) AS n FROM {rows}) ON {", ".join(VENDOR_CHARACTERISTICS)} INTO NAME feature VALUE v)
WHERE isfinite(v))"""


_LABELLED_BUCKETS = _buckets_sql(f"(SELECT *, 0 AS s, false AS gone FROM {_PANEL} WHERE y IS NOT NULL)")

BREAKEVEN_COST_SQL = f"""
WITH b AS MATERIALIZED {_LABELLED_BUCKETS},
k AS (
  SELECT feature, m, count(*) FILTER (b = 9) AS n9, count(*) FILTER (b = 0) AS n0, avg(y) FILTER (b = 9) - avg(y) FILTER (b = 0) AS spread
  FROM b GROUP BY ALL HAVING count(DISTINCT b) = 10
),
h AS (SELECT feature, m, id, y, CASE b WHEN 9 THEN 1 / n9 ELSE -1 / n0 END AS w FROM b JOIN k USING (feature, m) WHERE b IN (0, 9)),
now AS (SELECT feature, m, id, sum(w) AS h FROM h GROUP BY ALL),
drifted AS (SELECT feature, m + 1 AS m, id, sum(w * (1 + y)) AS d FROM h GROUP BY ALL),
t AS (
  SELECT feature, m, sum(abs(coalesce(h, 0) - coalesce(d, 0))) AS traded FROM now FULL JOIN drifted USING (feature, m, id)
  WHERE (feature, m) IN (SELECT (feature, m) FROM k) AND (feature, m - 1) IN (SELECT (feature, m) FROM k) GROUP BY ALL
)
SELECT feature, CAST(count(*) AS INTEGER) AS n_months, avg(spread) AS mean_spread, avg(traded) AS mean_traded,
       CASE WHEN avg(traded) <> 0 THEN avg(spread) / avg(traded) END AS breakeven_cost
FROM k LEFT JOIN t USING (feature, m) GROUP BY feature HAVING count(traded) > 0
"""

DELISTING_BIAS_SQL = f"""
WITH gone AS (SELECT DISTINCT id, eom FROM ret_feed WHERE lower(regexp_replace(change_type, '^\\s+|\\s+$', '', 'g')) = 'delist'),
p AS (SELECT p.* REPLACE (CASE WHEN g.id IS NULL OR y IS NOT NULL THEN y ELSE -0.3 END AS y), y IS NULL AS gone
      FROM {_PANEL} p LEFT JOIN gone g ON g.id = p.id AND g.eom = p.ret_eom WHERE y IS NOT NULL OR g.id IS NOT NULL),
b AS {_buckets_sql("(SELECT *, 1 AS s FROM p UNION ALL SELECT *, 0 AS s FROM p WHERE NOT gone)")},
k AS (
  SELECT feature, s, m, count(*) FILTER (gone AND b = 9) AS n9, count(*) FILTER (gone AND b = 0) AS n0,
         avg(y) FILTER (b = 9) - avg(y) FILTER (b = 0) AS spread
  FROM b GROUP BY ALL HAVING count(DISTINCT b) = 10
)
SELECT feature, CAST(count(*) AS INTEGER) AS n_months, CAST(sum(c.n9) AS BIGINT) AS n_long, CAST(sum(c.n0) AS BIGINT) AS n_short,
       avg(d.spread) AS mean_dropped, avg(c.spread) AS mean_charged
FROM (FROM k WHERE s = 1) c JOIN (FROM k WHERE s = 0) d USING (feature, m) GROUP BY feature
"""

COMPOSITE_SIGNAL_BACKTEST_SQL = f"""
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS r, * FROM {_PANEL} WHERE y IS NOT NULL),
l AS MATERIALIZED (
  SELECT r, m, y, feature, CASE WHEN isfinite(v) THEN v END AS v
  FROM p UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(VENDOR_CHARACTERISTICS)}))
),
ranks AS (
  SELECT feature, m, rank() OVER (PARTITION BY feature, m ORDER BY v) + (count(*) OVER (PARTITION BY feature, m, v) - 1) / 2.0 AS a,
         rank() OVER (PARTITION BY feature, m ORDER BY y) + (count(*) OVER (PARTITION BY feature, m, y) - 1) / 2.0 AS b
  FROM l WHERE v IS NOT NULL
),
ic AS (SELECT feature, m, corr(a, b) AS ic FROM ranks GROUP BY ALL HAVING count(*) >= 10 AND min(a) < max(a) AND min(b) < max(b)),
w AS (
  SELECT feature, m, coalesce(avg(ic) OVER (PARTITION BY feature ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS w
  FROM (SELECT DISTINCT feature, m FROM l) LEFT JOIN ic USING (feature, m)
),
f AS (SELECT r, m, y, feature, coalesce(v, median(v) OVER (PARTITION BY feature, m)) AS v FROM l),
d AS (SELECT *, CASE WHEN v IS NOT NULL THEN dense_rank() OVER (PARTITION BY feature, m ORDER BY v) - 1 END AS k FROM f),
x AS (SELECT *, max(k) OVER (PARTITION BY feature, m) AS top FROM d),
s AS (SELECT r, m, y, round(sum(w * CASE WHEN top > 0 THEN 2 * k / top - 1 ELSE 0 END), 12) AS s FROM x JOIN w USING (feature, m) GROUP BY ALL),
b AS (
  SELECT m, y, floor((rank() OVER (PARTITION BY m ORDER BY s) + (count(*) OVER (PARTITION BY m, s) - 1) / 2.0) * 10
                     / (count(*) OVER (PARTITION BY m) + 1)) AS b
  FROM s
)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, count(*) AS n_rows, avg(y) FILTER (b = 9) AS long_ret,
       avg(y) FILTER (b = 0) AS short_ret, avg(y) FILTER (b = 9) - avg(y) FILTER (b = 0) AS spread
FROM b GROUP BY m HAVING count(DISTINCT b) = 10
"""
