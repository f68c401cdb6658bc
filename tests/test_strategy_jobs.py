"""Strategy jobs, reconciliation and the next month's portfolio against SQL and direct calculations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.jobs import feed, linear, strategies
from panelcraft.operators import strategies as S
from panelcraft.operators.feed import latest_prints, merge_prints, reconcile
from panelcraft.operators.transforms import rank_scale_wide
from panelcraft.sources.tables import read_feed, read_panel
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", [
    (strategies.breakeven_cost, strategies.BREAKEVEN_COST_SQL, ["feature"]),
    (strategies.delisting_bias, strategies.DELISTING_BIAS_SQL, ["feature"]),
    (strategies.composite_signal_backtest, strategies.COMPOSITE_SIGNAL_BACKTEST_SQL, ["year", "month"]),
    (feed.reconcile_deliveries, feed.RECONCILE_DELIVERIES_SQL, ["id", "eom", "field"]),
])
def test_job_matches_sql(spark, roots, data, job, sql, key):
    expected = duck(roots[data], sql)
    assert len(expected)
    assert_same(job(spark, roots[data]), expected, key=key)


def test_delisting_effect_is_the_same_for_large_months(spark, roots):
    panel, features = read_panel(spark, roots["sf0.01"]), ["be_me", "f_score", "age"]
    # Made up for the test: every ninth security loses its return and counts as delisted.
    rows = panel.withColumn("delisted", F.col("id") % 9 == 0).where("delisted OR abs(stock_ret) < 10").withColumn(
        "stock_ret", F.expr("CASE WHEN NOT delisted THEN stock_ret END"))
    whole, split = (S.delisting_effect(rows, features, group_rows=n) for n in (150_000, 10))
    assert whole.agg(F.sum("n_long") + F.sum("n_short")).first()[0] > 0
    assert_same(split, whole.toPandas(), key=["feature"])


def test_trading_costs_are_the_same_for_large_months(spark, roots):
    rows = read_panel(spark, roots["sf0.01"]).where("abs(stock_ret) < 10").withColumn("_m", F.expr("year * 12 + month - 1"))
    # Made up for the test: some securities share an id, and some have none.
    rows = rows.withColumn("id", F.expr("CASE WHEN id % 5 > 0 THEN id % 40 END"))
    whole, split = (S.trading_costs(rows, ["be_me", "f_score", "age"], group_rows=n) for n in (150_000, 10))
    assert_same(split, whole.toPandas(), key=["feature"])


def test_p_values_equal_tables(spark):
    # Critical values of Student's t distribution, and the closed form for 2 degrees of freedom.
    known = [(2.2281388520, 10, 0.05), (3.1692726726, 10, 0.01), (1.9799304051, 120, 0.05), (0.0, 30, 1.0),
             (-8.0, 2, 1 - 8 / math.sqrt(66)), (2.0, 2, 1 - 2 / math.sqrt(6))]
    rows = spark.createDataFrame(known, "t double, freedom int, p double")
    for r in rows.withColumn("found", S.two_sided_p(F.col("t"), F.col("freedom"))).collect():
        assert r.found == pytest.approx(r.p, rel=1e-6)


def test_false_discovery_rates_equal_the_definition(spark):
    p = [0.01, 0.04, 0.03, 0.5, 0.04, 0.9]
    found = S.false_discovery_rate(spark.createDataFrame([(x,) for x in p], "p_value double")).collect()
    for r in found:
        ordered = sorted(p)
        assert r.q_value == pytest.approx(min(x * 6 / (j + 1) for j, x in enumerate(ordered) if x >= r.p_value))


def test_significance_equals_single_regressions(spark, roots):
    from panelcraft.jobs.portfolio import capm_newey_west

    found = {r.feature: r for r in strategies.signal_significance(spark, roots["sf0.01"]).collect()}
    alone = capm_newey_west(spark, roots["sf0.01"], "be_me").first()
    r = found["be_me"]
    assert (r.n_months, r.alpha, r.t_alpha) == pytest.approx((alone.n_months, alone.alpha, alone.t_alpha), rel=1e-9)
    assert all(r.q_value >= r.p_value * (1 - 1e-12) for r in found.values())


def test_nothing_is_left_to_reconcile_after_a_merge(spark, roots):
    messages = read_feed(spark, roots["odd"])
    merged = merge_prints(spark.read.parquet(f"{roots['odd']}/ret_sample.parquet"), latest_prints(messages, extra=("gvkey", "iid", "excntry")))
    assert reconcile(merged, messages).count() == 0


def test_next_month_portfolio_equals_a_direct_fit(spark, roots):
    root = roots["odd"]
    panel = read_panel(spark, root)
    features = linear._features(spark, root, panel)
    latest = panel.agg(F.max(F.col("year") * 12 + F.col("month"))).first()[0]
    rows = panel.withColumn("_m", F.col("year") * 12 + F.col("month")).where(f"_m = {latest} OR stock_ret IS NOT NULL AND NOT isnan(stock_ret)")
    data = rank_scale_wide(rows, features, keep=["id", "year", "month", "_m", "stock_ret"]).toPandas()
    train, check, new = data[data._m < latest - 24], data[(data._m >= latest - 24) & (data._m < latest)], data[data._m == latest]
    mean, sd = train[features].mean(), train[features].std(ddof=0).where(lambda s: s > 1e-12, 1.0)
    x, held, now = ((part[features] - mean).to_numpy() / sd.to_numpy() for part in (train, check, new))
    y = train.stock_ret.mean()
    fits = []
    for k in range(-10, 81):
        a = 0.5 * 10 ** (k / 10)
        w = np.linalg.solve(x.T @ x + a * np.eye(len(features)), x.T @ (train.stock_ret - y))
        fits.append((np.mean((check.stock_ret - y - held @ w) ** 2), a, w))
    w = min(fits, key=lambda f: f[:2])[2]
    expected = new.assign(prediction=now @ w + y).groupby("id").prediction.mean()
    found = linear.next_month_portfolio(spark, root).toPandas().set_index("id")
    assert len(found) == len(expected)
    np.testing.assert_allclose(found.prediction, expected[found.index], rtol=1e-6, atol=1e-9)
    buckets = np.floor(found.prediction.rank() * 10 / (len(found) + 1))
    assert (found.bucket == buckets).all()
