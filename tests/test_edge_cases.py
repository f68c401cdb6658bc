"""Operators on small hand-built rows with known answers, including nulls, ties and gaps."""

import math

import pytest
from pyspark.sql import functions as F

from panelcraft.operators import deciles as D
from panelcraft.operators import portfolio as P
from panelcraft.operators import screens as S
from panelcraft.operators import transforms as X


def _month(spark, values, col="x", extra=None):
    rows = [(2020, 1, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"year int, month int, id long, {col} double")


def _col(df, c="x", order="id"):
    return [r[c] for r in df.orderBy(order).collect()]


def approx(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=tol))
               for x, y in zip(a, b)) and len(a) == len(b)


@pytest.mark.parametrize("steps", [2, 320])
def test_winsorize_interpolates_quantiles(spark, steps):
    df = _month(spark, [1, 2, 3, 4, 100, None])
    out = X.winsorize(df, ["x"], steps=steps)
    assert approx(_col(out), [1.04, 2, 3, 4, 96.16, None])


def test_zscore_uses_clipped_population_moments(spark):
    out = X.zscore(_month(spark, [1, 2, 3, 4, 100, None]), ["x"])
    assert approx(_col(out), [-0.539054, -0.513436, -0.486750, -0.460064, 1.999305, None])


def test_zscore_constant_and_empty_months_are_null(spark):
    assert _col(X.zscore(_month(spark, [5, 5, 5]), ["x"])) == [None, None, None]
    assert _col(X.zscore(_month(spark, [None, None]), ["x"])) == [None, None]


def test_rank_scale_fills_median_then_scales(spark):
    out = X.rank_scale_wide(_month(spark, [10, 20, 20, None, 50]), ["x"], keep=["id", "year", "month"])
    assert approx(_col(out), [-1, 0, 0, 0, 1])
    const = X.rank_scale_wide(_month(spark, [None, None]), ["x"], keep=["id", "year", "month"])
    assert _col(const) == [0.0, 0.0]


def test_rank_scale_new_median_shifts_dense_ranks(spark):
    # Median of 1, 2, 4, 5 is 3, a value not present: it becomes its own dense rank.
    out = X.rank_scale_wide(_month(spark, [1, 2, None, 4, 5]), ["x"], keep=["id", "year", "month"])
    assert approx(_col(out), [-1, -0.5, 0, 0.5, 1])


def test_average_rank_and_deciles(spark):
    df = _month(spark, [10, 20, 20, None, 50])
    ranked = X.average_rank_wide(df, ["x"], keep=["id", "year", "month"])
    assert _col(ranked) == [1.0, 2.5, 2.5, None, 4.0]
    b = D.assign_buckets(df.withColumnRenamed("x", "score"), ["year", "month"], "score")
    assert _col(b, "bucket") == [1, 4, 4, None, 6]


def test_nonfinite_values_are_missing_and_returns_clamped(spark):
    from panelcraft.functions.columns import finite

    df = _month(spark, [-2, 0.5, 7, float("inf"), None])
    out = df.select("id", X.clamp(finite("x"), F.lit(-1.0), F.lit(3.0)).alias("x"))
    assert _col(out) == [-1.0, 0.5, 3.0, None, None]


def test_spearman_ic(spark):
    x = [1, 2, 2, 4, 5, 6, 7, 8, 9, 10]
    y = [2, 1, 4, 3, 6, 5, 8, 7, 10, 9]
    rows = [(2020, 1, float(a), float(b)) for a, b in zip(x, y)]
    pairs = spark.createDataFrame(rows, "year int, month int, x double, y double").withColumn("feature", F.lit("f"))
    ic = S.rank_correlation(pairs, ["year", "month", "feature"]).collect()
    assert ic[0].rank_ic == pytest.approx(0.924016, abs=1e-6) and ic[0].n_obs == 10
    short = pairs.where("x < 10")
    assert S.rank_correlation(short, ["year", "month", "feature"]).count() == 0


def test_ic_summary_counts_missing_months_against_a_feature(spark):
    rows = [(2020, m, "a", v) for m, v in zip(range(1, 5), [0.1, None, -0.1, 0.3]) if v is not None]
    rows += [(2020, m, "b", 0.2) for m in range(1, 5)]
    ic = spark.createDataFrame(rows, "year int, month int, feature string, rank_ic double")
    got = {r.feature: r for r in S.ic_summary(ic).collect()}
    assert got["a"].median_ic == pytest.approx(0.1) and got["a"].sign_stability == pytest.approx(0.5)


def test_month_missing_a_decile_is_dropped(spark):
    rows = [(2020, 1, float(i), 0.01 * i) for i in range(9)]
    df = spark.createDataFrame(rows, "year int, month int, score double, stock_ret double")
    assert D.pivot_buckets(D.bucket_returns(df, ["year", "month"]), ["year", "month"]).count() == 0


def test_sharpe_drawdown_and_capm(spark):
    r = [-0.10, 0.05, -0.20, 0.10, 0.30]
    df = spark.createDataFrame([(2020, m + 1, v) for m, v in enumerate(r)], "year int, month int, port_11 double")
    assert P.sharpe(df, "port_11").collect()[0].sharpe == pytest.approx(0.540270, abs=1e-6)
    dd = [x.drawdown for x in P.drawdown_series(df).orderBy("month").collect()]
    assert approx(dd, [0, 0, 0.223144, 0.127833, 0])
    anchored = P.drawdown_series(df, anchor_zero=True).agg(F.max("drawdown")).collect()[0][0]
    assert anchored == pytest.approx(0.279714, abs=1e-6)

    ret = [.02, -.01, .03, 0.0, .04, -.02, .01, .05]
    mkt = [.01, -.02, .02, .01, .03, -.03, 0.0, .02]
    s = spark.createDataFrame([(2020, m + 1, a, b) for m, (a, b) in enumerate(zip(ret, mkt))],
                              "year int, month int, port_11 double, mkt_rf double")
    c = P.capm_newey_west(s).collect()[0]
    assert c.alpha == pytest.approx(0.009667, abs=1e-6) and c.beta == pytest.approx(1.066667, abs=1e-6)
    assert c.se_alpha == pytest.approx(0.003059, abs=1e-6) and c.t_alpha == pytest.approx(3.159641, abs=1e-5)
    assert c.info_ratio == pytest.approx(2.924473, abs=1e-5)


def test_drawdown_is_null_after_a_total_loss(spark):
    df = spark.createDataFrame([(2020, 1, 0.1), (2020, 2, -1.0), (2020, 3, 0.2)], "year int, month int, port_11 double")
    assert [x.cum_log for x in P.drawdown_series(df).orderBy("month").collect()][1:] == [None, None]
    assert P.drawdown_stats(df).collect()[0].max_drawdown is None


def test_turnover_counts_no_overlap_as_full(spark):
    rows = [(i, 2020, m, 9) for m, ids in ((1, (1, 2)), (2, (2, 3)), (3, (4, 5))) for i in ids]
    df = spark.createDataFrame(rows, "id long, year int, month int, bucket int")
    t = P.leg_turnover(P.holdings_retention(P.leg_holdings(df))).collect()
    assert t[0].leg == "long" and t[0].turnover == pytest.approx(0.75) and t[0].n_months == 2


def test_constant_series_give_null_not_errors(spark):
    df = spark.createDataFrame([(2020, m, 0.01) for m in range(1, 7)], "year int, month int, port_11 double")
    assert P.sharpe(df, "port_11").collect()[0].sharpe is None
    pairs = spark.createDataFrame([(2020, 1, "f", 1.0, float(i)) for i in range(12)],
                                  "year int, month int, feature string, x double, y double")
    assert S.rank_correlation(pairs, ["year", "month", "feature"]).count() == 0
    assert S.rank_correlation(pairs, ["year", "month", "feature"], range_rows=2).count() == 0
