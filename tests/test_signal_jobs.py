"""Premia, drift, delivered scores and store refreshes against direct calculations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.jobs import feed, signals
from panelcraft.operators import drift
from panelcraft.operators.feed import utc_instant
from panelcraft.operators.transforms import rank_scale_wide
from panelcraft.plans import refresh
from panelcraft.sources.tables import read_feed, read_panel
from panelcraft.spec import VENDOR_CHARACTERISTICS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,key", [
    (signals.feature_drift, signals.FEATURE_DRIFT_SQL, ["test_year", "feature"]),
    (feed.delivered_signal_backtest, feed.DELIVERED_SIGNAL_BACKTEST_SQL, ["year", "month"]),
    (feed.refresh_from_deliveries, feed.REFRESH_FROM_DELIVERIES_SQL, ["eom"]),
])
def test_job_matches_sql(spark, roots, data, job, sql, key):
    assert_same(job(spark, roots[data]), duck(roots[data], sql), key=key)


def test_drift_is_the_same_in_many_value_ranges(spark, roots):
    panel, features = read_panel(spark, roots["odd"]).where("stock_ret IS NOT NULL"), ["be_me", "f_score", "age"]
    whole, split = (drift.yearly_drift(panel, features, [2015, 2020], 2005, range_rows=n) for n in (1_000_000, 100))
    assert_same(split, whole.toPandas(), key=["test_year", "feature"])


def test_premia_equal_least_squares(spark, roots):
    features = list(VENDOR_CHARACTERISTICS)
    rows = read_panel(spark, roots["odd"]).where("stock_ret IS NOT NULL AND NOT isnan(stock_ret)")
    scaled = rank_scale_wide(rows, features, keep=["year", "month", "stock_ret"]).toPandas()
    slopes = {f: [] for f in features if f not in signals.CONTROLS}
    for _, month in scaled.sort_values(["year", "month"]).groupby(["year", "month"]):
        for f in slopes:
            x = np.column_stack([np.ones(len(month)), month[[*signals.CONTROLS, f]]])
            if len(month) >= 10 and np.linalg.matrix_rank(x) == 5:
                slopes[f].append(np.linalg.lstsq(x, month["stock_ret"], rcond=None)[0][-1])
    found = {r.feature: r for r in signals.characteristic_premia(spark, roots["odd"]).collect()}
    assert set(found) == {f for f, s in slopes.items() if s}
    for f, r in found.items():
        s = np.array(slopes[f])
        u = s - s.mean()
        se = np.sqrt(max(0, u @ u + 2 * sum((1 - k / 4) * (u[k:] @ u[:-k]) for k in (1, 2, 3)))) / len(s)
        assert r.n_months == len(s)
        assert (r.premium, r.se) == pytest.approx((s.mean(), se), rel=1e-6, abs=1e-10)
        assert r.t_stat == pytest.approx(s.mean() / se, rel=1e-5)


def test_later_deliveries_leave_known_scores_alone(spark, roots, tmp_path):
    for name in ("ret_sample", "ret_feed"):
        table = spark.read.parquet(f"{roots['odd']}/{name}.parquet")
        if name == "ret_feed":
            table = table.where(F.col("delivered_at") < utc_instant("2016-01-01T00:00:00Z"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    early, late = (feed.delivered_signal_backtest(spark, root).where("year < 2016").select("year", "month", "spread_known")
                   for root in (str(tmp_path), roots["odd"]))
    assert_same(early, late.toPandas(), key=["year", "month"])


def test_a_refresh_rewrites_only_its_months(spark, roots, tmp_path):
    store, messages = str(tmp_path / "store"), read_feed(spark, roots["odd"])
    refresh.store_panel(read_panel(spark, roots["odd"]), messages.where("eom < 20100000"), store)

    def files():
        return {f"{d}/{n}" for d, _, names in os.walk(store) for n in names if n.endswith(".parquet")}

    before, batch = files(), messages.where("eom BETWEEN 20180101 AND 20180331")
    months = refresh.merge_deliveries(spark, store, batch)
    changed = {os.path.relpath(f, store).rsplit("/", 1)[0] for f in before ^ files()}
    assert changed == {f"year={m // 10000}/month={m // 100 % 100}" for m in months} and months
    once = spark.read.parquet(store).toPandas()
    refresh.merge_deliveries(spark, store, batch)
    columns = ["id", "ret_eom", "stock_ret", "me", "be_me", "prc"]
    assert_same(spark.read.parquet(store).select(*columns), once[columns])


def test_drift_of_repeated_values_equals_a_direct_count(spark):
    rows = spark.range(6000).selectExpr(
        "cast(2005 + id % 6 AS int) AS year", "CASE WHEN id % 3 = 0 THEN 1.0D WHEN id % 7 = 0 THEN null ELSE cast(id * id % (90 + id % 6) AS double) END AS x")
    found = drift.yearly_drift(rows, ["x"], [2010], 2005, range_rows=50).collect()
    data = rows.toPandas().dropna()
    train, test = (np.sort(data.x[m]) for m in (data.year < 2008, data.year == 2010))
    shares = [np.searchsorted(v, data.x, "right") / len(v) for v in (train, test)]
    assert [tuple(r) for r in found] == [(2010, "x", len(train), len(test), np.abs(shares[0] - shares[1]).max())]
