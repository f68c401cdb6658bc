"""Linear fits from distributed moments against fits computed directly from the rows."""

import numpy as np
import pytest

from panelcraft.jobs import linear as J
from panelcraft.operators import linear as L
from panelcraft.plans import walk_forward as WF
from panelcraft.sources.tables import read_panel


@pytest.fixture(scope="module")
def window(spark, roots):
    root = roots["sf0.01"]
    panel = read_panel(spark, root)
    feats = J._features(spark, root, panel)
    pdf = WF.linear_inputs(panel, feats).toPandas()
    tr = pdf[(pdf.year >= 2005) & (pdf.year < 2013)]
    va = pdf[(pdf.year >= 2013) & (pdf.year < 2015)]
    x = tr[feats].to_numpy(float)
    m, s = x.mean(0), x.std(0)
    s = np.where(s > 0, s, 1.0)
    xs = (x - m) / s
    yb = tr.stock_ret.mean()
    yc = tr.stock_ret.to_numpy() - yb
    xv = (va[feats].to_numpy(float) - m) / s
    yv = va.stock_ret.to_numpy()
    return dict(root=root, feats=feats, xs=xs, yc=yc, yb=yb, xv=xv, yv=yv)


def _mse(w, d):
    return float(np.mean((d["yv"] - d["xv"] @ w - d["yb"]) ** 2))


def test_ols_is_least_norm_least_squares(spark, window):
    got = {r.feature: r.coef for r in J.fit_ols_window(spark, window["root"]).collect()}
    w, *_ = np.linalg.lstsq(window["xs"], window["yc"], rcond=None)
    want = dict(zip(window["feats"], w))
    assert set(got) == set(want)
    for f in want:
        assert got[f] == pytest.approx(want[f], rel=1e-6, abs=1e-9)


def test_ridge_validation_error_matches_closed_form(spark, window):
    got = {r.alpha: (r.val_mse, r.chosen) for r in J.ridge_penalty_search(spark, window["root"]).collect()}
    assert len(got) == 91
    xs, yc = window["xs"], window["yc"]
    p = xs.shape[1]
    mses = {}
    for a in L.RIDGE_ALPHAS:
        w = np.linalg.solve(xs.T @ xs + a * np.eye(p), xs.T @ yc)
        mses[a] = _mse(w, window)
    for a, (mse, _) in got.items():
        assert mse == pytest.approx(mses[a], rel=1e-9)
    best = min(mses.values())
    chosen = [a for a, (_, c) in got.items() if c]
    assert len(chosen) == 1 and mses[chosen[0]] == pytest.approx(best, rel=1e-12)


@pytest.mark.parametrize("model,rho", [("lasso", 1.0), ("en", 0.5)])
def test_l1_fits_satisfy_optimality(spark, window, model, rho):
    xs, yc = window["xs"], window["yc"]
    n = len(yc)
    job = J.lasso_penalty_search if model == "lasso" else J.elastic_net_penalty_search
    got = {r.alpha: r.val_mse for r in job(spark, window["root"]).collect()}
    assert len(got) == 81
    A, b = xs.T @ xs / n, xs.T @ yc / n
    for a in L.LASSO_ALPHAS:
        lam, l2 = a * rho, a * (1 - rho)
        w = L.l1_solve(A + l2 * np.eye(len(b)), b, lam, np.zeros(len(b)))
        grad = b - (A + l2 * np.eye(len(b))) @ w
        act = w != 0
        assert np.all(np.abs(grad[~act]) <= lam * (1 + 1e-9) + 1e-12)
        assert np.allclose(grad[act], lam * np.sign(w[act]), rtol=1e-6, atol=1e-10)
        assert got[a] == pytest.approx(_mse(w, window), rel=1e-7)


def test_walk_forward_predictions_cover_test_rows(spark, roots):
    root = roots["sf0.01"]
    preds = J.walk_forward_linear(spark, root)
    from pyspark.sql import functions as F

    n_test = read_panel(spark, root).where(F.col("stock_ret").isNotNull() & (F.col("year") >= 2015)).count()
    assert preds.count() == n_test
    r2 = {r.model: r.oos_r2 for r in J.linear_oos_r2(spark, root).collect()}
    assert set(r2) == {"ols", "lasso", "ridge", "en"}


def test_prediction_backtest_scores_the_walk_forward_predictions(spark, roots):
    rows = J.prediction_backtest(spark, roots["sf0.01"]).collect()
    assert len(rows) == 1 and rows[0].score == "ridge"
    assert rows[0].n_months is not None
