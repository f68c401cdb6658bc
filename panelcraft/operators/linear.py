"""Penalised linear models fitted from distributed moment matrices.

One pass over the panel adds up, per year, the cross-product matrix of
z = (1, x_1..x_p, y). Those matrices add across tasks and years, so every
walk-forward window's standardisation, training system and validation error
follow from a few small p x p tables without rescanning rows. The small systems
are solved on executors (``applyInPandas`` grouped by window); only moments,
never rows, are moved.

Objectives, with n training rows, standardized features x and centred target:
  OLS          least squares, least-norm solution when several minimise
  ridge        SSR + alpha * ||w||^2                      (not divided by n)
  lasso        SSR / (2n) + alpha * ||w||_1
  elastic net  SSR / (2n) + alpha * rho * ||w||_1 + alpha * (1 - rho) * ||w||^2 / 2
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.session import ship_package

# Penalty grids: lasso and elastic net alpha = 10**e, e = -4.0, -3.9, ..., 4.0 (81 values);
# ridge alpha = 0.5 * 10**e, e = -1.0, -0.9, ..., 8.0 (91 values).
LASSO_ALPHAS = tuple(10.0 ** (k / 10.0) for k in range(-40, 41))
RIDGE_ALPHAS = tuple(0.5 * 10.0 ** (k / 10.0) for k in range(-10, 81))
ENET_L1_RATIO = 0.5

_MOMENTS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()), T.StructField("v", T.DoubleType()),
])


def year_moments(rows: DataFrame, features: list[str], target: str = "stock_ret") -> DataFrame:
    """Per year, the entries (i, j), i <= j, of sum z z' with z = (1, features..., target).

    Each task emits one small matrix per year it holds; a groupBy adds them.
    """
    p = len(features)
    q = p + 2
    iu, ju = np.triu_indices(q)

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for y, grp in pdf.groupby("year", sort=False):
                z = np.empty((len(grp), q))
                z[:, 0] = 1.0
                z[:, 1:p + 1] = grp[features].to_numpy(dtype=float)
                z[:, p + 1] = grp[target].to_numpy(dtype=float)
                m = z.T @ z
                acc[int(y)] = acc[int(y)] + m if int(y) in acc else m
        for y, m in acc.items():
            yield pd.DataFrame({"year": np.full(len(iu), y, dtype=np.int32), "i": iu.astype(np.int32),
                                "j": ju.astype(np.int32), "v": m[iu, ju]})

    ship_package(rows.sparkSession)
    parts = rows.select("year", *features, target).mapInPandas(fn, _MOMENTS)
    return parts.groupBy("year", "i", "j").agg(F.sum("v").alias("v"))


def window_moments(moments: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum year moments into (test_year, role) windows with year_lo <= year < year_hi."""
    w = F.broadcast(windows.where(F.col("role").isin("train", "validate")))
    j = moments.join(w, (moments.year >= w.year_lo) & (moments.year < w.year_hi))
    return j.groupBy("test_year", "role", "i", "j").agg(F.sum("v").alias("v"))


def _full(pdf: pd.DataFrame, q: int) -> np.ndarray:
    m = np.zeros((q, q))
    m[pdf.i.to_numpy(), pdf.j.to_numpy()] = pdf.v.to_numpy()
    return m + np.triu(m, 1).T


class WindowSystem:
    """Training system and validation sums of one window in standardized coordinates."""

    def __init__(self, train: np.ndarray, val: np.ndarray | None, p: int):
        n = train[0, 0]
        sr, sy = train[0, 1:p + 1], train[0, p + 1]
        srr, sry, syy = train[1:p + 1, 1:p + 1], train[1:p + 1, p + 1], train[p + 1, p + 1]
        self.n = n
        self.mean = sr / n
        var = np.diag(srr) / n - self.mean ** 2
        sd = np.sqrt(np.clip(var, 0.0, None))
        self.scale = np.where(sd > 0, sd, 1.0)
        self.ybar = sy / n
        dinv = 1.0 / self.scale
        cov = srr - n * np.outer(self.mean, self.mean)
        # Constant columns are exactly zero once centred.
        cov[sd == 0, :] = 0.0
        cov[:, sd == 0] = 0.0
        self.G = dinv[:, None] * cov * dinv[None, :]
        self.c = dinv * (sry - n * self.mean * self.ybar)
        self.c[sd == 0] = 0.0
        self.yy = syy - n * self.ybar ** 2
        self.val = None
        if val is not None and val[0, 0] > 0:
            nv = val[0, 0]
            svr, svy = val[0, 1:p + 1], val[0, p + 1]
            svrr, svry, svyy = val[1:p + 1, 1:p + 1], val[1:p + 1, p + 1], val[p + 1, p + 1]
            m, yb = self.mean, self.ybar
            vyy = svyy - 2 * yb * svy + nv * yb * yb
            vxy = dinv * (svry - m * svy - yb * svr + nv * yb * m)
            vxx = dinv[:, None] * (svrr - np.outer(m, svr) - np.outer(svr, m) + nv * np.outer(m, m)) * dinv[None, :]
            self.val = (nv, vyy, vxy, vxx)

    def val_mse(self, w: np.ndarray) -> float:
        nv, vyy, vxy, vxx = self.val
        return float((vyy - 2 * w @ vxy + w @ vxx @ w) / nv)


def least_norm_ols(G: np.ndarray, c: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    lam, Q = np.linalg.eigh(G)
    keep = lam > rcond * max(lam.max(), 0.0)
    return Q[:, keep] @ ((Q[:, keep].T @ c) / lam[keep])


def ridge_path(G: np.ndarray, c: np.ndarray, alphas) -> list[np.ndarray]:
    lam, Q = np.linalg.eigh(G)
    qc = Q.T @ c
    return [Q @ (qc / (lam + a)) for a in alphas]


def _soft(x: float, t: float) -> float:
    return np.sign(x) * max(abs(x) - t, 0.0)


def l1_solve(A: np.ndarray, b: np.ndarray, lam: float, w0: np.ndarray, tol: float = 1e-13,
             max_sweeps: int = 100_000) -> np.ndarray:
    """argmin 1/2 w'Aw - b'w + lam * ||w||_1 for positive semi-definite A.

    Cyclic coordinate descent, then an exact solve on the active set whose result is
    kept when it satisfies the optimality conditions.
    """
    p = len(b)
    w = w0.copy()
    diag = np.diag(A).copy()
    for sweep in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                if w[j] != 0.0:
                    w[j] = 0.0
                continue
            rho = b[j] - A[j] @ w + diag[j] * w[j]
            new = _soft(rho, lam) / diag[j]
            d = abs(new - w[j])
            if d > delta:
                delta = d
            w[j] = new
        if delta < 1e-9 or sweep == max_sweeps - 1:
            refined = _active_set_refine(A, b, lam, w)
            if refined is not None:
                return refined
            if delta < tol:
                return w
    return w


def _active_set_refine(A, b, lam, w):
    act = np.flatnonzero(w != 0.0)
    s = np.sign(w[act])
    out = np.zeros_like(w)
    if len(act):
        try:
            out[act] = np.linalg.solve(A[np.ix_(act, act)], b[act] - lam * s)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(out[act]) != s):
            return None
    grad = b - A @ out
    inactive = np.setdiff1d(np.arange(len(b)), act)
    if len(inactive) and np.any(np.abs(grad[inactive]) > lam * (1 + 1e-12) + 1e-15):
        return None
    return out


def l1_path(A: np.ndarray, b: np.ndarray, lams, ridge=None) -> list[np.ndarray]:
    """Solutions for each penalty, warm-started from the largest; ``ridge[k]`` adds an L2 term."""
    order = sorted(range(len(lams)), key=lambda k: -lams[k])
    w = np.zeros(len(b))
    out: dict[int, np.ndarray] = {}
    eye = np.eye(len(b))
    for k in order:
        Ak = A + (ridge[k] * eye if ridge is not None else 0.0)
        w = l1_solve(Ak, b, lams[k], w)
        out[k] = w.copy()
    return [out[k] for k in range(len(lams))]


def fit_window(system: WindowSystem, models: tuple[str, ...]) -> list[dict]:
    """Fit the requested models of one window; returns one record per (model, alpha)."""
    recs = []
    n = system.n
    A, b = system.G / n, system.c / n

    def add(model, alpha, w):
        mse = system.val_mse(w) if system.val is not None else None
        recs.append({"model": model, "alpha": alpha, "val_mse": mse, "coef": w})

    if "ols" in models:
        add("ols", None, least_norm_ols(system.G, system.c))
    if "ridge" in models:
        for a, w in zip(RIDGE_ALPHAS, ridge_path(system.G, system.c, RIDGE_ALPHAS)):
            add("ridge", a, w)
    if "lasso" in models:
        for a, w in zip(LASSO_ALPHAS, l1_path(A, b, list(LASSO_ALPHAS))):
            add("lasso", a, w)
    if "en" in models:
        rho = ENET_L1_RATIO
        lams = [a * rho for a in LASSO_ALPHAS]
        ridge = [a * (1 - rho) for a in LASSO_ALPHAS]
        for a, w in zip(LASSO_ALPHAS, l1_path(A, b, lams, ridge)):
            add("en", a, w)
    return recs


FIT_SCHEMA = T.StructType([
    T.StructField("test_year", T.IntegerType()), T.StructField("model", T.StringType()),
    T.StructField("alpha", T.DoubleType()), T.StructField("val_mse", T.DoubleType()),
    T.StructField("n_train", T.LongType()), T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())), T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("ybar", T.DoubleType()),
])


def fit_windows(win_moments: DataFrame, p: int, models: tuple[str, ...] = ("ols", "lasso", "ridge", "en")) -> DataFrame:
    """Every (window, model, alpha) fit with its validation MSE, solved per window on executors."""
    q = p + 2

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        ty = int(pdf.test_year.iloc[0])
        tr = pdf[pdf.role == "train"]
        if tr.empty:
            return pd.DataFrame(columns=[f.name for f in FIT_SCHEMA.fields])
        va = pdf[pdf.role == "validate"]
        system = WindowSystem(_full(tr, q), _full(va, q) if not va.empty else None, p)
        recs = fit_window(system, models)
        return pd.DataFrame({
            "test_year": ty, "model": [r["model"] for r in recs], "alpha": [r["alpha"] for r in recs],
            "val_mse": [r["val_mse"] for r in recs], "n_train": int(round(system.n)),
            "coef": [list(map(float, r["coef"])) for r in recs],
            "mean": [list(map(float, system.mean))] * len(recs), "scale": [list(map(float, system.scale))] * len(recs),
            "ybar": float(system.ybar),
        })

    ship_package(win_moments.sparkSession)
    return win_moments.groupBy("test_year").applyInPandas(solve, FIT_SCHEMA)


def choose_penalty(fits: DataFrame) -> DataFrame:
    """Mark, per window and model, the lowest validation MSE; ties go to the smallest alpha."""
    best = fits.groupBy("test_year", "model").agg(
        F.min(F.struct(F.col("val_mse"), F.col("alpha"))).alias("_b"))
    j = fits.join(best, ["test_year", "model"])
    chosen = F.coalesce((F.col("val_mse") == F.col("_b.val_mse")) & (F.col("alpha") == F.col("_b.alpha")),
                        F.col("alpha").isNull())
    return j.withColumn("chosen", chosen).drop("_b")


def predict(rows: DataFrame, chosen: DataFrame, features: list[str], models: tuple[str, ...]) -> DataFrame:
    """Test-year predictions x.w + ybar for each model, x standardized by the window's training stats.

    Coefficients are first moved to the raw scale (beta = w / sd, intercept = ybar - beta.mean),
    so scoring is one dot product per model. The coefficient table has one row per window
    and model, a size set by the calendar, so it is broadcast.
    """
    raw = chosen.where("chosen").select(
        "test_year", "model",
        F.zip_with("coef", "scale", lambda w, sd: w / sd).alias("_beta"), "mean", "ybar",
    ).select(
        "test_year", "model", "_beta",
        (F.col("ybar") - F.aggregate(F.zip_with("_beta", "mean", lambda b, m: b * m), F.lit(0.0),
                                     lambda acc, v: acc + v)).alias("_icpt"),
    )
    table = raw.groupBy("test_year").pivot("model", list(models)).agg(
        F.first("_beta").alias("beta"), F.first("_icpt").alias("icpt"))
    j = rows.withColumn("_x", F.array(*[F.col(f).cast("double") for f in features])).join(
        F.broadcast(table), rows.year == table.test_year)
    preds = {
        m: F.col(f"{m}_icpt") + F.aggregate(F.zip_with("_x", f"{m}_beta", lambda x, b: x * b), F.lit(0.0),
                                            lambda acc, v: acc + v)
        for m in models
    }
    drop = ["test_year", "_x"] + [f"{m}_{k}" for m in models for k in ("beta", "icpt")]
    return j.withColumns(preds).drop(*drop)


def oos_r2(preds: DataFrame, target: str, models: tuple[str, ...]) -> DataFrame:
    """Pooled out-of-sample R^2 = 1 - sum (y - p)^2 / sum y^2 per model (benchmark zero)."""
    aggs = [(1 - F.sum((F.col(target) - F.col(m)) ** 2) / F.sum(F.col(target) ** 2)).alias(m) for m in models]
    wide = preds.agg(*aggs, F.count(F.lit(1)).alias("n_test"))
    return wide.select(F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("oos_r2")) for m in models])).alias("s"),
                       "n_test").select("s.model", "s.oos_r2", "n_test")
