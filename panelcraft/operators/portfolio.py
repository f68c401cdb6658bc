"""Risk and performance statistics of monthly portfolio return series.

Series are small (one row per month) but each function takes ``by`` columns so
many series (legs, models, countries, features) are evaluated in one job; every
window is partitioned by the series key and ordered by month.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_index

SQRT12 = math.sqrt(12.0)
_SERIES = "_series"


def _series_key(df: DataFrame, by: list[str] | None) -> tuple[DataFrame, list[str]]:
    by = list(by or [])
    if by:
        return df, by
    return df.withColumn(_SERIES, F.lit(0)), [_SERIES]


def annualized_sharpe(mean, sd):
    """mean / sd * sqrt(12); null when sd is zero or undefined (no risk-free rate)."""
    return F.when(sd > 0, mean / sd * F.lit(SQRT12))


def sharpe(df: DataFrame, ret: str, by: list[str] | None = None) -> DataFrame:
    """Months, mean, sample sd and annualized Sharpe ratio of a return column per series."""
    by = list(by or [])
    out = df.where(F.col(ret).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.avg(ret).alias("mean_ret"),
        F.stddev_samp(ret).alias("sd_ret"),
    )
    return out.withColumn("sharpe", annualized_sharpe(F.col("mean_ret"), F.col("sd_ret")))


def join_market(ports: DataFrame, market: DataFrame, factor: str = "mkt_rf") -> DataFrame:
    """Inner join on (year, month); months without the factor drop out.

    The market series has one row per calendar month, so it is broadcast.
    """
    mkt = market.where(F.col(factor).isNotNull()).select("year", "month", factor).dropDuplicates(["year", "month"])
    return ports.join(F.broadcast(mkt), ["year", "month"])


def capm_newey_west(df: DataFrame, ret: str = "port_11", factor: str = "mkt_rf", lags: int = 3,
                    by: list[str] | None = None) -> DataFrame:
    """OLS of ret on factor with intercept, Newey-West (Bartlett) standard errors and information ratio.

    S = sum x x' u^2 + sum_{l=1..lags} (1 - l/(lags+1)) sum_t u_t u_{t-l} (x_t x_{t-l}' + x_{t-l} x_t'),
    V = (X'X)^-1 S (X'X)^-1, with x_t = (1, factor_t). Lags count rows in month order.
    No small-sample correction.
    """
    by = list(by or [])
    df, key = _series_key(df.where(F.col(ret).isNotNull() & F.col(factor).isNotNull()), by)
    y, m = F.col(ret), F.col(factor)
    whole = Window.partitionBy(*key)
    ordered = Window.partitionBy(*key).orderBy("year", "month")
    fitted = df.select(
        *key, "year", "month", y.alias("_y"), m.alias("_m"),
        F.regr_intercept(y, m).over(whole).alias("alpha"),
        F.regr_slope(y, m).over(whole).alias("beta"),
    ).withColumn("_u", F.col("_y") - F.col("alpha") - F.col("beta") * F.col("_m"))

    u, mm = F.col("_u"), F.col("_m")
    lag_cols = {}
    for l in range(1, lags + 1):
        lag_cols[f"_u{l}"] = F.lag("_u", l).over(ordered)
        lag_cols[f"_m{l}"] = F.lag("_m", l).over(ordered)
    fitted = fitted.withColumns(lag_cols)

    s00 = F.sum(u * u)
    s01 = F.sum(u * u * mm)
    s11 = F.sum(u * u * mm * mm)
    for l in range(1, lags + 1):
        w = 1.0 - l / (lags + 1.0)
        ul, ml = F.col(f"_u{l}"), F.col(f"_m{l}")
        s00 = s00 + F.lit(w) * F.coalesce(F.sum(2 * u * ul), F.lit(0.0))
        s01 = s01 + F.lit(w) * F.coalesce(F.sum(u * ul * (mm + ml)), F.lit(0.0))
        s11 = s11 + F.lit(w) * F.coalesce(F.sum(2 * u * ul * mm * ml), F.lit(0.0))

    agg = fitted.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.first("alpha").alias("alpha"), F.first("beta").alias("beta"),
        F.regr_r2(F.col("_y"), mm).alias("r2"),
        F.sum(mm).alias("_sx"), F.sum(mm * mm).alias("_sxx"), F.sum(u * u).alias("_ssr"),
        s00.alias("_s00"), s01.alias("_s01"), s11.alias("_s11"),
    )
    n, sx, sxx = F.col("n_months").cast("double"), F.col("_sx"), F.col("_sxx")
    det = n * sxx - sx * sx
    # first row of (X'X)^-1 = (sxx, -sx) / det
    a0, a1 = sxx / det, -sx / det
    v00 = a0 * a0 * F.col("_s00") + 2 * a0 * a1 * F.col("_s01") + a1 * a1 * F.col("_s11")
    se = F.sqrt(v00)
    out = agg.select(
        *by, "n_months", "alpha", "beta", "r2",
        F.when(det != 0, se).alias("se_alpha"),
        F.when((det != 0) & (se > 0), F.col("alpha") / se).alias("t_alpha"),
        F.when((n > 2) & (F.col("_ssr") > 0),
               F.col("alpha") / F.sqrt(F.col("_ssr") / (n - 2)) * F.lit(SQRT12)).alias("info_ratio"),
    )
    return out


def rolling_beta(returns: DataFrame, market: DataFrame, months: int = 60, min_obs: int = 36, key: str = "id") -> DataFrame:
    """Market beta and residual volatility of every security over the calendar months up to each month.

    ``returns`` has one row per security and month, with ``ret`` null where the return is missing.
    The excess return is regressed on ``mkt_rf`` with an intercept over the window's usable
    months; windows with fewer than ``min_obs`` of them, or with one market value only, give no row.
    """
    usable = market.select("year", "month", "rf", finite("mkt_rf").alias("_x")).where("_x IS NOT NULL")
    # One row per calendar month.
    rows = returns.join(F.broadcast(usable), ["year", "month"], "left").withColumn("_y", F.col("ret") - F.col("rf"))
    rows = rows.withColumn("_x", F.when(F.col("_y").isNotNull(), F.col("_x")))
    # A security has one row per month of its life, so its window partition stays small.
    span = Window.partitionBy(key).orderBy(month_index("year", "month")).rangeBetween(1 - months, 0)
    fitted = rows.select(
        key, "year", "month", F.count("_x").over(span).cast("int").alias("n_obs"),
        F.regr_slope("_y", "_x").over(span).alias("beta"),
        F.regr_syy("_y", "_x").over(span).alias("_syy"), F.regr_sxy("_y", "_x").over(span).alias("_sxy"),
        (F.min("_x").over(span) < F.max("_x").over(span)).alias("_varies"))
    ssr = F.greatest(F.col("_syy") - F.col("beta") * F.col("_sxy"), F.lit(0.0))
    return fitted.where((F.col("n_obs") >= min_obs) & F.col("_varies")).select(
        key, "year", "month", "n_obs", "beta", F.sqrt(ssr / (F.col("n_obs") - 2)).alias("resid_vol"))


def drawdown_series(df: DataFrame, ret: str = "port_11", by: list[str] | None = None,
                    anchor_zero: bool = False) -> DataFrame:
    """Cumulative log return, running peak and drawdown (log units) per month.

    The peak starts at the first month's cumulative value unless ``anchor_zero``.
    From the first month with ret <= -1 on, the three values are null.
    """
    df, key = _series_key(df, by)
    run = Window.partitionBy(*key).orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(ret)
    out = df.withColumns({
        "_bad": F.max(F.when(r <= -1, 1).otherwise(0)).over(run),
        "_cum": F.sum(F.when(r > -1, F.log1p(r))).over(run),
    })
    peak = F.max("_cum").over(run)
    if anchor_zero:
        peak = F.greatest(peak, F.lit(0.0))
    out = out.withColumn("_peak", peak)
    ok = F.col("_bad") == 0
    return out.select(
        *([c for c in key if c != _SERIES]), "year", "month", ret,
        F.when(ok, F.col("_cum")).alias("cum_log"),
        F.when(ok, F.col("_peak")).alias("peak"),
        F.when(ok, F.col("_peak") - F.col("_cum")).alias("drawdown"),
    )


def drawdown_stats(df: DataFrame, ret: str = "port_11", by: list[str] | None = None) -> DataFrame:
    """Months, worst single month (signed) and maximum drawdown; drawdown null if any ret <= -1."""
    by = list(by or [])
    dd = drawdown_series(df, ret, by)
    return dd.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.min(ret).alias("worst_month"),
        F.when(F.max(F.when(F.col(ret) <= -1, 1).otherwise(0)) == 0, F.max("drawdown")).alias("max_drawdown"),
    )


def leg_holdings(assigned: DataFrame, legs: dict[str, int] | None = None, key: str = "id") -> DataFrame:
    """Distinct (leg, id, month) holdings of the long (top) and short (bottom) buckets."""
    legs = legs or {"long": 9, "short": 0}
    leg = None
    for name, b in legs.items():
        cond = F.col("bucket") == b
        leg = F.when(cond, F.lit(name)) if leg is None else leg.when(cond, F.lit(name))
    return (
        assigned.select(leg.alias("leg"), F.col(key).alias("id"), "year", "month")
        .where(F.col("leg").isNotNull())
        .withColumn("_m", month_index("year", "month"))
        .dropDuplicates(["leg", "id", "_m"])
    )


def holdings_retention(holdings: DataFrame) -> DataFrame:
    """Per leg and month: names held and names still held the next calendar month.

    retained is null when the next calendar month has no holdings in the leg.
    """
    nxt = holdings.select("leg", "id", (F.col("_m") - 1).alias("_m"), F.lit(1).alias("_kept"))
    months = holdings.select("leg", "_m").distinct()
    next_exists = months.select("leg", (F.col("_m") - 1).alias("_m"), F.lit(True).alias("_has_next"))
    per = (
        holdings.join(nxt, ["leg", "id", "_m"], "left")
        .groupBy("leg", "year", "month", "_m")
        .agg(F.count(F.lit(1)).alias("held"), F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("retained"))
    )
    per = per.join(next_exists, ["leg", "_m"], "left")
    return per.select(
        "leg", "year", "month", "held",
        F.when(F.col("_has_next"), F.col("retained")).alias("retained"),
    )


def leg_turnover(retention: DataFrame) -> DataFrame:
    """Mean over months with a next month of (held - retained) / held, per leg."""
    r = retention.where(F.col("retained").isNotNull())
    return r.groupBy("leg").agg(
        F.avg((F.col("held") - F.col("retained")) / F.col("held")).alias("turnover"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    )
