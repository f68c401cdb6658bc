"""Factor screens over the raw panel's characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.operators import screens as S
from panelcraft.sources.tables import read_panel
from panelcraft.spec import DEFAULT_SPEC, VENDOR_CHARACTERISTICS

# The selection window of the screens: return months, inclusive at both ends.
SELECTION_START, SELECTION_END = 200502, 201512


def _window(spark: SparkSession, root: str, start: int = SELECTION_START, end: int = SELECTION_END):
    panel = read_panel(spark, root)
    return S.in_month_window(panel, start, end), DEFAULT_SPEC.characteristics(panel)


def variation_screen(spark: SparkSession, root: str, min_frac: float = 0.6, tol: float = 1e-8) -> DataFrame:
    """Features whose cross-section varies in at least 60% of the selection window's months."""
    panel, feats = _window(spark, root)
    return S.variation_screen(panel, feats, min_frac, tol)


def mean_abs_corr(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute monthly correlation of every feature pair over the selection window."""
    panel, feats = _window(spark, root)
    return S.mean_abs_corr(panel, feats).select("f1", "f2", "mean_abs_corr", "n_months")


def prune_redundant(spark: SparkSession, root: str, thr: float = 0.9) -> DataFrame:
    """The non-redundant feature set after greedy pruning of pairs with mean |r| >= thr."""
    panel, feats = _window(spark, root)
    return S.prune_redundant(S.mean_abs_corr(panel, feats), feats, thr)


def monthly_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    """Spearman IC per month and feature against the same row's realised return."""
    panel = read_panel(spark, root)
    return S.monthly_rank_ic(panel, DEFAULT_SPEC.characteristics(panel)).select(
        "year", "month", "feature", "rank_ic", "n_obs")


def ic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Median IC and sign stability per feature over the selection window."""
    panel, feats = _window(spark, root)
    return S.ic_summary(S.monthly_rank_ic(panel, feats))


def ic_screen(spark: SparkSession, root: str, min_stability: float = 0.6, limit: int = 60) -> DataFrame:
    """Up to 60 features with positive median IC and sign stability >= 0.6, best first."""
    panel, feats = _window(spark, root)
    return S.ic_screen(S.ic_summary(S.monthly_rank_ic(panel, feats)), min_stability, limit)


def ic_decay(spark: SparkSession, root: str, horizons: int = 12) -> DataFrame:
    """Mean monthly rank IC of each feature against returns 1 to 12 months ahead."""
    panel = read_panel(spark, root)
    return S.ic_decay(panel, DEFAULT_SPEC.characteristics(panel), horizons)


def ic_decay_by_country(spark: SparkSession, root: str, horizons: int = 12) -> DataFrame:
    """``ic_decay`` within each exchange country, since a few countries dominate the cross-section."""
    panel = read_panel(spark, root)
    return S.ic_decay(panel, DEFAULT_SPEC.characteristics(panel), horizons, by=("excntry",))


def signal_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month rank persistence of each feature across securities."""
    panel = read_panel(spark, root)
    return S.signal_autocorrelation(panel, DEFAULT_SPEC.characteristics(panel)).select(
        "year", "month", "feature", "rank_autocorr", "n_obs")


MONTH_SQL = "coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month"
_CHARS = "* EXCLUDE (id, date, ret_eom, gvkey, iid, excntry, stock_ret, year, month, char_date, char_eom)"
_P = f"(SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample)"
_WIN = f"(SELECT * FROM {_P} WHERE year * 100 + month BETWEEN {SELECTION_START} AND {SELECTION_END})"


def _long(src: str, keep: str) -> str:
    return f"""(SELECT {keep}, feature, CASE WHEN isfinite(v) THEN v END AS v
     FROM (SELECT {keep}, {_CHARS} FROM {src}) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE ({keep})))))"""


VARIATION_SCREEN_SQL = f"""
WITH l AS {_long(_WIN, "year, month")},
s AS (SELECT feature, year, month, stddev_pop(v) AS sd FROM l GROUP BY ALL),
m AS (SELECT count(*) AS n FROM (SELECT DISTINCT year, month FROM {_WIN}))
SELECT feature, CAST(count(*) FILTER (WHERE sd > 1e-8) AS INTEGER) AS active_months, CAST(any_value(m.n) AS INTEGER) AS n_months,
       count(*) FILTER (WHERE sd > 1e-8) / any_value(m.n) AS active_frac,
       count(*) FILTER (WHERE sd > 1e-8) / any_value(m.n) >= 0.6 AS kept
FROM s, m GROUP BY feature
"""

_ORDER = ", ".join(f"('{c}', {k})" for k, c in enumerate(VENDOR_CHARACTERISTICS))

_PAIR_R_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM {_WIN}),
u AS {_long("l", "rid, year, month")},
o AS (SELECT * FROM (VALUES {_ORDER}) t(feature, k)),
a AS (SELECT u.*, o.k FROM u JOIN o USING (feature) WHERE v IS NOT NULL),
pr AS (
  SELECT a.year, a.month, a.feature AS f1, b.feature AS f2, a.v AS x, b.v AS y
  FROM a JOIN a b ON a.rid = b.rid AND a.k < b.k
),
r AS (
  SELECT year, month, f1, f2, corr(x, y) AS r FROM pr GROUP BY ALL
  HAVING count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
)
"""

MEAN_ABS_CORR_SQL = f"""
{_PAIR_R_SQL}
SELECT f1, f2, avg(abs(r)) AS mean_abs_corr, CAST(count(*) AS INTEGER) AS n_months FROM r WHERE NOT isnan(r) GROUP BY f1, f2
"""

_IC_SQL = """
c AS (SELECT * FROM l WHERE v IS NOT NULL AND y IS NOT NULL),
rk AS (
  SELECT *, rank() OVER (PARTITION BY {g} ORDER BY v) + (count(*) OVER (PARTITION BY {g}, v) - 1) / 2.0 AS rx,
            rank() OVER (PARTITION BY {g} ORDER BY y) + (count(*) OVER (PARTITION BY {g}, y) - 1) / 2.0 AS ry
  FROM c
),
ix AS (SELECT *, CAST(2 * rx AS HUGEINT) AS ax, CAST(2 * ry AS HUGEINT) AS ay FROM rk),
ic AS (
  SELECT {g},
         CAST(count(*) * sum(ax * ay) - sum(ax) * sum(ay) AS DOUBLE)
           / sqrt(CAST(count(*) * sum(ax * ax) - sum(ax) * sum(ax) AS DOUBLE) * CAST(count(*) * sum(ay * ay) - sum(ay) * sum(ay) AS DOUBLE)) AS rank_ic,
         CAST(count(*) AS INTEGER) AS n_obs
  FROM ix GROUP BY {g}
  HAVING count(*) >= 10 AND count(DISTINCT v) >= 2 AND count(DISTINCT y) >= 2
)
"""

MONTHLY_RANK_IC_SQL = f"""
WITH l AS (SELECT * EXCLUDE (stock_ret), CASE WHEN isfinite(stock_ret) THEN stock_ret END AS y FROM {_long(_P, "year, month, stock_ret")}),
{_IC_SQL.format(g="year, month, feature")}
SELECT year, month, feature, rank_ic, n_obs FROM ic
"""

IC_SUMMARY_SQL = f"""
WITH l AS (SELECT * EXCLUDE (stock_ret), CASE WHEN isfinite(stock_ret) THEN stock_ret END AS y FROM {_long(_WIN, "year, month, stock_ret")}),
{_IC_SQL.format(g="year, month, feature")},
a AS (SELECT count(*) AS n FROM (SELECT DISTINCT year, month FROM ic))
SELECT feature, median(rank_ic) AS median_ic, count(*) FILTER (WHERE rank_ic > 0) / any_value(a.n) AS sign_stability,
       CAST(count(*) AS INTEGER) AS n_months
FROM ic, a GROUP BY feature
"""

IC_SCREEN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY median_ic DESC, feature) AS INTEGER) AS position, feature, median_ic, sign_stability
FROM ({IC_SUMMARY_SQL}) WHERE median_ic > 0 AND sign_stability >= 0.6
ORDER BY median_ic DESC, feature LIMIT 60
"""

SIGNAL_AUTOCORRELATION_SQL = f"""
WITH u AS {_long(_P, "id, year, month")},
q AS (SELECT id, year * 12 + month - 1 AS m, feature, max(v) AS v FROM u WHERE v IS NOT NULL GROUP BY ALL HAVING count(DISTINCT v) = 1),
l AS (SELECT a.m // 12 AS year, a.m % 12 + 1 AS month, a.feature, a.v AS v, b.v AS y FROM q a JOIN q b ON a.id = b.id AND a.feature = b.feature AND b.m = a.m - 1),
{_IC_SQL.format(g="year, month, feature")}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, feature, rank_ic AS rank_autocorr, n_obs FROM ic
"""


def _ic_decay_sql(by: str = "") -> str:
    return f"""
WITH t AS (SELECT id, year * 12 + month - 1 AS m, count(DISTINCT CASE WHEN isfinite(stock_ret) THEN stock_ret END) AS nv,
                  max(CASE WHEN isfinite(stock_ret) THEN stock_ret END) AS r FROM {_P} GROUP BY ALL),
u AS {_long(_P, by + "id, year, month")},
h AS (SELECT * FROM range(1, 13) t(horizon)),
l AS (
  SELECT u.* EXCLUDE (id, year, month, feature, v), h.horizon, u.year, u.month, u.feature, u.v, CASE WHEN t.nv = 1 THEN t.r END AS y
  FROM u CROSS JOIN h JOIN t ON t.id = u.id AND t.m = u.year * 12 + u.month - 1 + h.horizon - 1
),
{_IC_SQL.format(g=by + "horizon, year, month, feature")}
SELECT {by}feature, CAST(horizon AS INTEGER) AS horizon, avg(rank_ic) AS mean_ic, CAST(count(*) AS INTEGER) AS n_months
FROM ic GROUP BY {by}feature, horizon
"""


IC_DECAY_SQL = _ic_decay_sql()
IC_DECAY_BY_COUNTRY_SQL = _ic_decay_sql("excntry, ")


def screen_factors(spark: SparkSession, root: str, start: int = SELECTION_START, end: int = SELECTION_END) -> DataFrame:
    """Variation, redundancy and rank-IC screens on the z-scored selection window: one row per
    characteristic with the screens it passed and its IC summary."""
    from panelcraft.plans.selection import screen_factors as run, screen_report

    panel = read_panel(spark, root)
    feats = DEFAULT_SPEC.characteristics(panel)
    return screen_report(run(panel, feats, start, end), feats)
