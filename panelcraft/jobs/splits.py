"""Walk-forward windows, cross-validation folds and bootstrap draws over the panel's months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.jobs.screens import SELECTION_END, SELECTION_START
from panelcraft.operators import splits as SP
from panelcraft.operators.screens import in_month_window
from panelcraft.sources.tables import read_panel


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_panel(spark, root).where(finite("stock_ret").isNotNull())


def expanding_windows(spark: SparkSession, root: str, start: int = 2005,
                      test_years: tuple[int, ...] = tuple(range(2015, 2026))) -> DataFrame:
    """Train, validation and test year ranges for each test year, with the labelled rows in each."""
    windows = SP.expanding_windows(spark, list(test_years), start)
    return SP.rows_per_window(windows, _labelled(spark, root)).select(
        "test_year", "role", "year_lo", "year_hi", "n_rows")


def month_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Expanding time-ordered folds over the selection window's labelled months."""
    rows = in_month_window(_labelled(spark, root), SELECTION_START, SELECTION_END)
    return SP.month_folds(rows, k).select("fold", "year", "month", "role")


def bootstrap_months(spark: SparkSession, root: str, replicates: int = 20, seed: int = 2025) -> DataFrame:
    """Twenty seeded bootstrap replicates of the selection window's months, repeats collapsed."""
    rows = in_month_window(_labelled(spark, root), SELECTION_START, SELECTION_END)
    return SP.bootstrap_months(rows, replicates, seed)


MONTH_SQL = "coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month"
_L = f"(SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample WHERE stock_ret IS NOT NULL)"

EXPANDING_WINDOWS_SQL = f"""
WITH y AS (SELECT CAST(range AS INTEGER) AS test_year FROM range(2015, 2026)),
w AS (
  SELECT test_year, 'train' AS role, 2005 AS year_lo, test_year - 2 AS year_hi FROM y
  UNION ALL SELECT test_year, 'validate', test_year - 2, test_year FROM y
  UNION ALL SELECT test_year, 'test', test_year, test_year + 1 FROM y
)
SELECT test_year, role, CAST(year_lo AS INTEGER) AS year_lo, CAST(year_hi AS INTEGER) AS year_hi,
       (SELECT count(*) FROM {_L} p WHERE p.year >= w.year_lo AND p.year < w.year_hi) AS n_rows
FROM w
"""

MONTH_FOLDS_SQL = f"""
WITH m AS (SELECT DISTINCT year, month FROM {_L} WHERE year * 100 + month BETWEEN {SELECTION_START} AND {SELECTION_END}),
n AS (SELECT *, row_number() OVER (ORDER BY year, month) - 1 AS pos, count(*) OVER () AS mm FROM m),
k AS (SELECT *, CASE WHEN mm <= 5 THEN greatest(2, mm - 1) ELSE 5 END AS k FROM n),
s AS (SELECT *, mm // (k + 1) AS s FROM k),
f AS (SELECT s.*, CAST(f.range AS INTEGER) AS fold FROM s, range(0, 5) f WHERE f.range < s.k)
SELECT fold, year, month,
       CASE WHEN pos < mm - (k - fold) * s THEN 'train' ELSE 'validate' END AS role
FROM f WHERE pos < mm - (k - fold - 1) * s
"""
