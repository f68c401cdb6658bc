import math

import numpy as np
import pytest

from panelcraft.jobs import approx as AJ
from panelcraft.jobs import splits as J
from panelcraft.operators import splits as SP
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [("expanding_windows", J.EXPANDING_WINDOWS_SQL), ("month_folds", J.MONTH_FOLDS_SQL)])
def test_job_matches_sql(spark, roots, data, name, sql):
    root = roots[data]
    assert_same(getattr(J, name)(spark, root), duck(root, sql))


def test_thirteen_month_folds(spark):
    rows = spark.createDataFrame([(2000 + (m // 12), m % 12 + 1) for m in range(13)], "year int, month int")
    got = SP.month_folds(rows, 5).collect()
    val = {f: sorted(r.pos + 1 for r in got if r.fold == f and r.role == "validate") for f in range(5)}
    assert val == {0: [4, 5], 1: [6, 7], 2: [8, 9], 3: [10, 11], 4: [12, 13]}
    assert sorted(r.pos + 1 for r in got if r.fold == 0 and r.role == "train") == [1, 2, 3]


def test_too_few_months_is_an_error(spark):
    rows = spark.createDataFrame([(2000, 1), (2000, 2)], "year int, month int")
    with pytest.raises(ValueError):
        SP.month_folds(rows, 5)


def test_bootstrap_draws_are_reproducible_and_complete(spark, roots):
    a = J.bootstrap_months(spark, roots["sf0.01"]).orderBy("replicate", "year", "month").collect()
    b = J.bootstrap_months(spark, roots["sf0.01"]).orderBy("replicate", "year", "month").collect()
    assert a == b
    m = J.month_folds(spark, roots["sf0.01"]).select("year", "month").distinct().count()
    per = {}
    for r in a:
        per[r.replicate] = per.get(r.replicate, 0) + r.n_draws
    assert sorted(per) == list(range(20)) and set(per.values()) == {m}


def test_approx_quantiles_within_rank_tolerance(spark, roots):
    root = roots["sf0.01"]
    exact = duck(root, f"""
      WITH l AS (SELECT year, month, feature, v FROM (
        SELECT coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month, stock_ret, be_me, age
        FROM ret_sample) UNPIVOT (v FOR feature IN (stock_ret, be_me, age)) WHERE isfinite(v))
      SELECT year, month, feature, list(v ORDER BY v) AS vals FROM l GROUP BY ALL""")
    vals = {(r.year, r.month, r.feature): np.array(r.vals) for r in exact.itertuples()}
    got = AJ.approx_monthly_quantiles(spark, root).where("feature in ('stock_ret', 'be_me', 'age')").collect()
    assert len(got) == 3 * len(vals)
    for r in got:
        v = vals[(r.year, r.month, r.feature)]
        n = len(v)
        lo_rank = np.searchsorted(v, r.value, "left") + 1
        hi_rank = np.searchsorted(v, r.value, "right")
        tol = max(1.0, 0.01 * n)
        assert lo_rank <= hi_rank, "value must be one of the month's values"
        assert lo_rank - tol <= r.q * n <= hi_rank + tol


def test_approx_distinct_close_to_exact(spark, roots):
    root = roots["sf0.01"]
    exact = duck(root, """SELECT excntry, coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month,
                          count(DISTINCT id) AS n FROM ret_sample GROUP BY ALL""")
    ex = {(r.excntry, r.year, r.month): r.n for r in exact.itertuples()}
    got = AJ.approx_distinct_securities(spark, root).collect()
    assert len(got) == len(ex)
    close = sum(abs(r.approx_ids - ex[(r.excntry, r.year, r.month)]) <= 0.05 * ex[(r.excntry, r.year, r.month)] for r in got)
    assert close >= 0.95 * len(got) and min(r.approx_ids for r in got) >= 1


def test_approx_winsorize_clamps_inside_month_values(spark, roots):
    root = roots["odd"]
    got = AJ.winsorize_monthly_approx(spark, root).select("year", "month", "be_me").toPandas()
    raw = duck(root, """SELECT coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month,
                        CASE WHEN isfinite(be_me) THEN be_me END AS be_me FROM ret_sample""")
    assert len(got) == len(raw)
    for (y, m), g in got.groupby(["year", "month"]):
        r = raw[(raw.year == y) & (raw.month == m)].be_me.dropna()
        if len(r) == 0:
            assert g.be_me.isna().all()
            continue
        assert g.be_me.dropna().isin(set(r)).all()
        assert g.be_me.notna().sum() == len(r)
        assert not math.isnan(g.be_me.min())
