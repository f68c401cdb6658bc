"""Cross-sections ranked in one group and in value ranges give the same correlations."""

import numpy as np
import pandas as pd
import pytest

from panelcraft.operators import cross_sections as C
from panelcraft.operators import screens as S
from panelcraft.operators import transforms
from tests.oracle import assert_same

FEATS = ["be_me", "f_score", "age"]


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up securities of two countries over seven months, with ties, gaps and repeated rows."""
    return spark.range(700).selectExpr(
        "id % 100 AS id", "if(id % 100 < 30, 'USA', 'FRA') AS excntry", "2015 AS year", "cast(id / 100 AS int) + 1 AS month",
        "if(id % 13 = 0, null, hash(id) % 50 / 10D) AS stock_ret", "hash(id, 1) % 20 / 7D AS be_me",
        "if(id % 7 = 0, double('nan'), hash(id, 2) % 5 * 1D) AS f_score", "if(id % 11 = 0, null, id % 100 + hash(id, 3) % 9 * 1D) AS age",
        "explode(sequence(0, int(id % 10 = 0))) AS copy").drop("copy")


def test_correlations_equal_pandas(monkeypatch):
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 9, (200, 5)).astype(float), rng.normal(size=(200, 5))
    x[rng.random(x.shape) < 0.2] = np.nan
    y[rng.random(y.shape) < 0.2] = np.nan
    x[:, 3], y[9:, 4] = 1.0, np.nan
    found = C.correlations(x, y, C.codes(x), C.codes(y), 10)
    assert [j for j, *_ in found] == [0, 1, 2]
    for j, r, n in found:
        pairs = pd.DataFrame({"x": x[:, j], "y": y[:, j]}).dropna()
        assert n == len(pairs) and abs(r - pairs.x.rank().corr(pairs.y.rank())) < 1e-12


def test_large_cross_sections_have_the_same_result(panel):
    for of in (lambda n: S.ic_decay(panel, FEATS, 3, group_rows=n), lambda n: S.ic_decay(panel, FEATS, 2, by=("excntry",), group_rows=n),
               lambda n: S.signal_autocorrelation(panel, FEATS, group_rows=n),
               lambda n: S.monthly_rank_ic(panel, FEATS, range_rows=n)):
        whole = of(10**6).toPandas()
        assert len(whole) >= 6
        assert_same(of(30), whole)


def test_rows_are_not_copied_for_each_feature(panel):
    for found in (S.ic_decay(panel, FEATS), S.signal_autocorrelation(panel, FEATS), S.monthly_rank_ic(panel, FEATS)):
        assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["rank_scale_wide", "average_rank_wide"])
def test_ranking_moves_each_row_once(spark, name):
    rows = spark.range(200).selectExpr("id", "2020 AS year", "cast(id % 4 AS int) AS month", *[f"cast(id * {j + 3} % 17 AS double) AS x{j}" for j in range(20)])
    plan = getattr(transforms, name)(rows, [f"x{j}" for j in range(20)], keep=["id", "year", "month"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "Generate" not in plan
