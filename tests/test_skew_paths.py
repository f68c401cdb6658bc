"""Neither the number of value ranges nor the steps of the sketches change a result."""

import pytest
from pyspark.sql import functions as F

from panelcraft.operators import deciles as D
from panelcraft.operators import screens as S
from panelcraft.operators import transforms as X
from panelcraft.operators.ranking import group_quantiles, with_average_rank
from panelcraft.sources.tables import read_panel
from panelcraft.spec import DEFAULT_SPEC
from tests.oracle import assert_same

FEATS = ["be_me", "ret_12_1", "f_score", "age", "me"]


@pytest.fixture(scope="module")
def panel(spark, roots):
    return read_panel(spark, roots["odd"])


def _both(fn, fine=1_000_000, coarse=3):
    return fn(fine), fn(coarse)


@pytest.mark.parametrize("name", ["winsorize", "zscore", "impute_median"])
def test_month_statistics(panel, name):
    op = getattr(X, name)
    whole, split = _both(lambda s: op(panel.select("id", "year", "month", *FEATS), FEATS, steps=s), 320, 3)
    assert_same(split, whole.toPandas())


@pytest.mark.parametrize("name", ["rank_scale_wide", "average_rank_wide"])
def test_rank_transforms(panel, name):
    op = getattr(X, name)
    rows = panel.where(F.col("stock_ret").isNotNull())
    whole, split = _both(lambda s: op(rows, FEATS, keep=["id", "year", "month"], range_rows=s))
    assert_same(split, whole.toPandas())


def test_rank_ic(panel):
    feats = DEFAULT_SPEC.characteristics(panel)
    whole, split = _both(lambda s: S.monthly_rank_ic(panel, feats, range_rows=s))
    assert_same(split, whole.toPandas())


def test_one_value_and_one_month_hold_most_rows(spark):
    rows = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 2, 1) AS year", "1 AS month", "id",
        "CASE WHEN id % 3 = 0 THEN null WHEN id % 3 = 1 THEN 5.0D ELSE cast(id % 97 AS double) END AS value")
    got = with_average_rank(rows, ["year", "month"], range_rows=50).toPandas()
    want = got.groupby("year")["value"].rank()
    assert len(got) == 3000 and got["rank"].isna().equals(got["value"].isna())
    assert (got["rank"].dropna() == want.dropna()).all()
    med = group_quantiles(rows, ["year"], {"q": 0.5, "p": 0.9}, range_rows=50).toPandas().set_index("year")
    for year, values in got.groupby("year")["value"]:
        assert med.q[year] == values.median() and med.p[year] == pytest.approx(values.quantile(0.9))


def test_deciles(panel):
    rows = D.scored_rows(panel, "be_me", keep=["id", "year", "month"])
    whole, split = _both(lambda s: D.assign_buckets(rows, ["year", "month"], steps=s), 320, 3)
    assert_same(split.select("id", "year", "month", "score", "bucket"), whole.select(
        "id", "year", "month", "score", "bucket").toPandas())
    f2, l2 = _both(
        lambda s: D.bucket_returns(rows, ["year", "month"], steps=s).select("year", "month", "bucket", "ret"), 320, 3)
    assert_same(l2, f2.toPandas())
