import pytest

from panelcraft.jobs import screens as J
from tests.oracle import assert_same, duck

CASES = [
    ("variation_screen", J.VARIATION_SCREEN_SQL),
    ("mean_abs_corr", J.MEAN_ABS_CORR_SQL),
    ("monthly_rank_ic", J.MONTHLY_RANK_IC_SQL),
    ("ic_summary", J.IC_SUMMARY_SQL),
    ("ic_screen", J.IC_SCREEN_SQL),
    ("signal_autocorrelation", J.SIGNAL_AUTOCORRELATION_SQL),
    ("ic_decay", J.IC_DECAY_SQL),
]


def test_country_decay_matches_sql(spark, roots, tmp_path):
    """Four years of the panel laid over one year and two made-up countries, so every month has enough rows."""
    panel = spark.read.parquet(f"{roots['odd']}/ret_sample.parquet").where("ret_eom BETWEEN 20120101 AND 20151231")
    panel.selectExpr("* EXCEPT (id, year, month, excntry)", "id * 10000 + ret_eom div 10000 AS id", "2012 AS year",
                     "CAST(ret_eom div 100 % 100 AS INT) AS month", "IF(id div 1000 % 2 = 0, 'AAA', 'BBB') AS excntry",
                     ).write.parquet(str(tmp_path / "ret_sample.parquet"))
    expected = duck(str(tmp_path), J.IC_DECAY_BY_COUNTRY_SQL.replace("ret_sample", f"read_parquet('{tmp_path}/ret_sample.parquet/*.parquet')"))
    assert set(expected["excntry"]) == {"AAA", "BBB"}
    assert_same(J.ic_decay_by_country(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, roots, data, name, sql):
    root = roots[data]
    got = getattr(J, name)(spark, root)
    assert_same(got, duck(root, sql))
