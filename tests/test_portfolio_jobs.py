import pytest

from panelcraft.jobs import portfolio as J
from tests.oracle import assert_same, duck

CASES = [
    ("decile_portfolios", J.DECILE_PORTFOLIOS_SQL, ["year", "month"]),
    ("decile_assign", J.DECILE_ASSIGN_SQL, None),
    ("decile_holdings", J.DECILE_HOLDINGS_SQL, None),
    ("portfolio_sharpe", J.PORTFOLIO_SHARPE_SQL, ["portfolio"]),
    ("capm_newey_west", J.CAPM_NEWEY_WEST_SQL, None),
    ("rolling_market_beta", J.ROLLING_MARKET_BETA_SQL, ["id", "year", "month"]),
    ("drawdown_series", J.DRAWDOWN_SERIES_SQL, ["year", "month"]),
    ("drawdown_stats", J.DRAWDOWN_STATS_SQL, None),
    ("holdings_retention", J.HOLDINGS_RETENTION_SQL, ["leg", "year", "month"]),
    ("leg_turnover", J.LEG_TURNOVER_SQL, ["leg"]),
    ("country_decile_spread", J.COUNTRY_DECILE_SPREAD_SQL, ["excntry"]),
    ("factor_zoo_backtest", J.FACTOR_ZOO_BACKTEST_SQL, ["feature"]),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, roots, data, name, sql, key):
    root = roots[data]
    got = getattr(J, name)(spark, root)
    order = ["year", "month", "bucket", "id"] if name == "decile_holdings" else None
    assert_same(got, duck(root, sql), key=key, order_by=order)
