"""Physical-plan checks: pruning and pushdown reach the scan, no row-at-a-time Python."""

import contextlib
import io

from panelcraft.jobs import portfolio as J


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_decile_scan_reads_only_needed_columns(spark, roots):
    plan = _plan(J.decile_portfolios(spark, roots["sf0.001"]))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert any("be_me" in line for line in schemas)
    for line in schemas:
        assert "niq_be" not in line and "market_equity" not in line and "gvkey" not in line
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
