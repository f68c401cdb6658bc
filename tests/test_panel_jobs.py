import pytest

from panelcraft.jobs import panel as J
from tests.oracle import assert_same, duck

CASES = [
    ("list_periods", J.LIST_PERIODS_SQL),
    ("panel_month_range", J.PANEL_MONTH_RANGE_SQL),
    ("preview_panel", J.PREVIEW_PANEL_SQL),
    ("panel_quality_report", J.PANEL_QUALITY_REPORT_SQL),
    ("quarantine_bad_rows", J.QUARANTINE_BAD_ROWS_SQL),
    ("duplicate_key_report", J.DUPLICATE_KEY_REPORT_SQL),
    ("security_coverage", J.SECURITY_COVERAGE_SQL),
    ("characteristic_coverage", J.CHARACTERISTIC_COVERAGE_SQL),
    ("country_month_counts", J.COUNTRY_MONTH_COUNTS_SQL),
    ("resolve_feature_list", J.RESOLVE_FEATURE_LIST_SQL),
    ("cross_section_describe", J.CROSS_SECTION_DESCRIBE_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, roots, data, name, sql):
    root = roots[data]
    got = getattr(J, name)(spark, root)
    order = {"list_periods": ["year", "month"], "preview_panel": ["date", "id"]}.get(name)
    assert_same(got, duck(root, sql), order_by=order)


def test_empty_month_range_is_an_error(spark, roots):
    with pytest.raises(ValueError):
        J.panel_month_range(spark, roots["sf0.001"], start=190001, end=190012)
