import pytest

from panelcraft.jobs import feed as J
from tests.oracle import assert_same, duck

CASES = [
    ("feed_dedupe", J.FEED_DEDUPE_SQL),
    ("panel_as_of", J.PANEL_AS_OF_SQL),
    ("feed_upsert_panel", J.FEED_UPSERT_PANEL_SQL),
    ("restatement_report", J.RESTATEMENT_REPORT_SQL),
    ("late_delivery_report", J.LATE_DELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, roots, data, name, sql):
    root = roots[data]
    got = getattr(J, name)(spark, root)
    assert_same(got, duck(root, sql))


def test_as_of_ignores_later_messages(spark, roots):
    """Values at a cutoff never depend on messages delivered after it."""
    from pyspark.sql import functions as F

    from panelcraft.operators.feed import latest_prints
    from panelcraft.sources.tables import read_feed

    feed = read_feed(spark, roots["odd"])
    cutoff = J.DEFAULT_CUTOFF
    early = feed.where(F.col("delivered_at") <= F.lit(cutoff))
    a = latest_prints(feed, cutoff=cutoff).orderBy("id", "eom").collect()
    b = latest_prints(early, cutoff=cutoff).orderBy("id", "eom").collect()
    assert a == b


def test_as_of_cutoff_ignores_session_time_zone(spark, roots):
    root = roots["odd"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = J.panel_as_of(spark, root).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == len(duck(root, J.PANEL_AS_OF_SQL))
