import pytest

from panelcraft.jobs import streams as J
from tests.oracle import assert_same, duck

CASES = [
    ("stream_feed_ingest", J.STREAM_FEED_INGEST_SQL),
    ("stream_latest_prints", J.STREAM_LATEST_PRINTS_SQL),
    ("stream_delivery_counts", J.STREAM_DELIVERY_COUNTS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, roots, data, name, sql, tmp_path):
    root = roots[data]
    got = getattr(J, name)(spark, root, base=str(tmp_path / "run"))
    assert_same(got, duck(root, sql))


def test_ingest_restart_adds_nothing(spark, roots, tmp_path):
    base = str(tmp_path / "run")
    first = J.stream_feed_ingest(spark, roots["odd"], base=base, restarts=0).count()
    again = J.stream_feed_ingest(spark, roots["odd"], base=base, restarts=2).count()
    assert first == again


def _message(seq, day, kind="new", eom=20200131, security=7):
    """A made-up delivery message."""
    from datetime import datetime, timezone

    return (seq, datetime(*day, tzinfo=timezone.utc), security, None, None, "USA", eom, kind, 0.1, 1.0, 1.0, 0.0, 5.0, "f")


# One file per trigger: only invalid messages first, then recent ones, then the oldest with a copy sent again.
DELIVERIES = [
    [_message(1, (2024, 5, 1), kind="odd"), _message(2, (2024, 5, 1), eom=20200130)],
    [_message(3, (2024, 6, 1)), _message(4, (2024, 6, 1), " NEW ", security=8)],
    [_message(5, (1999, 1, 4)), _message(3, (2024, 6, 1)), _message(6, (1999, 1, 4), "restate")],
]


@pytest.fixture
def deliveries(spark, tmp_path):
    from panelcraft.sources.tables import FEED_SCHEMA

    folder = tmp_path / "feed"

    def deliver(k):
        spark.createDataFrame(DELIVERIES[k], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
        return str(folder)
    return deliver


def test_ingest_over_several_deliveries(spark, deliveries, tmp_path):
    from panelcraft.streaming import feed_stream as FS

    table, bad, progress = (str(tmp_path / n) for n in ("table", "bad", "progress"))
    for k in range(3):
        FS.ingest_feed_stream(spark, deliveries(k), table, bad, progress)
    stored = spark.read.schema(FS.TABLE_SCHEMA).parquet(table)
    assert sorted(r.feed_seq for r in stored.collect()) == [3, 4, 5, 6]
    assert sorted(r.feed_seq for r in spark.read.parquet(bad).collect()) == [1, 2]


def test_counts_keep_the_oldest_deliveries_read_last(spark, deliveries, tmp_path):
    from panelcraft.streaming import feed_stream as FS

    updates, progress = str(tmp_path / "updates"), str(tmp_path / "progress")
    for k in range(3):
        FS.delivery_counts_stream(spark, deliveries(k), updates, progress)
    counts = {(r.window_start.year, r.window_start.month, r.change_type): (r.n_messages, r.n_ids)
              for r in FS.current_delivery_counts(spark, updates).collect()}
    assert counts == {(2024, 5, "odd"): (1, 1), (2024, 5, "new"): (1, 1), (2024, 6, "new"): (2, 2),
                      (1999, 1, "new"): (1, 1), (1999, 1, "restate"): (1, 1)}
