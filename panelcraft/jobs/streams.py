"""Streaming jobs over the delivery feed, each run to completion over the files present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.jobs.feed import DEDUPED_FEED_SQL
from panelcraft.sources.tables import single_file_glob, table_path, work_dir
from panelcraft.streaming import feed_stream as FS


def _source(root: str) -> str:
    return single_file_glob(table_path(root, "ret_feed"))


def stream_feed_ingest(spark: SparkSession, root: str, base: str | None = None, restarts: int = 1) -> DataFrame:
    """Stream deliveries into a month-partitioned table of valid, distinct messages.

    The stream is started ``1 + restarts`` times on the same checkpoint; later starts
    resume from the stored progress and add nothing.
    """
    base = base or work_dir(spark, "stream_feed_ingest")
    table, quarantine, ckpt = f"{base}/table", f"{base}/quarantine", f"{base}/_checkpoint"
    for _ in range(1 + restarts):
        FS.ingest_feed_stream(spark, _source(root), table, quarantine, ckpt)
    return spark.read.schema(FS.TABLE_SCHEMA).parquet(table)


def stream_latest_prints(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Latest print per security-month, kept as streaming state across micro-batches."""
    base = base or work_dir(spark, "stream_latest_prints")
    FS.latest_prints_stream(spark, _source(root), f"{base}/updates", f"{base}/_checkpoint")
    return FS.current_latest_prints(spark, f"{base}/updates")


def stream_delivery_counts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Distinct deliveries and securities per UTC day and change type, from event-time windows."""
    base = base or work_dir(spark, "stream_delivery_counts")
    FS.delivery_counts_stream(spark, _source(root), f"{base}/updates", f"{base}/_checkpoint")
    return FS.current_delivery_counts(spark, f"{base}/updates")



STREAM_FEED_INGEST_SQL = f"""
SELECT feed_seq, delivered_at, id, gvkey, iid, excntry, eom, change_type, stock_ret, me, be_me, ret_12_1, prc, source_file,
       CAST(eom // 10000 AS INTEGER) AS year, CAST((eom // 100) % 100 AS INTEGER) AS month
FROM {DEDUPED_FEED_SQL}
WHERE change_type IN ('new', 'restate', 'delist')
  AND try_strptime(CAST(eom AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND last_day(CAST(try_strptime(CAST(eom AS VARCHAR), '%Y%m%d') AS DATE)) = CAST(try_strptime(CAST(eom AS VARCHAR), '%Y%m%d') AS DATE)
"""

STREAM_LATEST_PRINTS_SQL = f"""
SELECT id, eom, feed_seq, delivered_at, change_type, stock_ret, me, be_me, ret_12_1, prc
FROM {DEDUPED_FEED_SQL} WHERE change_type IN ('new', 'restate')
QUALIFY row_number() OVER (PARTITION BY id, eom ORDER BY delivered_at DESC, feed_seq DESC) = 1
"""

STREAM_DELIVERY_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 DAY, delivered_at) AS window_start, time_bucket(INTERVAL 1 DAY, delivered_at) + INTERVAL 1 DAY AS window_end,
       change_type, count(*) AS n_messages, count(DISTINCT id) AS n_ids
FROM {DEDUPED_FEED_SQL} GROUP BY ALL
"""
