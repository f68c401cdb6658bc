"""Jobs over the vendor delivery feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_index
from panelcraft.operators import deciles as D
from panelcraft.operators import feed as FD
from panelcraft.plans import refresh as R
from panelcraft.sources.tables import cut_lineage, read_feed, read_panel, read_table, work_dir

DEFAULT_CUTOFF = _dt.datetime(2015, 1, 1)


def feed_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery message with a normalised change type."""
    return FD.dedupe_feed(read_feed(spark, root))


def feed_upsert_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The panel merged with the latest vendor prints; written (overwriting) and read back."""
    merged = FD.upsert_panel(read_table(spark, root, "ret_sample"), read_feed(spark, root))
    path = out_dir or work_dir(spark, "feed_upsert_panel")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def panel_as_of(spark: SparkSession, root: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Values of each security-month as known at ``cutoff`` (UTC)."""
    return FD.latest_prints(read_feed(spark, root), cutoff=cutoff)


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Security-months printed more than once, with first and last return and delivery time."""
    return FD.restatements(read_feed(spark, root))


def late_delivery_report(spark: SparkSession, root: str, allowed_days: float = 30.0) -> DataFrame:
    """Per return month: first prints, how many came late, and the worst delay in days."""
    return FD.late_first_prints(read_feed(spark, root), allowed_days)


def reconcile_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Values of the latest prints that the stored panel misses or holds differently, each with a status."""
    return FD.reconcile(read_table(spark, root, "ret_sample"), read_feed(spark, root))


def delivered_signal_backtest(spark: SparkSession, root: str, score: str = "be_me") -> DataFrame:
    """Monthly value spread from the scores delivered before each month began, beside that from the panel's own."""
    panel = read_panel(spark, root).withColumn("_m", month_index())
    rows = panel.where(finite("stock_ret").isNotNull() & finite(score).isNotNull()).select("id", "_m", "year", "month", "stock_ret", score)
    known = FD.known_at_month_start(read_feed(spark, root), rows, score)
    rows = cut_lineage(rows.join(known.where("known IS NOT NULL"), ["id", "_m"]), "known-scores")
    months = ["year", "month"]
    sorted_rows = D.assign_each(rows, months, ["known", score], keep=["stock_ret"])
    ports = D.pivot_buckets(D.bucket_means(sorted_rows, ["feature", *months]), ["feature", *months])
    spreads = ports.groupBy(*months).pivot("feature", ["known", score]).agg(F.first("port_11"))
    return rows.groupBy(*months).agg(F.count(F.lit(1)).alias("n_rows")).join(spreads, months, "left").select(
        *months, "n_rows", F.col("known").alias("spread_known"), F.col(score).alias("spread_panel"))


def refresh_from_deliveries(spark: SparkSession, root: str, since: _dt.datetime = DEFAULT_CUTOFF,
                            store: str | None = None) -> DataFrame:
    """Merge the deliveries since a time into a stored panel that has all earlier ones, and compare
    the value spread of every month they are about before and after."""
    store = store or work_dir(spark, "panel_store")
    feed = read_feed(spark, root)
    batch = feed.where(F.col("delivered_at") >= FD.utc_instant(since))
    R.store_panel(read_table(spark, root, "ret_sample"), feed.where(F.col("delivered_at") < FD.utc_instant(since)), store)
    ids = cut_lineage(FD.prints(batch).groupBy(F.col("eom").alias("ret_eom")).agg(F.count_distinct("id").alias("n_ids")), "batch-months")
    month_ends = [r.ret_eom for r in ids.collect()]  # one per calendar month
    before = R.month_spreads(R.stored_months(spark, store, month_ends), "spread_before")
    R.merge_deliveries(spark, store, batch)
    after = R.month_spreads(R.stored_months(spark, store, month_ends), "spread_after")
    return ids.join(before, "ret_eom", "left").join(after, "ret_eom", "left").withColumnRenamed("ret_eom", "eom")


_NORM = "lower(regexp_replace(change_type, '^\\s+|\\s+$', '', 'g'))"
DEDUPED_FEED_SQL = f"(SELECT * EXCLUDE (change_type), {_NORM} AS change_type FROM (SELECT DISTINCT * FROM ret_feed))"
_PRINTS = f"(SELECT * FROM {DEDUPED_FEED_SQL} WHERE change_type IN ('new', 'restate'))"
_VALUES = "stock_ret, me, be_me, ret_12_1, prc"

FEED_DEDUPE_SQL = f"""
SELECT feed_seq, delivered_at, id, gvkey, iid, excntry, eom, change_type, {_VALUES}, source_file FROM {DEDUPED_FEED_SQL}
"""

PANEL_AS_OF_SQL = f"""
SELECT id, eom, feed_seq, delivered_at, {_VALUES} FROM {_PRINTS}
WHERE delivered_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY id, eom ORDER BY delivered_at DESC, feed_seq DESC) = 1
"""

_LATEST = f"""(SELECT id, eom, {_VALUES} FROM {_PRINTS}
QUALIFY row_number() OVER (PARTITION BY id, eom ORDER BY delivered_at DESC, feed_seq DESC) = 1)"""

FEED_UPSERT_PANEL_SQL = f"""
WITH l AS {_LATEST}
SELECT p.id, p.ret_eom, {', '.join(f"CASE WHEN l.id IS NOT NULL THEN l.{c} ELSE p.{c} END AS {c}" for c in _VALUES.split(', '))},
       CASE WHEN l.id IS NOT NULL THEN 'feed' ELSE 'panel' END AS source
FROM ret_sample p LEFT JOIN l ON l.id = p.id AND l.eom = p.ret_eom
UNION ALL
SELECT l.id, l.eom, {', '.join(f"l.{c}" for c in _VALUES.split(', '))}, 'feed'
FROM l WHERE NOT EXISTS (SELECT 1 FROM ret_sample p WHERE p.id = l.id AND p.ret_eom = l.eom)
"""

_FINITE_VALUES = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _VALUES.split(", "))

RECONCILE_DELIVERIES_SQL = f"""
WITH l AS (SELECT id, eom, feed_seq, {_FINITE_VALUES} FROM {_PRINTS}
           QUALIFY row_number() OVER (PARTITION BY id, eom ORDER BY delivered_at DESC, feed_seq DESC) = 1),
d AS (SELECT * FROM l UNPIVOT INCLUDE NULLS (delivered FOR field IN ({_VALUES}))),
p AS (SELECT id, ret_eom AS eom, {_FINITE_VALUES} FROM ret_sample),
s AS (
  SELECT id, eom, field, count(DISTINCT v) + CAST(count(*) > count(v) AS INTEGER) AS n, max(v) AS v
  FROM p UNPIVOT INCLUDE NULLS (v FOR field IN ({_VALUES})) GROUP BY ALL
)
SELECT d.id, d.eom, d.field, feed_seq, delivered, CASE WHEN n = 1 THEN v END AS stored,
       CASE WHEN n IS NULL THEN 'no_row' WHEN n > 1 THEN 'conflict' WHEN v IS NULL AND delivered IS NOT NULL THEN 'missing'
            WHEN v IS NOT NULL AND delivered IS NULL THEN 'extra' WHEN abs(v - delivered) > 0.000001 THEN 'differs' END AS status
FROM d LEFT JOIN s ON s.id = d.id AND s.eom = d.eom AND s.field = d.field WHERE status IS NOT NULL
"""

RESTATEMENT_REPORT_SQL = f"""
SELECT id, eom, CAST(count(*) AS INTEGER) AS n_versions,
       arg_min(stock_ret, (delivered_at, feed_seq)) AS first_ret, arg_max(stock_ret, (delivered_at, feed_seq)) AS last_ret,
       min(delivered_at) AS first_at, max(delivered_at) AS last_at,
       arg_min(stock_ret, (delivered_at, feed_seq)) IS DISTINCT FROM arg_max(stock_ret, (delivered_at, feed_seq)) AS changed
FROM {_PRINTS} GROUP BY id, eom HAVING count(*) >= 2
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH f AS (
  SELECT id, eom, min(delivered_at) AS t FROM {DEDUPED_FEED_SQL} WHERE change_type = 'new' GROUP BY id, eom
),
d AS (
  SELECT eom // 10000 AS year, (eom // 100) % 100 AS month,
         (epoch_us(t) - epoch_us(CAST(strptime(CAST(eom AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 1 DAY)) / 86400000000.0 AS delay
  FROM f
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS n_first,
       count(*) FILTER (WHERE delay > 30) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY ALL
"""


def _spread_sql(rows: str, score: str, by: str) -> str:
    """Spread per group of ``rows``, whose column ``score`` is finite or null; null unless all ten buckets are filled."""
    return f"""(SELECT {by}, CASE WHEN count(DISTINCT b) = 10 THEN avg(stock_ret) FILTER (b = 9) - avg(stock_ret) FILTER (b = 0) END AS spread
      FROM (SELECT *, CASE WHEN {score} IS NOT NULL THEN floor((rank() OVER (PARTITION BY {by} ORDER BY {score} NULLS LAST)
              + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2.0) * 10 / (count(*) OVER (PARTITION BY {by}) + 1)) END AS b FROM {rows})
      GROUP BY {by})"""


DELIVERED_SIGNAL_BACKTEST_SQL = f"""
WITH p AS (
  SELECT id, coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month, stock_ret, be_me
  FROM ret_sample WHERE isfinite(stock_ret) AND isfinite(be_me)),
k AS (
  SELECT q.id, q.year, q.month, arg_max(f.be_me, (f.eom, f.delivered_at, f.feed_seq)) AS known
  FROM (SELECT DISTINCT id, year, month FROM p) q JOIN {_PRINTS} f
    ON f.id = q.id AND isfinite(f.be_me) AND f.delivered_at < make_timestamp(q.year, q.month, 1, 0, 0, 0.0) AT TIME ZONE 'UTC'
  GROUP BY ALL),
r AS (SELECT p.*, known, p.year * 100 + p.month AS ym FROM p JOIN k USING (id, year, month))
SELECT CAST(c.ym // 100 AS INTEGER) AS year, CAST(c.ym % 100 AS INTEGER) AS month, n_rows, a.spread AS spread_known, b.spread AS spread_panel
FROM (SELECT ym, count(*) AS n_rows FROM r GROUP BY ym) c JOIN {_spread_sql("r", "known", "ym")} a USING (ym)
JOIN {_spread_sql("r", "be_me", "ym")} b USING (ym)
"""


def _merged_sql(messages: str) -> str:
    latest = f"""(SELECT id, eom, m.r AS r, m.s AS s FROM (
      SELECT id, eom, arg_max(struct_pack(r := stock_ret, s := be_me), (delivered_at, feed_seq)) AS m FROM {_PRINTS} WHERE {messages} GROUP BY ALL))"""
    return f"""(SELECT eom, stock_ret, CASE WHEN isfinite(be_me) THEN be_me END AS be_me FROM (
      SELECT ret_eom AS eom, CASE WHEN l.id IS NULL THEN p.stock_ret ELSE l.r END AS stock_ret, CASE WHEN l.id IS NULL THEN p.be_me ELSE l.s END AS be_me
      FROM ret_sample p LEFT JOIN {latest} l ON l.id = p.id AND l.eom = p.ret_eom
      UNION ALL SELECT eom, r, s FROM {latest} l WHERE NOT EXISTS (SELECT 1 FROM ret_sample p WHERE p.id = l.id AND p.ret_eom = l.eom))
      WHERE isfinite(stock_ret))"""


_SINCE = "TIMESTAMPTZ '2015-01-01 00:00:00+00'"
REFRESH_FROM_DELIVERIES_SQL = f"""
SELECT eom, n_ids, a.spread AS spread_before, b.spread AS spread_after
FROM (SELECT eom, count(DISTINCT id) AS n_ids FROM {_PRINTS} WHERE delivered_at >= {_SINCE} GROUP BY eom)
LEFT JOIN {_spread_sql(_merged_sql(f"delivered_at < {_SINCE}"), "be_me", "eom")} a USING (eom)
LEFT JOIN {_spread_sql(_merged_sql("true"), "be_me", "eom")} b USING (eom)
"""
