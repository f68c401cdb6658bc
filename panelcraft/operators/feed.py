"""Vendor delivery feed: de-duplication, latest prints, point-in-time views and upserts.

Every "latest message" choice is an ordinary aggregate: ``max`` of a struct led by
(delivered_at, feed_seq) picks the latest print per key. It combines map-side,
so a security-month delivered very often still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_index, normalized_change_type, yyyymmdd_to_date
from panelcraft.sources.tables import FEED_VALUES

PRINTS = ("new", "restate")


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per feed_seq (re-sent copies are identical) with change_type normalised."""
    return feed.dropDuplicates(["feed_seq"]).withColumn("change_type", normalized_change_type("change_type"))


def prints(feed: DataFrame, cutoff=None) -> DataFrame:
    """Distinct 'new' and 'restate' messages, optionally those delivered by ``cutoff``."""
    out = dedupe_feed(feed).where(F.col("change_type").isin(*PRINTS))
    if cutoff is not None:
        out = out.where(F.col("delivered_at") <= utc_instant(cutoff))
    return out


def utc_instant(t) -> "F.Column":
    """A timestamp literal for ``t``: a datetime (naive means UTC) or an ISO string.

    Built from text with an explicit UTC offset, so it does not depend on the session
    or machine time zone."""
    import datetime as _dt

    if isinstance(t, _dt.datetime):
        if t.tzinfo is not None:
            t = t.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        t = t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return F.lit(t).cast("timestamp")


def latest_prints(feed: DataFrame, cutoff=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per (id, eom): the latest print by delivered_at, then feed_seq."""
    carried = ["feed_seq", "delivered_at", *extra, *FEED_VALUES]
    latest = F.max(F.struct(F.col("delivered_at").alias("_t"), F.col("feed_seq").alias("_s"),
                            *[F.col(c) for c in carried])).alias("_l")
    agg = prints(feed, cutoff).groupBy("id", "eom").agg(latest)
    return agg.select("id", "eom", *[F.col(f"_l.{c}").alias(c) for c in carried])


def upsert_panel(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Panel rows with the latest print's five values where one exists (source 'feed'),
    else the panel's own (source 'panel'); security-months only the feed knows are added."""
    latest = latest_prints(feed).select(
        "id", F.col("eom").alias("ret_eom"), *[F.col(c).alias(f"_f_{c}") for c in FEED_VALUES],
        F.lit(True).alias("_hit"),
    )
    merged = panel.select("id", "ret_eom", *FEED_VALUES).join(latest, ["id", "ret_eom"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    kept = merged.select(
        "id", "ret_eom",
        *[F.when(hit, F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in FEED_VALUES],
        F.when(hit, F.lit("feed")).otherwise(F.lit("panel")).alias("source"),
    )
    keys = panel.select("id", "ret_eom").distinct()
    added = latest.join(keys, ["id", "ret_eom"], "left_anti").select(
        "id", "ret_eom", *[F.col(f"_f_{c}").alias(c) for c in FEED_VALUES], F.lit("feed").alias("source")
    )
    return kept.unionByName(added)


def reconcile(panel: DataFrame, feed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Every value of a current print that the panel does not hold: (id, eom, field, feed_seq, delivered, stored, status).

    The status is no_row, conflict (rows of the security-month disagree), missing, extra or differs.
    """
    here = [F.struct(
        F.max(v).alias("value"), ((F.min(v) != F.max(v)) | (F.count(v) > 0) & (F.count(v) < F.count(F.lit(1)))).alias("conflict"),
    ).alias(f"_{c}") for c in FEED_VALUES for v in [finite(c)]]
    stored = panel.groupBy("id", F.col("ret_eom").alias("eom")).agg(*here, F.lit(True).alias("_row"))
    joined = latest_prints(feed).join(stored, ["id", "eom"], "left")
    fields = joined.select("id", "eom", "feed_seq", "_row", F.inline(F.array(*[F.struct(
        F.lit(c).alias("field"), finite(c).alias("delivered"), F.col(f"_{c}.value").alias("stored"),
        F.coalesce(F.col(f"_{c}.conflict"), F.lit(False)).alias("_conflict")) for c in FEED_VALUES])))
    delivered, held = F.col("delivered"), F.col("stored")
    status = (
        F.when(F.col("_row").isNull(), "no_row").when(F.col("_conflict"), "conflict")
        .when(held.isNull() & delivered.isNotNull(), "missing").when(held.isNotNull() & delivered.isNull(), "extra")
        .when(F.abs(held - delivered) > tolerance, "differs"))
    return fields.withColumn("status", status).where("status IS NOT NULL").select(
        "id", "eom", "field", "feed_seq", "delivered", F.when(~F.col("_conflict"), held).alias("stored"), "status")


def merge_prints(panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Panel rows with all their columns, their five values replaced by the latest print's where one
    exists, nulls included. Security-months only the feed knows are added with its identifiers.

    ``latest`` has one row per (id, eom), see ``latest_prints``.
    """
    new = latest.select("id", F.col("eom").alias("ret_eom"), F.struct(*FEED_VALUES).alias("_print"), F.lit(True).alias("_hit"))
    merged = panel.join(new, ["id", "ret_eom"], "left").withColumns({
        c: F.when(F.col("_hit"), F.col(f"_print.{c}")).otherwise(F.col(c)) for c in FEED_VALUES})
    added = latest.withColumnRenamed("eom", "ret_eom").join(panel.select("id", "ret_eom"), ["id", "ret_eom"], "left_anti")
    known = [c for c in panel.columns if c in added.columns]
    return merged.select(*panel.columns).unionByName(added.select(*known), allowMissingColumns=True)


def known_at_month_start(feed: DataFrame, asked: DataFrame, value: str) -> DataFrame:
    """(id, _m, known): the value of every asked (id, month index) as delivered before the month began (UTC).

    Among those messages the one about the latest month counts, then the latest delivered. Messages
    combine per security and calendar month of delivery, so the running choice sees a few hundred
    rows per security however often it is delivered.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("delivered_at") / 86_400_000_000).cast("int"))
    told = prints(feed).withColumn("_v", finite(value)).where("_v IS NOT NULL").select(
        "id", (month_index(F.year(day), F.month(day)) + 1).alias("_m"), F.struct("eom", "delivered_at", "feed_seq", "_v").alias("_told"))
    asked = asked.select("id", "_m").distinct().withColumn("_asked", F.lit(True))
    months = told.unionByName(asked, allowMissingColumns=True).groupBy("id", "_m").agg(
        F.max("_told").alias("_told"), F.max("_asked").alias("_asked"))
    so_far = Window.partitionBy("id").orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("_told", F.max("_told").over(so_far)).where("_asked").select("id", "_m", F.col("_told._v").alias("known"))


def restatements(feed: DataFrame) -> DataFrame:
    """Security-months printed at least twice: first and last printed return and times."""
    order = [F.col("delivered_at").alias("_t"), F.col("feed_seq").alias("_s"), F.col("stock_ret").alias("_r")]
    agg = prints(feed).groupBy("id", "eom").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min(F.struct(*order)).alias("_first"), F.max(F.struct(*order)).alias("_last"),
    ).where(F.col("n_versions") >= 2)
    return agg.select(
        "id", "eom", "n_versions",
        F.col("_first._r").alias("first_ret"), F.col("_last._r").alias("last_ret"),
        F.col("_first._t").alias("first_at"), F.col("_last._t").alias("last_at"),
        (~F.col("_first._r").eqNullSafe(F.col("_last._r"))).alias("changed"),
    )


def late_first_prints(feed: DataFrame, allowed_days: float = 30.0) -> DataFrame:
    """Per return month: first prints, those later than ``allowed_days`` after month end, worst delay."""
    first = (
        dedupe_feed(feed).where(F.col("change_type") == "new")
        .groupBy("id", "eom")
        .agg(F.min(F.struct(F.col("delivered_at").alias("_t"), F.col("feed_seq").alias("_s"))).alias("_f"))
    )
    day_us = 86_400_000_000.0
    end_of_day = (F.unix_date(yyyymmdd_to_date("eom")) + 1).cast("double") * day_us
    delay = (F.unix_micros(F.col("_f._t")).cast("double") - end_of_day) / day_us
    per = first.select((F.col("eom") / 10000).cast("int").alias("year"),
                       ((F.col("eom") / 100).cast("int") % 100).alias("month"), delay.alias("_d"))
    return per.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_first"),
        F.count(F.when(F.col("_d") > allowed_days, 1)).alias("n_late"),
        F.max("_d").alias("max_delay_days"),
    )
