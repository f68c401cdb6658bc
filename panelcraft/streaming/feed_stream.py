"""Streaming ingest and state over vendor deliveries.

Each job reads the delivery files as a stream, keeps its progress in a checkpoint
folder (so a stopped job resumes where it left off), and writes through
``foreachBatch`` sinks whose writes are idempotent per micro-batch: a batch
replayed after a failure rewrites the same rows instead of adding copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.columns import is_month_end_yyyymmdd, normalized_change_type
from panelcraft.sources.tables import FEED_SCHEMA, FEED_VALUES

CHANGE_TYPES = ("new", "restate", "delist")

# Stored messages: the feed's columns, and the month folders they lie in.
TABLE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("year", T.IntegerType()),
                             T.StructField("month", T.IntegerType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The delivery files under ``source`` (a folder or glob) as a stream with the feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_feed_stream(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str) -> None:
    """Append each valid, not yet stored delivery message to ``table`` partitioned by eom's
    year and month; invalid ones go to ``quarantine``.

    Valid: change_type in new/restate/delist after normalising, and eom a real month end.
    Re-sent copies are dropped within a batch and against messages already stored in
    the months the batch touches, so restarts and replays never store a message twice.
    """
    stream = read_feed_stream(spark, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        norm = batch.withColumn("change_type", normalized_change_type("change_type")).dropDuplicates(["feed_seq"])
        ok = F.col("change_type").isin(*CHANGE_TYPES) & is_month_end_yyyymmdd("eom")
        norm = norm.withColumn("_ok", F.coalesce(ok, F.lit(False))).persist()
        try:
            valid = norm.where("_ok").drop("_ok").withColumns({
                "year": (F.col("eom") / 10000).cast("int"), "month": ((F.col("eom") / 100).cast("int") % 100),
            })
            if _exists(spark, table):
                months = [(r.year, r.month) for r in valid.select("year", "month").distinct().collect()]
                if months:
                    cond = None
                    for y, m in months:
                        c = (F.col("year") == y) & (F.col("month") == m)
                        cond = c if cond is None else (cond | c)
                    stored = spark.read.schema(TABLE_SCHEMA).parquet(table).where(cond).select("feed_seq")
                    valid = valid.join(stored, "feed_seq", "left_anti")
            valid.write.mode("append").partitionBy("year", "month").parquet(table)
            bad = norm.where(~F.col("_ok")).drop("_ok")
            if _exists(spark, quarantine):
                bad = bad.join(spark.read.schema(FEED_SCHEMA).parquet(quarantine).select("feed_seq"), "feed_seq", "left_anti")
            bad.write.mode("append").parquet(quarantine)
        finally:
            norm.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)


def latest_prints_stream(spark: SparkSession, source: str, updates: str, checkpoint: str) -> None:
    """Keep, per (id, eom), the latest 'new' or 'restate' message by (delivered_at, feed_seq)
    as streaming aggregation state; every micro-batch writes the keys it changed.

    ``max`` over a struct led by (delivered_at, feed_seq) is order-independent and
    ignores re-sent copies, so the state is right whatever order messages arrive in.
    """
    stream = read_feed_stream(spark, source).withColumn("change_type", normalized_change_type("change_type"))
    carried = ["feed_seq", "delivered_at", "change_type", *FEED_VALUES]
    state = stream.where(F.col("change_type").isin("new", "restate")).groupBy("id", "eom").agg(
        F.max(F.struct(F.col("delivered_at").alias("_t"), F.col("feed_seq").alias("_s"),
                       *[F.col(c) for c in carried])).alias("_l"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    _run(state.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_latest_prints(spark: SparkSession, updates: str) -> DataFrame:
    """The current state: the latest emitted version of every key."""
    carried = ["feed_seq", "delivered_at", "change_type", *FEED_VALUES]
    rows = spark.read.parquet(updates)
    best = rows.groupBy("id", "eom").agg(F.max("_l").alias("_l"))
    return best.select("id", "eom", *[F.col(f"_l.{c}").alias(c) for c in carried])


def delivery_counts_stream(spark: SparkSession, source: str, updates: str, checkpoint: str,
                           watermark: str = "36500 days") -> None:
    """Event-time daily windows of deliveries per change type and security.

    State is keyed by (day window, change type, id) and holds that security's distinct
    message numbers of the day, so copies count once. The watermark bounds how late a
    message may arrive. A century is more than any feed spans, so files may be read in any
    order and no message is dropped; state grows with the number of securities and days.
    """
    stream = read_feed_stream(spark, source).withColumn("change_type", normalized_change_type("change_type"))
    counts = (
        stream.withWatermark("delivered_at", watermark)
        .groupBy(F.window("delivered_at", "1 day"), "change_type", "id")
        .agg(F.size(F.collect_set("feed_seq")).alias("n_messages"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_delivery_counts(spark: SparkSession, updates: str) -> DataFrame:
    """Roll the latest per-security counts up to (day, change type): messages and distinct ids."""
    rows = spark.read.parquet(updates)
    per_id = rows.groupBy("window", "change_type", "id").agg(F.max("n_messages").alias("n_messages"))
    out = per_id.groupBy("window", "change_type").agg(
        F.sum("n_messages").cast("long").alias("n_messages"), F.count(F.lit(1)).alias("n_ids"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "change_type", "n_messages", "n_ids")


def folder(base: str, name: str) -> str:
    return os.path.join(base, name)
