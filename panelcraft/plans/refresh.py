"""Keeping a month-partitioned panel store up to date with vendor deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import deciles as D
from panelcraft.operators.feed import latest_prints, merge_prints
from panelcraft.sources.store import write_month_partitions
from panelcraft.sources.tables import cut_lineage


def _by_month_end(panel: DataFrame) -> DataFrame:
    """Rows under the year and month of their month end, the store's partitions."""
    return panel.withColumns({"year": F.expr("ret_eom div 10000").cast("int"), "month": F.expr("ret_eom div 100 % 100").cast("int")})


def _latest(messages: DataFrame) -> DataFrame:
    return latest_prints(messages, extra=("gvkey", "iid", "excntry"))


def store_panel(panel: DataFrame, messages: DataFrame, store: str) -> None:
    """Write the panel merged with the given messages, partitioned by month."""
    write_month_partitions(_by_month_end(merge_prints(panel, _latest(messages))), store)


def stored_months(spark: SparkSession, store: str, month_ends: list[int]) -> DataFrame:
    """The stored rows of some months; other month folders are not read."""
    months = [e // 100 for e in month_ends]
    return spark.read.parquet(store).where((F.col("year") * 100 + F.col("month")).isin(months))


def merge_deliveries(spark: SparkSession, store: str, messages: DataFrame) -> list[int]:
    """Merge a batch of messages into the store and return the month ends it is about.

    Only those months are read and rewritten. Merging a batch again changes nothing.
    """
    latest = cut_lineage(_latest(messages), "latest-prints")
    month_ends = [r.eom for r in latest.select("eom").distinct().collect()]  # one per calendar month
    if month_ends:
        merged = merge_prints(stored_months(spark, store, month_ends), latest)
        write_month_partitions(cut_lineage(_by_month_end(merged), "merged-months"), store)
    return month_ends


def month_spreads(rows: DataFrame, name: str, score: str = "be_me") -> DataFrame:
    """(ret_eom, name): mean return of the top decile minus the bottom one, months with all ten alone."""
    scored = D.scored_rows(rows, score, keep=["ret_eom"])
    ports = D.pivot_buckets(D.bucket_returns(scored, ["ret_eom"]), ["ret_eom"])
    return cut_lineage(ports.select("ret_eom", F.col("port_11").alias(name)), name)
