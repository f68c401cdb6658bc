"""Decile sorts by the rank rule floor(avg_rank * buckets / (n + 1)) and decile portfolios.

n counts the group's rows including those whose score is null, and ties share
their mean rank, so equal scores always land in the same bucket. This is not
equal-count tiling (``ntile``). The rule only needs the values where buckets begin, so rows are
compared with those and never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators.order_statistics import STEPS, bucket_bounds, bucket_of, column_values, sketch
from panelcraft.operators.ranking import attach

LONG_BUCKET, SHORT_BUCKET = 9, 0


def assign_buckets(rows: DataFrame, group_cols: list[str], score: str = "score", buckets: int = 10,
                   steps: int = STEPS) -> DataFrame:
    """Every input row with its bucket (null where the score is null), repeats kept.

    ``rows`` must hold finite-or-null scores.
    """
    bounds = bucket_bounds(rows, group_cols, [score], buckets, steps).drop("feature", "_key")
    return attach(rows, bounds, group_cols).select(*rows.columns, bucket_of(F.col(score), buckets).alias("bucket"))


def bucket_returns(rows: DataFrame, group_cols: list[str], score: str = "score", target: str = "stock_ret",
                   buckets: int = 10, steps: int = STEPS) -> DataFrame:
    """Equal-weight mean target and number of rows per group and bucket."""
    return bucket_means(assign_buckets(rows, group_cols, score, buckets, steps), group_cols, target)


def assign_each(rows: DataFrame, group_cols: list[str], scores: list[str], keep: list[str], buckets: int = 10) -> DataFrame:
    """(group, keep..., feature, bucket): the rows once for every score column, sorted by it.

    Rows without a finite value in a column are left out for it, but count in the bucket rule.
    """
    sketched = sketch(rows, group_cols, scores)
    bounds = bucket_bounds(rows, group_cols, scores, buckets, sketched=sketched)
    placed = column_values(rows, group_cols, scores, sketched, tuple(keep)).join(bounds, "_key")
    return placed.select(*group_cols, *keep, "feature", bucket_of(F.col("_v"), buckets).alias("bucket"))


def bucket_means(assigned: DataFrame, group_cols: list[str], target: str = "stock_ret") -> DataFrame:
    """Mean target and number of rows per group and bucket of rows that have their bucket."""
    return assigned.where(F.col("bucket").isNotNull()).groupBy(*group_cols, "bucket").agg(
        F.avg(target).alias("ret"), F.count(F.lit(1)).alias("n_names"))


def pivot_buckets(bucket_ret: DataFrame, group_cols: list[str], buckets: int = 10) -> DataFrame:
    """Buckets 0..b-1 become port_1..port_b; groups missing any bucket are dropped.

    Adds port_{b+1} = port_b - port_1, the top-minus-bottom spread.
    """
    wide = bucket_ret.groupBy(*group_cols).pivot("bucket", list(range(buckets))).agg(F.first("ret"))
    ports = [F.col(str(b)).alias(f"port_{b + 1}") for b in range(buckets)]
    wide = wide.select(*group_cols, *ports).dropna(subset=[f"port_{b + 1}" for b in range(buckets)])
    return wide.withColumn(f"port_{buckets + 1}", F.col(f"port_{buckets}") - F.col("port_1"))


def scored_rows(panel: DataFrame, score: str, target: str = "stock_ret", keep: list[str] | None = None) -> DataFrame:
    """Labelled rows (finite target) with the score as a finite-or-null ``score`` column."""
    keep = keep or []
    return panel.where(finite(target).isNotNull()).select(
        *keep, finite(score).cast("double").alias("score"), F.col(target)
    )


def decile_portfolios(panel: DataFrame, score: str = "be_me", target: str = "stock_ret",
                      by: list[str] | None = None, buckets: int = 10) -> DataFrame:
    """Monthly equal-weight decile returns port_1..port_10 and port_11 = port_10 - port_1.

    ``by`` adds grouping columns (a country, a model...) so many sorts run in one job.
    """
    groups = list(by or []) + ["year", "month"]
    rows = scored_rows(panel, score, target, keep=groups)
    return pivot_buckets(bucket_returns(rows, groups, "score", target, buckets), groups, buckets)
