"""Time splits: yearly expanding windows, expanding month folds and month bootstraps.

Each split is a small table (window or fold, role, bounds) derived from the months
present; rows are assigned by joining that table, never by looping over windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def expanding_windows(spark: SparkSession, test_years: list[int], start: int = 2005, train: int | None = None,
                      val: int = 2, test: int = 1) -> DataFrame:
    """(test_year, role, year_lo, year_hi) with half-open year ranges:
    train [start, Y - val), validate [Y - val, Y), test [Y, Y + test)."""
    years = spark.createDataFrame([(y,) for y in test_years], "test_year int")
    roles = F.array(
        F.struct(F.lit("train").alias("role"), F.lit(start).alias("year_lo"), (F.col("test_year") - val).alias("year_hi")),
        F.struct(F.lit("validate").alias("role"), (F.col("test_year") - val).alias("year_lo"), F.col("test_year").alias("year_hi")),
        F.struct(F.lit("test").alias("role"), F.col("test_year").alias("year_lo"), (F.col("test_year") + test).alias("year_hi")),
    )
    out = years.select("test_year", F.inline(roles))
    if train is not None:
        out = out.withColumn("year_lo", F.when(F.col("role") == "train", F.greatest(F.col("year_lo"), F.col("year_hi") - train))
                             .otherwise(F.col("year_lo")))
    return out.select("test_year", "role", F.col("year_lo").cast("int"), F.col("year_hi").cast("int"))


def rows_per_window(windows: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows falling in each window, via per-year counts (a table bounded by the years present)."""
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("_n"))
    j = windows.join(F.broadcast(per_year), (per_year.year >= windows.year_lo) & (per_year.year < windows.year_hi), "left")
    return j.groupBy("test_year", "role", "year_lo", "year_hi").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"))


def numbered_months(rows: DataFrame) -> DataFrame:
    """Distinct months with their 0-based position in time order (a calendar-bounded table)."""
    months = rows.select("year", "month").distinct()
    return months.withColumn("pos", (F.row_number().over(Window.orderBy("year", "month")) - 1).cast("int"))


def month_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Expanding folds over the M distinct months: fold i validates positions
    [M - (k - i)s, M - (k - i - 1)s) with s = M // (k + 1) and trains on all earlier ones.
    If M <= k, k becomes max(2, M - 1); fewer than 3 months is an error."""
    months = numbered_months(rows)
    m = months.count()
    if m < 3:
        raise ValueError(f"need at least 3 months for folds, got {m}")
    if m <= k:
        k = max(2, m - 1)
    s = m // (k + 1)
    folds = months.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.lit(m) - (F.lit(k) - F.col("fold")) * s
    role = F.when(F.col("pos") < start, F.lit("train")).when(F.col("pos") < start + s, F.lit("validate"))
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("fold").cast("int"), "year", "month", "role", "pos")


def bootstrap_months(rows: DataFrame, replicates: int = 20, seed: int = 2025) -> DataFrame:
    """Per replicate, M seeded draws with replacement from the M months; repeats collapse.

    Returns (replicate, year, month, n_draws). Draw d of replicate b picks position
    pmod(xxhash64(seed, b, d), M), so the draws are reproducible on any cluster.
    """
    months = numbered_months(rows)
    m = months.agg(F.count(F.lit(1)).alias("m"))
    draws = m.select(
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"), "m"
    ).select("replicate", "m", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("draw"))
    picks = draws.select("replicate", F.pmod(F.xxhash64(F.lit(seed), "replicate", "draw"), F.col("m")).cast("int").alias("pos"))
    counts = picks.groupBy("replicate", "pos").agg(F.count(F.lit(1)).alias("n_draws"))
    return counts.join(F.broadcast(months), "pos").select(
        F.col("replicate").cast("int"), "year", "month", F.col("n_draws").cast("int"))

