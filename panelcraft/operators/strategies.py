"""Long-short strategies judged by what a live portfolio would meet: trading, luck and delistings.

A strategy holds the top bucket of a monthly sort and sells the bottom one, equally weighted. All
characteristics are sorted in the same job; what leaves it has one row per strategy and month.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite, month_from_index, month_index
from panelcraft.operators.cross_sections import GROUP_ROWS, bucket_numbers, split_by_size
from panelcraft.operators.deciles import LONG_BUCKET, SHORT_BUCKET, assign_each
from panelcraft.operators.screens import monthly_rank_ic
from panelcraft.operators.transforms import MONTH, rank_scale_wide
from panelcraft.session import ship_package
from panelcraft.sources.tables import cut_lineage

# Intervals of the numerical integral behind p-values; the error stays below one part in a million.
INTERVALS = 2_000


def _in(bucket: int) -> Column:
    return F.col("bucket") == bucket


def trading_costs(rows: DataFrame, features: list[str], buckets: int = 10, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(feature, n_months, mean_spread, mean_traded, breakeven_cost) of every characteristic's strategy.

    ``rows`` hold id, _m (month index), finite stock_ret and the features. Weights drift with
    returns until the next month's sort; what is traded is the distance from the drifted to the
    new weights, in months that follow directly on one with a full sort. Where a month has more
    than ``group_rows`` rows, all are sorted by the values where buckets begin.
    """
    needed = rows.select("id", "_m", "stock_ret", *[finite(c).cast("double").alias(c) for c in features])
    small, large = split_by_size(needed, ["_m"], 1, group_rows)
    months, traded = _trades(small, features, buckets) if large is None else _large_trades(needed, features, buckets)
    found = months.join(traded, ["feature", "_m"]).groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), F.avg("spread").alias("mean_spread"),
        F.avg(F.when(F.col("_follows"), F.col("_traded"))).alias("mean_traded"))
    return found.where("mean_traded IS NOT NULL").withColumn(
        "breakeven_cost", F.when(F.col("mean_traded") != 0, F.col("mean_spread") / F.col("mean_traded")))


def _following(months: DataFrame) -> DataFrame:
    """The stored months, with ``_follows`` where the calendar month before is there too."""
    before = F.lag("_m").over(Window.partitionBy("feature").orderBy("_m"))
    return cut_lineage(months.withColumn("_follows", F.coalesce(before == F.col("_m") - 1, F.lit(False))), "sorted-months")


def _trades(rows: DataFrame, features: list[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """(feature, _m, _long, _short, spread, _follows) of fully sorted months, and (feature, _m, _traded).

    The rows of a month meet for the sort; then a security's months meet, each row with one byte per characteristic.
    """
    spark = rows.sparkSession
    ship_package(spark)
    p = len(features)

    def place(month: pa.Table) -> pa.Table:
        found = np.stack([bucket_numbers(month[c].to_numpy().astype(float), buckets) for c in features], axis=1).astype(np.int8)
        return month.select(["id", "_m", "stock_ret"]).append_column("_b", pa.array([r.tobytes() for r in found], pa.binary()))

    def legs(part: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(part["_b"].to_pylist()), dtype=np.int8).reshape(-1, p)

    def summary(month: pa.Table) -> pa.Table:
        bucket, ret, found = legs(month), month["stock_ret"].to_numpy(), []
        for j, name in enumerate(features):
            held = bucket[:, j] >= 0
            n = np.bincount(bucket[held, j], minlength=buckets)
            if n.all():
                mean = np.bincount(bucket[held, j], ret[held], buckets) / n
                found.append((name, month["_m"][0].as_py(), int(n[LONG_BUCKET]), int(n[SHORT_BUCKET]), mean[LONG_BUCKET] - mean[SHORT_BUCKET]))
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64()))],
                        names=["feature", "_m", "_long", "_short", "spread"])

    id_type = dict(rows.dtypes)["id"]
    placed = cut_lineage(rows.where("_m IS NOT NULL").groupBy("_m").applyInArrow(
        place, f"id {id_type}, _m int, stock_ret double, _b binary"), "placed")
    months = _following(placed.groupBy("_m").applyInArrow(summary, "feature string, _m int, _long long, _short long, spread double"))

    # One row per characteristic and calendar month.
    sizes, number = months.select("feature", "_m", "_long", "_short").collect(), {c: j for j, c in enumerate(features)}
    first = min((r["_m"] for r in sizes), default=0)
    weight = np.zeros((max((r["_m"] for r in sizes), default=0) - first + 1, p, buckets + 1))
    for r in sizes:
        weight[r["_m"] - first, number[r.feature], [LONG_BUCKET, SHORT_BUCKET]] = 1 / r["_long"], -1 / r["_short"]

    def trade(part: pa.Table) -> pa.Table:
        """Traded weight of some securities; missing values point to the last bucket, which has no weight."""
        m, ret, bucket = part["_m"].to_numpy() - first, part["stock_ret"].to_numpy(), legs(part)
        security = part["id"].combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64)
        now = security * (len(weight) + 1) + m
        keys, at = np.unique(np.concatenate([now, now + 1]), return_inverse=True)
        month, found = keys % (len(weight) + 1), []
        for j in range(p):
            w = weight[m, j, bucket[:, j]]
            change = np.bincount(at, np.concatenate([w, -w * (1 + ret)]), len(keys))
            found.append(np.bincount(month, np.abs(change), len(weight) + 1))
        return pa.table({"feature": np.repeat(features, len(weight) + 1), "_m": np.tile(np.arange(len(weight) + 1) + first, p).astype(np.int32),
                         "_traded": np.concatenate(found)})

    parts = max(placed.count() // GROUP_ROWS, spark.sparkContext.defaultParallelism)
    held = placed.where(F.col("_m").between(first, first + len(weight) - 1)).withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    traded = held.groupBy("_part").applyInArrow(trade, "feature string, _m int, _traded double")
    return months, traded.groupBy("feature", "_m").agg(F.sum("_traded").alias("_traded"))


def _large_trades(rows: DataFrame, features: list[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """The same two tables as ``_trades``, with one row per held security and characteristic."""
    placed = assign_each(rows, ["_m"], features, ["id", "stock_ret"], buckets).where("bucket IS NOT NULL")
    ret = F.col("stock_ret")
    months = _following(placed.groupBy("feature", "_m").agg(
        F.count_distinct("bucket").alias("_filled"), F.count_if(_in(LONG_BUCKET)).alias("_long"),
        F.count_if(_in(SHORT_BUCKET)).alias("_short"),
        (F.avg(F.when(_in(LONG_BUCKET), ret)) - F.avg(F.when(_in(SHORT_BUCKET), ret))).alias("spread"),
    ).where(F.col("_filled") == buckets))

    # One row per feature and calendar month.
    held = placed.where(_in(LONG_BUCKET) | _in(SHORT_BUCKET)).join(
        F.broadcast(months.select("feature", "_m", "_long", "_short")), ["feature", "_m"])
    weight = F.when(_in(LONG_BUCKET), 1 / F.col("_long")).otherwise(-1 / F.col("_short"))
    changes = held.withColumn("_w", weight).select("feature", "id", F.inline(F.array(
        F.struct(F.col("_m"), F.col("_w").alias("_change")),
        F.struct((F.col("_m") + 1).alias("_m"), (-F.col("_w") * (1 + ret)).alias("_change")))))
    return months, changes.groupBy("feature", "_m", "id").agg(F.abs(F.sum("_change")).alias("_traded")).groupBy(
        "feature", "_m").agg(F.sum("_traded").alias("_traded"))


def two_sided_p(t: Column, freedom: Column) -> Column:
    """Probability of a larger |t| under Student's t distribution.

    With t = sqrt(freedom) * tan(x) the density becomes cos(x) ** (freedom - 1), so the probability is
    the share of that curve's area beyond x, by Simpson's rule. No digits cancel, however small it is.
    """
    start = F.atan(F.abs(t) / F.sqrt(freedom))

    def area(begin: Column) -> Column:
        step = (F.lit(math.pi / 2) - begin) / INTERVALS
        return step * F.aggregate(F.sequence(F.lit(0), F.lit(INTERVALS)), F.lit(0.0), lambda total, i: total + F.when(
            (i == 0) | (i == INTERVALS), 1.0).when(i % 2 == 1, 4.0).otherwise(2.0) * F.pow(
            F.greatest(F.cos(begin + i * step), F.lit(0.0)), freedom - 1))

    return F.when(t.isNotNull(), area(start) / area(F.lit(0.0)))


def false_discovery_rate(tests: DataFrame, p: str = "p_value", name: str = "q_value") -> DataFrame:
    """Adds the share of false finds expected among all tests at least as significant (Benjamini-Hochberg).

    ``tests`` has one row per test, few enough for one task; a null p counts as a test without result.
    """
    ordered = Window.orderBy(F.col(p).asc_nulls_last())
    numbered = tests.withColumns({"_j": F.row_number().over(ordered), "_k": F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))})
    onwards = Window.orderBy("_j").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    least = F.min(F.col(p) * F.col("_k") / F.col("_j")).over(onwards)
    return numbered.withColumn(name, F.when(F.col(p).isNotNull(), least)).drop("_j", "_k")


def delisting_effect(rows: DataFrame, features: list[str], loss: float = -0.3, buckets: int = 10,
                     group_rows: int = GROUP_ROWS) -> DataFrame:
    """Mean spread of every characteristic without delisted rows, and with them charged ``loss``.

    ``rows`` hold the month, the features, stock_ret and ``delisted``, which is true only for rows
    without a return. Both samples are sorted by themselves; months count where both fill all buckets.
    A month's rows are sorted where they meet; months above ``group_rows`` rows by the values where buckets begin.
    """
    charged = rows.select(*MONTH, "delisted", F.when(F.col("delisted"), F.lit(loss)).otherwise(F.col("stock_ret")).alias("stock_ret"),
                          *[finite(c).cast("double").alias(c) for c in features])
    small, large = split_by_size(charged, MONTH, 1, group_rows)
    months = _delisting_months(small, features, buckets)
    if large is not None:
        months = months.unionByName(_large_delisting_months(large, features, buckets))
    return months.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), F.sum("_long").alias("n_long"), F.sum("_short").alias("n_short"),
        F.avg("_dropped").alias("mean_dropped"), F.avg("_charged").alias("mean_charged"))


def _delisting_months(rows: DataFrame, features: list[str], buckets: int) -> DataFrame:
    """(feature, _long, _short, _dropped, _charged) of every month that counts: delisted rows in both legs, and both spreads."""
    ship_package(rows.sparkSession)

    def spreads(month: pa.Table) -> pa.Table:
        ret, gone = (month[c].to_numpy() for c in ("stock_ret", "delisted"))
        found = []
        for name in features:
            x, spread = month[name].to_numpy().astype(float), []
            for chosen in (~gone, np.full(len(gone), True)):
                bucket = bucket_numbers(x[chosen], buckets)
                held, y = bucket >= 0, ret[chosen]
                n = np.bincount(bucket[held], minlength=buckets)
                if n.all():
                    mean = np.bincount(bucket[held], y[held], buckets) / n
                    spread.append(mean[LONG_BUCKET] - mean[SHORT_BUCKET])
            if len(spread) == 2:
                found.append((name, *[int((gone & (bucket == leg)).sum()) for leg in (LONG_BUCKET, SHORT_BUCKET)], *spread))
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                        names=["feature", "_long", "_short", "_dropped", "_charged"])

    return rows.groupBy(*MONTH).applyInArrow(spreads, "feature string, _long long, _short long, _dropped double, _charged double")


def _large_delisting_months(rows: DataFrame, features: list[str], buckets: int) -> DataFrame:
    samples = F.when(F.col("delisted"), F.array(F.lit("charged"))).otherwise(F.array(F.lit("dropped"), F.lit("charged")))
    placed = assign_each(rows.withColumn("sample", F.explode(samples)), ["sample", *MONTH], features,
                         ["stock_ret", "delisted"], buckets).where("bucket IS NOT NULL")
    ret, gone = F.col("stock_ret"), F.col("delisted")
    sorted_months = placed.groupBy("feature", "sample", *MONTH).agg(
        F.count_distinct("bucket").alias("_filled"),
        (F.avg(F.when(_in(LONG_BUCKET), ret)) - F.avg(F.when(_in(SHORT_BUCKET), ret))).alias("spread"),
        F.count_if(gone & _in(LONG_BUCKET)).alias("_long"), F.count_if(gone & _in(SHORT_BUCKET)).alias("_short"),
    ).where(F.col("_filled") == buckets)
    of = lambda sample, c: F.max(F.when(F.col("sample") == sample, F.col(c)))
    return sorted_months.groupBy("feature", *MONTH).agg(
        F.count(F.lit(1)).alias("_samples"), of("charged", "_long").alias("_long"), of("charged", "_short").alias("_short"),
        of("dropped", "spread").alias("_dropped"), of("charged", "spread").alias("_charged")).where("_samples = 2").select(
        "feature", "_long", "_short", "_dropped", "_charged")


def composite_scores(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """(keep..., score): every characteristic, scaled to [-1, 1], weighted by its mean rank IC in all earlier months.

    ``rows`` have a finite stock_ret. Scores are rounded to 12 decimals, so that equal ones stay equal.
    """
    number = month_index()
    ics = cut_lineage(monthly_rank_ic(rows, features).select(number.alias("_m"), "feature", "rank_ic"), "monthly-ics")
    every = rows.select(number.alias("_m")).distinct().select("_m", F.posexplode(F.array(*map(F.lit, features))).alias("_i", "feature"))
    earlier = Window.partitionBy("feature").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    weights = every.join(ics, ["_m", "feature"], "left").withColumn(
        "_w", F.coalesce(F.avg("rank_ic").over(earlier), F.lit(0.0)))
    year, month = month_from_index("_m")
    weights = cut_lineage(weights.groupBy(year.alias("year"), month.alias("month")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_i", "_w"))), lambda x: x["_w"]).alias("_weights")), "weights")
    scaled = rank_scale_wide(rows, features, keep=list(dict.fromkeys([*MONTH, *keep])))
    products = F.zip_with(F.array(*features), "_weights", lambda x, w: x * w)
    score = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return scaled.join(F.broadcast(weights), MONTH).select(*keep, F.round(score, 12).alias("score"))
