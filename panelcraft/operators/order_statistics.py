"""Exact order statistics of many columns per group, without sorting or reshaping the panel.

A quantile sketch of every column says between which two values a wanted rank must lie. One
more pass counts rows: inside such a bracket every distinct value by itself, between brackets
all values together. The counts combine in the tasks that read the rows, so what moves is a few
values per group and column, and a value that many rows share is one of them. Groups of any
size take the same plan; the sketch decides how much is counted singly, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add, or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite
from panelcraft.operators.ranking import MAX_RANGES, RANGE_ROWS, attach
from panelcraft.sources.tables import cut_lineage

# Steps of the sketched distribution. A bracket reaches a whole step beyond its rank on both
# sides, five times the sketch's own error.
STEPS = 320
ERROR_SHARE = 5


def sketch(rows: DataFrame, group: list[str], cols: list[str], steps: int = STEPS) -> DataFrame:
    """One stored row per group and column: ``feature``, the group's _rows, the number of finite
    values (_n) and their approximate quantiles at equal steps (_p). Groups are numbered (_group),
    and so are their columns (_key), which makes short keys for what follows."""
    grid = F.lit(np.arange(steps + 1) / steps)
    values = [finite(c).cast("double") for c in cols]
    found = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), F.array(*[
        F.struct(F.lit(c).alias("feature"), F.count(v).alias("_n"), F.percentile_approx(v, grid, ERROR_SHARE * steps).alias("_p"))
        for c, v in zip(cols, values)]).alias("_s"))
    numbered = found.withColumn("_group", F.monotonically_increasing_id()).select(
        *group, "_group", "_rows", F.posexplode("_s").alias("_i", "_s"))
    return cut_lineage(numbered.select(*group, "_group", "_rows", (F.col("_group") * len(cols) + F.col("_i")).alias("_key"), "_s.*"), "sketch")


def column_values(rows: DataFrame, group: list[str], cols: list[str], sketched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(keep..., _key, _v): every finite value of a row by itself, under the number of its group and column."""
    groups = sketched.select(*group, "_group").distinct()
    values = rows.select(*group, *keep, F.array(*[finite(c).cast("double") for c in cols]).alias("_values"))
    return attach(values, groups, group).select("_group", *keep, F.posexplode("_values").alias("_i", "_v")).select(
        *keep, (F.col("_group") * len(cols) + F.col("_i")).alias("_key"), "_v").where("_v IS NOT NULL")


def values_at(rows: DataFrame, group: list[str], cols: list[str], ranks: list[Callable[[Column, Column], Column]],
              sketched: DataFrame | None = None, steps: int = STEPS) -> DataFrame:
    """The values at given ranks (from 1) among each group's finite values, for every column.

    Each of ``ranks`` makes a rank from the number of values and the number of rows. Returns the
    group, ``feature``, ``_key``, ``_n``, ``_rows`` and ``_at``: per rank the value with the rows below it and
    the rows that share it, null where there are fewer values. Columns without values are absent.
    ``sketched`` is the sketch of the same columns, if there is one already.
    """
    sketched = sketch(rows, group, cols, steps) if sketched is None else sketched
    each = range(len(ranks))
    known = sketched.where("_n > 0").select(*group, "feature", "_key", "_rows", "_n", "_p", *[
        rank(F.col("_n"), F.col("_rows")).cast("long").alias(f"_k{j}") for j, rank in enumerate(ranks)])

    def edge(j: int, side: int) -> Column:
        """The sketched value a step below (-1) or above (1) a rank; infinite beyond the ends."""
        at = F.col(f"_k{j}") * steps / F.col("_n")
        at = (F.floor(at) - 1 if side < 0 else F.ceil(at) + 1).cast("int")
        return F.when((at > 0) & (at < steps), F.get("_p", at)).otherwise(F.lit(side * math.inf))

    # Stored without the sketches, small tables are seen to be small and are broadcast.
    brackets = cut_lineage(known.select("_key", *[edge(j, side).alias(name) for j in each for name, side in ((f"_lo{j}", -1), (f"_hi{j}", 1))]), "brackets")
    values = column_values(rows, group, cols, sketched)
    v = F.col("_v")
    inside = reduce(or_, [(F.col(f"_lo{j}") <= v) & (v <= F.col(f"_hi{j}")) for j in each])
    below = F.greatest(*[F.lit(-math.inf)] * 2, *[F.when(F.col(f"_hi{j}") < v, F.col(f"_hi{j}")) for j in each])
    counts = values.join(brackets, "_key").select("_key", inside.alias("_in"), F.when(inside, v).otherwise(below).alias("_value"))
    counts = counts.groupBy("_key", "_value", "_in").agg(F.count(F.lit(1)).alias("_same"))
    # Between brackets, values count at the end of the bracket below them, after that value itself.
    lower = Window.partitionBy("_key").orderBy("_value", F.desc("_in")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below", F.coalesce(F.sum("_same").over(lower), F.lit(0))).join(
        known.drop("_p", "feature", *group), "_key")
    held = F.struct(F.col("_value").alias("value"), F.col("_below").alias("below"), F.col("_same").alias("same"))
    holds = lambda k: F.col("_in") & (F.col("_below") < k) & (k <= F.col("_below") + F.col("_same"))
    found = counts.groupBy("_key").agg(F.array(*[F.max(F.when(holds(F.col(f"_k{j}")), held)) for j in each]).alias("_at"))
    return known.select(*group, "feature", "_key", "_n", "_rows").join(found, "_key")


def column_quantiles(rows: DataFrame, group: list[str], cols: list[str], qs: dict[str, float],
                     sketched: DataFrame | None = None, steps: int = STEPS) -> DataFrame:
    """(group, feature, name...): exact quantiles of finite values, interpolating linearly at q * (n - 1)."""
    position = lambda q, n: F.lit(float(q)) * (n - 1)
    ranks = [lambda n, _, q=q, side=side: side(position(q, n)) + 1 for q in qs.values() for side in (F.floor, F.ceil)]
    found = values_at(rows, group, cols, ranks, sketched, steps)
    out = []
    for j, (name, q) in enumerate(qs.items()):
        a, b = (F.get("_at", F.lit(2 * j + k))["value"] for k in (0, 1))
        t = position(q, F.col("_n")) - F.floor(position(q, F.col("_n")))
        out.append(F.when(a == b, a).otherwise(a * (1 - t) + b * t).alias(name))
    return found.select(*group, "feature", *out)


def bucket_bounds(rows: DataFrame, group: list[str], cols: list[str], buckets: int = 10, steps: int = STEPS,
                  sketched: DataFrame | None = None) -> DataFrame:
    """(group, feature, _key, _at1, _above1, _at2...): where the buckets floor(average rank * buckets / (rows + 1)) begin.

    A bucket begins at a value or, unless ``_above``, right after it. Rows count with and without a
    value; a bucket that no value can reach has a null.
    """
    ranks = [lambda _, rows, b=b: F.ceil(F.lit(b) * (rows + 1) / buckets) for b in range(1, buckets)]
    found = values_at(rows, group, cols, ranks, sketched, steps)
    begins = []
    for b in range(1, buckets):
        at = F.get("_at", F.lit(b - 1))
        begins += [at["value"].alias(f"_at{b}"), (
            (2 * at["below"] + at["same"] + 1) * buckets >= 2 * b * (F.col("_rows") + 1)).alias(f"_above{b}")]
    return cut_lineage(found.select(*group, "feature", "_key", *begins), "bounds")


def bucket_of(value: Column, buckets: int = 10) -> Column:
    """The bucket of a value, from 0, in a row that holds the bounds; null for null."""
    reached = [(value > F.col(f"_at{b}")) | (value == F.col(f"_at{b}")) & F.col(f"_above{b}") for b in range(1, buckets)]
    return F.when(value.isNotNull(), reduce(add, [F.when(r, 1).otherwise(0) for r in reached]))


def column_cuts(sketched: DataFrame, group: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Value ranges for ranking (see ``ranking.value_cuts``) of every group and column, from one sketch."""
    k = F.least(F.ceil(F.col("_n") / range_rows), F.lit(MAX_RANGES))
    picks = F.when(k > 1, F.transform(F.sequence(F.lit(1), F.greatest(k - 1, F.lit(1))), lambda i: F.get(
        "_p", F.floor(i * (F.size("_p") - 1) / k).cast("int")))).otherwise(F.array().cast("array<double>"))
    each = sketched.withColumn("_picks", picks)
    repeated = F.filter("_picks", lambda x, i: (i > 0) & (x == F.get("_picks", i - 1)))
    return cut_lineage(each.select(*group, "feature", "_rows", "_n", F.array_distinct("_picks").alias("_cuts"),
                                   F.array_distinct(repeated).alias("_hot")), "value-cuts")
