"""Exact within-group ranks and quantiles, with large groups cut into value ranges.

``Window.partitionBy(group).orderBy(value)`` sorts a whole group in one task. Here every
group is cut into value ranges of about ``RANGE_ROWS`` rows at approximate quantiles, each
range is sorted by its own task, and the number of rows in lower ranges is added to the
local rank. A value that fills ranges by itself gets a range of its own, which needs no
sorting and stays spread over many tasks. A small group has one range. The approximate
quantiles only balance the work; every result is exact.

The cuts are stored once per ranking: a quantile sketch may differ between two runs, and
all steps must agree on them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage

# Rows that one value range holds, roughly, and the most ranges of a group. The second bounds
# the tables of cuts and range sizes by the number of groups, whatever the number of rows.
RANGE_ROWS = 1_000_000
MAX_RANGES = 64

_HELPERS = ["_n", "_cuts", "_hot", "_range", "_before", "_in", "_dbefore", "_nd", "_spread"]


def attach(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a table with one row per key; null keys match null keys."""
    names = {k: f"_key_{k}" for k in keys}
    on = reduce(and_, [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()])
    return rows.join(table.withColumnsRenamed(names), on, "left").drop(*names.values())


def value_cuts(rows: DataFrame, group_cols: list[str], value: str = "value",
               range_rows: int = RANGE_ROWS) -> DataFrame:
    """One stored row per group: _rows, _n (with a value), _cuts between ranges and _hot, the
    cuts that fill a range by themselves."""
    fractions = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    groups = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(value).alias("_n"),
        F.percentile_approx(value, fractions, 1000).alias("_p"))
    k = F.least(F.ceil(F.col("_n") / range_rows), F.lit(MAX_RANGES))
    picks = F.transform(F.sequence(F.lit(1), F.greatest(k - 1, F.lit(1))),
                        lambda i: F.get("_p", (F.floor(i * MAX_RANGES / k) - 1).cast("int")))
    groups = groups.withColumn("_picks", F.when(k > 1, picks).otherwise(F.array().cast("array<double>")))
    repeated = F.filter("_picks", lambda x, i: (i > 0) & (x == F.get("_picks", i - 1)))
    return cut_lineage(groups.select(
        *group_cols, "_rows", "_n", F.array_distinct("_picks").alias("_cuts"),
        F.array_distinct(repeated).alias("_hot")), "value-cuts")


def _in_ranges(rows: DataFrame, group_cols: list[str], value: str, cuts: DataFrame) -> DataFrame:
    """Rows with the number of their value range: even, or odd for the range of a single value."""
    v = F.col(value)
    joined = attach(rows, cuts.select(*group_cols, "_n", "_cuts", "_hot"), group_cols)
    number = F.size(F.filter("_cuts", lambda c: c < v)) * 2 + F.array_contains("_hot", v).cast("int")
    return joined.withColumn("_range", F.when(v.isNotNull(), number))


def _placed(rows: DataFrame, group_cols: list[str], value: str, cuts: DataFrame, source: DataFrame,
            distinct: bool = False) -> DataFrame:
    """Rows with their range, its size (_in) and the rows in lower ranges (_before); with
    ``distinct`` also the distinct values in lower ranges (_dbefore) and in the group (_nd)."""
    g = list(group_cols)
    held = _in_ranges(source.select(*g, value), g, value, cuts).where(F.col(value).isNotNull())
    if distinct:
        held = held.groupBy(*g, "_range", value).agg(F.count(F.lit(1)).alias("_c"))
        sizes = held.groupBy(*g, "_range").agg(F.sum("_c").alias("_in"), F.count(F.lit(1)).alias("_d"))
    else:
        # A group with one range has nothing below it, so only split groups are counted.
        sizes = held.where(F.size("_cuts") > 0).groupBy(*g, "_range").agg(F.count(F.lit(1)).alias("_in"))
    lower = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.select(*g, "_range", "_in", F.sum("_in").over(lower).alias("_before"), *([
        F.coalesce(F.sum("_d").over(lower), F.lit(0)).alias("_dbefore"),
        F.sum("_d").over(Window.partitionBy(*g)).alias("_nd")] if distinct else []))
    # At most 2 * MAX_RANGES rows per group.
    out = attach(_in_ranges(rows, g, value, cuts), F.broadcast(totals), [*g, "_range"])
    one_value = F.coalesce(F.col("_range") % 2 == 1, F.lit(True))
    return out.withColumns({
        "_before": F.when(F.col(value).isNotNull(), F.coalesce("_before", F.lit(0))),
        "_in": F.coalesce("_in", "_n"),
        # Rows that need no sorting stay apart by the task that reads them.
        "_spread": F.when(one_value, F.spark_partition_id()).otherwise(F.lit(-1)),
    })


def with_average_rank(rows: DataFrame, group_cols: list[str], value: str = "value", name: str = "rank",
                      cuts: DataFrame | None = None, source: DataFrame | None = None,
                      range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every row with the average rank of its value in its group: ties share the mean of the
    ranks they span, from 1; null stays null.

    ``source`` holds the same groups and values as ``rows`` where those are costly to compute.
    """
    source = rows if source is None else source
    cuts = value_cuts(source, group_cols, value, range_rows) if cuts is None else cuts
    at = _placed(rows, group_cols, value, cuts, source)
    part = [*group_cols, "_range", "_spread"]
    alone = F.col("_range") % 2 == 1
    below = F.when(alone, F.lit(0)).otherwise(F.rank().over(Window.partitionBy(*part).orderBy(value)) - 1)
    ties = F.when(alone, F.col("_in")).otherwise(F.count(F.lit(1)).over(Window.partitionBy(*part, value)))
    return at.withColumn(name, F.col("_before") + below + (ties + 1) / 2.0).drop(*_HELPERS)


def with_dense_rank(rows: DataFrame, group_cols: list[str], value: str, name: str, top: str,
                    cuts: DataFrame) -> DataFrame:
    """Every row with the number of distinct smaller values in its group, and the largest such
    number of the group as ``top``; both null where the value is."""
    at = _placed(rows, group_cols, value, cuts, rows, distinct=True)
    order = Window.partitionBy(*group_cols, "_range", "_spread").orderBy(value)
    local = F.when(F.col("_range") % 2 == 1, F.lit(0)).otherwise(F.dense_rank().over(order) - 1)
    return at.withColumns({name: F.col("_dbefore") + local, top: F.col("_nd") - 1}).drop(*_HELPERS)


def group_quantiles(rows: DataFrame, group_cols: list[str], qs: dict[str, float], value: str = "value",
                    cuts: DataFrame | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position q * (n - 1).

    ``qs`` maps output column name to q. Groups without values are absent. Only the value
    ranges that hold a wanted position are shuffled and sorted.
    """
    g = list(group_cols)
    held = rows.where(F.col(value).isNotNull()).select(*g, value)
    cuts = value_cuts(held, g, value, range_rows) if cuts is None else cuts
    at = _placed(held, g, value, cuts, held)
    start, end = F.col("_before"), F.col("_before") + F.col("_in")
    position = {name: F.lit(float(q)) * (F.col("_n") - 1) for name, q in qs.items()}
    places = {f"_{name}_{side}": fn(p) for name, p in position.items() for side, fn in (("a", F.floor), ("b", F.ceil))}
    needed = at.where(reduce(or_, [(start <= p) & (p < end) for p in places.values()]))
    order = Window.partitionBy(*g, "_range", "_spread").orderBy(value)
    needed = needed.withColumn("_at", start + F.row_number().over(order) - 1)
    alone = F.col("_range") % 2 == 1
    found = needed.groupBy(*g).agg(F.first("_n").alias("_n"), *[
        F.max(F.when(F.when(alone, (start <= p) & (p < end)).otherwise(F.col("_at") == p), F.col(value))).alias(c)
        for c, p in places.items()])
    out = []
    for name, p in position.items():
        a, b, t = F.col(f"_{name}_a"), F.col(f"_{name}_b"), p - F.floor(p)
        out.append(F.when(a == b, a).otherwise(a * (1 - t) + b * t).alias(name))
    return found.select(*g, *out)
