"""Factor screens: variation, pairwise correlation, redundancy pruning and rank IC.

Every screen is a distributed aggregate whose output is one small row per
feature or feature pair; only those short name lists ever drive later steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.columns import finite, month_index
from panelcraft.operators.cross_sections import GROUP_ROWS, group_rank_correlations, split_by_size
from panelcraft.operators.longform import to_long
from panelcraft.operators.order_statistics import column_cuts, sketch
from panelcraft.operators.quality import stats_long
from panelcraft.operators.ranking import RANGE_ROWS, attach, with_average_rank
from panelcraft.session import ship_package
from panelcraft.sources.tables import cut_lineage

MONTH = ["year", "month"]


def in_month_window(df: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose year*100 + month lies in [start, end], both inclusive."""
    ym = F.col("year") * 100 + F.col("month")
    return df.where((ym >= start) & (ym <= end))


def variation_screen(panel: DataFrame, cols: list[str], min_frac: float = 0.6, tol: float = 1e-8) -> DataFrame:
    """Features whose monthly population sd exceeds ``tol`` in at least ``min_frac`` of months."""
    sds = stats_long(panel, MONTH, cols, {"sd": lambda c: F.stddev_pop(finite(c))})
    months = sds.select(*MONTH).distinct().agg(F.count(F.lit(1)).cast("int").alias("n_months"))
    per = sds.groupBy("feature").agg(F.count(F.when(F.col("sd") > tol, 1)).cast("int").alias("active_months"))
    out = per.withColumn("_k", F.lit(1)).join(F.broadcast(months.withColumn("_k", F.lit(1))), "_k").drop("_k")
    frac = F.col("active_months") / F.col("n_months")
    return out.select("feature", "active_months", "n_months", frac.alias("active_frac"), (frac >= min_frac).alias("kept"))


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from sums; null when either side has no variance."""
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


_MOMENT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()), T.StructField("syy", T.DoubleType()),
    T.StructField("sxy", T.DoubleType()),
    T.StructField("xmin", T.DoubleType()), T.StructField("xmax", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()), T.StructField("ymax", T.DoubleType()),
])


def _pair_moments_fn(p: int):
    iu, ju = np.triu_indices(p, k=1)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple[int, int], list[np.ndarray]] = {}
        for pdf in batches:
            for (y, m), grp in pdf.groupby(["year", "month"], sort=False):
                x = grp.iloc[:, 2:].to_numpy(dtype=float)
                mask = ~np.isnan(x)
                mf = mask.astype(float)
                x0 = np.where(mask, x, 0.0)
                n = mf.T @ mf
                sx = x0.T @ mf
                sxx = (x0 * x0).T @ mf
                sxy = x0.T @ x0
                lo = np.full((p, p), np.inf)
                hi = np.full((p, p), -np.inf)
                xlo = np.where(mask, x, np.inf)
                xhi = np.where(mask, x, -np.inf)
                for j in range(p):
                    sel = mask[:, j]
                    if sel.any():
                        lo[:, j] = xlo[sel].min(axis=0)
                        hi[:, j] = xhi[sel].max(axis=0)
                cur = [n, sx, sxx, sxy, lo, hi]
                key = (int(y), int(m))
                if key in acc:
                    a = acc[key]
                    for k in range(4):
                        a[k] = a[k] + cur[k]
                    a[4] = np.minimum(a[4], lo)
                    a[5] = np.maximum(a[5], hi)
                else:
                    acc[key] = cur
        for (y, m), (n, sx, sxx, sxy, lo, hi) in acc.items():
            keep = n[iu, ju] > 0
            ii, jj = iu[keep], ju[keep]
            yield pd.DataFrame({
                "year": np.full(len(ii), y, dtype=np.int32), "month": np.full(len(ii), m, dtype=np.int32),
                "i": ii.astype(np.int32), "j": jj.astype(np.int32), "n": n[ii, jj].astype(np.int64),
                "sx": sx[ii, jj], "sy": sx[jj, ii], "sxx": sxx[ii, jj], "syy": sxx[jj, ii], "sxy": sxy[ii, jj],
                "xmin": lo[ii, jj], "xmax": hi[ii, jj], "ymin": lo[jj, ii], "ymax": hi[jj, ii],
            })

    return moments


def monthly_pair_correlations(panel: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r per month and feature pair (i < j in ``cols`` order) on pairwise-complete rows.

    Each task reduces its rows to per-month co-moment matrices (masked sums over the
    rows where both features are present); these add up across tasks, so a large
    month is spread over every task that holds its rows. Values are first centred
    by their month mean for accuracy. Months with fewer than 3 complete rows or a
    constant side are skipped (min == max is an exact constancy test).
    """
    p = len(cols)
    means = panel.groupBy(*MONTH).agg(*[F.avg(finite(c)).alias(f"_mu{k}") for k, c in enumerate(cols)])
    centred = panel.join(F.broadcast(means), MONTH).select(
        *MONTH, *[(finite(c) - F.col(f"_mu{k}")).alias(f"c{k}") for k, c in enumerate(cols)]
    )
    ship_package(panel.sparkSession)
    parts = centred.mapInPandas(_pair_moments_fn(p), _MOMENT_SCHEMA)
    m = parts.groupBy(*MONTH, "i", "j").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
        F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"),
    )
    usable = (F.col("n") >= 3) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax"))
    r = pearson(F.col("n").cast("double"), F.col("sx"), F.col("sy"), F.col("sxx"), F.col("syy"), F.col("sxy"))
    names = F.array(*[F.lit(c) for c in cols])
    return m.where(usable).select(
        *MONTH, F.element_at(names, F.col("i") + 1).alias("f1"), F.element_at(names, F.col("j") + 1).alias("f2"),
        F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("r"),
    ).where(F.col("r").isNotNull())


def mean_abs_corr(panel: DataFrame, cols: list[str]) -> DataFrame:
    """Unweighted mean over usable months of |r| per pair (f1 before f2 in ``cols`` order)."""
    r = monthly_pair_correlations(panel, cols)
    return r.groupBy("f1", "f2").agg(
        F.avg(F.abs("r")).alias("mean_abs_corr"), F.count(F.lit(1)).cast("int").alias("n_months")
    )


def _name_key(c: Column) -> Column:
    """(count of characters other than letters, digits and underscore, length) of a name."""
    return F.struct(F.length(F.regexp_replace(c, r"[A-Za-z0-9_]", "")).alias("a"), F.length(c).alias("b"))


def prune_redundant(corr: DataFrame, cols: list[str], thr: float = 0.9) -> DataFrame:
    """Greedy pruning over pairs with mean |r| >= thr, strongest first (ties by f1, f2).

    When both names of a pair are still kept, the one with the larger name key is
    dropped, f1 on a full tie. The visit is inherently ordered, so the qualifying
    edges (at most one per feature pair, a bound set by the feature count, not the
    data) are folded in one ordered ``aggregate``. Returns kept names sorted, numbered.
    """
    edges = corr.where(F.col("mean_abs_corr") >= thr).select(
        (-F.col("mean_abs_corr")).alias("k"), "f1", "f2",
        F.when(_name_key(F.col("f2")) > _name_key(F.col("f1")), F.col("f2")).otherwise(F.col("f1")).alias("loser"),
    )
    folded = edges.agg(F.array_sort(F.collect_list(F.struct("k", "f1", "f2", "loser"))).alias("e")).select(
        F.aggregate(
            "e", F.array().cast("array<string>"),
            lambda acc, e: F.when(
                ~F.array_contains(acc, e["f1"]) & ~F.array_contains(acc, e["f2"]), F.array_append(acc, e["loser"])
            ).otherwise(acc),
        ).alias("dropped")
    )
    names = folded.select(F.explode(F.array_except(F.array(*[F.lit(c) for c in cols]), F.col("dropped"))).alias("feature"))
    # The kept list is bounded by the feature count, so one ordered window numbers it.
    return names.select("feature", F.row_number().over(Window.orderBy("feature")).cast("int").alias("position"))


def rank_correlation(pairs: DataFrame, group_cols: list[str], x: str = "x", y: str = "y", min_obs: int = 10,
                     name: str = "rank_ic", range_rows: int = RANGE_ROWS,
                     cuts: tuple[DataFrame | None, DataFrame | None] = (None, None)) -> DataFrame:
    """Spearman correlation per group: Pearson of average ranks, both sides ranked on the group's
    complete pairs. Defined with at least ``min_obs`` pairs and two distinct values per side.
    ``cuts`` are the value ranges of both sides where they are known already."""
    p = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*group_cols, x, y)
    ranked = with_average_rank(p, group_cols, x, "_rx", cuts=cuts[0], range_rows=range_rows)
    ranked = with_average_rank(ranked, group_cols, y, "_ry", cuts=cuts[1], source=p, range_rows=range_rows)
    # Twice an average rank is a whole number, so the co-moment sums are exact in
    # decimal arithmetic: a correlation that is zero is exactly zero, never +-1e-17.
    dec = "decimal(38,0)"
    ax = (F.col("_rx") * 2).cast("long").cast(dec)
    ay = (F.col("_ry") * 2).cast("long").cast(dec)
    agg = ranked.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_obs"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"),
        F.sum(ax).alias("sx"), F.sum(ay).alias("sy"), F.sum(ax * ax).alias("sxx"),
        F.sum(ay * ay).alias("syy"), F.sum(ax * ay).alias("sxy"),
    )
    ok = (F.col("n_obs") >= min_obs) & F.col("_varies")
    n = F.col("n_obs").cast(dec)
    cov = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    vx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    vy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    r = F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return agg.where(ok).select(*group_cols, r.alias(name), F.col("n_obs").cast("int").alias("n_obs"))


def monthly_rank_ic(panel: DataFrame, cols: list[str], target: str = "stock_ret", min_obs: int = 10,
                    range_rows: int = RANGE_ROWS) -> DataFrame:
    """Spearman IC per month and feature between each feature and the target on complete pairs."""
    rows = panel.select(*MONTH, finite(target).cast("double").alias("_y"), *[finite(c).cast("double").alias(c) for c in cols]).where(
        "_y IS NOT NULL")
    small, large = split_by_size(rows, MONTH, min_obs, min(GROUP_ROWS, range_rows))
    ic = group_rank_correlations(small, MONTH, cols, cols, [["_y"]], min_obs).drop("horizon")
    if large is None:
        return ic
    large = large.withColumnRenamed("_y", "y")
    ranges = column_cuts(sketch(large, MONTH, [*cols, "y"]), MONTH, range_rows)
    of_x = ranges.where(F.col("feature") != "y")
    # The month's ranges of the target serve every feature: they only spread the work.
    of_y = attach(of_x.drop("_cuts", "_hot"), ranges.where(F.col("feature") == "y").select(*MONTH, "_cuts", "_hot"), MONTH)
    long = to_long(large, cols, keep=MONTH + ["y"], value="x")
    return ic.unionByName(rank_correlation(long, MONTH + ["feature"], "x", "y", min_obs, cuts=(of_x, of_y)))


def ic_summary(ic: DataFrame) -> DataFrame:
    """Median IC per feature, and sign stability: months with IC > 0 over months where any feature has one."""
    months = ic.select(*MONTH).distinct().agg(F.count(F.lit(1)).alias("_a")).withColumn("_k", F.lit(1))
    per = ic.groupBy("feature").agg(
        F.median("rank_ic").alias("median_ic"), F.count(F.when(F.col("rank_ic") > 0, 1)).alias("_pos"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    ).withColumn("_k", F.lit(1))
    out = per.join(F.broadcast(months), "_k")
    return out.select("feature", "median_ic", (F.col("_pos") / F.col("_a")).alias("sign_stability"), "n_months")


def ic_screen(summary: DataFrame, min_stability: float = 0.6, limit: int = 60) -> DataFrame:
    """Features with positive median IC and enough sign stability, best first, at most ``limit``."""
    kept = summary.where((F.col("median_ic") > 0) & (F.col("sign_stability") >= min_stability))
    # One row per feature: the ordered window spans a list bounded by the feature count.
    ordered = kept.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("median_ic").desc(), F.col("feature"))).cast("int"))
    return ordered.where(F.col("position") <= limit).select("position", "feature", "median_ic", "sign_stability")


def ic_decay(panel: DataFrame, cols: list[str], horizons: int = 12, target: str = "stock_ret", key: str = "id",
             min_obs: int = 10, by: tuple[str, ...] = (), group_rows: int = GROUP_ROWS) -> DataFrame:
    """Mean monthly rank IC per feature against the target h-1 calendar months after the row's month.

    ``by`` adds grouping columns of the row (its country...); the target follows the security.
    """
    from panelcraft.operators.align import unique_month_value

    ahead = [f"_y{h}" for h in range(1, horizons + 1)]
    tgt = unique_month_value(panel.withColumn(target, finite(target)), target, key).where(F.col(target).isNotNull())
    # Per security and month, the targets of all horizons in one row.
    spread = tgt.select(key, "_m", F.col(target).alias("_y"), F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("_h"))
    tgt = spread.groupBy(key, (F.col("_m") - F.col("_h") + 1).alias("_m")).agg(*[
        F.max(F.when(F.col("_h") == h, F.col("_y"))).alias(y) for h, y in enumerate(ahead, 1)])
    group = [*by, *MONTH]
    values = panel.select(key, *group, month_index("year", "month").alias("_m"), *[finite(c).cast("double").alias(c) for c in cols])
    small, large = split_by_size(values, group, min_obs, group_rows)
    ic = group_rank_correlations(small.join(tgt, [key, "_m"]), group, cols, cols, [[y] for y in ahead], min_obs)
    if large is not None:
        long = to_long(large.join(tgt, [key, "_m"]), cols, keep=[*group, *ahead], value="x").select(
            *group, "feature", "x", F.posexplode(F.array(*ahead)).alias("horizon", "y")).withColumn("horizon", F.col("horizon") + 1)
        ic = ic.unionByName(rank_correlation(long, [*by, "horizon", *MONTH, "feature"], "x", "y", min_obs))
    return ic.groupBy(*by, "feature", "horizon").agg(
        F.avg("rank_ic").alias("mean_ic"), F.count(F.lit(1)).cast("int").alias("n_months")
    ).select(*by, "feature", F.col("horizon").cast("int"), "mean_ic", "n_months")


def signal_autocorrelation(panel: DataFrame, cols: list[str], key: str = "id", min_obs: int = 10,
                           group_rows: int = GROUP_ROWS) -> DataFrame:
    """Rank correlation per month and feature between each security's value and its previous-month value."""
    x, y = [f"_x{k}" for k in range(len(cols))], [f"_y{k}" for k in range(len(cols))]
    values = panel.where(F.col(key).isNotNull()).select(
        key, month_index("year", "month").alias("_m"), *[finite(c).cast("double").alias(a) for c, a in zip(cols, x)])
    # The months of a security meet in one task, which finds repeated rows and the month before.
    months = values.repartition(key).groupBy(key, "_m").agg(F.struct(*[
        F.when(F.min(a) == F.max(a), F.max(a)).alias(a) for a in x]).alias("_now"))
    order = Window.partitionBy(key).orderBy("_m")
    pairs = months.withColumns({"_last": F.lag("_m").over(order), "_before": F.lag("_now").over(order)}).where(
        F.col("_last") == F.col("_m") - 1)
    pairs = pairs.select(F.floor(F.col("_m") / 12).cast("int").alias("year"), (F.col("_m") % 12 + 1).cast("int").alias("month"),
                         "_now.*", *[F.col("_before")[a].alias(b) for a, b in zip(x, y)])
    pairs = cut_lineage(pairs, "month-pairs")
    small, large = split_by_size(pairs, MONTH, min_obs, group_rows)
    found = group_rank_correlations(small, MONTH, cols, x, [y], min_obs, "rank_autocorr").drop("horizon")
    if large is not None:
        names = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(a).alias("x"), F.col(b).alias("y")) for c, a, b in zip(cols, x, y)])
        found = found.unionByName(rank_correlation(
            large.select(*MONTH, F.inline(names)), [*MONTH, "feature"], "x", "y", min_obs, "rank_autocorr"))
    return found
