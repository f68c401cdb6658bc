"""Mixing sources to target weights along a training schedule.

Each source gets a token target from its weight, held below a multiple of its size.
Its documents are laid end to end, pass after pass, until the target is reached. The
source's weight schedule, integrated over training time, says how much of the target is
due by any moment; inverting it gives every document copy its training position.
All of it is DataFrame expressions; the only tables below document level have one row
per source or per block of a few thousand documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.running_totals import add_running_total, block_starts
from panelcraft.llm.text import let, word_count
from panelcraft.sources.tables import cut_lineage

# Weight by place in the code-point order of source names, repeating.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
# Rates at the start, middle and end of training, by the same place: the heaviest sources
# lead early, the lightest come in towards the end.
RATE_CYCLE = (((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)))
SEED = 20_011


def _schedule(points: tuple[tuple[float, float], ...]) -> Column:
    return F.array(*[F.struct(F.lit(float(t)).alias("at"), F.lit(float(r)).alias("rate")) for t, r in points])


def _by_place(values: list[Column]) -> Column:
    place = (F.col("_source_no") - 1) % len(values)
    out = values[-1]
    for i in range(len(values) - 2, -1, -1):
        out = F.when(place == i, values[i]).otherwise(out)
    return out


def integrate(schedule: Column) -> Column:
    """Segments of a piecewise-linear rate schedule with the share of all demand due before each.

    Each segment has from, length, first and last rate, area, and the area before it.
    """
    segments = F.transform(F.sequence(F.lit(0), F.size(schedule) - 2), lambda i: let(
        F.struct(F.get(schedule, i).alias("a"), F.get(schedule, i + 1).alias("b")),
        lambda s: F.struct(
            s["a"]["at"].alias("at"), (s["b"]["at"] - s["a"]["at"]).alias("length"),
            s["a"]["rate"].alias("first"), s["b"]["rate"].alias("last"),
            ((s["b"]["at"] - s["a"]["at"]) * (s["a"]["rate"] + s["b"]["rate"]) / 2).alias("area"))))
    return let(segments, lambda all_: F.transform(all_, lambda s, i: F.struct(
        s.alias("part"), F.aggregate(F.slice(all_, 1, i), F.lit(0.0), lambda t, x: t + x["area"]).alias("before"))))


def time_of(demand: Column, segments: Column) -> Column:
    """The time at which a share (0 to 1) of the demand has come due: the integral inverted."""
    total = let(F.element_at(segments, -1), lambda s: s["before"] + s["part"]["area"])
    return let(demand * total, lambda due: let(
        F.coalesce(F.get(F.filter(segments, lambda s: s["before"] + s["part"]["area"] >= due), F.lit(0)),
                   F.element_at(segments, -1)),
        lambda s: let(F.greatest(due - s["before"], F.lit(0.0)), lambda y: s["part"]["at"] + F.least(
            s["part"]["length"],
            F.coalesce(F.try_divide(2 * y, s["part"]["first"] + F.sqrt(F.greatest(F.lit(0.0), F.pow(
                s["part"]["first"], F.lit(2.0)) + 2 * y * (s["part"]["last"] - s["part"]["first"])
                / s["part"]["length"]))), F.lit(0.0))))))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHT_CYCLE, rates: tuple = RATE_CYCLE) -> DataFrame:
    """One row per source: its number, size, token target and integrated schedule.

    The targets share ``share`` times all tokens by weight; a source stops at ``most``
    times its own size, and what it leaves is shared again by weight among the others.
    That fixed point is one common level: target = min(most * size, weight * level). With
    sources ordered by the level at which they fill up, the level is the largest of
    (tokens left) / (weight left). Sources without tokens get a target of 0.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_n_rows"))
    numbered = sources.withColumn("_source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = numbered.withColumn("weight", _by_place([F.lit(float(w)) for w in weights])).withColumn(
        "_full", F.lit(float(most)) * F.col("source_size"))
    filled = Window.orderBy(F.col("_full") / F.col("weight"), "_source_no")
    before, every = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.least(F.lit(share), F.lit(most)) * F.sum("source_size").over(every) - F.coalesce(
        F.sum("_full").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("_level").over(every)
    return (
        weighted.withColumn("_level", left / weight_left)
        .withColumn("target", F.least(F.col("_full"), F.col("weight") * level))
        .select("source", "_source_no", "_n_rows", "source_size", "target",
                integrate(_by_place([_schedule(points) for points in rates])).alias("_segments"))
    )


def mix(docs: DataFrame, row_id: str = "doc_id", source: str = "source", text: str = "text",
        share: float = 1.5, most: float = 2.0, seed: int = SEED) -> DataFrame:
    """Every document with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source), ``copies`` (0 to
    ``most``) and ``positions`` (training time of each copy, between 0 and 1). A copy is
    taken when its middle lies within the source's target, so a source misses its target
    by half a document at most. Documents without words have size 0 and no copies; a null
    source is a source of its own, after all others. Repeated rows are taken one by one.
    Columns of the same names in ``docs`` are replaced; names that start with an underscore
    are the operator's own.
    """
    sized = docs.drop("size", "source_size", "target", "copies", "positions").withColumn(
        "size", word_count(F.col(text)))
    narrow = cut_lineage(sized.select(F.col(row_id), F.col(source).alias("source"), "size"), "mix-sizes")
    sources = cut_lineage(source_targets(narrow, share, most), "mix-sources")
    numbers = sources.select(F.col("source").alias("_source"), "_source_no")
    starts = block_starts(
        narrow.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).select(row_id, "_source_no", "size"),
        sources, "_source_no", row_id, "size", seed)
    rows = sized.join(sources.withColumnRenamed("source", "_source"), F.col(source).eqNullSafe(F.col("_source")))
    laid = add_running_total(rows, starts, "_source_no", row_id, "size", seed, "_before")
    passes = F.floor(F.try_divide(F.col("target") - F.col("_before") - F.col("size") / 2, F.col("source_size"))) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.coalesce(passes, F.lit(0)))).otherwise(0).cast("int")
    positions = F.when(F.col("copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda p: time_of((p * F.col("source_size") + F.col("_before")) / F.col("target"), F.col("_segments")),
    )).otherwise(F.array().cast("array<double>"))
    return laid.withColumn("copies", copies).withColumn("positions", positions).drop(
        "_source", "_source_no", "_before", "_segments", "_n_rows")


def training_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per copy taken, range-sorted by training position."""
    return mixed.select(*columns, F.explode("positions").alias("_at")).orderBy("_at").select(*columns)
