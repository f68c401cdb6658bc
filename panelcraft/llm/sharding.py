"""Contiguous shards of equal bytes, cut at global prefix sums.

Bytes and rows are added up for every part of some ten thousand rows; prefix sums over the
parts say which of them hold a cut, and only those few are read row by row. A cut is a
place in the table, so putting a document into its shard, or writing the shards out,
moves no document to another task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage

PART_ROWS = 65_536


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8 and one for its end; a null text has the one alone."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _parts(sizes: DataFrame) -> DataFrame:
    """One row per part: its bytes, and the bytes and rows before it."""
    parts = sizes.groupBy("_file", "_part").agg(
        F.sum("_size").alias("_bytes"), F.count("*").alias("_rows"), F.max("_row").alias("_last"))
    before = Window.orderBy("_file", "_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumns({
        "_bytes_before": F.coalesce(F.sum("_bytes").over(before), F.lit(0)),
        "_rows_before": F.coalesce(F.sum("_rows").over(before), F.lit(0))})


def _cuts(sizes: DataFrame, parts: DataFrame, total: int, shards: int) -> list[int]:
    """Places of the first rows of all shards but the first.

    Cut i lies at i / shards of all bytes. A row belongs to the side that holds its middle.
    """
    reached = lambda size: F.expr(f"({size}) * {shards}L div {total}L")
    held = parts.select(
        "_file", "_part", "_bytes_before", "_rows_before",
        F.explode(F.filter(F.sequence(reached("_bytes_before"), reached("_bytes_before + _bytes")),
                           lambda i: (i > reached("_bytes_before")) & (i < shards))).alias("_cut"))
    inside = Window.partitionBy("_file", "_part", "_cut").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    middle = 2 * (F.col("_bytes_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))) + F.col("_size")
    found = sizes.join(F.broadcast(held), ["_file", "_part"]).withColumn("_first_half", middle * shards < F.col("_cut") * 2 * total)
    places = found.groupBy("_cut", "_rows_before").agg(F.count_if("_first_half").alias("_n"))
    return sorted(r[0] for r in places.select(F.col("_rows_before") + F.col("_n")).collect())


def balanced_shards(table: DataFrame, shards: int = 8, text: str = "text", size: Column | None = None) -> DataFrame:
    """Every row of a table with its ``size``, ``shard`` and ``slot``.

    ``table`` is a whole table just read from Parquet files, in the order of its files and their
    rows; with rows filtered out it is an error. Shards are contiguous in that order and differ
    from an equal share of all sizes by one row's size at most; ``slot`` numbers a shard's rows
    from 0. A row larger than a share can leave shards next to it empty. The size is that of the
    text unless another is given, a positive whole number. Equal rows are placed one by one.
    Columns of the same names are replaced; an empty table stays empty.
    """
    columns = [c for c in table.columns if c not in ("size", "shard", "slot")]
    measure = text_bytes(F.col(text)) if size is None else size
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sizes = cut_lineage(table.select(
        file.alias("_file"), row.alias("_row"), F.floor(row / PART_ROWS).alias("_part"), measure.alias("_size")), "row-sizes")
    parts = cut_lineage(_parts(sizes), "size-parts")
    files = parts.groupBy("_file").agg(
        F.min("_rows_before").alias("_start"), F.sum("_rows").alias("_rows"), F.max("_last").alias("_last"))
    total, gaps = parts.agg(F.sum("_bytes")).first()[0] or 0, files.where("_rows <= _last").limit(1).count()
    if gaps:
        raise ValueError("the table lacks rows of its files: write it before sharding")
    cuts = F.array(*[F.lit(c).cast("long") for c in [0, *(_cuts(sizes, parts, total, shards) if total else [])]])
    placed = table.select(*columns, measure.alias("size"), file.alias("_file"), row.alias("_row")).join(
        files.select("_file", "_start"), "_file").withColumn("_at", F.col("_start") + F.col("_row"))
    placed = placed.withColumn("shard", F.size(F.filter(cuts, lambda c: c <= F.col("_at"))) - 1)
    return placed.select(*columns, "size", "shard", (F.col("_at") - F.get(cuts, F.col("shard"))).alias("slot"))


def write_shards(table: DataFrame, path: str, shards: int = 8, text: str = "text") -> None:
    """Write every shard of a table as a folder ``shard=N`` of Parquet files, rows in their order."""
    balanced_shards(table, shards, text).write.partitionBy("shard").parquet(path)
