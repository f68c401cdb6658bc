"""Running totals inside groups that may each hold a large share of all rows.

Rows of a group are put in a fixed pseudo-random order, or in the order of a stored table,
and cut into blocks of a few thousand rows. Block totals are added up first, in a table of one row per block; each
block then adds its own rows to its start. No task ever sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4096


def order_key(row_id: str, seed: int) -> Column:
    """A seeded hash of the row's id: the fixed random order of rows inside a group."""
    return F.xxhash64(F.lit(seed), F.col(row_id))


def _block(key: Column, n_rows: Column) -> Column:
    """Block of a row: equal slices of the hash range, about ROWS_PER_BLOCK rows each."""
    share = (F.shiftrightunsigned(key, 11)).cast("double") / F.lit(float(2**53))
    return F.floor(share * F.ceil(n_rows / F.lit(ROWS_PER_BLOCK))).cast("long")


def block_starts(rows: DataFrame, groups: DataFrame, group: str, row_id: str, value: str, seed: int) -> DataFrame:
    """(group, _block, _start): the total of ``value`` before each block.

    ``groups`` has one row per group, with its row count in ``_n_rows``.
    """
    blocks = rows.join(groups.select(group, "_n_rows"), group).withColumn(
        "_block", _block(order_key(row_id, seed), F.col("_n_rows")))
    return _starts(blocks, group, "_block", value)


def _starts(rows: DataFrame, group: str, block: str, value: str) -> DataFrame:
    totals = rows.groupBy(group, block).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(group, block, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))


def add_running_total(rows: DataFrame, starts: DataFrame, group: str, row_id: str, value: str, seed: int,
                      name: str) -> DataFrame:
    """Adds ``name``: the total of ``value`` over the group's rows before this one.

    ``rows`` carries the group's ``_n_rows``; its other columns travel along in the one shuffle.
    """
    keyed = rows.withColumn("_order", order_key(row_id, seed))
    keyed = keyed.withColumn("_block", _block(F.col("_order"), F.col("_n_rows"))).join(starts, [group, "_block"])
    before = (
        Window.partitionBy(group, "_block").orderBy("_order", row_id, value)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0))
    return keyed.withColumn(name, total).drop("_order", "_block", "_start")


def stored_order() -> tuple[Column, Column]:
    """Range and place of every row of a table read from Parquet files, in the order it was written.

    A sorted table is written as one file per task, numbered in order. Ranges hold ROWS_PER_BLOCK rows at most.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return F.struct(
        F.coalesce(F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long"), F.lit(0)).alias("task"), file.alias("file"),
        F.floor(row / F.lit(ROWS_PER_BLOCK)).alias("block")), row


def add_ordered_total(rows: DataFrame, narrow: DataFrame, group: str, block: str, place: str, value: str,
                      name: str) -> DataFrame:
    """Adds ``name``: the total of ``value`` over the group's rows in earlier blocks, or earlier in the same block.

    ``narrow`` holds the same rows with the group, block and value alone.
    """
    before = Window.partitionBy(group, block).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(before), F.lit(0))
    return rows.join(_starts(narrow, group, block, value), [group, block]).withColumn(name, total).drop("_start")
