"""Places of the rows of a table that was written in order.

A sorted table is written as one file per task, numbered in order. Row counts of the files
are added up in a table with one row per file; a row's place is its file's start plus its
index in the file. No row is sorted or moved again for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage


def sorted_with_places(rows: DataFrame, name: str, *order: str | Column) -> DataFrame:
    """The rows sorted over all tasks, stored, and read back with their place from 0 as ``name``."""
    stored = cut_lineage(rows.orderBy(*order), "sorted")
    file = F.col("_metadata.file_name")
    task = F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long")
    files = stored.groupBy(file.alias("_file"), task.alias("_task")).agg(F.count("*").alias("_count"))
    before = Window.orderBy("_task", "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    found = stored.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row")).join(starts, "_file")
    return found.select(*rows.columns, (F.col("_start") + F.col("_row")).alias(name))
