"""Ingest and month-store maintenance of the raw panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.columns import fill_month
from panelcraft.sources.store import write_month_partitions
from panelcraft.sources.tables import PANEL_SCHEMA, read_name_list, read_table


def requested_columns(names: DataFrame) -> list[str]:
    """Trimmed, non-blank names in list order, first occurrence kept.

    A name list is a short, fixed list, so it is collected to set the projection.
    """
    rows = names.orderBy("position").select("variable").collect()
    out: list[str] = []
    for r in rows:
        v = (r.variable or "").strip()
        if v and v not in out:
            out.append(v)
    return out


def ingest_panel(spark: SparkSession, root: str, out_path: str, list_name: str = "column_names") -> DataFrame:
    """Project the listed columns of the raw panel and store them by month.

    A listed column that the delivered file lacks is an error. Columns with a declared type
    are read as that; a new vendor column keeps the file's type. Null year and month are filled from
    ret_eom. Months are replaced, not appended, so a rerun rewrites only its months.
    """
    cols = requested_columns(read_name_list(spark, root, list_name))
    panel = read_table(spark, root, "ret_sample")
    missing = [c for c in cols if c not in panel.columns]
    if missing:
        raise ValueError(f"listed columns missing from the panel: {missing}")
    for c in ("year", "month"):
        if c not in cols:
            cols.append(c)
    declared = {f.name: f for f in PANEL_SCHEMA.fields}
    schema = T.StructType([declared.get(f.name, f) for f in panel.schema.fields])
    out = fill_month(read_table(spark, root, "ret_sample", schema)).select(*cols)
    write_month_partitions(out, out_path)
    return spark.read.parquet(out_path).select(*cols)


def replace_months(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Rewrite the months present in ``batch``; other month folders stay untouched."""
    write_month_partitions(batch, store)
    return spark.read.parquet(store)


def month_batch(panel: DataFrame, start: int, end: int) -> DataFrame:
    ym = F.col("year") * 100 + F.col("month")
    return panel.where((ym >= start) & (ym <= end))


def ingest_csv(spark: SparkSession, src: str, dst: str, columns: list[str], schema=None) -> DataFrame:
    """Project ``columns`` of a header CSV panel and store them partitioned by month."""
    from panelcraft.sources.tables import read_panel_csv

    df = read_panel_csv(spark, src, schema=schema)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the CSV: {missing}")
    out = fill_month(df).select(*dict.fromkeys([*columns, "year", "month"]))
    write_month_partitions(out, dst)
    return spark.read.parquet(dst)
