"""Scans of the delivered tables.

Each reader returns a lazy DataFrame; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.columns import fill_month, yyyymmdd_to_date
from panelcraft.spec import VENDOR_CHARACTERISTICS

# Non-characteristic columns of the raw panel, with their declared types.
PANEL_KEY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.IntegerType()),
    T.StructField("ret_eom", T.IntegerType()),
    T.StructField("gvkey", T.LongType()),
    T.StructField("iid", T.StringType()),
    T.StructField("excntry", T.StringType()),
    T.StructField("stock_ret", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("char_date", T.IntegerType()),
    T.StructField("char_eom", T.IntegerType()),
])

# The whole raw panel: bookkeeping columns, then the characteristics as doubles.
PANEL_SCHEMA = T.StructType(
    PANEL_KEY_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in VENDOR_CHARACTERISTICS]
)

# The vendor delivery feed.
FEED_SCHEMA = T.StructType([
    T.StructField("feed_seq", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("gvkey", T.LongType()),
    T.StructField("iid", T.StringType()),
    T.StructField("excntry", T.StringType()),
    T.StructField("eom", T.IntegerType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("stock_ret", T.DoubleType()),
    T.StructField("me", T.DoubleType()),
    T.StructField("be_me", T.DoubleType()),
    T.StructField("ret_12_1", T.DoubleType()),
    T.StructField("prc", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

# The five values a delivery message carries.
FEED_VALUES = ("stock_ret", "me", "be_me", "ret_12_1", "prc")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_panel(spark: SparkSession, root: str, name: str = "ret_sample",
               years: tuple[int, int] | None = None) -> DataFrame:
    """The raw panel with year and month filled from ret_eom where null.

    ``years`` keeps the rows from its first to its last year; the stored column's part of
    that condition reaches the scan.
    """
    panel = read_table(spark, root, name)
    if years is None:
        return fill_month(panel)
    stored = F.col("year")
    return fill_month(panel.where(stored.isNull() | ((stored >= years[0]) & (stored <= years[1])))).where(
        F.col("year").between(*years))


def read_feed(spark: SparkSession, root: str, name: str = "ret_feed") -> DataFrame:
    return read_table(spark, root, name, FEED_SCHEMA)


def read_market(spark: SparkSession, root: str, name: str = "mkt_ind") -> DataFrame:
    return read_table(spark, root, name)


def read_name_list(spark: SparkSession, root: str, list_name: str, name: str = "char_lists") -> DataFrame:
    """One named list as (position, variable), in list order."""
    return (
        read_table(spark, root, name)
        .where(F.col("list_name") == list_name)
        .select("position", "variable")
    )


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   date_cols: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV scan. Date columns given as ISO text or yyyymmdd are parsed to DATE."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    parsed = {}
    for c in date_cols:
        txt = F.col(c).cast("string")
        parsed[c] = F.coalesce(F.try_to_date(txt, "yyyy-MM-dd"), yyyymmdd_to_date(txt))
    return df.withColumns(parsed) if parsed else df


def write_tables_csv(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table as header CSV under root/<name>; returns the paths."""
    out = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("header", True).csv(path)
        out[name] = path
    return out


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, in storage that the whole cluster shares.

    It lies under the session's checkpoint folder, or under its warehouse where none is set.
    Spark creates it when it writes.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/panelcraft/{name}-{uuid.uuid4().hex}"


def single_file_glob(path: str) -> str:
    """A glob that matches exactly this file, so a streaming file source can watch it."""
    head, tail = os.path.split(path.rstrip("/"))
    if not tail:
        return path
    return f"{head}/[{tail[0]}]{tail[1:]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write df as Parquet under the session's checkpoint folder and continue from the stored copy.

    Used where one intermediate feeds several later steps: they read the stored table
    instead of recomputing its plan, and a lost executor does not replay the lineage.
    The result is computed once (an RDD checkpoint would compute it a second time
    to write it) and stored columnar.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
