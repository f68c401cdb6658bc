"""Ingest into, and month replacement within, a month-partitioned panel store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.functions.columns import fill_month
from panelcraft.plans import ingest as I
from panelcraft.sources.store import write_month_partitions
from panelcraft.sources.tables import PANEL_KEY_SCHEMA, read_table, work_dir


def ingest_panel(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The listed 40 characteristics and 11 other columns, stored partitioned by return month."""
    return I.ingest_panel(spark, root, out_path or work_dir(spark, "ingest_panel"))


def replace_panel_months(spark: SparkSession, root: str, start: int = 202401, end: int = 202412,
                         store: str | None = None) -> DataFrame:
    """Store every panel row by month, then rewrite months start..end from a batch, twice."""
    store = store or work_dir(spark, "panel_store")
    panel = fill_month(read_table(spark, root, "ret_sample"))
    write_month_partitions(panel, store)
    batch = I.month_batch(panel, start, end)
    I.replace_months(spark, store, batch)
    out = I.replace_months(spark, store, batch)
    return out.select(*[f.name for f in PANEL_KEY_SCHEMA.fields])


_MONTH = "coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month"

REPLACE_PANEL_MONTHS_SQL = f"""
SELECT id, date, ret_eom, gvkey, iid, excntry, stock_ret, year, month, char_date, char_eom
FROM (SELECT * EXCLUDE (year, month), {_MONTH} FROM ret_sample)
"""

_INGEST = ("niq_be, prc_highprc_252d, niq_at, mispricing_perf, ni_be, ebit_bev, me, ret_12_1, ni_me, corr_1260d, "
           "op_atl1, ope_be, ocf_at, op_at, qmj_prof, ope_bel1, prc, eqnpo_12m, qmj, seas_1_1na, age, ebitda_mev, "
           "ocf_me, ret_9_1, fcf_me, f_score, qmj_safety, ret_12_7, cop_atl1, cop_at, ret_6_1, dolvol_126d, "
           "intrinsic_value, niq_be_chg1, div12m_me, ni_inc8q, gp_at, be_gr1a, niq_at_chg1, resff3_12_1, "
           "id, date, ret_eom, gvkey, iid, excntry, stock_ret, year, month, char_date, char_eom")

INGEST_PANEL_SQL = f"SELECT {_INGEST} FROM (SELECT * EXCLUDE (year, month), {_MONTH} FROM ret_sample)"


def clean_panel(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The cleaned, labelled panel (winsorized, return-clamped, float features) stored by month."""
    from panelcraft.plans.clean import clean_panel as clean

    path = out_path or work_dir(spark, "clean_panel")
    write_month_partitions(clean(read_table(spark, root, "ret_sample")), path)
    return spark.read.parquet(path)
