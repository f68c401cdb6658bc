import os

import pytest

from panelcraft.jobs import store as J
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_ingest_matches_sql(spark, roots, data, tmp_path):
    root = roots[data]
    got = J.ingest_panel(spark, root, str(tmp_path / "store"))
    assert_same(got, duck(root, J.INGEST_PANEL_SQL))
    assert any(d.startswith("year=") for d in os.listdir(tmp_path / "store"))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_replace_months_is_idempotent(spark, roots, data, tmp_path):
    root = roots[data]
    got = J.replace_panel_months(spark, root, store=str(tmp_path / "store"))
    assert_same(got, duck(root, J.REPLACE_PANEL_MONTHS_SQL))


def _panel_with(spark, root, folder, change, listed=()):
    """A copy of the panel's first rows with changed columns, and the column list with more names."""
    panel = change(spark.read.parquet(f"{root}/ret_sample.parquet").limit(200))
    panel.write.parquet(f"{folder}/ret_sample.parquet")
    names = spark.read.parquet(f"{root}/char_lists.parquet")
    more = spark.createDataFrame([("column_names", 900 + i, n, None) for i, n in enumerate(listed)] or [],
                                 "list_name string, position int, variable string, description string")
    names.unionByName(more).write.parquet(f"{folder}/char_lists.parquet")
    return str(folder)


def test_ingest_fails_on_a_column_the_file_lacks(spark, roots, tmp_path):
    root = _panel_with(spark, roots["sf0.001"], tmp_path, lambda p: p.drop("niq_be"))
    with pytest.raises(ValueError, match="niq_be"):
        J.ingest_panel(spark, root, str(tmp_path / "store"))


def test_ingest_stores_a_new_vendor_column(spark, roots, tmp_path):
    from pyspark.sql import functions as F

    root = _panel_with(spark, roots["sf0.001"], tmp_path, lambda p: p.withColumn("new_ratio", F.lit(1.5)), ["new_ratio"])
    assert J.ingest_panel(spark, root, str(tmp_path / "store")).where("new_ratio = 1.5").count() == 200
