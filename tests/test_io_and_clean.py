import datetime

from pyspark.sql import functions as F

from panelcraft.jobs import store as ST
from panelcraft.operators.transforms import union_panels
from panelcraft.plans.ingest import ingest_csv
from panelcraft.sources.tables import read_panel_csv, read_table, write_tables_csv


def test_csv_round_trip_with_both_date_encodings(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "2015-01-31", "20150131", 0.5), (2, "2015-02-28", "20150228", None)],
        "id int, d_iso string, d_int string, x double")
    paths = write_tables_csv({"t": df}, str(tmp_path))
    back = read_panel_csv(spark, paths["t"], date_cols=("d_iso", "d_int")).orderBy("id").collect()
    assert [r.d_iso for r in back] == [datetime.date(2015, 1, 31), datetime.date(2015, 2, 28)]
    assert [r.d_int for r in back] == [datetime.date(2015, 1, 31), datetime.date(2015, 2, 28)]
    assert back[1].x is None


def test_ingest_csv_partitions_by_month(spark, roots, tmp_path):
    raw = read_table(spark, roots["sf0.001"], "ret_sample").select("id", "ret_eom", "year", "month", "stock_ret")
    src = write_tables_csv({"panel": raw}, str(tmp_path))["panel"]
    out = ingest_csv(spark, src, str(tmp_path / "store"), ["id", "ret_eom", "stock_ret"])
    assert out.count() == raw.count()
    assert out.where(F.col("year").isNull() | F.col("month").isNull()).count() == 0


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "id int, x double")
    b = spark.createDataFrame([(2,)], "id int")
    rows = union_panels([a, b]).orderBy("id").collect()
    assert rows[1].x is None and len(rows) == 2


def test_clean_panel_rules(spark, roots, tmp_path):
    out = ST.clean_panel(spark, roots["odd"], str(tmp_path / "clean"))
    assert out.where(F.col("gvkey").isNull() | F.col("iid").isNull() | F.col("stock_ret").isNull()).count() == 0
    assert out.where((F.col("stock_ret") < -1) | (F.col("stock_ret") > 3)).count() == 0
    assert dict(out.dtypes)["be_me"] == "float"
    assert out.where(F.isnan("be_me")).count() == 0


def test_cleaned_columns_stay_small_expressions(spark):
    from panelcraft.plans.clean import clean_panel

    inf, nan = float("inf"), float("nan")
    rows = [(i, 1, "a", "b", 201501, 2015, 1, y, y, y) for i, y in enumerate([-9.0, 0.5, 9.0, None, nan, inf])]
    panel = spark.createDataFrame(rows, "id long, gvkey long, iid string, excntry string, ret_eom int, year int, month int, "
                                        "stock_ret double, ret_1_0 double, age double")
    cleaned = clean_panel(panel, number="double")
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("stock_ret#") < 60
    assert [(r.id, r.stock_ret, r.ret_1_0, r.age) for r in cleaned.orderBy("id").collect()] == [
        (0, -1.0, -1.0, -9.0), (1, 0.5, 0.5, 0.5), (2, 3.0, 3.0, 9.0)]
