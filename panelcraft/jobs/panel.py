"""Panel listing, range reads and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.columns import fill_month, finite, yyyymmdd_to_date
from panelcraft.operators import quality as Q
from panelcraft.operators.features import resolve_feature_list as _resolve
from panelcraft.operators.order_statistics import column_quantiles
from panelcraft.sources.tables import read_name_list, read_panel, read_table, work_dir
from panelcraft.spec import DEFAULT_SPEC


def list_periods(spark: SparkSession, root: str) -> DataFrame:
    """Months present with row and security counts, and the months present in each year."""
    panel = read_panel(spark, root)
    per = panel.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )
    # At most twelve months per year: a year's list is tiny.
    year = Window.partitionBy("year")
    return per.withColumn("months_in_year", F.array_sort(F.collect_set("month").over(year))).orderBy("year", "month")


def panel_month_range(spark: SparkSession, root: str, start: int = 200502, end: int = 201512,
                      columns: tuple[str, ...] = ("id", "stock_ret", "be_me")) -> DataFrame:
    """Chosen columns of the rows whose month lies in [start, end] (yyyymm, inclusive)."""
    panel = read_panel(spark, root)
    ym = F.col("year") * 100 + F.col("month")
    out = panel.where((ym >= start) & (ym <= end)).select("year", "month", *columns)
    if out.limit(1).count() == 0:
        raise ValueError(f"no panel rows between {start} and {end}")
    return out


def preview_panel(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first n rows by (id, ret_eom, stock_ret nulls last), with parsed dates, sorted by date."""
    panel = read_panel(spark, root)
    head = panel.orderBy("id", "ret_eom", F.col("stock_ret").asc_nulls_last()).limit(n)
    return head.select(
        "id", yyyymmdd_to_date("date").alias("date"), yyyymmdd_to_date("ret_eom").alias("ret_eom"),
        "excntry", "stock_ret",
    ).orderBy("date", "id")


def _with_stored_month(spark: SparkSession, root: str) -> DataFrame:
    """The panel with filled months beside the stored ones, so that rows are compared as they were delivered."""
    panel = read_table(spark, root, "ret_sample")
    return fill_month(panel.withColumns({"_stored_year": F.col("year"), "_stored_month": F.col("month")}))


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-month counts of null keys, missing and bad returns, non-finite cells and repeats."""
    panel = _with_stored_month(spark, root)
    return Q.panel_quality_report(panel, DEFAULT_SPEC.characteristics(panel))


def quarantine_bad_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and quarantined rows; return the quarantine (id, ret_eom, reason)."""
    panel = read_table(spark, root, "ret_sample")
    accepted, quarantined = Q.quarantine_reasons(panel)
    out_dir = out_dir or work_dir(spark, "quarantine")
    accepted.write.mode("overwrite").parquet(f"{out_dir}/accepted")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    return spark.read.parquet(f"{out_dir}/quarantined").select("id", "ret_eom", "reason")


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Security-months stored more than once, with how many rows differ."""
    return Q.duplicate_key_report(_with_stored_month(spark, root))


def security_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per security: first and last month, months present, and calendar gaps."""
    return Q.security_coverage(read_panel(spark, root))


def characteristic_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows with a finite value per month and characteristic."""
    panel = read_panel(spark, root)
    return Q.characteristic_coverage(panel, DEFAULT_SPEC.characteristics(panel))


def country_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct securities and row share per exchange country and month."""
    return Q.country_month_counts(read_panel(spark, root))


def resolve_feature_list(spark: SparkSession, root: str, list_name: str = "column_names") -> DataFrame:
    """Requested names classified as kept (numbered in request order), missing or excluded."""
    panel = read_panel(spark, root)
    out = _resolve(read_name_list(spark, root, list_name), panel.columns)
    if out.where(F.col("status") == "kept").limit(1).count() == 0:
        raise ValueError("no requested name is a usable feature column")
    return out


def cross_section_describe(spark: SparkSession, root: str) -> DataFrame:
    """Per month and column: count, mean, population sd, min, median and max of finite values."""
    panel = read_panel(spark, root)
    cols = DEFAULT_SPEC.characteristics(panel) + ["stock_ret"]
    stats = {
        "n": lambda c: F.count(finite(c)),
        "mean": lambda c: F.avg(finite(c)),
        "sd": lambda c: F.stddev_pop(finite(c)),
        "min": lambda c: F.min(finite(c)),
        "max": lambda c: F.max(finite(c)),
    }
    keys = ["year", "month", "feature"]
    medians = column_quantiles(panel, ["year", "month"], cols, {"median": 0.5})
    out = Q.stats_long(panel, ["year", "month"], cols, stats).join(medians, keys, "left")
    return out.select("year", "month", "feature", "n", "mean", "sd", "min", "median", "max")


MONTH_SQL = "coalesce(year, ret_eom // 10000) AS year, coalesce(month, (ret_eom // 100) % 100) AS month"

LIST_PERIODS_SQL = f"""
WITH p AS (SELECT id, {MONTH_SQL} FROM ret_sample),
m AS (SELECT year, month, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM p GROUP BY ALL)
SELECT *, list_sort(list(month) OVER (PARTITION BY year)) AS months_in_year FROM m ORDER BY year, month
"""

PANEL_MONTH_RANGE_SQL = f"""
SELECT year, month, id, stock_ret, be_me FROM (SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample)
WHERE year * 100 + month BETWEEN 200502 AND 201512
"""

PREVIEW_PANEL_SQL = """
SELECT id, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, strptime(CAST(ret_eom AS VARCHAR), '%Y%m%d')::DATE AS ret_eom,
       excntry, stock_ret
FROM (SELECT * FROM ret_sample ORDER BY id, ret_eom, stock_ret NULLS LAST LIMIT 100)
ORDER BY date, id
"""

_CHARS = "* EXCLUDE (id, date, ret_eom, gvkey, iid, excntry, stock_ret, year, month, char_date, char_eom)"

PANEL_QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample),
pc AS (SELECT year, month, {_CHARS} FROM p),
nf AS (SELECT year, month, count(*) AS c FROM (UNPIVOT pc ON COLUMNS(* EXCLUDE (year, month)) INTO NAME f VALUE v)
       WHERE NOT isfinite(v) GROUP BY ALL),
s AS (SELECT DISTINCT * FROM ret_sample),
d AS (SELECT year, month, count(*) AS d_rows FROM (SELECT {MONTH_SQL} FROM s) GROUP BY ALL),
k AS (SELECT year, month, count(DISTINCT id) AS d_keys FROM p GROUP BY ALL),
b AS (
  SELECT year, month, count(*) AS n_rows,
         count(*) FILTER (WHERE gvkey IS NULL OR iid IS NULL OR excntry IS NULL) AS n_null_key,
         count(*) FILTER (WHERE stock_ret IS NULL OR isnan(stock_ret)) AS n_null_ret,
         count(*) FILTER (WHERE isfinite(stock_ret) AND (stock_ret < -1 OR stock_ret > 3)) AS n_bad_ret
  FROM p GROUP BY ALL
)
SELECT b.year, b.month, n_rows, n_null_key, n_null_ret, n_bad_ret, coalesce(nf.c, 0) AS n_nonfinite,
       n_rows - d_rows AS n_repeat_rows, n_rows - d_keys AS n_repeat_keys
FROM b JOIN d USING (year, month) JOIN k USING (year, month) LEFT JOIN nf USING (year, month)
"""

QUARANTINE_BAD_ROWS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN gvkey IS NULL OR iid IS NULL OR excntry IS NULL THEN 'null_key'
                 WHEN (isfinite(stock_ret) AND (stock_ret < -1 OR stock_ret > 3)) OR isinf(stock_ret) THEN 'bad_return' END AS reason
  FROM ret_sample
),
g AS (SELECT * EXCLUDE (reason), count(*) AS c FROM t WHERE reason IS NULL GROUP BY ALL)
SELECT id, ret_eom, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT id, ret_eom, 'repeat' FROM (SELECT id, ret_eom, unnest(range(c - 1)) FROM g)
"""

DUPLICATE_KEY_REPORT_SQL = f"""
WITH r AS (SELECT *, count(*) AS c FROM ret_sample GROUP BY ALL),
g AS (SELECT id, {MONTH_SQL}, stock_ret, c FROM r)
SELECT id, year, month, sum(c) AS n_rows, count(*) AS n_distinct, count(DISTINCT stock_ret) AS n_distinct_ret
FROM g GROUP BY id, year, month HAVING sum(c) > 1
"""

SECURITY_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT id, year * 12 + month - 1 AS k FROM (SELECT id, {MONTH_SQL} FROM ret_sample))
SELECT id, CAST((min(k) // 12) * 100 + min(k) % 12 + 1 AS INTEGER) AS first_ym,
       CAST((max(k) // 12) * 100 + max(k) % 12 + 1 AS INTEGER) AS last_ym,
       CAST(count(*) AS INTEGER) AS n_months, CAST(max(k) - min(k) + 1 - count(*) AS INTEGER) AS n_missing
FROM m GROUP BY id
"""

CHARACTERISTIC_COVERAGE_SQL = f"""
WITH p AS (SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample),
n AS (SELECT year, month, count(*) AS n_rows FROM p GROUP BY ALL),
pc AS (SELECT year, month, {_CHARS} FROM p),
l AS (FROM pc UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (year, month)))))
SELECT year, month, feature, any_value(n_rows) AS n_rows, count(*) FILTER (WHERE isfinite(v)) AS n_present,
       count(*) FILTER (WHERE isfinite(v)) / any_value(n_rows) AS coverage
FROM (SELECT l.*, n.n_rows FROM l JOIN n USING (year, month))
GROUP BY year, month, feature
"""

COUNTRY_MONTH_COUNTS_SQL = f"""
WITH p AS (SELECT id, excntry, {MONTH_SQL} FROM ret_sample),
c AS (SELECT excntry, year, month, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM p GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY year, month) AS share FROM c
"""

RESOLVE_FEATURE_LIST_SQL = """
WITH n AS (SELECT trim(variable) AS variable, min(position) AS position FROM char_lists
           WHERE list_name = 'column_names' AND trim(variable) <> '' GROUP BY 1),
s AS (
  SELECT *, CASE WHEN variable IN ('id','gvkey','iid','excntry','year','month','date','ret_eom','char_date','char_eom','stock_ret','prc') THEN 'excluded'
                 WHEN variable NOT IN (SELECT column_name FROM (DESCRIBE ret_sample)) THEN 'missing' ELSE 'kept' END AS status
  FROM n
)
SELECT variable, position, status,
       CAST(CASE WHEN status = 'kept' THEN row_number() OVER (PARTITION BY status ORDER BY position) END AS INTEGER) AS feature_order
FROM s
"""

CROSS_SECTION_DESCRIBE_SQL = f"""
WITH p AS (SELECT * EXCLUDE (year, month), {MONTH_SQL} FROM ret_sample),
pc AS (SELECT year, month, stock_ret, {_CHARS} FROM p),
l AS (FROM pc UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (year, month)))))
SELECT year, month, feature, count(v) FILTER (WHERE isfinite(v)) AS n,
       avg(v) FILTER (WHERE isfinite(v)) AS mean, stddev_pop(v) FILTER (WHERE isfinite(v)) AS sd,
       min(v) FILTER (WHERE isfinite(v)) AS min, median(v) FILTER (WHERE isfinite(v)) AS median,
       max(v) FILTER (WHERE isfinite(v)) AS max
FROM l GROUP BY ALL
"""
