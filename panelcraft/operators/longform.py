"""Long (one row per row and feature) and wide layouts of a panel.

Cross-sectional statistics over many characteristics are computed once on the
long layout, grouped by (month, feature): one shuffle serves all features and a
large month is spread over as many groups as there are features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import finite

ROW_ID = "_row"


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each row, repeats included, with a unique id (stable for a deterministic scan)."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def to_long(df: DataFrame, features: list[str], keep: list[str], feature: str = "feature",
            value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Unpivot features into (keep..., feature, value) with non-finite values as null."""
    finite_cols = df.select(*keep, *[finite(c).cast("double").alias(c) for c in features])
    long = finite_cols.unpivot(keep, features, feature, value)
    if drop_nulls:
        long = long.where(F.col(value).isNotNull())
    return long


def to_wide(long: DataFrame, row_cols: list[str], features: list[str], base: DataFrame | None = None,
            feature: str = "feature", value: str = "value") -> DataFrame:
    """Pivot (row_cols..., feature, value) back to one column per feature.

    ``base`` holds every row (its row_cols); rows absent from ``long`` (all values
    null) still appear, with null features. It is unioned in as marker rows rather
    than joined. Narrow (row, feature, value) parts are brought together by the first of
    ``row_cols``, which names the row; both steps of the pivot then need no other shuffle.
    """
    parts = long.select(*row_cols, feature, F.col(value).cast("double").alias(value))
    if base is not None:
        markers = base.select(*row_cols, F.lit(None).cast("string").alias(feature),
                              F.lit(None).cast("double").alias(value))
        parts = parts.unionByName(markers)
    return parts.repartition(row_cols[0]).groupBy(*row_cols).pivot(feature, features).agg(F.first(value))
