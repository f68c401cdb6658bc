"""Column expressions shared by the operators (all JVM-side built-ins)."""

from panelcraft.functions.columns import (
    finite,
    fill_month,
    month_index,
    month_from_index,
    yyyymmdd_to_date,
    date_to_yyyymmdd,
    is_month_end_yyyymmdd,
    normalized_change_type,
)

__all__ = [
    "finite",
    "fill_month",
    "month_index",
    "month_from_index",
    "yyyymmdd_to_date",
    "date_to_yyyymmdd",
    "is_month_end_yyyymmdd",
    "normalized_change_type",
]
