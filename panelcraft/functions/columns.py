"""Scalar column expressions: finiteness, month keys and date encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number; NaN, +inf and -inf become null."""
    x = _col(c)
    return F.when(F.abs(x) < F.lit(_INF), x)  # NaN is the largest value in comparisons


def fill_month(df: DataFrame, year: str = "year", month: str = "month", eom: str = "ret_eom") -> DataFrame:
    """Period keys as int; null or unparsable year and month are taken from the month-end
    date stored as yyyymmdd."""
    e = F.col(eom).try_cast("int")
    return df.withColumns({
        year: F.coalesce(F.col(year).try_cast("int"), (e / 10000).cast("int")),
        month: F.coalesce(F.col(month).try_cast("int"), ((e / 100).cast("int") % 100)),
    })


def month_index(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return (_col(year) * 12 + _col(month) - 1).cast("int")


def month_from_index(idx: str | Column) -> tuple[Column, Column]:
    i = _col(idx)
    return (F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Integer yyyymmdd to DATE; impossible dates give null."""
    return F.try_to_date(F.lpad(_col(c).cast("string"), 8, "0"), "yyyyMMdd")


def date_to_yyyymmdd(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def is_month_end_yyyymmdd(c: str | Column) -> Column:
    """True when the yyyymmdd integer is a real date that ends its month."""
    d = yyyymmdd_to_date(c)
    return F.coalesce(d.isNotNull() & (F.last_day(d) == d), F.lit(False))


def normalized_change_type(c: str | Column = "change_type") -> Column:
    """Change type trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
