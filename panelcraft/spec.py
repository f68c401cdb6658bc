"""Column roles of a monthly security panel and the name rules that pick columns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Identifier, period and bookkeeping columns of the vendor panel; never features.
NON_FEATURE_COLUMNS = (
    "id", "gvkey", "iid", "excntry", "year", "month", "date", "ret_eom",
    "char_date", "char_eom", "stock_ret", "prc",
)

# The vendor panel's characteristic columns, in the order it delivers them.
VENDOR_CHARACTERISTICS = (
    "niq_be", "prc_highprc_252d", "niq_at", "mispricing_perf", "ni_be", "ebit_bev", "me", "ret_12_1",
    "ni_me", "corr_1260d", "op_atl1", "ope_be", "ocf_at", "op_at", "qmj_prof", "ope_bel1", "prc",
    "eqnpo_12m", "qmj", "seas_1_1na", "age", "ebitda_mev", "ocf_me", "ret_9_1", "fcf_me", "f_score",
    "qmj_safety", "ret_12_7", "cop_atl1", "cop_at", "ret_6_1", "dolvol_126d", "intrinsic_value",
    "niq_be_chg1", "div12m_me", "ni_inc8q", "gp_at", "be_gr1a", "niq_at_chg1", "resff3_12_1", "be_me",
    "at_me", "market_equity", "ret_1_0", "rvol_21d", "ivol_capm_21d", "beta_60m", "at_gr1", "sale_gr1",
    "at_turnover", "rskew_21d", "betadown_252d", "debt_me", "sale_me", "qmj_growth",
)

# Name rules for heavy-tailed columns (plain prefix and substring tests).
# Return-like columns: names starting with one of these prefixes.
RETURN_PREFIXES = ("stock_ret", "ret_", "rvol_", "rskew_", "ivol_", "iskew_", "coskew_", "betadown_")
# Ratio-like columns: names containing one of these substrings.
RATIO_SUBSTRINGS = ("_me", "_bev", "_sale", "_at", "_be", "_ev", "_turnover", "_var", "_ratio")
# Change-like columns: names containing one of these substrings.
CHANGE_SUBSTRINGS = ("_gr", "_chg")

# Fixed clamp applied to return-like columns after winsorizing.
RETURN_CLAMP = (-1.0, 3.0)


def is_return_like(name: str) -> bool:
    return name.startswith(RETURN_PREFIXES)


def is_heavy_tailed(name: str) -> bool:
    """True for the columns the monthly winsorization applies to."""
    return (
        is_return_like(name)
        or any(s in name for s in RATIO_SUBSTRINGS)
        or any(s in name for s in CHANGE_SUBSTRINGS)
    )


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the panel's non-feature columns.

    keys: entity identifier columns; year/month: the return month;
    target: the realised next-period return; aux: other non-feature columns.
    """

    keys: tuple[str, ...] = ("id",)
    year: str = "year"
    month: str = "month"
    target: str = "stock_ret"
    aux: tuple[str, ...] = field(
        default=("gvkey", "iid", "excntry", "date", "ret_eom", "char_date", "char_eom")
    )

    @property
    def period(self) -> list[str]:
        return [self.year, self.month]

    def non_features(self) -> set[str]:
        return set(self.keys) | {self.year, self.month, self.target} | set(self.aux)

    def characteristics(self, df: DataFrame) -> list[str]:
        """Double columns other than the target and the declared roles, in table order."""
        skip = self.non_features()
        return [
            f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in skip
        ]

    def heavy_tailed(self, df: DataFrame, include_target: bool = True) -> list[str]:
        """Target (optionally) and characteristics matching the winsorization name rules."""
        cols = [c for c in self.characteristics(df) if is_heavy_tailed(c)]
        return ([self.target] if include_target else []) + cols


DEFAULT_SPEC = PanelSpec()
