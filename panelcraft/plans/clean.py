"""Cleaning of the raw panel into model-ready month partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.columns import fill_month, finite
from panelcraft.operators.transforms import clip_returns, winsorize
from panelcraft.spec import DEFAULT_SPEC, RETURN_CLAMP, PanelSpec, is_return_like


def clean_panel(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                null_keys: tuple[str, ...] = ("gvkey", "iid", "excntry"), number: str = "float") -> DataFrame:
    """Drop rows with null identifiers, make non-finite values missing, fill the month,
    winsorize heavy-tailed columns at monthly 1%/99% (quantiles over all rows, labelled or
    not; the target too), clamp return-like columns to [-1, 3], keep labelled rows and
    give features and target the type ``number``.

    Step order is part of the meaning: quantiles see unlabelled rows.
    """
    rows = fill_month(panel.dropna(subset=list(null_keys)))
    feats = spec.characteristics(rows)
    heavy = spec.heavy_tailed(rows)
    # Winsorizing makes the non-finite values of its own columns missing.
    rows = rows.withColumns({c: finite(c) for c in feats if c not in heavy})
    rows = winsorize(rows, heavy)
    rows = clip_returns(rows, [c for c in heavy if is_return_like(c)], *RETURN_CLAMP)
    rows = rows.where(F.col(spec.target).isNotNull())
    return rows.withColumns({c: F.col(c).cast(number) for c in feats + [spec.target]})
