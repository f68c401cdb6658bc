"""panelcraft: equity-factor research on monthly security panels, on Spark.

The library ingests and cleans a security-by-month panel, applies
cross-sectional transforms, screens and selects predictive characteristics,
fits walk-forward linear and boosted-tree models, and evaluates decile
portfolios. Every step is a DataFrame-to-DataFrame function, so steps compose
with ``df.transform`` and Catalyst plans the whole chain.
"""

from panelcraft.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
