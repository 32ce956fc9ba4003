"""Peak-position tiers: the class labels of the forecasting model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of each tier's peak positions and its display name, tier codes 0 to 6.
TIER_BOUNDS = [(1, "Top 1"), (5, "Top 5"), (15, "Top 15"), (30, "Top 30"), (50, "Top 50"), (75, "Top 75"), (100, "Top 100")]
N_TIERS = len(TIER_BOUNDS)
UNKNOWN_TIER = -1


def peak_tier(peak: Column) -> Column:
    """Tier code 0-6 of a peak position; -1 when missing, below 1 or above 100."""
    expr = F.when(peak.isNull() | (peak < 1), F.lit(UNKNOWN_TIER))
    for code, (upper, _) in enumerate(TIER_BOUNDS):
        expr = expr.when(peak <= upper, F.lit(code))
    return expr.otherwise(F.lit(UNKNOWN_TIER))


def peak_tier_name(peak: Column) -> Column:
    """Display name of a peak position's tier; null when the tier is unknown."""
    expr = F.when(peak.isNull() | (peak < 1), F.lit(None).cast("string"))
    for upper, name in TIER_BOUNDS:
        expr = expr.when(peak <= upper, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))
