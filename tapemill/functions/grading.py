"""Expressions that convert metrics into scores, severity levels and status labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drift score weights for the KS test and population stability index (PSI), and the PSI treated as maximum drift.
KS_WEIGHT = 0.7
PSI_WEIGHT = 0.3
PSI_SATURATION = 0.3


def drift_score(p_value: Column, psi: Column) -> Column:
    """Combine the KS p-value and PSI into a weighted score from 0 (no drift) to 1."""
    return (1 - p_value) * KS_WEIGHT + F.least(
        psi / PSI_SATURATION, F.lit(1.0)
    ) * PSI_WEIGHT


def drift_severity(score: Column) -> Column:
    """Classify a drift score as LOW, MEDIUM, HIGH or CRITICAL."""
    return (
        F.when(score < 0.3, "LOW")
        .when(score < 0.6, "MEDIUM")
        .when(score < 0.85, "HIGH")
        .when(score >= 0.85, "CRITICAL")
    )


def traffic_light_status(
    score: Column, green_min: float = 80, yellow_min: float = 50
) -> Column:
    """Classify a 0-100 score as green, yellow or red. A null score returns null."""
    return (
        F.when(score >= green_min, "green")
        .when(score >= yellow_min, "yellow")
        .when(score < yellow_min, "red")
    )


def map_label(label_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up a label column in a small static mapping, returning null for unmapped labels."""
    return F.try_element_at(
        F.create_map(*(F.lit(x) for entry in mapping.items() for x in entry)), label_col
    )
