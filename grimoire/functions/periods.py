"""Release-period buckets of a first-printing year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from grimoire.rules import RELEASE_PERIOD_BOUNDS, RELEASE_PERIOD_LABELS


def release_period(
    year: Column,
    bounds: Sequence[int] = RELEASE_PERIOD_BOUNDS,
    labels: Sequence[str] = RELEASE_PERIOD_LABELS,
) -> Column:
    """Label of the period holding `year`; a null or late year falls in the last label."""
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(year < bound, F.lit(label)) if expr is None else expr.when(year < bound, F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def release_period_order(year: Column, bounds: Sequence[int] = RELEASE_PERIOD_BOUNDS) -> Column:
    """1-based sort position of the period holding `year`; null gives the last position."""
    expr = None
    for pos, bound in enumerate(bounds, start=1):
        expr = F.when(year < bound, F.lit(pos)) if expr is None else expr.when(year < bound, F.lit(pos))
    return expr.otherwise(F.lit(len(bounds) + 1))
