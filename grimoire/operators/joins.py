"""Joins against small dimensions and one-row aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, small: DataFrame, on: Column | str | list, how: str = "inner") -> DataFrame:
    """Join `big` to a dimension without forcing a broadcast.

    The planner broadcasts the dimension only when its size estimate is below
    spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-checks that with the real
    size once the dimension's stage has run; a larger dimension is shuffle-joined, with
    adaptive skew splitting for hot keys on the big side. No hint is given, so a dimension that
    grows with the data can never be broadcast by accident.
    """
    return big.join(small, on, how)


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (global totals) to every row of `df`.

    The aggregate runs once as a scalar subquery whose struct value is handed to every task,
    so no join of any kind is planned.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("v")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])
