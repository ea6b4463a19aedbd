"""Selections: a year and a set of districts, and the dashboard's default slice."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_value(df: DataFrame, column: str) -> Column:
    """The largest non-NULL value of ``column`` over the whole frame, as a scalar subquery.

    Spark runs the subquery once and pushes the comparison into the scan of
    the outer query, so no join or broadcast is involved.
    """
    return df.select(F.max(column)).scalar()


def filter_members(df: DataFrame, column: str, members: Iterable[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is one of ``members``; ``None`` means every non-NULL value.

    A NULL value never passes, even when ``members`` holds ``None``; an empty
    list keeps nothing.
    """
    c = F.col(column)
    if members is None:
        return df.filter(c.isNotNull())
    values = [m for m in members if m is not None]
    return df.filter(c.isin(values)) if values else df.filter(F.lit(False))


def select_slice(df: DataFrame, period: str, value, column: str,
                 members: Iterable[str] | None = None) -> DataFrame:
    """Rows of one period (year) and a set of districts."""
    return filter_members(df.filter(F.col(period) == F.lit(value)), column, members)


def latest_slice(df: DataFrame, period: str, column: str,
                 members: Iterable[str] | None = None) -> DataFrame:
    """The default selection: the latest period of the whole frame, then the districts.

    The latest period is found before any district filter, as the dashboard
    offers its newest year first.
    """
    return filter_members(df.filter(F.col(period) == latest_value(df, period)), column, members)
