"""Shares, period-over-period change, display order, winners and peaks.

These windows take aggregated rows (one per group and category or period),
never fact rows. Each window is partitioned by the grouping columns ``by``, so
many selections are ranked in parallel; with no ``by`` the rows are one small
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_ORDER, display_order


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 in doubles; 0.0 when ``whole`` is 0; NULL when ``part`` is NULL."""
    ratio = part.cast("double") / whole.cast("double") * F.lit(100.0)
    return F.when(part.isNull(), F.lit(None).cast("double")).when(whole == 0, F.lit(0.0)).otherwise(ratio)


def share_of_total(totals: DataFrame, by: Sequence[str] = (), total: str = "total",
                   out: str = "pct", whole: Column | None = None) -> DataFrame:
    """Each row's percentage of its group's total.

    The group total is the sum of the rows' totals (NULLs ignored, 0 when
    none), which equals the slice total, so no second pass over the facts is
    needed. Pass ``whole`` to use a column already on the rows instead.
    """
    denominator = whole if whole is not None else F.coalesce(F.sum(total).over(_window(by)), F.lit(0))
    return totals.withColumn(out, percent(F.col(total), denominator))


def with_display_position(totals: DataFrame, by: Sequence[str] = (), band: str = "band",
                          order: Sequence[str] = AGE_ORDER, out: str = "position") -> DataFrame:
    """Number each group's bands from 1: known bands in ``order``, other labels, then NULL."""
    w = _window(by).orderBy(*display_order(F.col(band), order))
    return totals.withColumn(out, F.row_number().over(w).cast("int"))


def dominant(totals: DataFrame, by: Sequence[str], tie_break: Sequence[Column],
             total: str = "total") -> DataFrame:
    """The row with the largest non-NULL total per group, ties broken by ``tie_break``.

    Groups whose totals are all NULL have no winner and no row. Spark plans
    ``row_number() == 1`` as a group limit, so only the winner of each group
    is kept after the first sort.
    """
    w = _window(by).orderBy(F.col(total).desc(), *tie_break)
    ranked = totals.filter(F.col(total).isNotNull()).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def dominant_band(totals: DataFrame, by: Sequence[str], band: str = "band",
                  order: Sequence[str] = AGE_ORDER) -> DataFrame:
    """Dominant age band; ties go to the band first in display order."""
    return dominant(totals, by, display_order(F.col(band), order))


def dominant_value(totals: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Dominant value of a plain category; ties go to the smaller value, NULL last."""
    return dominant(totals, by, [F.col(column).asc_nulls_last()])


def period_change(series: DataFrame, period: str = "year", by: Sequence[str] = (),
                  total: str = "total") -> DataFrame:
    """Add the previous period present, its total and the percentage change.

    The previous period is the previous row with a non-NULL period, not
    period - 1, so gaps are skipped. A NULL period never precedes a row and
    has no previous period. The change is NULL when the previous total is
    NULL or 0, or the total is NULL.
    """
    p = F.col(period)
    w = _window(by).orderBy(p.asc_nulls_last())
    prev_period = F.when(p.isNotNull(), F.lag(p).over(w))
    prev_total = F.when(p.isNotNull(), F.lag(F.col(total)).over(w))
    out = series.withColumn("prev_" + period, prev_period).withColumn("prev_total", prev_total)
    t, pt = F.col(total).cast("double"), F.col("prev_total").cast("double")
    change = F.when(pt.isNull() | (pt == 0) | t.isNull(), F.lit(None).cast("double")).otherwise(
        (t - pt) / pt * F.lit(100.0))
    return out.withColumn("change_pct", change)


def peak_period(series: DataFrame, period: str = "year", by: Sequence[str] = (),
                total: str = "total") -> DataFrame:
    """The period with the largest non-NULL total per group, with its change over the previous one.

    The change is computed on every row first, then the winner is picked, so
    the previous period is the one present before the peak. Ties go to the
    earliest period, a NULL period counting as earliest.
    """
    changed = period_change(series, period, by, total)
    return dominant(changed, by, [F.col(period).asc_nulls_first()], total)
