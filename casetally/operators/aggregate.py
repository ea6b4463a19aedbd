"""Aggregations: distinct domains, totals, headline figures and selection labels.

All totals follow SQL ``sum``: NULL counts are ignored and a group whose
counts are all NULL has a NULL total. Only headline totals default to 0.
Every grouping is a partial (map-side) plus final hash aggregate, so a hot
district costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions import text


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small domain (years, district names) from 1 in ``order``; one task sorts them all."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def distinct_values(df: DataFrame, column: str, descending: bool = False,
                    alias: str | None = None) -> DataFrame:
    """Distinct values of ``column`` with their position: ascending NULL first, or descending NULL last."""
    c = F.col(column)
    order = [c.desc_nulls_last()] if descending else [c.asc_nulls_first()]
    values = df.select(c).distinct()
    out = number_rows(values, order).select("position", c.alias(alias or column))
    return out


def summarize(df: DataFrame, keys: Sequence[str], measure: str, total: str = "total") -> DataFrame:
    """Row count and total of ``measure`` per group (NULL total when every count is NULL)."""
    return df.groupBy(*keys).agg(row_count(), F.sum(measure).alias(total))


def category_totals(df: DataFrame, keys: Sequence[str], category: str, measure: str,
                    repair: Callable[[Column], Column] | None = None,
                    out: str | None = None) -> DataFrame:
    """Row count and total per ``keys`` and category, repairing the category after aggregating.

    The raw labels are grouped first, so the repair (a chain of regular
    expressions) runs once per distinct raw label and group instead of once per
    fact row; the repaired groups are then merged.
    """
    name = out or category
    raw = summarize(df, [*keys, category], measure)
    if repair is None:
        return raw.withColumnRenamed(category, name) if name != category else raw
    repaired = raw.withColumn(name, repair(F.col(category)))
    return repaired.groupBy(*keys, name).agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))


def row_count() -> Column:
    """Aggregate: the number of rows."""
    return F.count(F.lit(1)).alias("n_rows")


def grand_total(measure: str) -> Column:
    """Aggregate: the sum of ``measure``, NULL counts ignored and 0 when there is none."""
    return F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("total")


def distinct_count(column: str, name: str = "n_regions") -> Column:
    """Aggregate: the exact number of distinct non-NULL values of ``column``."""
    return F.count_distinct(column).alias(name)


def trend(df: DataFrame, period: str, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Total of ``measure`` per group and period (NULL when all counts are NULL); missing periods get no row."""
    return df.groupBy(*by, period).agg(F.sum(measure).alias("total"))


def headline(df: DataFrame, keys: Sequence[str], measure: str, region: str, rows: Column | None = None) -> DataFrame:
    """Headline figures per group: rows (or the aggregate ``rows``), total (0 when no count), its text, distinct districts.

    Without ``keys`` an empty slice gives one row of zeros rather than no row.
    """
    figures = df.groupBy(*keys).agg((row_count() if rows is None else rows).alias("n_rows"), grand_total(measure), distinct_count(region))
    return figures.select(*keys, "n_rows", "total", text.grouped_digits(F.col("total")).alias("total_text"),
                          "n_regions")


def members_label(selected: Column, universe_size: Column, max_names: int = 3) -> Column:
    """Describe a selection (an array of names, distinct, in selection order).

    'all districts' when its size equals ``universe_size`` (only the counts are
    compared), the name itself for one, up to ``max_names`` names joined by
    ', ', or the first ``max_names`` followed by the number of the others; ''
    when empty.
    """
    n = F.size(selected)
    shown = F.array_join(F.slice(selected, 1, max_names), ", ")
    more = text.fill(text.MORE_REGIONS_LABEL, names=shown, rest=(n - max_names).cast("string"))
    return (F.when(n == universe_size, F.lit(text.ALL_REGIONS_LABEL))
            .when(n == 0, F.lit(""))
            .when(n <= max_names, F.array_join(selected, ", "))
            .otherwise(more))


def facet_totals(df: DataFrame, keys: Sequence[str], facets: Sequence[str], measure: str,
                 materialize: bool = True) -> dict[str | None, DataFrame]:
    """Row counts and totals for ``keys`` alone and for ``keys`` plus each facet, in one scan.

    The rows are first grouped by all keys and facets together; the grouping
    sets are then taken from that small result, so fact rows are read once and
    never copied however many breakdowns a report needs. The result is
    checkpointed to the shared checkpoint folder, so each breakdown reads it
    back instead of rescanning the facts, and the lineage is cut. Returns a
    frame per facet (key ``None`` for ``keys`` alone) with columns
    ``*keys[, facet], n_rows, total``.
    """
    flags = [F.grouping(f).alias(f"_rolled_{f}") for f in facets]
    sets = [list(keys)] + [[*keys, f] for f in facets]
    combined = summarize(df, [*keys, *facets], measure).groupingSets(sets, *keys, *facets).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"), *flags)
    if materialize:
        combined = combined.checkpoint(eager=True)
    out: dict[str | None, DataFrame] = {}
    rolled_all = F.lit(True)
    for f in facets:
        rolled_all = rolled_all & (F.col(f"_rolled_{f}") == 1)
    out[None] = combined.filter(rolled_all).select(*keys, "n_rows", "total")
    for f in facets:
        out[f] = combined.filter(F.col(f"_rolled_{f}") == 0).select(*keys, f, "n_rows", "total")
    return out
