"""Every figure of the dashboard page for one selection, in one call.

A selection is a year (None: the latest year of the table) and a list of
district names (None: every named district, the page's default). The
figures come from the same jobs that answer submitted requests in bulk, fed
a one-row selection table, so a single view and thousands of views are
computed the same way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions import text
from casetally.operators import slicing
from casetally.operators.clean import clean_cases
from casetally.plans import requests
from casetally.plans.exports import export_slices
from casetally.sources.tables import REGION, YEAR, read_case_counts, read_table
from casetally.sources.workspace import fresh_folder


@dataclass
class DashboardView:
    """The page's data: headline figures and captions, breakdowns, and the trend of the selected districts."""

    summary: DataFrame        # one row: year, n_rows, total, n_regions, region_label, winners, captions
    age_breakdown: DataFrame  # band, position, total, pct (display order)
    sex_breakdown: DataFrame  # sex, total, pct
    trend: DataFrame          # year, total (every year of the selected districts)


def selection_table(spark: SparkSession, year: int | None = None, regions: Sequence[str] = ()) -> DataFrame:
    """A one-row selection in the shape of the submitted-requests table."""
    return spark.range(1).select(F.lit(0).cast("bigint").alias("request_id"),
                                 F.lit(year).cast("int").alias("tahun"),
                                 _names(regions).alias("kota_pilih"),
                                 F.lit("CSV").alias("format_pilih"))


def _names(regions: Sequence[str]) -> Column:
    return F.array(*[F.lit(r) for r in regions]).cast("array<string>")


def dashboard_view_of(cases: DataFrame, year: int | None = None,
                      regions: Sequence[str] | None = None) -> DashboardView:
    """The dashboard's figures for one selection of ``cases``."""
    facts = requests.RequestFacts.build(selection_table(cases.sparkSession, year, regions or ()), cases)
    if regions is None:
        # Every district there is, without listing their names anywhere.
        [chosen] = facts.selected.select("selection", "year").collect()
        facts = replace(facts, picks=facts.by_region.select(
            F.lit(chosen.selection).alias("selection"), F.lit(chosen.year).cast("int").alias("year"), "region").distinct())
    summary = requests.answers_of(facts).drop("request_id")
    if regions is None:
        summary = summary.withColumn("region_label", F.lit(text.ALL_REGIONS_LABEL))
    return DashboardView(
        summary=summary,
        age_breakdown=requests.age_breakdowns_of(facts).drop("request_id"),
        sex_breakdown=requests.sex_breakdowns_of(facts).drop("request_id"),
        trend=requests.trends_of(facts).drop("request_id"),
    )


def dashboard_view(spark: SparkSession, root: str, year: int | None = None,
                   regions: Sequence[str] | None = None) -> DashboardView:
    """The dashboard's figures for one selection of the case table under ``root``."""
    return dashboard_view_of(read_case_counts(spark, root), year, regions)


def _listed(rows: DataFrame, order: list[Column], *values: str) -> Column:
    """The few rows of a breakdown as one array of structs in ``order``, as a scalar subquery."""
    entry = F.struct(F.struct(*order).alias("order"), F.struct(*values).alias("entry"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entry"])).scalar()


def selection_page_of(cases: DataFrame, year: int | None, regions: Sequence[str], path: str,
                      run_date: dt.date | str | None = None) -> DataFrame:
    """One row with everything the page shows for a year and some districts; its rows go to a download under ``path``.

    The row has ``selection`` (``regions`` as given), the summary of ``dashboard_view_of``, and the chart data as
    arrays: ``age_totals`` in display order, ``sex_totals`` and ``trend``, all empty when no row is selected. The
    download is a folder named by year and run date, and isn't written for an empty selection.
    """
    view = dashboard_view_of(cases, year, regions)
    wanted = slicing.latest_value(cases, YEAR) if year is None else F.lit(year)
    rows = slicing.select_slice(cases, YEAR, wanted, REGION, regions)
    export_slices(clean_cases(rows), path, run_date=run_date)
    return view.summary.select(
        _names(regions).alias("selection"), "*",
        _listed(view.age_breakdown, [F.col("position")], "band", "total").alias("age_totals"),
        _listed(view.sex_breakdown, [F.col("sex").isNull(), F.col("sex")], "sex", "total").alias("sex_totals"),
        _listed(view.trend, [F.col("year").isNotNull(), F.col("year")], "year", "total").alias("trend"))


def dashboard_for_selection(spark: SparkSession, root: str, year: int | None = None, regions: Sequence[str] | None = None,
                            out: str | None = None, run_date: dt.date | str | None = None) -> DataFrame:
    """The whole page for one year (default: the latest) and some districts (default: the three with the smallest codes)."""
    if regions is None:
        first = read_table(spark, root, "districts").orderBy("kode_kabupaten_kota").limit(3)
        regions = [row[REGION] for row in first.select(REGION).collect()]
    return selection_page_of(read_case_counts(spark, root), year, regions, out or fresh_folder(spark, "dashboard"), run_date)
