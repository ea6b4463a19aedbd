"""Year-level dashboard figures over all named districts.

"Named" rows are those with a district name; the dashboard's "all districts"
selection is a membership test on the list of names, which a NULL name never
passes. Years are the reporting year ``tahun``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.labels import repair_label
from casetally.functions import text
from casetally.operators import aggregate, rank, report, slicing
from casetally.operators.clean import clean_cases
from casetally.sources.tables import AGE, COUNT, REGION, SEX, UPLOADED, YEAR, over_case_counts, read_case_counts


def named(cases: DataFrame) -> DataFrame:
    """Rows with a district name."""
    return cases.filter(F.col(REGION).isNotNull())


def dated_with_named_figures(cases: DataFrame) -> DataFrame:
    """Rows with a year; ``_named_count`` is the count of those with a district name.

    Yearly figures keep a year in which no row names a district: it has 0 rows, cases and districts.
    """
    return cases.filter(F.col(YEAR).isNotNull()).withColumn(
        "_named_count", F.when(F.col(REGION).isNotNull(), F.col(COUNT)))


def named_dated(cases: DataFrame) -> DataFrame:
    """Rows with a district name and a year."""
    return cases.filter(F.col(REGION).isNotNull() & F.col(YEAR).isNotNull())


# --- label repair and selection lists ---------------------------------------------------------

def normalize_age_labels_of(cases: DataFrame) -> DataFrame:
    """Each distinct raw age label, its repaired band and its row count."""
    counts = cases.groupBy(AGE).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(F.col(AGE).alias("raw_label"), repair_label(F.col(AGE)).alias("band"), "n_rows")


def distinct_years_of(cases: DataFrame) -> DataFrame:
    """Distinct years of the whole table, newest first, NULL last, numbered from 1."""
    return aggregate.distinct_values(cases, YEAR, descending=True, alias="year")


def distinct_regions_of(cases: DataFrame) -> DataFrame:
    """Distinct district names exactly as stored, ascending by code point, NULL first."""
    return aggregate.distinct_values(cases, REGION, alias="region")


# --- totals ----------------------------------------------------------------------------------

def year_kpis_of(cases: DataFrame) -> DataFrame:
    """Per year: rows, total cases (0 when none), its comma-grouped text, districts reporting.

    Only rows with a district name count, but every year of the table has a row.
    """
    figures = aggregate.headline(dated_with_named_figures(cases), [YEAR], "_named_count", REGION, rows=F.count(REGION))
    return figures.withColumnRenamed(YEAR, "year")


def age_totals_by_year_of(cases: DataFrame) -> DataFrame:
    """Rows and total cases per year and repaired age band."""
    totals = aggregate.category_totals(named_dated(cases), [YEAR], AGE, COUNT, repair_label, out="band")
    return totals.select(F.col(YEAR).alias("year"), "band", "n_rows", "total")


def sex_totals_by_year_of(cases: DataFrame) -> DataFrame:
    """Rows and total cases per year and sex value exactly as stored."""
    totals = aggregate.summarize(named_dated(cases), [YEAR, SEX], COUNT)
    return totals.select(F.col(YEAR).alias("year"), F.col(SEX).alias("sex"), "n_rows", "total")


def age_sex_totals_by_year_of(cases: DataFrame) -> DataFrame:
    """Rows and total cases per year, repaired age band and sex value."""
    totals = aggregate.category_totals(named_dated(cases), [YEAR, SEX], AGE, COUNT, repair_label, out="band")
    return totals.select(F.col(YEAR).alias("year"), "band", F.col(SEX).alias("sex"), "n_rows", "total")


def yearly_trend_of(cases: DataFrame) -> DataFrame:
    """Total cases per year over named districts, the NULL year included as its own row."""
    return aggregate.trend(named(cases), YEAR, COUNT).withColumnRenamed(YEAR, "year")


def year_kpis_as_of_of(cases: DataFrame, cutoff) -> DataFrame:
    """Headline figures per year counting only rows uploaded at or before ``cutoff``."""
    uploaded = cases.filter(F.col(UPLOADED) <= F.lit(cutoff).cast("timestamp"))
    return year_kpis_of(uploaded).select("year", "n_rows", "total", "n_regions")


def approx_regions_by_year_of(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and totals per year with a HyperLogLog++ estimate of the districts reporting.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the
    error well inside 5% while the sketch stays a few kilobytes per year.
    """
    figures = dated_with_named_figures(cases).groupBy(YEAR).agg(
        F.count(REGION).alias("n_rows"), aggregate.grand_total("_named_count"),
        F.approx_count_distinct(REGION, rsd).alias("n_regions_est"))
    return figures.withColumnRenamed(YEAR, "year")


# --- shares, order, winners, peak -------------------------------------------------------------

def age_shares_by_year_of(cases: DataFrame) -> DataFrame:
    """Each band's percentage of its year's total."""
    totals = age_totals_by_year_of(cases).select("year", "band", "total")
    return rank.share_of_total(totals, ["year"])


def sex_shares_by_year_of(cases: DataFrame) -> DataFrame:
    """Each sex value's percentage of its year's total."""
    totals = sex_totals_by_year_of(cases).select("year", "sex", "total")
    return rank.share_of_total(totals, ["year"])


def ordered_age_totals_of(cases: DataFrame) -> DataFrame:
    """Band totals of every year numbered in display order."""
    totals = age_totals_by_year_of(cases).select("year", "band", "total")
    return rank.with_display_position(totals, ["year"]).select("year", "position", "band", "total")


def dominant_age_by_year_of(cases: DataFrame) -> DataFrame:
    """The band with the largest total per year, ties to the band first in display order."""
    return rank.dominant_band(age_shares_by_year_of(cases), ["year"])


def dominant_sex_by_year_of(cases: DataFrame) -> DataFrame:
    """The sex value with the largest total per year, ties to the smaller value, NULL last."""
    return rank.dominant_value(sex_shares_by_year_of(cases), ["year"], "sex")


def peak_year_overall_of(cases: DataFrame) -> DataFrame:
    """The year with the most cases and its change over the previous year present."""
    peak = rank.peak_period(yearly_trend_of(cases), "year")
    return peak.select("year", "total", "prev_year", "prev_total", "change_pct")


def insight_report_by_year_of(cases: DataFrame) -> DataFrame:
    """Per year: headline figures, dominant band and sex with captions, and the overall peak.

    The facts are scanned once: one grouping-sets aggregate yields the
    per-district, per-label and per-sex totals of every year, and all parts
    of the report are derived from that small result. A year without any
    named district has zero figures and no winners.
    """
    flagged = cases.withColumn("_named", F.col(REGION).isNotNull())
    facets = aggregate.facet_totals(flagged, [YEAR, "_named"], [REGION, AGE, SEX], COUNT)
    parts = {facet: totals.filter("_named").drop("_named") for facet, totals in facets.items()}
    trend = parts[None].select(F.col(YEAR).alias("year"), "total")
    dated = facets[REGION].withColumnRenamed(YEAR, "year").filter(F.col("year").isNotNull())
    figures = dated.groupBy("year").agg(
        F.coalesce(F.sum(F.when(F.col("_named"), F.col("n_rows"))), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_named"), F.col("total"))), F.lit(0)).cast("bigint").alias("total"),
        F.count(REGION).alias("n_regions"))
    ages = parts[AGE].filter(F.col(YEAR).isNotNull()).withColumn("band", repair_label(F.col(AGE)))
    ages = ages.groupBy(F.col(YEAR).alias("year"), "band").agg(F.sum("total").alias("total"))
    sexes = parts[SEX].filter(F.col(YEAR).isNotNull()).select(
        F.col(YEAR).alias("year"), F.col(SEX).alias("sex"), "total")
    age_winner = rank.dominant_band(rank.share_of_total(ages, ["year"]), ["year"])
    sex_winner = rank.dominant_value(rank.share_of_total(sexes, ["year"]), ["year"], "sex")
    peak = rank.peak_period(trend, "year")
    rows = report.insight_rows(figures, age_winner, sex_winner, peak, ["year"])
    return rows.select("year", "n_rows", "total", "n_regions", "dominant_age", "age_caption",
                       "dominant_sex", "sex_caption", "peak_year", "peak_caption")


def default_view_report_of(cases: DataFrame) -> DataFrame:
    """The opening page: the latest year's insight row with the all-districts label."""
    latest = slicing.latest_value(cases, YEAR)
    rows = insight_report_by_year_of(cases).filter(F.col("year") == latest)
    return rows.select("year", "n_rows", "total", "n_regions",
                       F.lit(text.ALL_REGIONS_LABEL).alias("region_label"),
                       "dominant_age", "age_caption", "dominant_sex", "sex_caption", "peak_year", "peak_caption")


def latest_age_distribution_of(cases: DataFrame) -> DataFrame:
    """The opening chart: band totals of the latest year in display order, with shares."""
    latest = slicing.latest_slice(cases, YEAR, REGION)
    totals = aggregate.category_totals(latest, [], AGE, COUNT, repair_label, out="band").select("band", "total")
    shared = rank.share_of_total(totals, [])
    return rank.with_display_position(shared, []).select("position", "band", "total", "pct")


def latest_slice_of(cases: DataFrame) -> DataFrame:
    """The default slice of the cleaned table: the latest year, every named district, all columns."""
    return clean_cases(slicing.latest_slice(cases, YEAR, REGION))


# --- jobs over a table folder -----------------------------------------------------------------

normalize_age_labels = over_case_counts(normalize_age_labels_of)
distinct_years = over_case_counts(distinct_years_of)
distinct_regions = over_case_counts(distinct_regions_of)
year_kpis = over_case_counts(year_kpis_of)
age_totals_by_year = over_case_counts(age_totals_by_year_of)
sex_totals_by_year = over_case_counts(sex_totals_by_year_of)
age_sex_totals_by_year = over_case_counts(age_sex_totals_by_year_of)
yearly_trend = over_case_counts(yearly_trend_of)
approx_regions_by_year = over_case_counts(approx_regions_by_year_of)
age_shares_by_year = over_case_counts(age_shares_by_year_of)
sex_shares_by_year = over_case_counts(sex_shares_by_year_of)
ordered_age_totals = over_case_counts(ordered_age_totals_of)
dominant_age_by_year = over_case_counts(dominant_age_by_year_of)
dominant_sex_by_year = over_case_counts(dominant_sex_by_year_of)
peak_year_overall = over_case_counts(peak_year_overall_of)
insight_report_by_year = over_case_counts(insight_report_by_year_of)
default_view_report = over_case_counts(default_view_report_of)
latest_age_distribution = over_case_counts(latest_age_distribution_of)
latest_slice = over_case_counts(latest_slice_of)

# Cut-off of the registered as-of report: the figures as they stood at the start of 2023 (UTC).
AS_OF_CUTOFF = "2023-01-01T00:00:00Z"


def year_kpis_as_of(spark: SparkSession, root: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Headline figures per year as they stood at ``cutoff`` (ISO-8601 text with a zone)."""
    return year_kpis_as_of_of(read_case_counts(spark, root), cutoff)
