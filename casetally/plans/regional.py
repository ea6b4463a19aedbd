"""District-level dashboard figures: per-district trend lines, winners, peaks and rankings.

District names are taken exactly as stored, so each spelling variant is a
district of its own; ``unknown_region_names`` lists the variants and the
canonical name each most likely means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.labels import repair_label
from casetally.functions.names import name_key
from casetally.operators import aggregate, rank, report
from casetally.plans.yearly import named, named_dated
from casetally.sources.tables import AGE, COUNT, REGION, SEX, YEAR, over_case_counts, read_case_counts, read_table

def _keys() -> list:
    """District and year under their output names."""
    return [F.col(REGION).alias("region"), F.col(YEAR).alias("year")]


def region_year_totals_of(cases: DataFrame) -> DataFrame:
    """Rows and total cases per district and year; the NULL year is a group of its own."""
    totals = aggregate.summarize(named(cases), [REGION, YEAR], COUNT)
    return totals.select(*_keys(), "n_rows", "total")


def region_year_change_of(cases: DataFrame) -> DataFrame:
    """Each district's yearly total with the change from the previous year it reported."""
    series = region_year_totals_of(cases).filter(F.col("year").isNotNull()).select("region", "year", "total")
    return rank.period_change(series, "year", ["region"]).select(
        "region", "year", "total", "prev_year", "prev_total", "change_pct")


def region_ranking_by_year_of(cases: DataFrame) -> DataFrame:
    """Districts ranked by total within each year (ties share a rank), with their share of the year."""
    totals = region_year_totals_of(cases).filter(F.col("year").isNotNull())
    year_total = F.coalesce(F.sum("total").over(Window.partitionBy("year")), F.lit(0))
    shared = totals.withColumn("share_pct", rank.percent(F.col("total"), year_total))
    ranked = shared.filter(F.col("total").isNotNull()).withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("total").desc())).cast("int"))
    return ranked.select("year", "region", "total", "rank", "share_pct")


def _region_year_bands(cases: DataFrame) -> DataFrame:
    totals = aggregate.category_totals(named_dated(cases), [REGION, YEAR], AGE, COUNT, repair_label, out="band")
    return totals.select(*_keys(), "band", "total")


def _region_year_sexes(cases: DataFrame) -> DataFrame:
    totals = aggregate.summarize(named_dated(cases), [REGION, YEAR, SEX], COUNT)
    return totals.select(*_keys(), F.col(SEX).alias("sex"), "total")


def dominant_age_by_region_year_of(cases: DataFrame) -> DataFrame:
    """Per district and year, the band with the most cases, its total and share of the slice."""
    shares = rank.share_of_total(_region_year_bands(cases), ["region", "year"])
    return rank.dominant_band(shares, ["region", "year"]).select("region", "year", "band", "total", "pct")


def dominant_sex_by_region_year_of(cases: DataFrame) -> DataFrame:
    """Per district and year, the sex value with the most cases, its total and share of the slice."""
    shares = rank.share_of_total(_region_year_sexes(cases), ["region", "year"])
    return rank.dominant_value(shares, ["region", "year"], "sex").select("region", "year", "sex", "total", "pct")


def peak_year_by_region_of(cases: DataFrame) -> DataFrame:
    """Per district, the year with the most cases and its change over the previous year present."""
    series = region_year_totals_of(cases).select("region", "year", "total")
    peak = rank.peak_period(series, "year", ["region"])
    return peak.select("region", "year", "total", "prev_year", "prev_total", "change_pct")


def insight_report_by_region_year_of(cases: DataFrame) -> DataFrame:
    """Every single-district view precomputed: per district and year, figures and the three captions.

    One grouping-sets pass yields the per-year, per-label and per-sex totals
    of every district; winners, peaks and captions are derived from it.
    """
    parts = aggregate.facet_totals(named(cases), [REGION, YEAR], [AGE, SEX], COUNT)
    series = parts[None].select(*_keys(), "n_rows", "total")
    figures = series.filter(F.col("year").isNotNull()).select(
        "region", "year", "n_rows", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))
    ages = parts[AGE].filter(F.col(YEAR).isNotNull()).withColumn("band", repair_label(F.col(AGE)))
    ages = ages.groupBy(*_keys(), "band").agg(F.sum("total").alias("total"))
    sexes = parts[SEX].filter(F.col(YEAR).isNotNull()).select(*_keys(), F.col(SEX).alias("sex"), "total")
    keys = ["region", "year"]
    age_winner = rank.dominant_band(rank.share_of_total(ages, keys), keys)
    sex_winner = rank.dominant_value(rank.share_of_total(sexes, keys), keys, "sex")
    peak = rank.peak_period(series.select("region", "year", "total"), "year", ["region"])
    rows = report.insight_rows(figures, age_winner, sex_winner, peak, keys, ["region"])
    return rows.select("region", "year", "n_rows", "total", "dominant_age", "age_caption",
                       "dominant_sex", "sex_caption", "peak_year", "peak_caption")


def unknown_region_names_of(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """District names that match no canonical name exactly, with their size and likely match.

    The names are aggregated first, so the joins see one row per distinct
    name.
    """
    canonical = districts.select(F.col(REGION).alias("region"))
    sizes = aggregate.summarize(named(cases), [REGION], COUNT).withColumnRenamed(REGION, "region")
    unknown = sizes.join(canonical, "region", "left_anti")
    keyed = districts.groupBy(name_key(F.col(REGION)).alias("_key")).agg(F.min(REGION).alias("match"))
    matched = unknown.withColumn("_key", name_key(F.col("region"))).join(keyed, "_key", "left")
    return matched.select("region", "n_rows", "total", "match")


region_year_totals = over_case_counts(region_year_totals_of)
region_year_change = over_case_counts(region_year_change_of)
region_ranking_by_year = over_case_counts(region_ranking_by_year_of)
dominant_age_by_region_year = over_case_counts(dominant_age_by_region_year_of)
dominant_sex_by_region_year = over_case_counts(dominant_sex_by_region_year_of)
peak_year_by_region = over_case_counts(peak_year_by_region_of)
insight_report_by_region_year = over_case_counts(insight_report_by_region_year_of)


def unknown_region_names(spark: SparkSession, root: str) -> DataFrame:
    """District names of the case table that match no canonical district name exactly."""
    return unknown_region_names_of(read_case_counts(spark, root), read_table(spark, root, "districts"))
