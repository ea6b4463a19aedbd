"""What to expect of each district's cases, and which past years surged beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.plans.corrected import corrected_totals
from casetally.sources.tables import REGION, read_case_counts, read_table

# Shares of past errors below the range and up to its upper end.
RANGE = (0.025, 0.965)


def expected_cases(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district and year (the third one present to the one after the latest): cases, forecast, range and surge.

    A year's level is the sum over districts, each counting at most what 95% of them stay below, so that one entry
    error can't lift it. The next level continues the average change so far. A district's forecast is the median of its
    past years, each scaled to that level; the range comes from how far all districts were off in earlier years,
    relative to the root of their size. Nothing from the year itself or later ones takes part.
    """
    totals = corrected_totals(cases, districts).groupBy("region", "year").agg(F.sum("total").alias("cases")).checkpoint()
    years = totals.select(F.array_sort(F.collect_set("year"))).scalar()
    names = districts.select(F.col(REGION).alias("region")).distinct()
    grid = names.select("region", F.posexplode(years).alias("place", "year")).join(totals, ["region", "year"], "left").withColumn(
        "cases", F.coalesce("cases", F.lit(0)))

    caps = grid.groupBy("year").agg(F.floor(F.percentile("cases", F.lit(0.95))).alias("cap"))
    levels = grid.join(caps, "year").groupBy("year").agg(F.greatest(F.sum(F.least("cases", "cap")), F.lit(1)).alias("level"))
    history = grid.join(levels, "year").groupBy("region").agg(
        F.array_sort(F.collect_list(F.struct("place", "year", "cases", "level"))).alias("years"))

    # One row per district and year to forecast; ``place`` is the number of years before it.
    ahead = history.select("region", "years", F.explode(F.sequence(F.lit(1), F.size("years"))).alias("place")).select(
        "region", "place", F.slice("years", 1, F.col("place")).alias("past"), F.get("years", F.col("place")).alias("now"))
    last, first = F.element_at("past", -1), F.element_at("past", 1)
    change = F.when(F.col("place") > 1, (last["level"] - first["level"]) / (F.col("place") - 1)).otherwise(0.0)
    ahead = ahead.withColumn("level", F.greatest(last["level"] + change, F.lit(0.0)))
    ahead = ahead.withColumn("scaled", F.array_sort(F.transform("past", lambda y: y["cases"] / y["level"] * F.col("level"))))
    middle = (F.get("scaled", F.floor((F.col("place") - 1) / 2).cast("int")) + F.get("scaled", F.floor(F.col("place") / 2).cast("int"))) / 2
    mean = F.aggregate("scaled", F.lit(0.0), lambda a, b: a + b) / F.col("place")
    forecast = ahead.withColumn("expected", middle).select(
        "region", "place", F.coalesce(F.col("now")["year"], last["year"] + 1).alias("year"), F.col("now")["cases"].alias("cases"),
        "expected", F.sqrt(F.least(mean, 5 * F.col("expected") + 5) + 1).alias("spread"))
    forecast = forecast.checkpoint()

    errors = forecast.where(F.col("cases").isNotNull()).select(
        ((F.col("cases") - F.col("expected")) / F.col("spread")).alias("error"),
        F.explode(F.sequence(F.col("place") + 1, F.size(years))).alias("place"))
    ranges = errors.groupBy("place").agg(*[F.percentile("error", F.lit(share)).alias(name) for name, share in zip(("below", "above"), RANGE)])
    # With a single year before it there are no errors yet: two spreads either way.
    below, above = F.coalesce("below", F.lit(-2.0)), F.coalesce("above", F.lit(2.0))
    low = F.greatest(F.floor(F.col("expected") + F.least(below, F.lit(0.0)) * F.col("spread")).cast("double"), F.lit(0.0))
    high = F.ceil(F.col("expected") + F.greatest(above, F.lit(0.0)) * F.col("spread")).cast("double")
    return forecast.join(ranges, "place", "left").where((F.col("place") >= 2) | F.col("cases").isNull()).select(
        "region", "year", "cases", "expected", low.alias("low"), high.alias("high"), (F.col("cases") > high).alias("surge"))


def expected_region_cases(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each district's cases with a range, for the coming year and, to find surges, for past ones."""
    return expected_cases(read_case_counts(spark, root), read_table(spark, root, "districts"))
