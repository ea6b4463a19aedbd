"""Where each year's change in cases comes from: facilities that kept reporting, resumed, started or stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.operators.rank import percent
from casetally.plans.yearly import named_dated
from casetally.sources.tables import COUNT, YEAR, over_case_counts

FACILITY = "kode_fasyankes"


def change_sources_by_year_of(cases: DataFrame) -> DataFrame:
    """Per year but the earliest: both totals and what facilities of each kind add to the difference.

    Rows without a facility code count as one facility. Cases are added up per facility and year before anything
    else, so every later step sees at most one row for each year of a facility.
    """
    reports = named_dated(cases).groupBy(F.col(FACILITY).alias("facility"), F.col(YEAR).alias("year")).agg(
        F.coalesce(F.sum(COUNT), F.lit(0)).alias("cases"))
    in_order = Window.orderBy("year")
    years = reports.groupBy("year").agg(F.sum("cases").alias("total")).select(
        "year", "total", F.lag("year").over(in_order).alias("prev_year"), F.lag("total").over(in_order).alias("prev_total"),
        F.lead("year").over(in_order).alias("next_year"))
    own = Window.partitionBy("facility").orderBy("year")
    follow = reports.select("year", "cases", F.lag("year").over(own).alias("before"), F.lag("cases").over(own).alias("cases_before"),
                            F.lead("year").over(own).alias("after")).join(years.select("year", "prev_year", "next_year"), "year")
    kept = F.col("before") == F.col("prev_year")
    moves = follow.groupBy("year", "next_year").agg(
        F.sum(F.when(kept, F.col("cases") - F.col("cases_before"))).alias("kept_change"),
        F.sum(F.when(kept, F.col("cases_before"))).alias("kept_before"),
        F.sum(F.when(F.col("before") < F.col("prev_year"), F.col("cases"))).alias("resumed"),
        F.sum(F.when(F.col("before").isNull(), F.col("cases"))).alias("started"),
        # Cases that are missing in the next year.
        F.sum(F.when(~F.col("after").eqNullSafe(F.col("next_year")), F.col("cases"))).alias("lost"))
    lost = moves.select(F.col("next_year").alias("year"), F.col("lost").alias("stopped")).where("year IS NOT NULL")
    whole = [F.coalesce(c, F.lit(0)).alias(c) for c in ("resumed", "started", "stopped")]
    return years.where("prev_year IS NOT NULL").join(moves.drop("next_year", "lost"), "year").join(lost, "year", "left").select(
        "year", "prev_year", "total", "prev_total", F.coalesce("kept_change", F.lit(0)).alias("kept_change"),
        percent(F.col("kept_change"), F.nullif("kept_before", F.lit(0))).alias("kept_pct"), *whole)


change_sources_by_year = over_case_counts(change_sources_by_year_of)
