"""Data-quality and reporting-delay views of the case table.

The dashboard silently drops rows without a district, misreads damaged
labels and double counts repeated rows; these jobs count each of those per
year, and show how each year's figures grew as late uploads arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_ORDER, repair_label
from casetally.operators.rank import percent
from casetally.sources.tables import AGE, COUNT, REGION, SEX, UPLOADED, YEAR, read_case_counts

# The sex values the dashboard expects, exactly as stored.
KNOWN_SEXES = ("LAKI-LAKI", "PEREMPUAN")


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def case_quality_report_of(cases: DataFrame, key: str = "id") -> DataFrame:
    """Per year (NULL included): rows, and rows with each kind of defect, and repeated rows.

    Repeated rows are copies that share ``key`` (the export's row id), so the
    number of distinct rows is the number of distinct keys per year. Two
    narrow aggregations do the work: the defect counts per year and label
    pair (a small result, on which the label repair runs once per distinct
    label), and the distinct keys per year, the only shuffle that grows with
    the table, carrying just the year and the key.
    """
    per_label = cases.groupBy(YEAR, AGE, SEX).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_flag(F.col(REGION).isNull())).alias("null_region"),
        F.sum(_flag(F.col(COUNT).isNull())).alias("null_count"),
        F.sum(_flag(F.col(COUNT) < 0)).alias("negative_count"))
    band = repair_label(F.col(AGE))
    unknown_band = F.coalesce(~band.isin(*AGE_ORDER), F.lit(True))
    other_sex = F.coalesce(~F.col(SEX).isin(*KNOWN_SEXES), F.lit(True))
    defects = per_label.groupBy(YEAR).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("null_region").alias("null_region"),
        F.sum("null_count").alias("null_count"),
        F.sum("negative_count").alias("negative_count"),
        F.sum(F.when(unknown_band, F.col("n_rows")).otherwise(0)).alias("unknown_band"),
        F.sum(F.when(other_sex, F.col("n_rows")).otherwise(0)).alias("other_sex"))
    distinct_rows = cases.select(YEAR, key).distinct().groupBy(YEAR).agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_year = defects.join(distinct_rows, defects[YEAR].eqNullSafe(distinct_rows[YEAR])).drop(distinct_rows[YEAR])
    return per_year.select(
        F.col(YEAR).alias("year"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ("n_rows", "null_region", "null_count", "negative_count", "unknown_band", "other_sex")],
        (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def utc_year(ts: Column, session_time_zone: str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    if session_time_zone in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        return F.year(ts)
    return F.year(F.to_utc_timestamp(ts, session_time_zone))


def reporting_delay_triangle_of(cases: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Cases per reporting year and upload year, with the running total over upload years.

    All rows count. The running total treats NULL totals as 0 and puts the
    NULL upload year after all others. The window is partitioned by reporting
    year over already aggregated rows (a few per year).
    """
    grouped = cases.groupBy(F.col(YEAR).alias("year"),
                            utc_year(F.col(UPLOADED), session_time_zone).alias("upload_year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(COUNT).alias("total"))
    w = (Window.partitionBy("year").orderBy(F.col("upload_year").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.coalesce(F.col("total"), F.lit(0))).over(w).cast("bigint")
    return grouped.select("year", F.col("upload_year").cast("int").alias("upload_year"), "n_rows", "total",
                          running.alias("cum_total"))


def case_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the rows the dashboard drops, misreads or double counts."""
    return case_quality_report_of(read_case_counts(spark, root))


def reporting_delay_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Cases per reporting year and upload year with running totals, late uploads included."""
    return reporting_delay_triangle_of(read_case_counts(spark, root), spark.conf.get("spark.sql.session.timeZone"))


def late_upload_share_by_year_of(cases: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Per reporting year: rows and cases uploaded more than a year after the year ended, and their shares.

    A row is late when its upload year (UTC) is two or more after its
    reporting year, so the report published early in the following year
    missed it. Rows without an upload time are counted apart. All rows count,
    repeats included; shares are 0.0 when the year has no rows or no cases.
    """
    upload_year = utc_year(F.col(UPLOADED), session_time_zone)
    late = upload_year >= F.col(YEAR) + 2
    per_year = cases.filter(F.col(YEAR).isNotNull()).groupBy(F.col(YEAR).alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(COUNT), F.lit(0)).cast("bigint").alias("total"),
        F.sum(_flag(late)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col(COUNT))), F.lit(0)).cast("bigint").alias("late_total"),
        F.sum(_flag(F.col(UPLOADED).isNull())).cast("bigint").alias("unknown_upload_rows"))
    return per_year.select(
        "year", "n_rows", "total", "late_rows", "late_total", "unknown_upload_rows",
        percent(F.col("late_rows"), F.col("n_rows")).alias("late_row_pct"),
        percent(F.col("late_total"), F.col("total")).alias("late_case_pct"))


def late_upload_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting year, the part of rows and cases that arrived more than a year late."""
    return late_upload_share_by_year_of(read_case_counts(spark, root), spark.conf.get("spark.sql.session.timeZone"))


def implausible_counts_of(cases: DataFrame, times: int = 10) -> DataFrame:
    """Cases whose count is negative or more than ``times`` what their age band normally reports.

    Rows equal in id are copies of one case. A band's ``typical_max`` is the smallest of its counts that at least
    99% of them don't exceed; ``contribution`` is what a case adds to totals that count its copies. The limits come
    from a histogram of the counts, and only rows that could exceed one have their label repaired.
    """
    columns = ["id", REGION, YEAR, AGE, SEX, COUNT]
    once = cases.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col(COUNT).isNotNull())
    raw = once.groupBy(AGE, COUNT).agg(F.count(F.lit(1)).alias("n"))
    histogram = raw.groupBy(repair_label(F.col(AGE)).alias("band"), COUNT).agg(F.sum("n").alias("n"))
    of_band = Window.partitionBy("band")
    reached = histogram.select("band", COUNT, F.sum("n").over(of_band.orderBy(COUNT)).alias("upto"), F.sum("n").over(of_band).alias("all"))
    limits = reached.filter(100 * F.col("upto") >= 99 * F.col("all")).groupBy(F.col("band").alias("_band")).agg(F.min(COUNT).alias("typical_max"))
    possible = once.filter((F.col(COUNT) < 0) | (F.col(COUNT) > times)).withColumn("band", repair_label(F.col(AGE)))
    judged = possible.join(limits, F.col("band").eqNullSafe(F.col("_band")))
    beyond = F.col(COUNT).cast("long") > times * F.greatest(F.col("typical_max"), F.lit(1)).cast("long")
    return judged.filter((F.col(COUNT) < 0) | beyond).select(
        "id", F.col(REGION).alias("region"), F.col(YEAR).alias("year"), "band", F.col(SEX).alias("sex"), F.col(COUNT).alias("cases"),
        "typical_max", "n_copies", (F.col(COUNT) * F.col("n_copies")).alias("contribution"))


def implausible_counts(spark: SparkSession, root: str) -> DataFrame:
    """Case rows to check for entry errors: negative counts and counts far above their age band's usual ones."""
    return implausible_counts_of(read_case_counts(spark, root))


def final_year_estimates_of(cases: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """Each reporting year's total so far and an estimate of its final one, from how late uploads completed earlier years.

    Rows count by their delay, the upload year (UTC) less the reporting year. The growth from one delay to the next
    is taken over all years old enough to show both; a year's ``factor`` is the product of the growths still
    ahead of it. Everything after the first aggregate has one row for each pair of years.
    """
    known = cases.filter(F.col(YEAR).isNotNull() & F.col(REGION).isNotNull() & F.col(UPLOADED).isNotNull())
    cells = known.groupBy(F.col(YEAR).alias("year"), utc_year(F.col(UPLOADED), session_time_zone).alias("uploaded")).agg(
        F.coalesce(F.sum(COUNT), F.lit(0)).alias("total"))
    delays = F.collect_list(F.struct(F.greatest(F.col("uploaded") - F.col("year"), F.lit(0)).alias("delay"), "total"))
    years = cells.groupBy("year").agg(F.sum("total").alias("reported"), delays.alias("delays"))
    age = F.greatest(cells.select(F.max("uploaded")).scalar() - F.col("year"), F.lit(0))
    years = years.withColumn("age", age)

    def upto(delay: Column) -> Column:
        return F.aggregate("delays", F.lit(0).cast("long"), lambda sum_, cell: sum_ + F.when(cell["delay"] <= delay, cell["total"]).otherwise(0))

    steps = years.filter("age > 0").select("delays", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("delay"))
    growth = steps.groupBy("delay").agg(F.sum(upto(F.col("delay"))).alias("before"), F.sum(upto(F.col("delay") + 1)).alias("after"))
    ratio = F.when(F.col("before") == 0, F.lit(1.0)).otherwise(F.col("after") / F.col("before"))
    growths = growth.select(F.sort_array(F.collect_list(F.struct("delay", ratio.alias("ratio"))))).scalar()
    years = years.withColumn("growths", growths)
    factor = F.aggregate(F.filter("growths", lambda g: g["delay"] >= F.col("age")), F.lit(1.0), lambda product, g: product * g["ratio"])
    return years.withColumn("factor", factor).select("year", "reported", "factor", (F.col("reported") * F.col("factor")).alias("estimate"))


def final_year_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Expected final case totals per year, so that years still being reported aren't misread as a decline."""
    return final_year_estimates_of(read_case_counts(spark, root), spark.conf.get("spark.sql.session.timeZone"))
